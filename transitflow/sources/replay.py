"""A stream over a landed topic table that starts, stops and is limited by topic positions.

A file stream can only stop between files and limit a batch by files. This source
keeps the position of each topic partition instead, as a live topic does: a batch
is a range of offsets for each partition, and a restarted query goes on where its
checkpoint says. Where a limited batch ends is read from the offsets that follow, so
gaps between them, however wide, make no difference.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from transitflow import schemas
from transitflow.session import scratch_dir
from transitflow.shipping import by_value
from transitflow.sources.landed import LANDED_SCHEMA, read_topic, table_path

# Rows from which on a partition's range is dealt to several tasks.
TASK_ROWS = 1_000_000
# Bytes of a row group and records of a file of a topic that is stored in order.
GROUP_BYTES, FILE_ROWS = 1 << 20, 50_000
_TYPES = {"offset": pa.int64(), "partition": pa.int32(), "topic": pa.string(), "key": pa.binary(), "value": pa.binary(), "timestamp": pa.timestamp("us", "UTC")}


class LandedTopic(DataSource):
    """Format ``landed_topic``. Options: ``path`` (files), ``start`` and ``end`` (JSON, partition to offset; ``end`` is not read), ``limit`` and ``copies``.

    Rows have the columns of a landed topic, and ``batch``, which tells the batches of a run apart.
    """

    @classmethod
    def name(cls) -> str:
        return "landed_topic"

    def schema(self) -> str:
        return LANDED_SCHEMA + ", batch bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TopicReader(dict(self.options))


@dataclass
class OffsetRange(InputPartition):
    """A range of offsets of one topic partition, and the row groups that may hold them."""

    partition: int
    start: int
    end: int
    row_groups: list[tuple[str, int]]
    batch: int


class TopicReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.first, self.last = (json.loads(options[name]) for name in ("start", "end"))
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.copies = options.get("copies") == "true"
        self.files = json.loads(options["path"])
        self.at, self.groups = dict(self.first), None

    def initialOffset(self) -> dict:
        return dict(self.first)

    def latestOffset(self) -> dict:
        """Where the next batch ends: every partition goes on by its share of the limit."""
        left = {p: max(0, end - self.at.get(p, self.first[p])) for p, end in self.last.items()}
        total = sum(left.values())
        share = dict(left)
        if self.limit is not None and total > self.limit:
            share = {p: n * self.limit // total for p, n in left.items()}
            for p in sorted(left, key=lambda p: share[p] - left[p])[: self.limit - sum(share.values())]:
                share[p] += 1
            self.at = self.at | {p: self._after(p, n) for p, n in share.items() if n}
        else:
            self.at = self.at | self.last
        return dict(self.at)

    def _after(self, p: str, n: int) -> int:
        """The position after the next ``n`` records of a partition."""
        start, offsets = self.at.get(p, self.first[p]), np.empty(0, np.int64)
        for file, i, parts, held, _ in self._row_groups():
            if len(offsets) >= n and held[0] > offsets[n - 1]:
                break
            if parts[0] <= int(p) <= parts[1] and held[1] >= start:
                with _open(file) as source:
                    rows = pq.ParquetFile(source).read_row_group(i, columns=["partition", "offset"])
                own = rows.column("offset").to_numpy()[rows.column("partition").to_numpy() == int(p)]
                offsets = np.unique(np.concatenate([offsets, own[(own >= start) & (own < self.last[p])]]))[:n]
        return int(offsets[n - 1]) + 1 if len(offsets) >= n else self.last[p]

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        # A restarted query names its last position here before it asks for the next.
        self.at = dict(end)
        out, batch = [], sum(start.values())
        for p, stop in end.items():
            first = start.get(p, self.first.get(p, 0))
            if first >= stop:
                continue
            held = lambda a, b: [g for g in self._row_groups() if g[2][0] <= int(p) <= g[2][1] and g[3][0] < b and g[3][1] >= a]
            width = -(-(stop - first) // (1 + sum(g[4] for g in held(first, stop)) // TASK_ROWS))
            for at in range(first, stop, width):
                until = min(stop, at + width)
                out.append(OffsetRange(int(p), at, until, [g[:2] for g in held(at, until)], batch))
        return out

    def _row_groups(self) -> list[tuple]:
        """Each row group's file, number, and least and greatest partition and offset, and rows, from the files' footers, by offset."""
        if self.groups is None:
            self.groups = []
            for file in self.files:
                with _open(file) as source:
                    metadata = pq.ParquetFile(source).metadata
                names = [metadata.schema.column(i).path for i in range(metadata.num_columns)]
                for i in range(metadata.num_row_groups):
                    found = [metadata.row_group(i).column(names.index(name)).statistics for name in ("partition", "offset")]
                    parts, held = ((s.min, s.max) if s is not None and s.has_min_max else (-(2**63), 2**63) for s in found)
                    if any(parts[0] <= int(p) <= parts[1] for p in self.last):
                        self.groups.append((file, i, parts, held, metadata.row_group(i).num_rows))
            self.groups.sort(key=lambda group: group[3])
        return self.groups

    def read(self, part: OffsetRange):
        seen: set[int] = set()
        for file, i in part.row_groups:
            with _open(file) as source:
                rows = pq.ParquetFile(source).read_row_group(i, columns=list(_TYPES))
            offset = rows.column("offset")
            rows = rows.filter(pc.and_(pc.equal(rows.column("partition"), part.partition), pc.and_(pc.greater_equal(offset, part.start), pc.less(offset, part.end))))
            if not self.copies:
                new = []
                for k, own in enumerate(rows.column("offset").to_pylist()):
                    if own not in seen:
                        seen.add(own)
                        new.append(k)
                rows = rows.take(pa.array(new, pa.int64()))
            columns = [rows.column(name).cast(kind) for name, kind in _TYPES.items()]
            table = pa.table([*columns, pa.array([part.batch] * len(rows), pa.int64())], [*_TYPES, "batch"])
            yield from table.combine_chunks().to_batches()


def _open(file: str):
    if ":/" not in file:
        return open(file, "rb")
    if file.startswith("file:"):
        return open("/" + file.removeprefix("file:").lstrip("/"), "rb")
    system, path = pyarrow.fs.FileSystem.from_uri(file)
    return system.open_input_file(path)


def positions(records: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition of a landed table, its least offset and the one after its greatest."""
    rows = records.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    return {r["partition"]: (r["first"], r["last"] + 1) for r in rows}


def in_order(landed: DataFrame) -> DataFrame:
    """A landed table stored again by position, in small row groups.

    A limited batch reads whole row groups. Those of a landed table may hold many
    thousand times its records, and each of its batches would read them anew.
    """
    path = scratch_dir(landed.sparkSession, "topic-in-order")
    # As a number, since a stored timestamp may not hold every year.
    rows = landed.select(*_TYPES).withColumn("timestamp", F.unix_micros("timestamp")).repartitionByRange("partition", "offset")
    rows = rows.sortWithinPartitions("partition", "offset")
    rows.write.option("parquet.block.size", GROUP_BYTES).option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    return landed.sparkSession.read.schema(rows.schema).parquet(path)


def _streams(
    spark: SparkSession, data_dir: str, topic: str, start: dict[int, int] | None, end: dict[int, int] | None, limit: int | None, copies: bool, apart: bool,
) -> dict[int | None, DataFrame]:
    spark.dataSource.register(LandedTopic)
    landed = read_topic(spark, data_dir, topic)
    known = positions(landed)
    first = {p: max((start or {}).get(p, a), a) for p, (a, _) in known.items()}
    last = {p: max(min((end or {}).get(p, b), b), first[p]) for p, (_, b) in known.items()}
    files = (landed if limit is None else in_order(landed)).inputFiles()
    options = {"path": json.dumps(files), "copies": str(copies).lower()} | ({} if limit is None else {"limit": str(limit)})
    parts = {p: [p] for p in sorted(known)} if apart else {None: list(known)}
    return {
        name: spark.readStream.format("landed_topic").options(
            **options, start=json.dumps({p: first[p] for p in own}), end=json.dumps({p: last[p] for p in own})).load()
        for name, own in parts.items()
    }


def replay_topic(
    spark: SparkSession, data_dir: str, topic: str, start: dict[int, int] | None = None, end: dict[int, int] | None = None,
    limit: int | None = None, copies: bool = False,
) -> DataFrame:
    """A landed topic as a stream of its records from given offsets on, by default all, in batches of at most ``limit`` records.

    ``start`` and ``end`` map partitions to the first offset to read and the first not
    to read. With ``copies``, rows that landed again are read each time; they share an offset,
    so the limit then counts offsets.
    """
    return _streams(spark, data_dir, topic, start, end, limit, copies, apart=False)[None]


def replay_partitions(
    spark: SparkSession, data_dir: str, topic: str, start: dict[int, int] | None = None, end: dict[int, int] | None = None, limit: int | None = None,
) -> dict[int, DataFrame]:
    """Like :func:`replay_topic`, with a stream of its own for each partition, so that they can run side by side."""
    return _streams(spark, data_dir, topic, start, end, limit, copies=False, apart=True)


by_value(__name__)
