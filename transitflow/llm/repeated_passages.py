"""Removes passages that an earlier document, or an earlier place of the same one, already has.

A window of ``size`` consecutive words that also starts earlier is cut. To find
repeated windows, not every window is hashed: only short anchors are, and only at
places whose remainder by a period lies in a difference cover. Any two places have
a common distance, less than the period, to places in the cover. So two equal
windows share an anchor at the same distance from their start, whatever their places.

1. Documents are packed, a few megabytes of text to a row, compressed.
2. Anchors that occur twice in the corpus are found, bucket by bucket of their hashes.
3. Each is extended to the whole windows around it. Of a window's documents, the
   first keeps its words.
4. Packs learn which of their windows start earlier elsewhere, and cut them.

Hashes travel in arrays, once for each pack that has them, so a passage which a
third of the documents share costs a few bytes a pack.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.packs import packed, unpacked
from transitflow.llm.tables import read_table
from transitflow.session import stored
from transitflow.shipping import by_value

# Text whose hashes one bucket compares.
BUCKET_BYTES = 32 << 20
# Difference covers by period: every remainder is the difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, (2, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LAST = np.iinfo(np.int64).max


def period_for(size: int) -> int:
    """The longest period that leaves anchors of a third of the window or more."""
    return max(period for period in COVERS if period == 1 or 3 * period <= 2 * size)


class PackWords:
    """The words of a pack's documents end to end, hashed."""

    def __init__(self, texts: bytes):
        self.words = [text.split() for text in unpacked(texts)]
        lengths = np.array([len(words) for words in self.words])
        known = {word: xxhash.xxh3_64_intdigest(word) for word in set().union(*self.words)}
        self.hashes = np.fromiter((known[word] for words in self.words for word in words), np.uint64, lengths.sum())
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        self.length = lengths[self.doc]
        self.place = np.arange(len(self.doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def windows(self, at: np.ndarray, size: int, factors: int = 0) -> np.ndarray:
        """Hashes of the ``size`` words from each place on."""
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total += self.hashes[at + k] * _FACTORS[factors, k % 64]
            if k % 64 == 63:
                total ^= total >> np.uint64(31)
        total ^= total >> np.uint64(32)
        return total * _FACTORS[factors, 0]

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the anchors of ``size``-word windows, and their hashes."""
        period = period_for(size)
        covered = np.isin(np.arange(period), COVERS[period])
        length = size - period + 1
        at = np.flatnonzero(covered[self.place % period] & (self.length >= size) & (self.place + length <= self.length))
        return at, self.windows(at, length)

    def around(self, anchors: np.ndarray, size: int) -> np.ndarray:
        """Places where a window starts that holds one of the anchors less than a period after its start."""
        starts = np.zeros(len(self.doc), bool)
        for shift in range(period_for(size)):
            starts[anchors[self.place[anchors] >= shift] - shift] = True
        return np.flatnonzero(starts & (self.place + size <= self.length))


def _by_bucket(pack: int, buckets: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """A pack's values as one row for each bucket: (bucket, pack, values of each column)."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    parts = [np.split(column[order], starts[1:]) for column in columns]
    return [(int(bucket), pack, *(part[i].tobytes() for part in parts)) for i, bucket in enumerate(found)]


def _table(rows: list[tuple], names: str, kind=pa.table):
    types = [pa.binary() if name in ("hashes", "docs") else pa.int64() for name in names.split()]
    return kind([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)], names.split())


def _anchors(size: int, buckets: int):
    def batches(source):
        for batch in source:
            for row in batch.to_pylist():
                hashes, times = np.unique(PackWords(row["texts"]).anchors(size)[1], return_counts=True)
                # Twice stands for more than twice, too.
                hashes = np.repeat(hashes, np.minimum(times, 2))
                yield _table(_by_bucket(row["pack"], hashes % np.uint64(buckets), hashes), "bucket pack hashes", pa.RecordBatch.from_arrays)

    return batches


def _concatenated(table: pa.Table, column: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def _marked(table: pa.Table, marked: np.ndarray) -> pa.Table:
    """For each row of a bucket, the marked ones among its hashes."""
    ends = np.cumsum([len(hashes) // 8 for hashes in table.column("hashes").to_pylist()])
    parts = zip(table.column("pack").to_pylist(), np.split(_concatenated(table, "hashes", np.uint64), ends[:-1]), np.split(marked, ends[:-1]))
    return _table([(pack, hashes[own].tobytes()) for pack, hashes, own in parts if own.any()], "pack hashes")


def _repeated(table: pa.Table) -> pa.Table:
    """The hashes of a bucket that occur more than once."""
    hashes = _concatenated(table, "hashes", np.uint64)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    marked = np.zeros(len(hashes), bool)
    marked[order[1:][same]] = marked[order[:-1][same]] = True
    return _marked(table, marked)


def _windows(size: int, buckets: int):
    def pack(packs: pa.Table, repeated: pa.Table) -> pa.Table:
        rows = []
        for row in packs.to_pylist() if len(repeated) else ():
            words = PackWords(row["texts"])
            at, hashes = words.anchors(size)
            at = words.around(at[np.isin(hashes, _concatenated(repeated, "hashes", np.uint64))], size)
            hashes, first = np.unique(words.windows(at, size), return_index=True)
            docs = np.array([_LAST if i is None else i for i in row["doc_ids"]], np.int64)[words.doc[at[first]]]
            # Buckets come from a second hash, so that only windows which agree in both are compared.
            rows += _by_bucket(row["pack"], words.windows(at[first], size, 1) % np.uint64(buckets), hashes, docs)
        return _table(rows, "bucket pack hashes docs")

    return pack


def _later(table: pa.Table) -> pa.Table:
    """The hashes of a bucket that a document before the pack's first has too."""
    hashes, docs = _concatenated(table, "hashes", np.uint64), _concatenated(table, "docs", np.int64)
    packs = np.repeat(table.column("pack").to_numpy(), [len(x) // 8 for x in table.column("hashes").to_pylist()])
    order = np.lexsort((packs, docs, hashes))
    marked = np.zeros(len(hashes), bool)
    marked[order[1:]] = hashes[order][1:] == hashes[order][:-1]
    return _marked(table, marked)


def _cut(size: int):
    def pack(packs: pa.Table, later: pa.Table) -> pa.Table:
        out = []
        for row in packs.to_pylist():
            words = PackWords(row["texts"])
            at = np.flatnonzero(words.place + size <= words.length)
            hashes = words.windows(at, size)
            gone = np.isin(hashes, _concatenated(later, "hashes", np.uint64))
            again = np.ones(len(at), bool)
            again[np.unique(hashes, return_index=True)[1]] = False
            at = at[gone | again]
            change = np.zeros(len(words.doc) + 1, np.int32)
            change[at] += 1
            change[at + size] -= 1
            kept = np.cumsum(change[:-1]) == 0
            removed = np.bincount(words.doc[~kept], minlength=len(words.words)).tolist()
            start = 0
            for doc, own, n in zip(row["doc_ids"], words.words, removed):
                left = compress(own, kept[start : start + len(own)].tolist()) if n else own
                out.append((doc, len(own), n, b" ".join(left)))
                start += len(own)
        columns = list(zip(*out))
        return pa.table([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return pack


def without_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text).

    Removed are the words in any run of ``size`` words that also starts earlier: in a
    document with a smaller doc_id, or before in the same one. ``text`` has the words
    kept, joined by one space. Words are runs without ASCII white space, and a NULL or
    empty text has none. Rows that share a doc_id follow each other in a fixed order,
    and those without one come last.
    """
    packs = stored(packed(docs), "packs")
    buckets = max(1, (packs.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES)
    own = packs.groupBy("pack")
    anchors = packs.mapInArrow(_anchors(size, buckets), "bucket long, pack long, hashes binary")
    repeated = anchors.groupBy("bucket").applyInArrow(_repeated, "pack long, hashes binary")
    windows = own.cogroup(repeated.groupBy("pack")).applyInArrow(_windows(size, buckets), "bucket long, pack long, hashes binary, docs binary")
    later = windows.groupBy("bucket").applyInArrow(_later, "pack long, hashes binary")
    return own.cogroup(later.groupBy("pack")).applyInArrow(_cut(size), "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated runs of 20 words, as a checksum."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


by_value(__name__)
