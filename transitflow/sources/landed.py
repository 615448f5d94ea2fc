"""Readers for landed topic tables and capture logs.

A landed topic table has the columns a streaming topic source gives:
``offset, partition, topic, key, value, timestamp``. The same transforms run on
these tables read in batch, read as a file stream, or on a live topic stream
(see :mod:`transitflow.sources.kafka`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow import schemas

LANDED_SCHEMA = "offset bigint, partition int, topic string, key binary, value binary, timestamp timestamp"
MQTT_CAPTURE_SCHEMA = "capture_id bigint, received_at timestamp, topic string, payload binary"
FETCH_SCHEMA = "fetch_id bigint, fetched_at timestamp, url string, status int, body binary"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Batch read of the landed table of one topic."""
    return read_table(spark, data_dir, schemas.LANDED_TABLES[topic])


def read_topics(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Batch read of several landed topics as one table, like a multi-topic subscription."""
    topics = topics or list(schemas.LANDED_TABLES)
    frames = [read_topic(spark, data_dir, t).select(*_landed_cols()) for t in topics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_topic(spark: SparkSession, data_dir: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed topic table as a file stream, from its first record.

    A table stored as a folder of Parquet files is streamed as that folder (new
    files are new records); a table stored as one file is streamed through its
    parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = schemas.LANDED_TABLES[topic]
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_topics(spark: SparkSession, data_dir: str, topics: list[str]) -> DataFrame:
    """One stream over several landed topics, each record keeping its ``topic`` column."""
    frames = [stream_topic(spark, data_dir, t) for t in topics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _landed_cols() -> list[str]:
    return ["offset", "partition", "topic", "key", "value", "timestamp"]


def distinct_records(landed: DataFrame) -> DataFrame:
    """One row per record name (topic, partition, offset): copies of a landed record collapse.

    Copies are identical rows, so any one of them stands for the record. Copies
    are dropped before the shuffle too, so it moves at most one row per record and
    input partition.
    """
    return landed.dropDuplicates(["topic", "partition", "offset"])

