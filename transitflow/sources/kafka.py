"""Live topic sources and sinks.

Production jobs read the feeds from a Kafka cluster. These builders only set
options; they need the ``spark-sql-kafka`` connector on the classpath at run
time. The rows they give have the same columns as the landed tables, so every
transform in the library runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def topic_stream(
    spark: SparkSession,
    brokers: str,
    topics: str | list[str],
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream one or more topics, by default from the oldest retained record.

    The stream fails if records were lost before it could read them.
    ``max_per_trigger`` caps the messages of one micro-batch (back-pressure);
    ``min_partitions`` splits Kafka partitions into more Spark tasks.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", names)
        .option("startingOffsets", starting)
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def topic_batch(spark: SparkSession, brokers: str, topics: str | list[str]) -> DataFrame:
    """Batch read of everything a topic retains."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", names)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def publish(records: DataFrame, brokers: str) -> None:
    """Write ``(topic, value)`` records to Kafka in batch; each row names its own topic."""
    records.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", brokers).save()


def publish_stream(records: DataFrame, brokers: str, checkpoint: str) -> DataStreamWriter:
    """Streaming writer of ``(topic, value)`` records to Kafka, with an offset checkpoint."""
    return (
        records.select("topic", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("checkpointLocation", checkpoint)
    )
