"""Raw-record hygiene: deduplicated landing, quarantine of unusable records, feed quality, daily archive.

Landed topic tables can hold a record more than once (the landing job re-ran),
and producers retry (same value, new offset). A record is named by
(topic, partition, offset); copies under one name are identical.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions import json as J
from transitflow.functions.time import instant_day
from transitflow.session import scratch_dir, stored
from transitflow.sources.landed import distinct_records, read_topics

RECORD = ["topic", "partition", "offset"]
ARCHIVE_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary, topic string, day date"
CHECKED_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary, reason string, checked string, batch int"


def landed_record_dedup(landed: DataFrame) -> DataFrame:
    """Each topic record exactly once, value bytes unchanged."""
    return distinct_records(landed).select(*RECORD, "timestamp", "value")


def with_day(records: DataFrame) -> DataFrame:
    """Adds ``day``, the UTC date of a record's broker time; the copies of a record share it."""
    return records.withColumn("day", instant_day("timestamp"))


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame | None:
    """A raw table written by :func:`merge_into_raw`, or None before the first merge."""
    try:
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(raw_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def unmerged(records: DataFrame, raw: DataFrame) -> DataFrame:
    """The records that the raw table lacks; only the topics and days that ``records`` touch are read from it."""
    touched = [(r.topic, r.day) for r in records.select("topic", "day").distinct().collect()]
    days = {topic: [d for t, d in touched if t == topic] for topic, _ in touched}
    here = F.lit(False)
    for topic, own in days.items():
        here = here | ((F.col("topic") == topic) & F.col("day").isin(own))
    return records.join(raw.where(here).select(*RECORD), RECORD, "left_anti")


def merge_into_raw(spark: SparkSession, records: DataFrame, raw_path: str) -> DataFrame:
    """Adds landed records to a raw table, one folder for each topic and day, each record once; returns the whole table.

    Records already there are skipped, so merging the same or overlapping input
    again adds nothing. Files are only ever added, never rewritten.
    """
    fresh = stored(with_day(landed_record_dedup(records)), "landed-records")
    raw = read_raw(spark, raw_path)
    new = unmerged(fresh, raw) if raw is not None else fresh
    # Stored first, since a table isn't read and written at once.
    new = stored(new, "unmerged-records") if raw is not None else new
    new.hint("rebalance", "topic", "day").write.mode("append").partitionBy("topic", "day").parquet(raw_path)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(raw_path)


def _is_int(v: Column) -> Column:
    return J.kind(v) == F.lit("BIGINT")


def with_quarantine_reason(records: DataFrame, out: str = "reason") -> DataFrame:
    """Adds ``out``: the first check each record fails; each JSON level is parsed once per record."""
    cols = records.columns
    docs = J.parsed_columns(records, cols, [J.parse_json_text(F.col("value").cast("string")).alias("_doc")])
    inner = J.parsed_columns(
        docs, [*cols, "_doc"],
        [J.parse_json_text(F.try_variant_get(J.sub(F.col("_doc"), "$.message"), "$", "string")).alias("_inner")],
    )
    reason = quarantine_reason(F.col("topic"), F.col("value"), F.col("_doc"), F.col("_inner"))
    return J.parsed_columns(inner, cols, [reason.alias(out)])


def quarantine_reason(topic: Column, value: Column, doc: Column, inner: Column) -> Column:
    """The first check a landed record fails, or NULL when the typed jobs can use it.

    ``doc`` is the parsed value and ``inner`` the parsed ``message`` text of a
    vehicle envelope (both NULL when not JSON).
    """
    text = value.cast("string")
    message = J.sub(doc, "$.message")
    vp = J.sub(inner, "$.VP")

    def missing(path: str, base: Column = doc) -> Column:
        return ~F.coalesce(_is_int(J.sub(base, path)), F.lit(False))

    trip_id = J.typed(doc, "$.trip_id", "string")
    return (
        F.when(value.isNull(), "null_value")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(~J.is_object(doc), "not_json")
        .when(
            topic == schemas.VEHICLE_TOPIC,
            F.when((J.kind(message) != F.lit("STRING")) | message.isNull() | ~F.coalesce(J.is_object(inner), F.lit(False)), "bad_envelope")
            .when(~F.coalesce(J.is_object(vp), F.lit(False)), "no_vp")
            .when(missing("$.oper", vp) | missing("$.veh", vp) | missing("$.tsi", vp), "missing_key"),
        )
        .when(topic == schemas.WEATHER_TOPIC, F.when(missing("$.dt") | missing("$.id"), "missing_key"))
        .when(
            topic == schemas.TRIP_TOPIC,
            F.when(trip_id.isNull() | (trip_id == "") | J.as_array(doc, "$.stop_time_updates").isNull(), "missing_key"),
        )
        .when(
            topic == schemas.ALERT_TOPIC,
            F.when(J.as_array(doc, "$.active_period").isNull() | J.as_array(doc, "$.informed_entity").isNull(), "missing_key"),
        )
    )


def record_quarantine(landed: DataFrame) -> DataFrame:
    """Distinct landed records the typed jobs cannot use, each with the first reason it fails."""
    records = distinct_records(landed).select(*RECORD, "value")
    checked = with_quarantine_reason(records)
    return checked.where(F.col("reason").isNotNull()).select(*RECORD, "reason", "value")


def write_checked(records: DataFrame, path: str, batch: int = 0) -> None:
    """Writes records into two tables in one pass: ``checked=valid`` and ``checked=quarantine``, with the reason.

    A batch has its own folder in each, which writing it again replaces, so a
    batch that is tried again leaves no copies.
    """
    checked = with_quarantine_reason(distinct_records(records).select(*RECORD, "timestamp", "value"))
    name = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    checked.withColumn("checked", name).withColumn("batch", F.lit(batch)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("checked", "batch").parquet(path)


def read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The ``valid`` or the ``quarantine`` table, each record once."""
    rows = spark.read.schema(CHECKED_SCHEMA).parquet(path).where(F.col("checked") == name)
    return rows.drop("checked", "batch")


def feed_quality_report(landed: DataFrame) -> DataFrame:
    """Per topic: landed rows, distinct records, distinct payloads, valid and quarantined records.

    Payloads are compared by SHA-256 of their bytes, so the distinct count
    shuffles 32-byte digests instead of whole messages.
    """
    rows = landed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_values"),
    )
    records = with_quarantine_reason(distinct_records(landed).select("topic", "value")).select(
        "topic", F.col("reason").isNotNull().alias("_bad")
    )
    per_topic = records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("distinct_records"), F.count_if("_bad").alias("quarantined")
    )
    out = rows.join(per_topic, "topic")
    return out.select(
        "topic",
        "landed_rows",
        "distinct_records",
        "distinct_values",
        (F.col("distinct_records") - F.col("quarantined")).alias("valid_records"),
        "quarantined",
    )


def write_daily_archive(records: DataFrame, path: str) -> None:
    """Write deduplicated records into one folder per (topic, UTC day of broker time).

    Dynamic partition overwrite: rewriting a day replaces that day's folder and
    leaves other days alone, so re-runs never duplicate records.
    """
    # One task writes a small day, several a large one, so a folder gets few files.
    dedup = with_day(landed_record_dedup(records)).hint("rebalance", "topic", "day")
    (
        dedup.select("partition", "offset", "timestamp", "value", "topic", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "day")
        .parquet(path)
    )


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """What each (topic, day) folder of an archive holds: records and broker-time range."""
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    return archive.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def topic_archive_daily(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Archive landed records by topic and day at ``path`` and report the folders' contents."""
    write_daily_archive(landed, path)
    return archive_report(spark, path)


# ---------------------------------------------------------------- jobs over a table folder


def landed_record_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four landed topics merged into a new raw table: every record exactly once."""
    return merge_into_raw(spark, read_topics(spark, data_dir), scratch_dir(spark, "raw")).select(*RECORD, "timestamp", "value")


def record_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four landed topics parted into a table of valid records and one of unusable ones with their reasons, which is returned."""
    path = scratch_dir(spark, "checked")
    write_checked(read_topics(spark, data_dir), path)
    return read_checked(spark, path, "quarantine").select(*RECORD, "reason", "value")


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per landed topic."""
    return feed_quality_report(read_topics(spark, data_dir))


def topic_archive_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily archive of the landed topics under the session's checkpoint folder, and its report."""
    return topic_archive_daily(spark, read_topics(spark, data_dir), scratch_dir(spark, "topic-archive"))
