"""Skew-safe ordered operations per key: previous / next row, forward fill.

A plain ``Window.partitionBy(vehicle)`` sends every row of a vehicle to one
task. One stuck transmitter can send a third of all records, so these
operators never partition by the key alone. Rows are windowed within
``(key, time bucket)`` and the bucket boundaries are stitched with a small
table that holds one row per non-empty (key, bucket): its first and last row,
or its last marker. That table grows with keys x buckets, not with rows, and
its own window per key only spans a key's buckets.

The time column must be non-null and integral (epoch seconds); ordering is by
``order`` columns whose first element is that time column, so bucket order
agrees with row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width in seconds of the time buckets that split a key's rows across tasks.
DEFAULT_BUCKET_SECONDS = 3600


def _bucket(time_col: str, width: int) -> Column:
    return F.floor(F.col(time_col) / F.lit(width)).cast("bigint")


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    fields: list[str],
    prev: str | None = "prev",
    nxt: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep_key: bool = False,
) -> DataFrame:
    """Adds the previous and/or next row's ``fields`` (as structs) within each key, by ``order``.

    ``keep_key`` keeps the internal ``_key`` and ``_bucket`` columns so that a
    following sequence operator over the same keys and bucket width reuses the
    rows' partitioning instead of shuffling them again.

    ``prev`` / ``nxt`` name the struct columns (NULL for a key's first / last row).
    NULL key values form their own groups. Each row is handled in the task of
    its (key, bucket); only one row per (key, bucket) crosses buckets.
    """
    bucket = "_bucket"
    ordkey = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in fields])
    staged = _bucketed(_keyed(df, keys), time_col, bucket_seconds).withColumn("_ord", ordkey).withColumn("_pay", payload)
    w = Window.partitionBy(KEY, bucket).orderBy(*[F.col(c) for c in order])
    if prev:
        staged = staged.withColumn("_prev_in", F.lag("_pay").over(w))
    if nxt:
        staged = staged.withColumn("_next_in", F.lead("_pay").over(w))

    aggs = []
    if prev:
        aggs.append(F.max_by("_pay", "_ord").alias("_last"))
    if nxt:
        aggs.append(F.min_by("_pay", "_ord").alias("_first"))
    edges = staged.groupBy(KEY, bucket).agg(*aggs)
    wb = Window.partitionBy(KEY).orderBy(bucket)
    cols = [KEY, bucket]
    if prev:
        edges = edges.withColumn("_prev_bucket", F.lag("_last").over(wb))
        cols.append("_prev_bucket")
    if nxt:
        edges = edges.withColumn("_next_bucket", F.lead("_first").over(wb))
        cols.append("_next_bucket")
    edges = edges.select(*cols)

    out = staged.join(edges, [KEY, bucket], "left")
    if prev:
        out = out.withColumn(prev, F.when(F.col("_prev_in").isNull(), F.col("_prev_bucket")).otherwise(F.col("_prev_in")))
    if nxt:
        out = out.withColumn(nxt, F.when(F.col("_next_in").isNull(), F.col("_next_bucket")).otherwise(F.col("_next_in")))
    drop = ([] if keep_key else [KEY, bucket]) + ["_ord", "_pay", "_prev_in", "_next_in", "_prev_bucket", "_next_bucket"]
    return out.drop(*[c for c in drop if c in out.columns])


KEY = "_key"


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_key``: the grouping key as one struct column.

    A struct is never NULL and compares NULL fields as equal, so windows and
    joins on it treat NULL key values as their own group while using plain
    equi-join partitioning: the stitching join reuses the window's hash
    partitioning instead of re-shuffling the rows on null-safe key expressions.
    """
    if KEY in df.columns:
        return df
    return df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))


def _bucketed(df: DataFrame, time_col: str, width: int) -> DataFrame:
    """Adds ``_bucket`` unless an earlier operator of the chain already did (same width)."""
    if "_bucket" in df.columns:
        return df
    return df.withColumn("_bucket", _bucket(time_col, width))


def forward_fill(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    marker: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep_key: bool = False,
) -> DataFrame:
    """Adds ``out``: the latest non-null ``marker`` at or before each row within its key, by ``order``.

    ``marker`` values must grow with ``order`` (for example the order key of a
    segment's first row), so the latest marker of a bucket is its greatest.
    """
    bucket = "_bucket"
    staged = _bucketed(_keyed(df, keys), time_col, bucket_seconds)
    w = Window.partitionBy(KEY, bucket).orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_fill_in", F.last(marker, ignorenulls=True).over(w))
    edges = staged.groupBy(KEY, bucket).agg(F.max(marker).alias("_bucket_last"))
    wb = Window.partitionBy(KEY).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("_fill_before", F.max("_bucket_last").over(wb)).select(KEY, bucket, "_fill_before")
    joined = staged.join(edges, [KEY, bucket], "left")
    drop = ([] if keep_key else [KEY, bucket]) + ["_fill_in", "_fill_before"]
    return joined.withColumn(out, F.coalesce("_fill_in", "_fill_before")).drop(*drop)


def running_count(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    flag: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep_key: bool = False,
) -> DataFrame:
    """Adds ``out``: how many rows with ``flag`` true lie at or before each row within its key, by ``order``.

    Within-bucket running sums plus the total of earlier buckets, taken from a
    per-(key, bucket) table; no window ever spans a whole key.
    """
    bucket = "_bucket"
    staged = _bucketed(_keyed(df, keys), time_col, bucket_seconds).withColumn("_f", F.col(flag).cast("int"))
    w = Window.partitionBy(KEY, bucket).orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_run_in", F.sum("_f").over(w))
    edges = staged.groupBy(KEY, bucket).agg(F.sum("_f").alias("_bucket_n"))
    wb = Window.partitionBy(KEY).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("_run_before", F.coalesce(F.sum("_bucket_n").over(wb), F.lit(0))).select(KEY, bucket, "_run_before")
    joined = staged.join(edges, [KEY, bucket], "left")
    drop = ([] if keep_key else [KEY, bucket]) + ["_f", "_run_in", "_run_before"]
    return joined.withColumn(out, (F.col("_run_in") + F.col("_run_before")).cast("bigint")).drop(*drop)
