"""As-of matching: for each probe time, the nearest reference row of the same key.

Spark has no as-of join. Joining each probe to every reference row in its
tolerance band costs (rows x rows in band); a stuck transmitter pinging many
times a second makes that huge. Instead, probes and references are unioned and
ordered inside (key, time bucket) windows, and each probe takes the last
reference at or before it and the first at or after it, in O(n log n).
References within ``tolerance`` of a bucket edge are copied into the
neighbouring bucket, so the nearest in-band reference is always in the probe's
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_within(
    probes: DataFrame,
    refs: DataFrame,
    keys: list[str],
    probe_time: str,
    ref_time: str,
    ref_order: list[str],
    payload: list[str],
    tolerance: int,
    out: str = "match",
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Adds ``out``: the ``payload`` struct of the reference nearest to ``probe_time`` within ``tolerance``.

    Distance ties go to the earlier reference. Among references with the same
    time, ``ref_order`` decides (the first wins). NULL when no reference lies
    within ``tolerance`` seconds. Keys must be non-null.
    """
    width = bucket_seconds or max(4 * tolerance, 60)
    p = probes.select(
        "*",
        F.lit(1).alias("_kind"),
        F.col(probe_time).alias("_t"),
        F.floor(F.col(probe_time) / width).cast("bigint").alias("_b"),
    )
    r_base = refs.select(
        *keys,
        F.col(ref_time).alias("_t"),
        F.struct(*[F.col(c) for c in ref_order]).alias("_ro"),
        F.struct(F.col(ref_time).alias("_rt"), *[F.col(c) for c in payload]).alias("_pay"),
    )
    home = F.floor(F.col("_t") / width).cast("bigint")
    lo = F.floor((F.col("_t") - tolerance) / width).cast("bigint")
    hi = F.floor((F.col("_t") + tolerance) / width).cast("bigint")
    r = r_base.select("*", F.explode(F.array_distinct(F.array(lo, home, hi))).alias("_b"), F.lit(0).alias("_kind"))
    cols = [*keys, "_b", "_t", "_kind", "_ro", "_pay"]
    p_cols = p.select(*keys, "_b", "_t", "_kind", F.lit(None).cast(r.schema["_ro"].dataType).alias("_ro"),
                      F.lit(None).cast(r.schema["_pay"].dataType).alias("_pay"), F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"))
    r_cols = r.select(*cols, F.lit(None).cast(p_cols.schema["_probe"].dataType).alias("_probe"))
    both = p_cols.unionByName(r_cols)
    # References sort before probes at equal times, so "at or before" and "at or after"
    # include exact hits; among references of one time the first by ref_order comes last.
    w_before = Window.partitionBy(*keys, "_b").orderBy(
        F.col("_t").asc(), F.col("_kind").asc(), F.col("_ro").desc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    w_after = Window.partitionBy(*keys, "_b").orderBy(
        F.col("_t").desc(), F.col("_kind").asc(), F.col("_ro").desc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    marked = both.withColumn("_before", F.last("_pay", ignorenulls=True).over(w_before)).withColumn(
        "_after", F.last("_pay", ignorenulls=True).over(w_after)
    )
    probes_only = marked.where(F.col("_kind") == 1)
    d_before = F.col("_t") - F.col("_before._rt")
    d_after = F.col("_after._rt") - F.col("_t")
    ok_before = F.col("_before").isNotNull() & (d_before <= tolerance)
    ok_after = F.col("_after").isNotNull() & (d_after <= tolerance)
    pick = (
        F.when(ok_before & (~ok_after | (d_before <= d_after)), F.col("_before"))
        .when(ok_after, F.col("_after"))
    )
    chosen = probes_only.select("_probe", pick.alias("_m"))
    return chosen.select("_probe.*", F.col("_m").dropFields("_rt").alias(out) if payload else F.col("_m").alias(out))
