"""Aggregates that stay exact or bounded when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from transitflow.shipping import by_value


def group_order_statistic(
    df: DataFrame, keys: list[str], value: str, rank: str, out: str, widths: tuple[int, ...] = (1_000_000, 1_000, 1)
) -> DataFrame:
    """Exact ``rank``-th smallest integer ``value`` per key (1-based ``rank`` column), by radix selection.

    Each level counts rows per (key, value // width) with map-side partial
    aggregation, finds the bin holding the wanted rank with a window over the
    small per-key bin table, and keeps only that bin's rows for the next, finer
    level. No task ever holds all values of a key, however hot it is. Widths
    must end with 1 so the last bin is a single value. ``df`` carries
    ``keys``, ``value`` and ``rank``; returns ``keys`` and ``out``.
    """
    rows = df.select(*keys, F.col(value).alias("_v"), F.col(rank).alias("_r"))
    result = None
    for width in widths:
        binned = rows.withColumn("_bin", F.floor(F.col("_v") / F.lit(width)).cast("bigint"))
        counts = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n"), F.first("_r").alias("_r"))
        w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
        counts = counts.withColumn("_cum", F.sum("_n").over(w))
        chosen = counts.where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_n") < F.col("_r")))
        chosen = chosen.select(*keys, "_bin", (F.col("_r") - (F.col("_cum") - F.col("_n"))).alias("_r_next"))
        if width == 1:
            result = chosen.select(*keys, F.col("_bin").alias(out))
            break
        rows = binned.join(chosen, [*keys, "_bin"], "inner").select(*keys, "_v", F.col("_r_next").alias("_r"))
    return result


def lower_median_rank(n: Column) -> Column:
    """Position of the lower median among ``n`` sorted values: ceil(n / 2)."""
    return F.ceil(n / F.lit(2)).cast("bigint")


def misra_gries(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Frequent-item summaries in one bounded-memory pass per partition.

    Each task streams its Arrow batches through a Misra-Gries summary of at most
    ``k`` counters, so memory stays O(k + batch) however many keys there are. It
    emits its counters plus one row with its row total (``_total`` true). An
    estimate from summed summaries undercounts a key by at most N / (k + 1).
    """
    schema = ", ".join(f"{k_} {df.schema[k_].dataType.simpleString()}" for k_ in keys) + ", _count bigint, _total boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[tuple, int] = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            if pdf.empty:
                continue
            vc = pdf.groupby(keys, dropna=False).size()
            for key, c in vc.items():
                key = key if isinstance(key, tuple) else (key,)
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        rows = [(*key, c, False) for key, c in counters.items()]
        rows.append((*([None] * len(keys)), total, True))
        out = pd.DataFrame(rows, columns=[*keys, "_count", "_total"])
        yield out.astype({key: object for key in keys})

    return df.select(*keys).mapInPandas(run, schema)


by_value(__name__)
