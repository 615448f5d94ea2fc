"""Row generators: one row per array element, and per pair of elements of two arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, array_col: str, carry: list[str], position: str | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``array_col``, repeating ``carry`` columns; the element's fields are lifted.

    A NULL or empty array gives no row unless ``keep_empty`` (then one row of NULL fields).
    ``position`` names an optional 0-based element position column.
    """
    if position:
        gen = F.posexplode_outer if keep_empty else F.posexplode
        exploded = df.select(*carry, gen(array_col).alias(position, "_elem"))
    else:
        gen = F.explode_outer if keep_empty else F.explode
        exploded = df.select(*carry, gen(array_col).alias("_elem"))
    lifted = [*carry] + ([position] if position else []) + ["_elem.*"]
    return exploded.select(*lifted)


def union_sparse(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name of frames with unlike columns; a column a frame lacks is NULL.

    Columns present in several frames must already share a type (cast first,
    for example a numeric epoch to text where another frame holds ISO text).
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def cross_unnest(df: DataFrame, left: str, right: str, carry: list[str]) -> DataFrame:
    """One row per (left element, right element) pair within each row: m x n rows.

    Both elements stay as struct columns named after their arrays. A NULL or empty
    array on either side gives no row. The product is bounded by each record's
    own list sizes, never across records.
    """
    first = df.select(*carry, F.explode(left).alias(left), F.col(right))
    return first.select(*carry, F.col(left), F.explode(right).alias(right))
