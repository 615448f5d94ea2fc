"""Reading corpus tables, and what the text jobs share: words, and texts as bytes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from transitflow.shipping import by_value

# A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8(text: Column | str) -> Column:
    """The text's UTF-8 bytes; empty for NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


@F.arrow_udf(LongType())
def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array([len(text.as_py().split()) for text in texts], pa.int64())


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for NULL."""
    return _word_counts(utf8(text))


by_value(__name__)
