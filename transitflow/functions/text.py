"""Text helpers: UTF-8 checks, MQTT topic matching and level splitting, header keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from transitflow.schemas import VEHICLE_TOPIC_PREFIX
from transitflow.shipping import by_value


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Bytes decoded as UTF-8 text, or NULL when they are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def topic_matches(topic: Column | str, prefix: str = VEHICLE_TOPIC_PREFIX) -> Column:
    """MQTT multi-level wildcard match of ``prefix/#``: the level itself or anything below it."""
    t = _col(topic)
    return (t == F.lit(prefix)) | t.startswith(prefix + "/")


def _levels(t: Column, prefix: str) -> Column:
    return F.split(F.substr(t, F.lit(len(prefix) + 1)), "/")


def topic_level(topic: Column | str, index: int, prefix: str = VEHICLE_TOPIC_PREFIX + "/") -> Column:
    """The ``index``-th level (1-based) after ``prefix``; NULL when missing, empty or the prefix differs."""
    t = _col(topic)
    level = F.get(_levels(t, prefix), index - 1)
    return F.when(t.startswith(prefix) & (level != F.lit("")), level)


def topic_tail(topic: Column | str, first: int, prefix: str = VEHICLE_TOPIC_PREFIX + "/") -> Column:
    """Levels ``first`` onward (1-based) after ``prefix`` joined by ``/``; NULL when there are none."""
    t = _col(topic)
    rest = _levels(t, prefix)
    tail = F.slice(rest, F.lit(first), F.greatest(F.size(rest), F.lit(0)))
    return F.when(t.startswith(prefix) & (F.size(rest) >= first), F.array_join(tail, "/"))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in for it)."""
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else None)


def normalise_header(text: Column | str) -> Column:
    """Grouping key for alert headers: NFC, Unicode lower case, white-space runs as one space, trimmed."""
    lowered = F.lower(nfc(_col(text)))
    collapsed = F.regexp_replace(lowered, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


by_value(__name__)
