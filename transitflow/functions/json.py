"""Typed reads of JSON documents, strict about JSON kinds.

Documents are parsed once into Spark's VARIANT type (``try_parse_json``) and
fields are read from the variant. Unlike ``from_json``, this lets a reader tell
a JSON string from a number: a field whose JSON kind does not fit its column
type reads as NULL and nulls only that column. The rules are:

* string columns take JSON strings only;
* integer columns take JSON integers (no fraction, no exponent) in range;
* double columns take any JSON number, integers included;
* JSON null, an absent key or any other kind gives NULL.

Everything here is a Column expression, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = {"int", "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Stands after the document while it is parsed.
_LAST = "\u0003 end of document"


def parse_json_text(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL for NULL, empty or malformed text, or text that holds more than one document.

    Spark's parser ignores whatever follows a complete document. So the text is
    parsed as the first element of an array with a known second and last one,
    which anything after the document would displace.
    """
    both = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_LAST}"]'.replace("\u0003", "\\u0003"))))
    whole = F.transform(F.array(both), lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _LAST, F.try_variant_get(v, "$[0]", "variant")))
    return F.get(whole, 0)


def parse_json_bytes(value: Column | str) -> Column:
    """Parse UTF-8 JSON bytes into a VARIANT; NULL when the bytes are not valid UTF-8 or not JSON."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), parse_json_text(text))


def kind(v: Column) -> Column:
    """JSON kind of a variant as Spark names it: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(v)


def sub(v: Column, path: str) -> Column:
    """The variant at a JSON path, NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def as_array(v: Column, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def typed(v: Column, path: str, dtype: str) -> Column:
    """Read the field at ``path`` as ``dtype`` (string, int, bigint or double), strictly by JSON kind."""
    x = sub(v, path)
    k = kind(x)
    if dtype == "string":
        return F.when(k == F.lit("STRING"), F.try_variant_get(x, "$", "string"))
    if dtype in _INTEGRAL:
        return F.when(k == F.lit("BIGINT"), F.try_variant_get(x, "$", dtype))
    if dtype == "double":
        number = (k == F.lit("BIGINT")) | (k == F.lit("DOUBLE")) | k.startswith("DECIMAL")
        return F.when(number, F.try_variant_get(x, "$", "double"))
    raise ValueError(f"unsupported JSON column type: {dtype}")


def to_json_text(c: Column) -> Column:
    """Serialise a struct or array to JSON text, writing JSON null for NULL fields."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def parsed_columns(df, keep: list[str], cols: list[Column]):
    """Select ``keep`` columns plus parsed ``cols`` so that the parse runs once per row.

    The parsed columns are emitted by a one-row generator (``inline`` of a
    one-element array). Catalyst pushes filters (including the not-null
    filters it infers for joins) below ordinary projections by copying the
    projected expression into the predicate, which would repeat the JSON
    parse once per predicate; predicates on generator output stay above it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))
