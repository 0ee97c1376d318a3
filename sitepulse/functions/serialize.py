"""Printing values as text and JSON, and hashing rows, inside Spark.

Document text, content hashes and looked-up rows must print values the same
way everywhere: doubles as the shortest decimal that reads back to the same
value (with at least one fractional digit), integers plainly, dates as
YYYY-MM-DD, booleans as true/false and NULL as null. JSON follows the common
compact-with-spaces layout (", " and ": "), sorted keys, NULLs kept, and every
character outside printable ASCII escaped as \\uXXXX.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def double_text(c: Column) -> Column:
    """Shortest round-trip decimal of a double.

    Spark prints the shortest digits, switching to exponent form below 1e-3
    and from 1e7 on; the plain form is used from 1e-4 up to 1e16 and the
    exponent form (``1e-05``, ``1.5e+16``) outside, as Python prints floats.
    Most values need no change, so these are told by their size, not by their text.
    """
    s, size = c.cast("string"), F.abs(c)
    # Room for 16 digits before the point and for 17 digits from the fourth place after it.
    plain = F.regexp_replace(c.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0+$", "$1")
    exponent = F.regexp_replace(s, r"\.?0*E(?=\d)", "e+")
    exponent = F.regexp_replace(exponent, r"\.?0*E-", "e-")
    exponent = F.regexp_replace(exponent, r"(?<=e[+-])(?=\d$)", "0")
    return (
        F.when((size >= 1e-3) & (size < 1e7), s)
        .when((size >= 1e-4) & (size < 1e16), plain)
        .otherwise(exponent)
    )


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as document text: strings raw, numbers and dates printed, NULL as 'null'."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = double_text(c.cast("double"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def json_string(c: Column) -> Column:
    """A JSON string literal with every non-printable-ASCII character escaped."""
    s = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    chars = F.regexp_extract_all(s, F.lit(r"(?s)."), 0)
    short = {"\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}

    def escape(ch: Column) -> Column:
        expr = F.when(ch.rlike(r"^[\x20-\x7e]$"), ch)
        for raw, esc in short.items():
            expr = expr.when(ch == F.lit(raw), F.lit(esc))
        units = F.lower(F.hex(F.encode(ch, "UTF-16BE")))
        return expr.otherwise(F.regexp_replace(units, "(.{4})", r"\\u$1"))

    escaped = F.when(
        s.rlike(r"[^\x20-\x7e]"), F.array_join(F.transform(chars, escape), "")
    ).otherwise(s)
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def json_value(c: Column, dtype: T.DataType) -> Column:
    """A value as JSON: strings and dates quoted, numbers bare, NULL as null."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = double_text(c.cast("double"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    elif isinstance(dtype, T.DateType):
        text = F.concat(F.lit('"'), F.date_format(c, "yyyy-MM-dd"), F.lit('"'))
    elif isinstance(dtype, T.StringType):
        text = json_string(c)
    elif isinstance(dtype, T.TimestampType):
        text = json_string(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def row_json(schema: T.StructType) -> Column:
    """The row as JSON with keys sorted."""
    fields = sorted(schema.fields, key=lambda f: f.name)
    parts = [
        F.concat(F.lit(json.dumps(f.name) + ": "), json_value(F.col(f"`{f.name}`"), f.dataType))
        for f in fields
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def row_hash(schema: T.StructType) -> Column:
    """Lowercase hex SHA-1 of ``row_json``: independent of column order."""
    return F.sha1(row_json(schema))


def row_pairs(schema: T.StructType, key_sep: str = "=", pair_sep: str = ", ", prefix: str = "") -> Column:
    """Columns in table order as ``prefix + name + key_sep + value`` joined by ``pair_sep``."""
    parts = [
        F.concat(F.lit(prefix + f.name + key_sep), value_text(F.col(f"`{f.name}`"), f.dataType))
        for f in schema.fields
    ]
    return F.concat_ws(pair_sep, *parts)
