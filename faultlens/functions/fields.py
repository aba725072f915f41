r"""Parse and format individual CSV fields.

Parsing never fails, with or without ANSI mode: malformed fields become null. Spark's casts are not enough
on their own. They reject ``7.0`` as an integer, although writers format every ID that way in a column with
missing values, and they accept ``1f`` or ``0x1p3`` as floats. In the patterns, ``\s`` and ``\d`` are ASCII only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_FLOAT_PATTERN = (
    r"\A\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\s*+\z"
)
_BOOLEAN_PATTERN = r"(?i)\A\s*+(?:[01tfyn]|true|false|yes|no)\s*+\z"

# Every character with the Unicode property White_Space.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``. Integer parsing truncates any fractional part and stays exact above 2^53."""
    match data_type:
        case "bigint":
            return F.when(
                text.rlike(_INTEGER_PATTERN),
                F.substring_index(text, ".", 1).try_cast("bigint"),
            )
        case "float":
            return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast("float"))
        case "boolean":
            return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))
        case "string":
            return text
    raise ValueError(f"no line format for type {data_type!r}")


def format_field(value: Column, data_type: str) -> Column:
    """Format ``value`` as a CSV field. Nulls become empty strings, and booleans become 0 or 1."""
    normalized = value.cast("int") if data_type == "boolean" else value
    return F.coalesce(normalized.cast("string"), F.lit(""))


def is_safe_unquoted(text: Column) -> Column:
    """Return false if ``text`` contains a comma or line break, which an unquoted CSV field cannot represent."""
    return text.isNull() | ~text.rlike(r"[,\n\r]")
