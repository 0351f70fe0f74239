"""Strict parsing and validation of incoming CSV lines, using built-in expressions.

Spark's CSV reader silently repairs stray quotes and skips empty lines. These stricter checks are
needed to tell the data provider exactly which line is invalid, and why.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")

# A field is either double-quoted, with "" as an escaped quote, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Regex patterns for valid values of each type.
WHOLE_NUMBER_PATTERN = r"-?[0-9]++(?:\.0)?"
DECIMAL_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
VALUE_PATTERNS = {
    "bigint": WHOLE_NUMBER_PATTERN,
    "double": DECIMAL_NUMBER_PATTERN,
    "date": TIMESTAMP_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}

# Bit flags for a field's compatible types. A column's mask is the bitwise AND of its field masks.
FITS_BIGINT = 1
FITS_DOUBLE = 2
FITS_TIMESTAMP = 4


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    has_valid_quoting = _matches(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    plain_fields = F.when(~line.contains('"'), F.split(line, ","))
    return plain_fields.when(has_valid_quoting, F.transform(fields, _unquote))


def null_if_missing(text: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*tokens), text)


def convert(text: Column, data_type: str) -> Column:
    """Cast text to a SQL type, returning null on failure. ``7.0`` is accepted as the bigint 7."""
    if data_type == "string":
        return text
    if data_type == "bigint":
        text = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(
            text
        )
    return text.try_cast(data_type)


def parse(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type`` using the strict format, returning null if it is invalid."""
    if data_type == "string":
        return text
    value = convert(text, data_type)
    if data_type == "double":
        # A number too large for a double overflows to infinity.
        value = F.when(F.abs(value) < math.inf, value)
    return F.when(_matches(text, VALUE_PATTERNS[data_type]), value)


def compatible_type_mask(text: Column) -> Column:
    """Return a field's bitmask of ``FITS_`` flags. A null field rules out only bigint."""
    return (
        F.when(text.isNull(), FITS_DOUBLE | FITS_TIMESTAMP)
        .when(
            ~text.contains(".") & parse(text, "bigint").isNotNull(),
            FITS_BIGINT | FITS_DOUBLE,
        )
        .when(parse(text, "double").isNotNull(), FITS_DOUBLE)
        .when(parse(text, "date").isNotNull(), FITS_TIMESTAMP)
        .otherwise(0)
    )


def inferred_type(type_mask: Column, allow_timestamp: Column | bool = False) -> Column:
    """Return the narrowest type name allowed by a column's ``FITS_`` mask, defaulting to string."""
    return (
        F.when(type_mask.bitwiseAND(FITS_BIGINT) > 0, "bigint")
        .when(type_mask.bitwiseAND(FITS_DOUBLE) > 0, "double")
        .when((type_mask.bitwiseAND(FITS_TIMESTAMP) > 0) & allow_timestamp, "timestamp")
        .otherwise("string")
    )


def part_number(file_name: Column) -> Column:
    """Parse the task number from a name like ``part-00012-...``. It can exceed the padded width."""
    digits = F.substring_index(F.substring_index(file_name, "-", 2), "-", -1)
    return F.when(file_name.startswith("part-"), digits.try_cast("bigint"))


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def unescape_path(path: Column) -> Column:
    """Decode a path that Spark has percent-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
