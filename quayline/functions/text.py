"""ASCII-only case conversion, so that results do not depend on Unicode case rules."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _convert_ascii_case(
    text: Column, ascii_fast_path: Column, from_chars: str, to_chars: str
) -> Column:
    # For pure ASCII input, Spark's lower/upper give the same result and are much faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, ascii_fast_path).otherwise(
        F.translate(text, from_chars, to_chars)
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return _convert_ascii_case(text, F.lower(text), ascii_uppercase, ascii_lowercase)


def upper_ascii(text: Column) -> Column:
    """Uppercase ASCII letters, leaving other characters unchanged."""
    return _convert_ascii_case(text, F.upper(text), ascii_lowercase, ascii_uppercase)
