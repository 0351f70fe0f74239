"""Helpers to sanitize document text, add row keys and deduplicate rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.operators.joins import lookup_join

# Ids may be null or duplicated, so the key for joining results back to rows includes a text hash.
ROW_KEY = ("doc_id", "text_hash")


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    value = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(value.cast("string"), F.lit("")))


def _internal_column_names(documents: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"_extra_{index}"
        for index, name in enumerate(documents.columns)
    ]


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add the ``ROW_KEY``, and rename all columns except id and text to avoid name collisions."""
    renamed = documents.toDF(*_internal_column_names(documents))
    return renamed.withColumn("text_hash", F.xxhash64(F.col("text").cast("string")))


def restore_columns(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Restore exactly the original columns on a DataFrame derived from ``with_row_key(documents)``."""
    return df.select(*_internal_column_names(documents)).toDF(*documents.columns)


def deduplicate_by_row_key(documents: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Keep one row per ``ROW_KEY`` in ``key_counts``, whose ``rows`` column is each key's row count.

    Only rows with duplicate keys are shuffled a second time. Of those, the row whose JSON
    representation sorts first is kept.
    """
    matched = lookup_join(
        with_row_key(documents), key_counts, ROW_KEY, "inner", match_nulls=True
    )
    row = F.struct(*_internal_column_names(documents))
    duplicate_groups = matched.filter(F.col("rows") > 1).groupBy(*ROW_KEY)
    deduplicated = duplicate_groups.agg(
        F.min_by(row, F.to_json(row)).alias("row")
    ).select("row.*")
    unique = matched.filter(F.col("rows") == 1)
    return restore_columns(unique, documents).union(
        restore_columns(deduplicated, documents)
    )
