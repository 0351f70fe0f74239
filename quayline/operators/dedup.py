"""Deterministic deduplication, with "first" and "last" defined by an explicit row order.

Spark's ``dropDuplicates`` keeps an arbitrary row. These operators take ``order`` columns, which
must be non-null and jointly unique. They pre-aggregate each key within every input partition before
the shuffle, so a hot key costs one row per partition. Null keys compare as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import aliased, named, quoted, struct_of
from quayline.operators.joins import lookup_join, suffix_overlapping_columns
from quayline.operators.ordering import (
    with_running_aggregates,
    running_min,
    running_sum,
    with_blocks,
)
from quayline.operators.shaping import FLOAT_TYPES, project, require_columns

# The default JSON formats truncate timestamps to milliseconds, so distinct rows could collide.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def distinct_rows(
    rows: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its earliest position."""
    require_columns(rows, [position_col, *columns])
    earliest = rows.groupBy(*map(quoted, columns)).agg(
        F.min(named(position_col)).alias(position_col)
    )
    return project(earliest, [position_col, *columns])


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    columns = [name for name in rows.columns if name not in totals]
    sort_key = named(order[0]) if len(order) == 1 else struct_of(order)
    selected_row = agg_func(
        struct_of(name for name in columns if name not in keys), sort_key
    ).alias("_kept")
    deduplicated = rows.groupBy(*map(quoted, keys)).agg(selected_row, *aliased(totals))
    return project(deduplicated.select("*", "_kept.*"), [*columns, *totals])


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **totals: Column
) -> DataFrame:
    """Keep each key's entire first row, nulls included, and aggregate any ``totals`` per key."""
    return _deduplicate_by_key(rows, keys, order, F.min_by, totals)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **totals: Column
) -> DataFrame:
    """Keep each key's entire last row, nulls included, and aggregate any ``totals`` per key."""
    return _deduplicate_by_key(rows, keys, order, F.max_by, totals)


def enrich_with_latest(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key. The row count is unchanged."""
    latest = keep_last(history, keys, order).drop(*order)
    return lookup_join(
        *suffix_overlapping_columns(rows, latest, keys, suffixes),
        keys,
        match_nulls=True,
    )


def mark_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    flag_col: str = "is_duplicate",
) -> DataFrame:
    """Add a Boolean ``flag_col`` that is true for every row after the first of its key."""
    position = named(position_col)
    key_stats = rows.groupBy(*map(quoted, keys)).agg(
        F.min(position).alias("_first"), F.count("*").alias("_rows")
    )
    joined = lookup_join(
        rows, key_stats.filter(F.col("_rows") > 1), keys, match_nulls=True
    )
    is_duplicate = F.coalesce(position > F.col("_first"), F.lit(False))
    return joined.withColumn(flag_col, is_duplicate).drop("_first", "_rows")


def count_duplicates(
    rows: DataFrame,
    keys: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``surplus_rows``, the row count minus the distinct keys, overall or per group.

    ``keys`` defaults to all columns. Each row counts ``weight`` times.
    """
    group_cols = dict.fromkeys([*group_by, *(keys or rows.columns)])
    key_counts = rows.groupBy(*map(quoted, group_cols)).agg(
        F.sum(F.lit(weight)).alias("_rows")
    )
    duplicate_count = F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0))
    return key_counts.groupBy(*map(quoted, group_by)).agg(
        duplicate_count.alias("surplus_rows")
    )


def first_duplicate_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows that duplicate an earlier row's key, overall or per group.

    They are numbered in ``sample_position``. Both rankings are bounded, which lets Spark limit
    every group to a few rows per partition before the shuffle.
    """

    def take_first_n(
        df: DataFrame, partition_cols: Sequence[str], n: int, rank_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*map(quoted, partition_cols)).orderBy(
            *map(quoted, order)
        )
        return df.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= n
        )

    duplicates = take_first_n(rows, [*group_by, *keys], limit + 1, "_rank").filter(
        F.col("_rank") > 1
    )
    return take_first_n(duplicates.drop("_rank"), group_by, limit, "sample_position")


def rank_exact_duplicates(rows: DataFrame, position_col: str) -> DataFrame:
    """Rank each row among its exact duplicates, ignoring only the numeric ``position_col``.

    Returns ``position_col``, ``first_seq`` (the earliest position) and ``occurrence`` (1-based).
    Rows are shuffled as SHA-256 digests, so the shuffle size does not grow with row width.
    """
    # Adding zero normalizes -0.0 to 0.0: the two are equal but serialize differently.
    values = [
        (named(name) + 0).alias(name) if dtype in FLOAT_TYPES else named(name)
        for name, dtype in rows.dtypes
        if name != position_col
    ]
    position = named(position_col)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values), _LOSSLESS_JSON_OPTIONS), 256))
    ranked = with_running_aggregates(
        with_blocks(rows.select(position, digest.alias("_digest")), position),
        ["_digest"],
        [position_col],
        _earlier=running_sum(F.lit(1)),
        _first=running_min(position),
    )
    return ranked.select(
        position,
        F.coalesce("_first", position).alias("first_seq"),
        (F.col("_earlier") + 1).alias("occurrence"),
    )
