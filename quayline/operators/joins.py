"""Skew-tolerant joins for data in which one key accounts for a large share of the rows.

No join here uses a broadcast hint. Spark broadcasts a side when its measured size is small,
and otherwise shuffles both sides and splits skewed partitions across many tasks.

Spark splits a partition only if both sides come directly from a shuffle and nothing downstream
relies on the join's partitioning. A plain ``=`` next to an aggregate on the same key reuses that
aggregate's partitioning and silently disables skew handling. Null-safe equality partitions on
derived expressions that no aggregate shares, which is why every join here uses it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import frame_from_records
from quayline.functions.columns import named, quoted
from quayline.operators.shaping import drop_nulls, project
from quayline.workspace import materialize

JoinKeys = Sequence[str] | Mapping[str, str]

FAILED_FILTER = "_failed_filter"

# Approximate number of output rows per input row that a fan-out join produces within one task.
MATCHES_PER_SHARD = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which normally has one row per key.

    ``on`` lists the shared join keys, or maps those of ``df`` to those of ``lookup_df``. The
    result keeps the key columns of ``df``. Null keys match only if ``match_nulls`` is set.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {
        right: f"_lookup_key_{index}" for index, right in enumerate(key_map.values())
    }
    if not match_nulls:
        lookup_df = drop_nulls(lookup_df, aliases)
    conditions = [
        named(left).eqNullSafe(F.col(aliases[right])) for left, right in key_map.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_match_flag(
    df: DataFrame,
    unique_keys_df: DataFrame,
    on: JoinKeys,
    flag_col: str,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Flag rows whose key is in ``unique_keys_df``, which must not contain duplicate keys."""
    right_keys = on.values() if isinstance(on, Mapping) else on
    lookup_df = unique_keys_df.select(
        *map(quoted, right_keys), F.lit(True).alias(flag_col)
    )
    joined_df = lookup_join(df, lookup_df, on, match_nulls=match_nulls)
    return joined_df.withColumn(flag_col, named(flag_col).isNotNull())


def suffix_overlapping_columns(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Suffix the non-key columns present in both DataFrames, so that a join can keep both."""
    overlapping = (set(left_df.columns) & set(right_df.columns)) - set(keys)
    return (
        left_df.withColumnsRenamed({name: name + suffixes[0] for name in overlapping}),
        right_df.withColumnsRenamed({name: name + suffixes[1] for name in overlapping}),
    )


@dataclass(frozen=True)
class ShardedTable:
    """A materialized table with any number of rows per key, prepared for fan-out joins.

    Spark detects skew from the size of a join's inputs, so it misses keys that are skewed only in
    the output. The rows of each hot key (listed in ``crowded``) are therefore salted into shards
    of bounded size, and matching rows on the other side are replicated to every shard.
    """

    rows: DataFrame
    keys: Sequence[str]
    crowded: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> ShardedTable:
        """Materialize ``df`` in the shared folder and identify its hot keys."""
        df = materialize(df)
        hot_keys_df = (
            df.groupBy(*map(quoted, keys))
            .agg(F.ceil(F.count("*") / MATCHES_PER_SHARD).alias("_shards"))
            .filter(F.col("_shards") > 1)
        )
        # Materialize the hot keys so that Spark knows their size and can broadcast them if small.
        return cls(
            df, keys, None if hot_keys_df.isEmpty() else materialize(hot_keys_df)
        )

    def join_to(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to this table with null-safe keys, producing one row per match."""
        if self.crowded is None:
            return lookup_join(df, self.rows, self.keys, match_nulls=True)

        def add_salt(side_df: DataFrame, shard_expr: Column) -> DataFrame:
            counted_df = lookup_join(side_df, self.crowded, self.keys, match_nulls=True)
            return counted_df.withColumn("_shard", shard_expr)

        num_shards = F.coalesce("_shards", F.lit(1))
        shard_id = F.pmod(F.xxhash64(*map(quoted, self.rows.columns)), num_shards)
        salted_df = (
            add_salt(self.rows, shard_id)
            .drop("_shards")
            .withColumn("_matched", F.lit(True))
        )
        replicated_df = add_salt(df, F.explode(F.sequence(F.lit(0), num_shards - 1)))
        # Hint a sort-merge join, because a broadcast would defeat the salting.
        joined_df = lookup_join(
            replicated_df,
            salted_df.hint("merge"),
            [*self.keys, "_shard"],
            match_nulls=True,
        )
        # A salted key always matches in some shard, so drop the unmatched rows from empty shards.
        result_df = joined_df.filter(F.col("_shards").isNull() | F.col("_matched"))
        return result_df.drop("_shards", "_shard", "_matched")


def enrich(
    df: DataFrame,
    attributes_df: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join ``df`` to a ``ShardedTable`` of ``attributes_df``, suffixing overlapping columns."""
    df, attributes_df = suffix_overlapping_columns(df, attributes_df, keys, suffixes)
    return ShardedTable.of(attributes_df, keys).join_to(df)


def _allowed_values(
    df: DataFrame, allowlists: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the distinct first-column values of each allowlist that applies to a ``df`` column."""
    return {
        column: project(allowed_df, allowed_df.columns[:1]).toDF(column).distinct()
        for column, allowed_df in allowlists.items()
        if column in df.columns
    }


def filter_allowed_values(
    df: DataFrame, allowlists: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep rows whose value in each named column appears in the first column of its allowlist.

    Null values never match. Allowlists for columns missing from ``df`` are skipped.
    """
    for column, allowed_df in _allowed_values(df, allowlists).items():
        df = lookup_join(df, allowed_df, [column], "left_semi")
    return df


def with_failed_filter(df: DataFrame, allowlists: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``FAILED_FILTER``, the first column on which the row fails ``filter_allowed_values``."""
    flag_cols = {}
    for column, allowed_df in _allowed_values(df, allowlists).items():
        flag_cols[column] = f"_allowed_{column}"
        df = with_match_flag(df, allowed_df, [column], flag_cols[column])
    failures = (
        F.when(~named(flag_col), column) for column, flag_col in flag_cols.items()
    )
    first_failure = F.coalesce(*failures, F.lit(None).cast("string"))
    return df.withColumn(FAILED_FILTER, first_failure).drop(*flag_cols.values())


def count_orphans(df: DataFrame, allowlists: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows ``filter_allowed_values`` drops, grouped by the first filter they fail."""
    columns = [column for column in allowlists if column in df.columns]
    key_counts_df = df.groupBy(*map(quoted, columns)).agg(
        F.count("*").alias("orphan_rows")
    )
    failed_df = drop_nulls(
        with_failed_filter(key_counts_df, allowlists), [FAILED_FILTER]
    )
    zero_counts_df = frame_from_records(
        df.sparkSession,
        [(column, 0) for column in columns],
        {"column_name": "string", "orphan_rows": "bigint"},
    )
    counts_df = zero_counts_df.union(failed_df.select(FAILED_FILTER, "orphan_rows"))
    return counts_df.groupBy("column_name").agg(
        F.sum("orphan_rows").alias("orphan_rows")
    )
