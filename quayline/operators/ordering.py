"""Sorting, row numbering and running aggregates that avoid processing a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.frames import frame_from_records
from quayline.functions.columns import aliased, any_of, quoted, struct_of
from quayline.workspace import checkpoint

BLOCK = "_block"
BLOCKS_PER_TASK = 4
MAX_BLOCKS = 10_000


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last in each column; strings sort by code point."""
    return df.orderBy(*(F.asc_nulls_last(quoted(name)) for name in order_by))


def with_position(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1. The result stays sorted.

    Each sorted partition is numbered independently. Only one count per partition is collected
    to the driver, and the resulting partition offsets are broadcast back.
    """
    sorted_df = checkpoint(
        sort_rows(df, order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, next_position = [], 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_position - first_id))
        next_position += row_count
    offsets_df = frame_from_records(
        df.sparkSession, offsets, {"_part": "int", "_shift": "bigint"}
    )
    position = (F.col("_id") + F.col("_shift")).alias(output_col)
    return sorted_df.join(F.broadcast(offsets_df), "_part").select(
        position, *map(quoted, df.columns)
    )


def _default_block_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(BLOCKS_PER_TASK * num_tasks, MAX_BLOCKS)


def compute_quantile_boundaries(
    df: DataFrame, value: Column, num_buckets: int
) -> list[float]:
    """Return ascending boundaries of ``value`` that split the rows into roughly equal buckets.

    The boundaries are approximate quantiles, so they are robust to gaps and clusters in the data.
    """
    if num_buckets < 2:
        return []
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    values_df = df.select(value.cast("double").alias("value"))
    return sorted(
        set(
            filter(
                math.isfinite,
                values_df.approxQuantile("value", probabilities, 0.1 / num_buckets),
            )
        )
    )


def with_blocks(df: DataFrame, value: Column, blocks: int | None = None) -> DataFrame:
    """Add ``BLOCK``, the quantile bucket index of ``value``, which must not be null.

    Boundaries come from ``compute_quantile_boundaries``. By default there are several blocks
    per task.
    """
    boundaries = compute_quantile_boundaries(
        df, value, blocks or _default_block_count(df.sparkSession)
    )
    if not boundaries:
        return df.withColumn(BLOCK, F.lit(0))
    input_df = df.withColumn("_place", value.cast("double"))
    splits = [-math.inf, *boundaries, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_place", outputCol=BLOCK
    ).transform(input_df)
    return bucketed_df.withColumn(BLOCK, F.col(BLOCK).cast("int")).drop("_place")


class RunningAggregate(NamedTuple):
    """An ``aggregate`` over ``value``, with a ``combine`` function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows, or 0 if there are none. Sum 1 to count them."""
    zero = F.lit(0)
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, zero) + F.coalesce(right, zero),
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows.

    For a struct that starts with the sort columns, this gives the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows of each row's group, for groups of any size.

    Rows are ordered by ``BLOCK`` (see ``with_blocks``) and then by ``order_by``. One window runs
    within each block of a group, and a second over the per-block subtotals, so neither holds the
    whole group. Null keys form their own group.
    """
    group_key = struct_of(keys) if keys else F.lit(True)
    # A single struct key lets the window, the subtotals and the join share one shuffle.
    sliced_df = df.withColumn("_slice", F.struct(group_key.alias("members"), BLOCK))
    sliced_df = sliced_df.repartition("_slice")

    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = preceding_rows.partitionBy("_slice").orderBy(*map(quoted, order_by))
    cross_block_window = preceding_rows.partitionBy("_slice.members").orderBy(
        f"_slice.{BLOCK}"
    )

    block_exprs = {}
    subtotal_exprs = {}
    carry_exprs = {}
    combined_exprs = {}
    for name, (value, aggregate, combine) in aggregates.items():
        carry_col = f"_carried_{name}"
        block_exprs[name] = aggregate(value).over(block_window)
        subtotal_exprs[carry_col] = aggregate(value)
        carry_exprs[carry_col] = aggregate(F.col(carry_col)).over(cross_block_window)
        combined_exprs[name] = combine(F.col(name), F.col(carry_col))

    carry_df = (
        sliced_df.groupBy("_slice")
        .agg(*aliased(subtotal_exprs))
        .withColumns(carry_exprs)
    )
    # Most groups fit in one block and have no carry-over, which keeps this side of the join small.
    carry_df = carry_df.filter(
        any_of(F.col(carry_col).isNotNull() for carry_col in carry_exprs)
    )
    # Groups spread sparsely across blocks still produce about one carry-over per row. Hint a
    # sort-merge join, as Spark may underestimate the size from compressed files and broadcast it.
    joined_df = sliced_df.withColumns(block_exprs).join(
        carry_df.hint("merge"), "_slice", "left"
    )
    return joined_df.withColumns(combined_exprs).drop("_slice", BLOCK, *carry_exprs)
