"""Profile columns exactly, or with fixed-size sketches when a table is too large to shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.frames import frame_from_records, union_all, union_labelled
from quayline.functions.columns import named, quoted
from quayline.operators.shaping import conform_to_schema, drop_nulls

_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")
_PROFILE_COLUMNS = {
    "column_name": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "min_number": "double",
    "max_number": "double",
    "min_date": "date",
    "max_date": "date",
    "max_length": "bigint",
}
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def _min_max_aggregates(value: Column, dtype: str) -> list[Column]:
    min_value, max_value = F.min(value), F.max(value)
    if dtype in _NUMERIC_TYPES:
        return [
            min_value.cast("double").alias("min_number"),
            max_value.cast("double").alias("max_number"),
        ]
    if dtype in _DATE_TYPES:
        return [
            min_value.cast("date").alias("min_date"),
            max_value.cast("date").alias("max_date"),
        ]
    if dtype == "string":
        return [F.max(F.length(value)).cast("bigint").alias("max_length")]
    return []


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact null and distinct counts, range and max string length.

    Columns of the same type are unpivoted and counted by value, so each column is read once and
    only its distinct values are shuffled.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(quoted(name))

    def profile_type(dtype: str, columns: list[str]) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        grouped = df.unpivot([], columns, "column_name", "value").groupBy(
            "column_name", value
        )
        return (
            grouped.count()
            .groupBy("column_name")
            .agg(
                F.sum(frequency).alias("row_count"),
                F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
                F.count(value).alias("distinct_count"),
                *_min_max_aggregates(value, dtype),
            )
        )

    profiles_df = union_all(
        profile_type(dtype, columns) for dtype, columns in columns_by_type.items()
    )
    columns_df = frame_from_records(
        df.sparkSession, [(name,) for name in df.columns], {"column_name": "string"}
    )
    result_df = columns_df.join(profiles_df, "column_name", "left").fillna(
        0, _COUNT_COLUMNS
    )
    return conform_to_schema(result_df, _PROFILE_COLUMNS)


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], period: Column, overall_label: str = "all"
) -> DataFrame:
    """Estimate each column's distinct count per ``period`` (a string column) and overall.

    A single pass builds a HyperLogLog sketch per column and period. The overall estimate comes
    from their union and includes rows whose period is null.
    """
    period_aggs = []
    overall_aggs = []
    result_structs = []
    for index, name in enumerate(columns):
        value = named(name)
        count_col = f"count_{index}"
        sketch_col = f"sketch_{index}"
        # Hash each value first, because the sketch ignores empty strings.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        period_aggs += [
            F.count(value).alias(count_col),
            F.hll_sketch_agg(hashed, HLL_PRECISION).alias(sketch_col),
        ]
        overall_aggs += [
            F.sum(count_col).alias(count_col),
            F.hll_union_agg(sketch_col).alias(sketch_col),
        ]
        result_structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                "period_name",
                F.zeroifnull(count_col).alias("value_count"),
                F.zeroifnull(F.hll_sketch_estimate(sketch_col)).alias(
                    "distinct_estimate"
                ),
            )
        )
    periods_df = df.groupBy(period.alias("period_name")).agg(*period_aggs)
    overall_df = periods_df.agg(
        F.lit(overall_label).alias("period_name"), *overall_aggs
    )
    sketches_df = drop_nulls(periods_df, ["period_name"]).unionByName(overall_df)
    return sketches_df.select(F.inline(F.array(*result_structs)))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows.

    A frequent-items sketch, which has no false negatives, yields at most ``2 / min_share``
    candidates. A second pass counts only the broadcast candidates, so the column's keys are
    never shuffled.
    """

    def count_candidates(name: str) -> DataFrame:
        values_df = drop_nulls(df, [name]).select(
            named(name).cast("string").alias("value")
        )
        sketch_df = values_df.freqItems(["value"], min_share / 2)
        candidates_df = sketch_df.select(
            F.explode("value_freqItems").alias("key_value")
        )
        joined_df = values_df.join(
            F.broadcast(candidates_df), F.col("value") == F.col("key_value"), "left"
        )
        return joined_df.groupBy("key_value").agg(F.count("*").alias("estimated_rows"))

    counts_df = union_labelled(
        {name: count_candidates(name) for name in columns}, "column_name"
    )
    total_count = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        counts_df.select(
            "column_name",
            "key_value",
            total_count.alias("value_count"),
            "estimated_rows",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("estimated_rows") / F.col("value_count") >= min_share)
    )


def population_stability_index(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each numeric column's population stability index (PSI) between two tables.

    PSI is 0 for identical distributions; 0.25 or more conventionally indicates significant drift.
    Values are binned at the baseline's approximate deciles, with extra bins for nulls and for
    values below or above the baseline's range.
    """
    numeric_cols = {name: named(name).cast("double") for name in columns}
    probabilities = [index / 10 for index in range(11)]
    deciles_df = baseline_df.agg(
        *(F.percentile_approx(value, probabilities) for value in numeric_cols.values())
    )

    def assign_bin(name: str, boundaries: list[float] | None) -> Column:
        min_value, *upper_bounds = boundaries or [0.0]
        conditions = [
            numeric_cols[name] >= min_value,
            *(numeric_cols[name] > bound for bound in upper_bounds),
        ]
        return sum(condition.cast("int") for condition in conditions).alias(name)

    bin_exprs = list(map(assign_bin, columns, deciles_df.first()))
    sides = {
        "baseline_rows": baseline_df.select(bin_exprs),
        "current_rows": current_df.select(bin_exprs),
    }
    bin_counts_df = (
        union_labelled(sides, "side")
        .unpivot("side", list(map(quoted, columns)), "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )

    def compute_share(side: str) -> Column:
        # Additive smoothing keeps the logarithm defined when a bin is empty on one side.
        smoothed = F.col(side) + 0.5
        return smoothed / F.sum(smoothed).over(Window.partitionBy("column_name"))

    expected, actual = map(compute_share, sides)
    return (
        bin_counts_df.withColumn(
            "stability_index", (actual - expected) * F.ln(actual / expected)
        )
        .groupBy("column_name")
        .agg(*(F.sum(name).alias(name) for name in (*sides, "stability_index")))
    )
