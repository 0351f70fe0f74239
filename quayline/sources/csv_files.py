"""Read external CSV files by header name, validating types and preserving row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.frames import ColumnTypes
from quayline.functions import csv_text
from quayline.functions.columns import named, quoted
from quayline.operators.joins import lookup_join
from quayline.operators.ordering import BLOCK, with_running_aggregates, running_sum
from quayline.operators.shaping import (
    convert_or_fail,
    nan_to_null,
    project,
    require_columns,
)
from quayline.schema.feeds import ROW_SEQ
from quayline.sources.csv_records import POSITION, scan_records
from quayline.workspace import materialize

# Null markers commonly written by spreadsheets, databases and DataFrame libraries.
COMMON_MISSING_TOKENS = (
    *csv_text.MISSING_TOKENS,
    "n/a",
    "nan",
    "null",
    "#N/A",
    "#NA",
    "<NA>",
)


def read_csv(
    spark: SparkSession,
    path: str,
    types: ColumnTypes | None = None,
    *,
    parse_dates: Sequence[str] = (),
    missing_tokens: Sequence[str] = COMMON_MISSING_TOKENS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Read a CSV file, or all files under a directory, and add ``row_seq`` to track row order.

    ``row_seq`` is a struct that sorts by path, then by position in the file. If the file already
    has a ``row_seq`` column, it is used instead. A value that cannot be cast fails the job. Large
    files are read in parallel unless they use a non-splittable codec such as gzip.

    Args:
        types: Data types by column name; other columns remain strings. If omitted, types are
            inferred from all values in one extra pass.
        parse_dates: Columns to parse as timestamps.
        missing_tokens: Strings to treat as null.
        date_pattern: Format of non-ISO 8601 dates, such as ``dd/MM/yyyy``. Values may be
            followed by a time in ``HH:mm:ss`` format.
    """
    raw_df = scan_records(spark, path)
    header = raw_df.columns[1:]
    require_columns(raw_df, parse_dates)
    raw_df = (
        raw_df.drop(POSITION)
        if ROW_SEQ in header
        else raw_df.withColumnRenamed(POSITION, ROW_SEQ)
    )
    raw_df = raw_df.replace(list(missing_tokens), None)

    target_types = {
        ROW_SEQ: "bigint",
        **(_infer_types(raw_df, header) if types is None else types),
        **dict.fromkeys(parse_dates, "timestamp_ntz"),
    }
    conversions = {
        name: _cast_text(named(name), target_types[name], date_pattern)
        for name in header
        if target_types.get(name, "string") != "string"
    }
    return nan_to_null(convert_or_fail(raw_df, conversions))


def _cast_text(text: Column, dtype: str, date_pattern: str | None) -> Column:
    if date_pattern is None or dtype not in ("date", "timestamp_ntz"):
        return csv_text.convert(text, dtype)
    return F.to_timestamp_ntz(text, F.lit(f"{date_pattern}[ HH:mm:ss]")).cast(dtype)


def _infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    unpivoted_df = raw_df.unpivot(
        [], list(map(quoted, columns)), "column_name", "field"
    )
    type_mask = F.bit_and(csv_text.compatible_type_mask(F.col("field")))
    return dict(
        unpivoted_df.groupBy("column_name")
        .agg(csv_text.inferred_type(type_mask))
        .collect()
    )


def materialize_with_row_numbers(csv_df: DataFrame) -> DataFrame:
    """Materialize the result of ``read_csv`` to Parquet and convert ``row_seq`` to a row number.

    Downstream jobs can then prune columns instead of reparsing the CSV. Row IDs are consecutive
    within a file split, so one offset per split gives global row numbers. Splits only need
    sorting when multiline records leave gaps in the IDs.
    """
    materialized_df = materialize(csv_df)
    if dict(materialized_df.dtypes)[ROW_SEQ] == "bigint":
        return materialized_df
    position = F.col(ROW_SEQ)
    df = materialized_df.withColumns(
        {"_split": position["split"], "_id": position["row_id"]}
    )
    split_stats_df = df.groupBy("_split").agg(
        F.count("*").alias("size"),
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
    )
    if not split_stats_df.filter("last_id - first_id >= size").isEmpty():
        split_window = Window.partitionBy("_split").orderBy("_id")
        consecutive_id = (
            F.min("_id").over(split_window) + F.row_number().over(split_window) - 1
        )
        df = df.withColumn("_id", consecutive_id)
    file_splits_df = split_stats_df.withColumn(BLOCK, F.col("_split.file"))
    cumulative_df = with_running_aggregates(
        file_splits_df, [], ["_split"], before=running_sum(F.col("size"))
    )
    offsets_df = cumulative_df.select(
        "_split", (F.col("before") - F.col("first_id") + 1).alias("_shift")
    )
    numbered_df = lookup_join(df, offsets_df, ["_split"]).withColumn(
        ROW_SEQ, F.col("_id") + F.col("_shift")
    )
    return project(numbered_df, csv_df.columns)
