"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.columns import quoted

# Ordered mapping of column name to SQL type.
ColumnTypes = Mapping[str, str]


def to_ddl(columns: ColumnTypes) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def empty_frame(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create a zero-row DataFrame that the optimizer recognizes as empty."""
    null_struct = F.lit(None).cast(f"struct<{to_ddl(columns)}>")
    return spark.range(1).limit(0).select(null_struct.alias("row")).select("row.*")


def frame_from_records(
    spark: SparkSession, records: Sequence[Sequence[object]], columns: ColumnTypes
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, such as one report row per table.

    Uses Arrow to avoid starting Python workers on the executors.
    """
    if not records:
        return empty_frame(spark, columns)
    table = pa.table(
        {name: list(values) for name, values in zip(columns, zip(*records))}
    )
    return spark.createDataFrame(table, to_ddl(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
