"""Select, fill and cast columns. None of these operations shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import ColumnTypes
from quayline.functions.columns import all_of, named, quoted

FLOAT_TYPES = ("double", "float")


class ColumnMismatchError(ValueError):
    """An input is missing a required column, or has a column that is not in its table's schema."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ColumnMismatchError`` that lists every missing column."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ColumnMismatchError(
            f"The input lacks these columns: {', '.join(missing)}"
        )


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns in the order given; all of them must exist."""
    columns = list(columns)
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def project_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the requested columns, skipping any that are missing."""
    existing = set(df.columns)
    return project(df, [name for name in columns if name in existing])


def conform_to_schema(
    df: DataFrame, schema: ColumnTypes, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select the columns of ``schema`` in order, filling missing ones with their default or null.

    Existing columns pass through unchanged: they are not cast and their nulls are not filled.
    """
    existing, defaults = set(df.columns), defaults or {}
    missing = {
        name: F.lit(defaults.get(name)).cast(dtype)
        for name, dtype in schema.items()
        if name not in existing
    }
    return project(df.withColumns(missing), schema)


def with_constant(df: DataFrame, name: str, value: object) -> DataFrame:
    """Set a column to the same value in every row."""
    return df.withColumn(name, F.lit(value))


def copy_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Copy ``source`` to ``target``, overwriting ``target`` if it exists."""
    return df.withColumn(target, named(source))


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(all_of(named(name).isNotNull() for name in columns))


def fill_nulls(df: DataFrame, name: str, value: object) -> DataFrame:
    """Replace a column's nulls with a constant, if the column exists."""
    return fill_missing_column(df, name, F.lit(value)) if name in df.columns else df


def fill_missing_column(df: DataFrame, name: str, fallback: Column) -> DataFrame:
    """Fill a column's nulls from ``fallback``, adding the column if it is missing."""
    filled = F.coalesce(named(name), fallback) if name in df.columns else fallback
    return df.withColumn(name, filled)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since NaN passes lower-bound checks and propagates through sums."""
    float_cols = [quoted(name) for name, dtype in df.dtypes if dtype in FLOAT_TYPES]
    return df.replace(math.nan, None, float_cols) if float_cols else df


def convert_or_fail(df: DataFrame, conversions: Mapping[str, Column]) -> DataFrame:
    """Apply conversions that return null on bad input, failing if a non-null value becomes null.

    Unlike a plain cast, this reports the column and behaves the same with ANSI mode on or off.
    """

    def convert_column(name: str) -> Column:
        value = named(name)
        message = F.concat(F.lit(f"Unreadable value in {name}: "), value.cast("string"))
        return F.when(
            value.isNotNull(), F.coalesce(conversions[name], F.raise_error(message))
        )

    return (
        df.withColumns({name: convert_column(name) for name in conversions})
        if conversions
        else df
    )


def to_dates(
    df: DataFrame, columns: Iterable[str], pattern: str | None = None
) -> DataFrame:
    """Cast columns to dates, skipping missing ones. Strings use ``pattern``, or else ISO 8601."""
    dtypes = dict(df.dtypes)

    def to_date(name: str) -> Column:
        if pattern is not None and dtypes[name] == "string":
            return F.try_to_date(named(name), pattern)
        return named(name).try_cast("date")

    non_date_cols = (name for name in columns if dtypes.get(name, "date") != "date")
    return convert_or_fail(df, {name: to_date(name) for name in non_date_cols})
