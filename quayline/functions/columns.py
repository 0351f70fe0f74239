"""Helpers for referencing columns by exact name and combining conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, such as a CSV header containing a dot."""
    return F.col(quoted(name))


def struct_of(names: Iterable[str]) -> Column:
    """Pack columns into a struct, which sorts by its fields from left to right."""
    return F.struct(*map(quoted, names))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def join_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of the true conditions, or null if none is true."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))


def case_when(selector: Column, options: Mapping[str, Column]) -> Column:
    """Return the option whose key equals ``selector``, or null if no key matches."""
    return F.coalesce(
        *(F.when(selector == name, value) for name, value in options.items())
    )


def aliased(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``, ``agg`` or ``observe``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def record(**fields: Column) -> Column:
    """Build a struct with one named field per keyword argument."""
    return F.struct(*aliased(fields))
