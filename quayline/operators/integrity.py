"""Validate any DataFrame against declared integrity rules, and add audit columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import (
    aliased,
    any_of,
    join_matching_labels,
    named,
    quoted,
)
from quayline.functions.dates import timestamp_ntz_literal
from quayline.operators.joins import with_match_flag, lookup_join
from quayline.schema.rules import AUDIT_COLUMNS, UNIQUE, ForeignKey, Rule

VIOLATED_RULES = "broken_rules"
INVALID_COLUMNS = "broken_columns"
KEY_ROW_COUNT = "key_rows"


def with_violated_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``broken_rules``: the comma-separated names of the rules a row violates, or null."""
    return df.withColumn(
        VIOLATED_RULES, _sorted_labels([(rule.name, rule) for rule in rules])
    )


def with_invalid_columns(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``broken_columns``: the sorted, comma-separated names of invalid columns, or null."""
    return df.withColumn(
        INVALID_COLUMNS, _sorted_labels([(rule.column, rule) for rule in rules])
    )


def _sorted_labels(labelled_rules: Sequence[tuple[str, Rule]]) -> Column:
    conditions: dict[str, list[Column]] = {}
    for label, rule in labelled_rules:
        conditions.setdefault(label, []).append(rule.is_broken())
    return join_matching_labels(
        {label: any_of(conditions[label]) for label in sorted(conditions)}
    )


def violates_rule(rule: Rule) -> Column:
    """Return a predicate that is true for rows whose ``broken_rules`` include ``rule``."""
    return F.find_in_set(F.lit(rule.name), VIOLATED_RULES) > 0


def explode_violated_rules(df: DataFrame) -> DataFrame:
    """Explode ``broken_rules`` to one row per violation, with ``column_name`` and ``rule_kind``."""
    parts = F.split("_rule", ":", 2)
    return (
        df.withColumn("_rule", F.explode(F.split(VIOLATED_RULES, ",")))
        .withColumns({"column_name": parts[1], "rule_kind": parts[0]})
        .drop("_rule", VIOLATED_RULES)
    )


def with_foreign_key_flags(
    df: DataFrame, foreign_keys: Iterable[ForeignKey], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the match flag that each foreign key's ``rule`` checks. Parent keys must be unique."""
    for fk in foreign_keys:
        df = with_match_flag(
            df, parents[fk.parent], {fk.column: fk.parent_key}, fk.flag
        )
    return df


def with_duplicate_key_count(
    df: DataFrame, key_cols: Sequence[str], weight: Column | int = 1, **totals: Column
) -> DataFrame:
    """Add ``key_rows``, and any ``totals`` aggregated per key, to rows with a duplicate key.

    These columns are null in all other rows. Each row counts ``weight`` times, and a key that
    contains a null is never a duplicate.
    """
    aggregates = aliased({KEY_ROW_COUNT: F.sum(F.lit(weight)), **totals})
    key_stats = df.groupBy(*map(quoted, key_cols)).agg(*aggregates)
    return lookup_join(df, key_stats.filter(F.col(KEY_ROW_COUNT) > 1), key_cols)


def unique_rule(key_cols: Sequence[str]) -> Rule:
    """Build a key uniqueness rule to evaluate on the output of ``with_duplicate_key_count``."""
    return Rule(UNIQUE, "+".join(key_cols), f"{KEY_ROW_COUNT} IS NULL")


def key_as_text(key_cols: Sequence[str]) -> list[Column]:
    """Return ``key_1`` and ``key_2`` as strings, so tables with different keys can share a report."""
    first, second = [*map(named, key_cols), F.lit(None)][:2]
    return [first.cast("string").alias("key_1"), second.cast("string").alias("key_2")]


def resolve_audit_time(load_time: datetime | None = None) -> datetime:
    """Return ``load_time`` in UTC, defaulting to the current second. Naive values count as UTC."""
    if load_time is None:
        load_time = datetime.now(timezone.utc).replace(microsecond=0)
    if load_time.tzinfo is not None:
        load_time = load_time.astimezone(timezone.utc).replace(tzinfo=None)
    return load_time


def with_audit_columns(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add any missing audit columns, using a fixed timestamp so task retries are deterministic."""
    missing = [name for name in AUDIT_COLUMNS if name not in df.columns]
    return df.withColumns(
        dict.fromkeys(missing, timestamp_ntz_literal(resolve_audit_time(load_time)))
    )
