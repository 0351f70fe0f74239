"""Deduplicate and validate input rows, and stage the result without changing the live table.

Step order matters: deduplication runs before validation, so a key whose first row is invalid is
not loaded even if a later row would have been valid.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import named
from quayline.functions.csv_text import convert
from quayline.operators.dedup import first_duplicate_rows, keep_first
from quayline.operators.integrity import (
    VIOLATED_RULES,
    with_audit_columns,
    unique_rule,
    with_violated_rules,
    with_foreign_key_flags,
)
from quayline.operators.joins import FAILED_FILTER, with_failed_filter
from quayline.operators.shaping import (
    ColumnMismatchError,
    conform_to_schema,
    convert_or_fail,
    nan_to_null,
    require_columns,
    to_dates,
)
from quayline.plans.extracts import ROW_WEIGHT, get_sort_columns
from quayline.schema.rules import AUDIT_COLUMNS, TableSpec
from quayline.sources.store import (
    INTERNAL_PREFIX,
    OUTCOME,
    Snapshot,
    PartitionedOutput,
    Store,
    StoredTable,
)

log = logging.getLogger(__name__)

# Possible outcomes for a deduplicated row.
LOADED = "loaded"
REJECTED = "rejected"
ORPHAN = "orphan"
SKIPPED = "skipped"
OUTCOMES = (ORPHAN, SKIPPED, REJECTED, LOADED)


def quarantine_table_name(table: str) -> str:
    """Return the name of the internal table for ``table``'s rejected rows and their violations."""
    return f"{INTERNAL_PREFIX}rejected_{table}"


@dataclass(frozen=True)
class StagedTable:
    """A table's validated input, written and counted but not yet published."""

    spec: TableSpec
    output: PartitionedOutput
    attempt: int = 1

    def audit(self) -> dict[str, int]:
        """Return row counts for reconciliation: ``rows_read`` is the sum of the other counts."""
        counts = self.output.counts
        outcome_counts = {f"{outcome}_rows": counts[outcome] for outcome in OUTCOMES}
        return {
            "rows_read": counts["rows_read"],
            "duplicate_rows": counts["rows_read"] - sum(outcome_counts.values()),
            **outcome_counts,
        }

    def loaded(self, with_rejected: bool = False) -> StoredTable:
        """Return the accepted rows, and optionally the rejected rows, in the table's schema."""
        outcomes = (LOADED, REJECTED) if with_rejected else (LOADED,)
        return self.output.table(*outcomes, columns=self.spec.stored_columns)

    def quarantine(self) -> StoredTable:
        """Return the full rejected rows with their input position and ``broken_rules``."""
        columns = [
            name
            for name in self.output.columns
            if name not in (ROW_WEIGHT, *AUDIT_COLUMNS)
        ]
        return self.output.table(REJECTED, columns=columns)


def _align_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Align columns to the table's by name, filling missing ones and raising on unknown ones."""
    sort_columns = get_sort_columns(df)
    dtypes = dict(df.dtypes)
    require_columns(df, sort_columns)
    passthrough_columns = {
        name: dtypes[name] for name in (*sort_columns, *AUDIT_COLUMNS) if name in dtypes
    }
    columns = {**passthrough_columns, **spec.columns, ROW_WEIGHT: "bigint"}
    unknown_columns = [name for name in dtypes if name not in columns]
    if unknown_columns:
        raise ColumnMismatchError(
            f"Table {spec.name} has no column named {', '.join(unknown_columns)}"
        )
    return conform_to_schema(df, columns, {**spec.defaults, ROW_WEIGHT: 1})


def _cast_to_declared_types(
    df: DataFrame, spec: TableSpec, date_pattern: str | None
) -> DataFrame:
    """Truncate date columns to dates. Cast other columns via string to avoid losing fractions."""
    with_dates_df = to_dates(df, spec.date_columns, date_pattern)
    declared_types = spec.stored_columns
    conversions = {
        name: convert(named(name).cast("string"), declared_types[name])
        for name, dtype in with_dates_df.dtypes
        if declared_types.get(name, dtype) != dtype
    }
    return nan_to_null(convert_or_fail(with_dates_df, conversions))


def with_violations(df: DataFrame, spec: TableSpec, snapshot: Snapshot) -> DataFrame:
    """Add ``broken_rules`` for the table's rules, checking foreign keys against ``snapshot``.

    Foreign keys with ``drop_orphans`` never reject rows and are handled by ``judge``.
    """
    foreign_keys = [fk for fk in spec.foreign_keys if not fk.drop_orphans]
    parents = {fk.parent: snapshot.read(fk.parent) for fk in foreign_keys}
    validated_df = with_violated_rules(
        with_foreign_key_flags(df, foreign_keys, parents),
        [*spec.rules, *(fk.rule for fk in foreign_keys)],
    )
    return validated_df.drop(*(fk.flag for fk in foreign_keys))


def judge(
    df: DataFrame,
    spec: TableSpec,
    snapshot: Snapshot,
    filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate each row, adding ``broken_rules`` and an ``outcome``: orphan, rejected or loaded.

    ``filters`` maps a column to a query over ``snapshot`` for its allowed values. A row with any
    other value is an orphan, as is a row with no parent for a ``drop_orphans`` foreign key.
    """
    parent_keys = {
        fk.column: snapshot.read(fk.parent).select(fk.parent_key)
        for fk in spec.foreign_keys
        if fk.drop_orphans
    }
    filter_values = {
        column: snapshot.sql(query) for column, query in (filters or {}).items()
    }
    validated_df = with_violations(df, spec, snapshot).withColumn(
        OUTCOME, F.when(F.col(VIOLATED_RULES).isNull(), LOADED).otherwise(REJECTED)
    )
    for allowed_values in filter(None, (parent_keys, filter_values)):
        outcome = F.when(F.col(FAILED_FILTER).isNull(), F.col(OUTCOME)).otherwise(
            ORPHAN
        )
        validated_df = with_failed_filter(validated_df, allowed_values).withColumn(
            OUTCOME, outcome
        )
    return validated_df.drop(FAILED_FILTER)


def _reject_key_collisions(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reject all otherwise valid rows whose keys collide after truncating timestamps to dates."""
    is_accepted = F.col(OUTCOME) == LOADED
    # After deduplication, a window partition has at most one row per timestamp of a single day.
    has_collision = is_accepted & (
        F.count_if(is_accepted).over(Window.partitionBy(*spec.key)) > 1
    )
    rejection_values = {OUTCOME: REJECTED, VIOLATED_RULES: unique_rule(spec.key).name}
    overrides = {
        name: F.when(F.col("_clash"), value).otherwise(F.col(name))
        for name, value in rejection_values.items()
    }
    return (
        validated_df.withColumn("_clash", has_collision)
        .withColumns(overrides)
        .drop("_clash")
    )


def deduplicate_and_validate(
    df: DataFrame,
    spec: TableSpec,
    snapshot: Snapshot,
    filters: Mapping[str, str] | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Keep the first row per key, cast it to the table's types and validate it with ``judge``.

    The ``stands_for`` column holds the number of input rows with that key.
    """
    aligned_df = _align_columns(df, spec)
    deduped_df = keep_first(
        aligned_df, spec.key, get_sort_columns(df), **{ROW_WEIGHT: F.sum(ROW_WEIGHT)}
    )
    validated_df = judge(
        _cast_to_declared_types(deduped_df, spec, date_pattern), spec, snapshot, filters
    )
    dtypes = dict(aligned_df.dtypes)
    key_was_converted = any(dtypes[name] != spec.columns[name] for name in spec.key)
    return (
        _reject_key_collisions(validated_df, spec)
        if key_was_converted
        else validated_df
    )


def stage_validated_rows(
    store: Store,
    spec: TableSpec,
    validated_df: DataFrame,
    load_time: datetime | None = None,
) -> StagedTable:
    """Write ``deduplicate_and_validate`` output with audit columns, by outcome, in one pass."""
    output = store.stage_by_outcome(
        spec.name,
        with_audit_columns(validated_df, load_time),
        OUTCOMES,
        spec.file_order,
        rows_read=F.sum(ROW_WEIGHT),
    )
    staged = StagedTable(spec, output)
    all_loaded = output.counts[LOADED] == output.counts["rows_read"]
    level = logging.INFO if all_loaded else logging.WARNING
    log.log(level, "Staged %s: %s", spec.name, staged.audit())
    return staged


def log_duplicate_sample(
    df: DataFrame, spec: TableSpec, limit: int
) -> list[dict[str, object]]:
    """Log and return the first ``limit`` full rows that duplicate an earlier key, in order."""
    sort_columns = get_sort_columns(df)
    key_columns = [name for name in spec.key if name in df.columns]
    duplicates_df = first_duplicate_rows(df, key_columns, sort_columns, limit).orderBy(
        "sample_position"
    )
    duplicates = [
        row.asDict()
        for row in duplicates_df.drop("sample_position", *sort_columns).collect()
    ]
    for row in duplicates:
        log.warning("Duplicate key in %s: %s", spec.name, row)
    return duplicates
