"""Validate sources and extracts against the store's rules before a load, without modifying them.

Each check writes the invalid rows and the rules they violate to ``<output_dir>/<input>``, and
the violation count for every rule, including zeros, to ``_counts.json`` in that directory.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayline.concurrency import parallel_map
from quayline.frames import frame_from_records, union_all, union_labelled
from quayline.functions.columns import any_of, case_when, named
from quayline.functions.dates import calendar_days
from quayline.operators.integrity import (
    KEY_ROW_COUNT,
    violates_rule,
    key_as_text,
    explode_violated_rules,
    unique_rule,
    with_violated_rules,
    with_foreign_key_flags,
    with_duplicate_key_count,
)
from quayline.operators.joins import with_match_flag
from quayline.operators.shaping import drop_nulls, project
from quayline.plans.extracts import (
    ROW_WEIGHT,
    build_extracts,
    row_weight,
    expand_orders,
)
from quayline.plans.loading import stage_tables
from quayline.schema.feeds import ROW_SEQ
from quayline.schema.rules import ALLOWED, BOUNDS, DATE_ORDER, ForeignKey, Rule
from quayline.schema.tables import TABLES, get_feed_rules, get_register_rules
from quayline.sources.files import Folder
from quayline.sources.inputs import FEED, REGISTER
from quayline.sources.store import Store
from quayline.workspace import scratch_table, write_and_reread

log = logging.getLogger(__name__)

COUNTS_FILE = "_counts.json"

# Violation name reported when each of these dates is too early.
DATE_ORDER_VIOLATIONS = {
    "promised_delivery_date": "promise_before_order",
    "actual_delivery_date": "delivery_before_event",
}


@dataclass(frozen=True)
class CheckResult:
    """The invalid rows written for one input, and the violation count for each of ``rules``."""

    rules: Sequence[Rule]
    violations: DataFrame
    checked_rows: int
    counts: Mapping[str, int]

    def faults(self, dtype: str) -> DataFrame:
        """Return one row per invalid row and violated rule, with ``bad_value`` cast to ``dtype``."""
        values = {rule.column: named(rule.column).cast(dtype) for rule in self.rules}
        violations_df = explode_violated_rules(self.violations)
        return violations_df.withColumn(
            "bad_value", case_when(F.col("column_name"), values)
        )


def run_check(
    df: DataFrame,
    rules: Sequence[Rule],
    output_dir: str,
    feed_df: DataFrame | None = None,
) -> CheckResult:
    """Evaluate all rules, count their violations and write the invalid rows in a single pass.

    Pre-aggregated orders require ``feed_df``. Only the invalid orders are joined back to their
    feed rows, so the number of rows written matches the number counted.
    """
    input_metrics = Observation()
    violation_metrics = Observation()
    weight = row_weight(df)
    violation_exprs = {rule.name: rule.is_broken() for rule in rules}
    # Most rows are valid, so drop them with one cheap predicate before labelling violated rules.
    invalid_df = (
        df.observe(input_metrics, F.sum(weight).alias("rows"))
        .filter(any_of(violation_exprs.values()))
        .observe(
            violation_metrics,
            *(
                F.sum(F.when(expr, weight)).alias(name)
                for name, expr in violation_exprs.items()
            ),
        )
    )
    flag_cols = [name for name in df.columns if name.startswith("_")]
    invalid_df = with_violated_rules(invalid_df, rules).drop(*flag_cols)
    if ROW_WEIGHT in df.columns:
        with scratch_table(invalid_df) as aggregated_df:
            violations_df = write_and_reread(
                expand_orders(aggregated_df, feed_df), output_dir
            )
    else:
        violations_df = write_and_reread(invalid_df, output_dir)

    row_count = input_metrics.get["rows"] or 0
    counts = {name: violation_metrics.get.get(name) or 0 for name in violation_exprs}
    summary = {"checked_rows": row_count, "violations": counts}
    Folder(df.sparkSession, output_dir).add_json(COUNTS_FILE, summary)
    log.info(
        "Checked %d rows into %s; violations per rule: %s",
        row_count,
        output_dir,
        counts,
    )
    return CheckResult(rules, violations_df, row_count, counts)


def run_checks(
    spark: SparkSession,
    checks: Mapping[str, tuple[DataFrame, Sequence[Rule]]],
    output_dir: str,
    feed_df: DataFrame | None = None,
) -> dict[str, CheckResult]:
    """Run one check per named input concurrently. ``output_dir`` must not hold a previous run."""

    def check_input(name: str) -> CheckResult:
        return run_check(*checks[name], f"{output_dir}/{name}", feed_df)

    return dict(zip(checks, parallel_map(spark, check_input, checks)))


def _check_sources(
    feed_df: DataFrame, register_df: DataFrame, rule_kind: str, output_dir: str
) -> dict[str, CheckResult]:
    """Check both sources against the rules of one kind, reading only the required columns."""

    def prune_columns(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, list[Rule]]:
        required_cols = (
            name for rule in rules for name in (rule.compared_with, rule.column) if name
        )
        return project(df, dict.fromkeys([ROW_SEQ, *required_cols])), rules

    checks = {
        FEED: prune_columns(feed_df, get_feed_rules(rule_kind)),
        REGISTER: prune_columns(register_df, get_register_rules(rule_kind)),
    }
    return run_checks(feed_df.sparkSession, checks, output_dir)


def value_bounds(
    feed_df: DataFrame, register_df: DataFrame, output_dir: str
) -> DataFrame:
    """Return every numeric value in the sources that is outside the store's bounds."""
    violations = {
        name: result.faults("double").select(ROW_SEQ, "column_name", "bad_value")
        for name, result in _check_sources(
            feed_df, register_df, BOUNDS, output_dir
        ).items()
    }
    return union_labelled(violations, "source_table")


def allowed_values(feed_df: DataFrame, output_dir: str) -> DataFrame:
    """Return each disallowed status or inspection result with its row count and sequence range."""
    violations_df = run_check(
        feed_df, get_feed_rules(ALLOWED), f"{output_dir}/{FEED}"
    ).faults("string")
    return violations_df.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("row_count"),
        F.min(ROW_SEQ).alias("first_seq"),
        F.max(ROW_SEQ).alias("last_seq"),
    )


def date_order(
    feed_df: DataFrame, register_df: DataFrame, output_dir: str
) -> DataFrame:
    """Return promised dates that precede the order and delivery dates that precede the event."""

    def build_details(rule: Rule) -> Column:
        start = F.to_date(rule.compared_with)
        end = F.to_date(rule.column)
        return F.struct(
            F.lit(DATE_ORDER_VIOLATIONS[rule.column]).alias("rule_name"),
            start.alias("start_date"),
            end.alias("end_date"),
            calendar_days(end, start).alias("days_early"),
        )

    def describe_violations(result: CheckResult) -> DataFrame:
        details = case_when(
            F.col("column_name"),
            {rule.column: build_details(rule) for rule in result.rules},
        )
        violations_df = explode_violated_rules(result.violations).withColumn(
            "fault", details
        )
        return violations_df.select(ROW_SEQ, "fault.*")

    results = _check_sources(feed_df, register_df, DATE_ORDER, output_dir)
    return union_labelled(
        {name: describe_violations(results[name]) for name in results}, "source_table"
    )


def _counts_per_rule(
    spark: SparkSession, results: Mapping[str, CheckResult]
) -> DataFrame:
    records = [
        (name, rule.column, rule.kind, result.checked_rows, result.counts[rule.name])
        for name, result in results.items()
        for rule in result.rules
    ]
    schema = {
        **dict.fromkeys(("table_name", "column_name", "rule_kind"), "string"),
        **dict.fromkeys(("checked_rows", "violating_rows"), "bigint"),
    }
    return frame_from_records(spark, records, schema)


def count_rule_violations(
    feed_df: DataFrame, register_df: DataFrame, rule_kind: str, output_dir: str
) -> DataFrame:
    """Count the checked and violating extract rows for each rule of one kind, including zeros."""
    spark = feed_df.sparkSession
    extracts = build_extracts(feed_df, register_df, folded=True)
    rules = {name: TABLES[name].rules_of(rule_kind) for name in extracts}
    checks = {name: (df, rules[name]) for name, df in extracts.items() if rules[name]}
    return _counts_per_rule(spark, run_checks(spark, checks, output_dir, feed_df)).drop(
        "rule_kind"
    )


def check_all_rules(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Count the violations of every rule, primary key and foreign key in a store's seven tables.

    Loads already reject violations. This validates tables added in other ways, such as attached ones.
    """
    spark = next(iter(tables.values())).sparkSession
    parent_keys = {
        name: df.select(*TABLES[name].key).distinct() for name, df in tables.items()
    }
    checks = {}
    for name, spec in TABLES.items():
        fks = spec.foreign_keys
        flagged_df = with_foreign_key_flags(
            with_duplicate_key_count(tables[name], spec.key), fks, parent_keys
        )
        checks[name] = flagged_df, [
            *spec.rules,
            unique_rule(spec.key),
            *(fk.rule for fk in fks),
        ]
    return _counts_per_rule(spark, run_checks(spark, checks, output_dir))


def primary_keys(
    feed_df: DataFrame, register_df: DataFrame, output_dir: str
) -> DataFrame:
    """Return each extract's duplicate primary keys and their row counts, ignoring keys with nulls.

    The written rows also include ``first_seq``, the position of the row that a load would keep.
    """
    checks = {}
    for name, df in build_extracts(feed_df, register_df, folded=True).items():
        key, weight = TABLES[name].key, row_weight(df)
        counted_df = with_duplicate_key_count(
            drop_nulls(df, key), key, weight, first_seq=F.min(ROW_SEQ)
        )
        checks[name] = counted_df, [unique_rule(key)]

    def get_duplicate_keys(name: str, result: CheckResult) -> DataFrame:
        first_rows_df = result.violations.filter(F.col(ROW_SEQ) == F.col("first_seq"))
        return first_rows_df.select(
            *key_as_text(TABLES[name].key), F.col(KEY_ROW_COUNT).alias("row_count")
        )

    results = run_checks(feed_df.sparkSession, checks, output_dir, feed_df)
    duplicate_keys = {
        name: get_duplicate_keys(name, result) for name, result in results.items()
    }
    return union_labelled(duplicate_keys, "table_name").distinct()


def foreign_keys(
    feed_df: DataFrame, register_df: DataFrame, output_dir: str
) -> DataFrame:
    """Return each referenced parent id that would be missing after a load, with its orphan count.

    ``parent_rejected`` distinguishes parents that are in their extract but would be rejected from
    those that do not exist. This is determined by a dry-run load that is never published.
    """
    spark = feed_df.sparkSession
    extracts = build_extracts(feed_df, register_df, folded=True)
    fks_by_table = {
        name: spec.foreign_keys for name, spec in TABLES.items() if spec.foreign_keys
    }
    staged_parents = stage_tables(
        Store(spark, f"{output_dir}/trial_load").current(),
        {
            parent: extracts[parent]
            for spec in TABLES.values()
            for parent in spec.parents
        },
    )
    loaded_parents = {
        name: table.loaded().read(spark) for name, table in staged_parents.items()
    }
    checks = {
        name: (
            with_foreign_key_flags(extracts[name], fks, loaded_parents),
            [fk.rule for fk in fks],
        )
        for name, fks in fks_by_table.items()
    }
    results = run_checks(spark, checks, output_dir, feed_df)

    def get_orphans(name: str, fk: ForeignKey) -> DataFrame:
        orphans_df = results[name].violations.filter(violates_rule(fk.rule))
        return orphans_df.select(
            F.lit(name).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            F.col(fk.column).alias("missing_id"),
            F.lit(fk.parent).alias("parent"),
            row_weight(orphans_df).alias(ROW_WEIGHT),
        )

    missing_df = (
        union_all(
            get_orphans(name, fk) for name, fks in fks_by_table.items() for fk in fks
        )
        .groupBy("table_name", "column_name", "missing_id", "parent")
        .agg(F.sum(ROW_WEIGHT).alias("row_count"))
    )
    rejected_keys = {
        name: table.quarantine().read(spark).select(*table.spec.key).toDF("missing_id")
        for name, table in staged_parents.items()
    }
    return with_match_flag(
        missing_df,
        union_labelled(rejected_keys, "parent"),
        ["parent", "missing_id"],
        "parent_rejected",
    ).drop("parent")
