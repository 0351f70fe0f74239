"""Data quality: rule checks, duplicate and conflict reports, and source profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.operators import dedup, integrity, profiling
from quayline.plans import checks, cleaning, diagnostics, sku_sheet
from quayline.plans.extracts import build_extracts_from_inputs, read_sources
from quayline.schema.feeds import DEMAND_MEASURES, DESTINATION, ORIGIN, ROW_SEQ
from quayline.schema.rules import BOUNDS, DATE_ORDER, REQUIRED, Rule
from quayline.schema.tables import (
    PURCHASE_ORDER,
    TABLES,
    get_feed_rules,
    get_register_rules,
)
from quayline.sources.inputs import Inputs
from quayline.sources.store import Store
from quayline.workspace import make_unique_path, resolve_output_folder

ENTITY_IDS = ("sku_id", "warehouse_id", "vendor_id")

# Feed columns with both a lower and an upper bound.
RANGED_COLUMNS = ("defect_rate", "discount_percent", *ORIGIN, *DESTINATION)


def _new_check_folder(spark: SparkSession, out_dir: str | None) -> str:
    return make_unique_path(resolve_output_folder(spark, out_dir), "findings")


def check_required_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the nulls in every required column of the extracts."""
    sources = read_sources(Inputs(spark, data_dir), TABLES)
    return checks.count_rule_violations(
        *sources, REQUIRED, _new_check_folder(spark, out_dir)
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate primary keys in each extract."""
    sources = read_sources(Inputs(spark, data_dir), TABLES)
    return checks.primary_keys(*sources, _new_check_folder(spark, out_dir))


def check_foreign_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find foreign keys with a missing or rejected parent and count the affected extract rows."""
    sources = read_sources(Inputs(spark, data_dir), TABLES)
    return checks.foreign_keys(*sources, _new_check_folder(spark, out_dir))


def check_value_bounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List numeric values in the feed and the register that are outside the store's bounds."""
    inputs = Inputs(spark, data_dir)
    return checks.value_bounds(
        inputs.feed(), inputs.register(), _new_check_folder(spark, out_dir)
    )


def check_allowed_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize feed statuses and inspection results that are not among the allowed values."""
    return checks.allowed_values(
        Inputs(spark, data_dir).feed(), _new_check_folder(spark, out_dir)
    )


def check_date_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List source rows with dates out of order.

    A row fails if its promised date precedes the order date, or its delivery date precedes the
    shipment event.
    """
    inputs = Inputs(spark, data_dir)
    return checks.date_order(
        inputs.feed(), inputs.register(), _new_check_folder(spark, out_dir)
    )


def _violating_rows(
    rows: DataFrame, rules: list[Rule], out_dir: str | None
) -> DataFrame:
    result = checks.run_check(
        rows, rules, _new_check_folder(rows.sparkSession, out_dir)
    )
    return result.violations.select(ROW_SEQ, integrity.VIOLATED_RULES)


def check_not_null(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return register rows with a null in a required column, and the rules they violate."""
    return _violating_rows(
        Inputs(spark, data_dir).register(), get_register_rules(REQUIRED), out_dir
    )


def check_primary_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return register rows whose order ID is not unique."""
    key = PURCHASE_ORDER.key
    with_key_counts = integrity.with_duplicate_key_count(
        Inputs(spark, data_dir).register(), key
    )
    return _violating_rows(with_key_counts, [integrity.unique_rule(key)], out_dir)


def check_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return feed rows with an out-of-range rate, discount or coordinate."""
    rules = [rule for rule in get_feed_rules(BOUNDS) if rule.column in RANGED_COLUMNS]
    return _violating_rows(Inputs(spark, data_dir).feed(), rules, out_dir)


def check_lower_bound(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return feed rows with a negative quantity, price, cost or duration."""
    rules = [
        rule for rule in get_feed_rules(BOUNDS) if rule.column not in RANGED_COLUMNS
    ]
    return _violating_rows(Inputs(spark, data_dir).feed(), rules, out_dir)


def check_cross_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the extract rows that violate each date-order rule."""
    sources = read_sources(Inputs(spark, data_dir), TABLES)
    return checks.count_rule_violations(
        *sources, DATE_ORDER, _new_check_folder(spark, out_dir)
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by key in each extract, excluding first occurrences."""
    return diagnostics.count_extract_duplicates(
        build_extracts_from_inputs(Inputs(spark, data_dir), folded=True)
    )


def duplicate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's first five duplicate-key rows and its total duplicate count."""
    return diagnostics.sample_extract_duplicates(
        build_extracts_from_inputs(Inputs(spark, data_dir), folded=True)
    )


def mark_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed rows that are exact duplicates of an earlier row."""
    ranked = dedup.rank_exact_duplicates(Inputs(spark, data_dir).feed(), ROW_SEQ)
    return ranked.withColumn("is_repeat", F.col("occurrence") > 1)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, warehouses and vendors with conflicting attribute values in the feed."""
    return diagnostics.find_key_conflicts(Inputs(spark, data_dir).feed())


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders between the register and the feed, flagging missing or mismatched ones."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.reconcile_orders(inputs.register(), inputs.feed())


def shipment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments dropped because their first event references an unregistered order."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.find_orphan_shipments(inputs.feed(), inputs.register())


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by arrival delay in days, to show when a day's data is complete."""
    return diagnostics.summarize_arrival_delays(Inputs(spark, data_dir).feed())


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: null count, exact distinct count and value range."""
    return profiling.profile_columns(Inputs(spark, data_dir).feed().drop(ROW_SEQ))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift (PSI) in the feed's demand measures against the models' training history."""
    inputs = Inputs(spark, data_dir)
    return profiling.population_stability_index(
        inputs.stored("demand"), inputs.feed(), DEMAND_MEASURES
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKUs, warehouses, vendors, orders and shipments, by month and overall."""
    feed = Inputs(spark, data_dir).feed()
    id_columns = [*ENTITY_IDS, "po_id", "shipment_id"]
    month = F.substring_index(F.col("date").cast("string"), "-", 2)
    return profiling.estimate_distinct(feed, id_columns, month)


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.02
) -> DataFrame:
    """Find hot keys: SKUs, warehouses and vendors that account for a large share of feed rows."""
    return profiling.find_frequent_values(
        Inputs(spark, data_dir).feed(), ENTITY_IDS, min_share
    )


def sku_sheet_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the product sheet to the feed's column names and flag values the store would reject."""
    return sku_sheet.conform_to_feed(Inputs(spark, data_dir).sku_sheet())


def feed_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the feed, write it with a change log, and return the cleaned feed."""
    store = Store(spark, f"{resolve_output_folder(spark, out_dir)}/store")
    return cleaning.clean_feed(Inputs(spark, data_dir).feed(), store).read(
        cleaning.CLEAN_FEED
    )
