"""Standalone data preparation steps, each applied to a full source dataset."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions import dates, pricing
from quayline.operators import dedup, integrity, joins, ordering, shaping
from quayline.plans import extracts, sku_sheet
from quayline.queries.upkeep import LOAD_TIME
from quayline.schema.feeds import DEFAULT_STATUS, ROW_SEQ
from quayline.schema.tables import INVENTORY, PURCHASE_ORDER, SHIPMENT, VENDOR
from quayline.sources.inputs import Inputs

_STATUS_REPORT = (ROW_SEQ, "shipment_id", "status", "event_timestamp")


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the inventory columns from the feed, raising an error if any are missing."""
    return shaping.project(
        Inputs(spark, data_dir).feed(), [ROW_SEQ, *INVENTORY.columns]
    )


def project_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the vendor table columns that exist in the feed."""
    return shaping.project_existing(
        Inputs(spark, data_dir).feed(), [ROW_SEQ, *VENDOR.columns]
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the register to the purchase order schema, adding missing columns as nulls."""
    return shaping.conform_to_schema(
        Inputs(spark, data_dir).register(), PURCHASE_ORDER.columns
    )


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the SKU sheet to inventory rows, adding missing quantity columns as 0; keep nulls."""
    sheet = (
        Inputs(spark, data_dir)
        .sku_sheet()
        .withColumnsRenamed(sku_sheet.FEED_COLUMN_MAPPING)
    )
    return shaping.conform_to_schema(sheet, INVENTORY.columns, INVENTORY.defaults)


def constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's vendor ID with the default quality score."""
    vendors = Inputs(spark, data_dir).feed().select(ROW_SEQ, "vendor_id")
    return shaping.with_constant(
        vendors, "quality_score", extracts.DEFAULT_QUALITY_SCORE
    )


def copy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the register's ``po_qty`` to ``actual_receipt_qty``, assuming receipt in full."""
    return shaping.copy_column(
        Inputs(spark, data_dir).register(), "po_qty", "actual_receipt_qty"
    )


def audit_timestamps(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the register with ``created_at`` and ``updated_at`` set to the load time."""
    return integrity.with_audit_columns(Inputs(spark, data_dir).register(), load_time)


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop register rows with a null order, SKU or vendor ID."""
    return shaping.drop_nulls(
        Inputs(spark, data_dir).register(), ["po_id", "sku_id", "vendor_id"]
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's shipment status, filling nulls with ``pending``."""
    statuses = Inputs(spark, data_dir).feed().select(*_STATUS_REPORT)
    return shaping.fill_nulls(statuses, "status", DEFAULT_STATUS)


def backfill_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing lead times in the feed from the order and promised delivery dates."""
    lead_days = dates.days_between(F.col("po_date"), F.col("promised_delivery_date"))
    feed = shaping.fill_missing_column(
        Inputs(spark, data_dir).feed(), "lead_time_days", lead_days
    )
    return feed.select(ROW_SEQ, "po_id", "lead_time_days")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the register by vendor, order date and row sequence, with nulls last."""
    return ordering.sort_rows(
        Inputs(spark, data_dir).register(), ["vendor_id", "po_date", ROW_SEQ]
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the register, keeping the first occurrence's ``row_seq``."""
    register = Inputs(spark, data_dir).register()
    return dedup.distinct_rows(register, register.drop(ROW_SEQ).columns, ROW_SEQ)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the register, keeping the first row for each order."""
    return dedup.keep_first(Inputs(spark, data_dir).register(), ["po_id"], [ROW_SEQ])


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the register, keeping the last row for each order."""
    return dedup.keep_last(Inputs(spark, data_dir).register(), ["po_id"], [ROW_SEQ])


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all but the first register row for each order as duplicates."""
    return dedup.mark_duplicates(Inputs(spark, data_dir).register(), ["po_id"], ROW_SEQ)


def left_join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the register to the feed's inspection results and costs, one row per match."""
    inputs = Inputs(spark, data_dir)
    return joins.enrich(
        inputs.register(), extracts.order_reports(inputs.feed()), ["po_id"]
    )


def left_join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the register to the shipment status from each order's latest feed row."""
    inputs = Inputs(spark, data_dir)
    statuses = inputs.feed().select("po_id", *_STATUS_REPORT)
    return dedup.enrich_with_latest(inputs.register(), statuses, ["po_id"], [ROW_SEQ])


def _read_parent_keys(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        fk.column: inputs.stored(fk.parent).select(fk.parent_key)
        for fk in PURCHASE_ORDER.foreign_keys
    }


def fk_semi_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep register rows whose SKU and vendor both exist in their parent tables."""
    inputs = Inputs(spark, data_dir)
    return joins.filter_allowed_values(inputs.register(), _read_parent_keys(inputs))


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count register rows with no matching SKU, then remaining rows with no matching vendor."""
    inputs = Inputs(spark, data_dir)
    return joins.count_orphans(inputs.register(), _read_parent_keys(inputs))


def to_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's shipment date columns to dates, dropping the time component."""
    date_cols = [name for name, dtype in SHIPMENT.columns.items() if dtype == "date"]
    return shaping.to_dates(
        Inputs(spark, data_dir).feed().select(ROW_SEQ, *date_cols), date_cols
    )


def _extract_date_part(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    part_col = dates.calendar_parts(F.col("date"))[part]
    return Inputs(spark, data_dir).feed().select(ROW_SEQ, "date", part_col.alias(part))


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of the month from each feed row's date."""
    return _extract_date_part(spark, data_dir, "day")


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ISO 8601 week number from each feed row's date."""
    return _extract_date_part(spark, data_dir, "week")


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each feed row's date."""
    return _extract_date_part(spark, data_dir, "month")


def promotion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each feed row with 1 if its SKU was on promotion and 0 otherwise."""
    flag = pricing.promotion_flag().alias("promotions")
    return Inputs(spark, data_dir).feed().select(ROW_SEQ, "discount_percent", flag)


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole days from each shipment event to its estimated delivery date."""
    days = dates.days_between(
        F.col("event_timestamp"), F.col("estimated_delivery_date")
    )
    return (
        Inputs(spark, data_dir).feed().select(ROW_SEQ, days.alias("days_to_estimate"))
    )
