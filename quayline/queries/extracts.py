"""Extracts for the loader and exports for analysts, written as CSV with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.plans import exports, extracts
from quayline.schema.feeds import ROW_SEQ
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.inputs import Inputs
from quayline.workspace import materialize, resolve_output_folder


def _extract(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str
) -> DataFrame:
    extract_df = materialize(
        extracts.build_extracts_from_inputs(Inputs(spark, data_dir), [table])[table]
    )
    extracts.write_extracts(
        {table: extract_df}, CsvFolder(spark, resolve_output_folder(spark, out_dir))
    )
    return extract_df


def _export(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = rows.sparkSession
    exports.write_export(
        rows, CsvFolder(spark, resolve_output_folder(spark, out_dir)), name
    )
    return rows


def extract_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seven CSV extracts, read them back, and return row and null counts per column."""
    folder = CsvFolder(spark, resolve_output_folder(spark, out_dir))
    extracts.write_extracts(
        extracts.build_extracts_from_inputs(Inputs(spark, data_dir)), folder
    )
    return extracts.describe_extracts(folder)


def extract_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the feed's distinct pairs of SKU and product type."""
    return _extract(spark, data_dir, out_dir, "product")


def extract_warehouses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the feed's distinct pairs of warehouse and location."""
    return _extract(spark, data_dir, out_dir, "warehouse")


def extract_vendors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the feed's distinct vendor records, with the default quality score."""
    return _extract(spark, data_dir, out_dir, "vendor")


def extract_purchase_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the registered orders, one row per reported inspection result and cost."""
    return _extract(spark, data_dir, out_dir, "purchase_order")


def extract_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the feed's distinct inventory records per warehouse and SKU."""
    return _extract(spark, data_dir, out_dir, "inventory")


def extract_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the shipment events with a non-null ``order_id``."""
    return _extract(spark, data_dir, out_dir, "shipment")


def extract_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the feed's distinct demand records per day and SKU."""
    return _extract(spark, data_dir, out_dir, "demand")


def vendor_order_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each order with its supplier, inspection, cost and lead time."""
    inputs = Inputs(spark, data_dir)
    orders_df = exports.build_vendor_orders(inputs.register(), inputs.feed())
    return _export(materialize(orders_df), out_dir, "vendor_order_data")


def logistics_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the shipment fields of every feed row, for logistics analysis."""
    logistics_df = exports.logistics(Inputs(spark, data_dir).feed())
    return _export(logistics_df, out_dir, "logistics_data")


def product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the sorted catalog of SKUs and their product types."""
    catalog_df = exports.product_catalog(Inputs(spark, data_dir).feed())
    return _export(catalog_df, out_dir, "product_catalog")


def warehouse_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the sorted directory of warehouses and their locations."""
    directory_df = exports.warehouse_directory(Inputs(spark, data_dir).feed())
    return _export(directory_df, out_dir, "warehouse_directory")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's sales with its day, ISO week, month and promotion flag."""
    feed_df = Inputs(spark, data_dir).feed()
    return exports.with_calendar_features(
        feed_df.select(ROW_SEQ, "date", "sku_id", "discount_percent", "units_sold")
    )
