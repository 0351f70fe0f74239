"""Maintenance jobs and queries for a store initialized from a copy of the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.frames import union_labelled
from quayline.operators.integrity import key_as_text
from quayline.operators.shaping import project
from quayline.plans import checks, deletion, incremental, inspection, snapshots
from quayline.plans.extracts import build_load_inputs
from quayline.schema.feeds import ROW_SEQ
from quayline.schema.tables import DEMAND, PRODUCT, TABLES
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.inputs import Inputs
from quayline.sources.store import Store
from quayline.workspace import make_unique_path, resolve_output_folder

# Default audit timestamp, fixed so that results are reproducible.
LOAD_TIME = datetime(2021, 8, 1)

# Aggregate shipments before the join to avoid fan-out on orders with many shipments.
ORDER_TRACE = """
    SELECT o.po_id, o.sku_id, p.product_type, o.vendor_id, v.supplier_name, o.po_date, o.po_qty,
           coalesce(s.shipments, 0) AS shipments,
           coalesce(s.delivered_shipments, 0) AS delivered_shipments,
           s.last_delivery_date, s.shipping_cost
    FROM purchase_order o
    LEFT JOIN product p ON p.sku_id = o.sku_id
    LEFT JOIN vendor v ON v.vendor_id = o.vendor_id
    LEFT JOIN (
        SELECT order_id, count(*) AS shipments,
               count_if(status = 'delivered') AS delivered_shipments,
               max(actual_delivery_date) AS last_delivery_date,
               sum(shipping_cost) AS shipping_cost
        FROM shipment GROUP BY order_id
    ) s ON s.order_id = o.po_id
"""


def _copy_input_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, *tables: str
) -> Store:
    return Inputs(spark, data_dir).copy_store(
        f"{resolve_output_folder(spark, out_dir)}/store", *tables
    )


def demand_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append new daily records from the feed to the demand table and return the full table."""
    store = _copy_input_store(spark, data_dir, out_dir)
    demand_df = project(Inputs(spark, data_dir).feed(), [ROW_SEQ, *DEMAND.columns])
    incremental.append_rows(store, DEMAND, demand_df, load_time)
    return store.current().read(DEMAND.name)


def table_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append new SKUs from the feed to the product table and return the full table."""
    store = _copy_input_store(spark, data_dir, out_dir)
    products_df = project(Inputs(spark, data_dir).feed(), [ROW_SEQ, *PRODUCT.columns])
    incremental.append_rows(store, PRODUCT, products_df, load_time)
    return store.current().read(PRODUCT.name)


def inventory_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert the latest valid inventory record per warehouse and SKU, and report the changes."""
    store = _copy_input_store(spark, data_dir, out_dir)
    return incremental.upsert_inventory(
        store, Inputs(spark, data_dir).feed(), load_time
    )


def store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a full load into the store by key, preserving history, and return change counts."""
    inputs = Inputs(spark, data_dir)
    store = _copy_input_store(spark, data_dir, out_dir)
    return incremental.merge_extracts(
        store, build_load_inputs(inputs.feed(), inputs.register())
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade-delete entities missing from the feed and return the keys of the deleted rows."""
    store = _copy_input_store(spark, data_dir, out_dir)
    return deletion.delete_missing_from_feed(
        store, Inputs(spark, data_dir).feed()
    ).deleted_keys()


def tables_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the missing tables, empty, in a store with only master data, and list all tables."""
    store = _copy_input_store(
        spark, data_dir, out_dir, "product", "warehouse", "vendor"
    )
    return inspection.verify_tables(
        store.current().with_created(TABLES.values()).publish()
    )


def tables_recreate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop all tables, recreate the seven store tables and return row counts before and after."""
    before = _copy_input_store(spark, data_dir, out_dir).current()
    after = before.without_tables().with_created(TABLES.values()).publish()
    return inspection.count_table_rows(rows_before=before, rows_after=after)


def sql_order_trace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Query each stored order with its product, supplier and shipment totals using Spark SQL."""
    return sql_query(spark, data_dir, out_dir, ORDER_TRACE)


def sql_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    statement: str = "SELECT status, count(*) AS shipments FROM shipment GROUP BY status",
) -> DataFrame:
    """Run a SQL statement against the stored tables; by default, count shipments by status."""
    return _copy_input_store(spark, data_dir, out_dir).current().sql(statement)


def store_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's schema and row count, with the keys of its first five rows."""
    reports = inspection.inspect_release(Inputs(spark, data_dir).discover_store())
    return inspection.summarize_inspection(spark, reports)


def store_integrity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count violations of each row-level, unique and foreign key rule; Parquet enforces none."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    tables = {name: inputs.stored(name) for name in TABLES}
    return checks.check_all_rules(tables, make_unique_path(folder, "findings"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table, ordered by table name."""
    snapshot = Inputs(spark, data_dir).discover_store()
    return inspection.count_table_rows(row_count=snapshot).orderBy("table_name")


def table_listing(
    spark: SparkSession, data_dir: str, exclude: str | None = None
) -> DataFrame:
    """List table schemas and row counts by name, omitting names that are LIKE ``exclude``."""
    snapshot = Inputs(spark, data_dir).discover_store()
    row_counts_df = inspection.count_table_rows(row_count=snapshot)
    return (
        inspection.list_tables(snapshot, exclude)
        .join(row_counts_df, "table_name")
        .orderBy("table_name")
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each table in key order, serialized as JSON."""
    snapshot = Inputs(spark, data_dir).discover_store()
    row_json = F.to_json(F.struct("*")).alias("row_json")
    previews = {
        name: inspection.preview(snapshot, name).select(row_json)
        for name in snapshot.table_names()
    }
    return union_labelled(previews, "table_name")


def store_sample_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Export a 10% sample of products per type, with all related rows, to CSV; return the keys."""
    folder = resolve_output_folder(spark, out_dir)
    sample = snapshots.sample_store(
        _copy_input_store(spark, data_dir, folder).current(), seed=seed
    )
    exported_tables = snapshots.write_snapshot(
        sample, CsvFolder(spark, f"{folder}/snapshot")
    )
    keys = {
        name: df.select(*key_as_text(TABLES[name].key))
        for name, df in exported_tables.items()
    }
    return union_labelled(keys, "table_name")
