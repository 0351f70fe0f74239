"""Store load jobs. Each run writes ``extracts`` and ``store`` under its output folder."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.frames import union_all
from quayline.plans import loading
from quayline.plans.extracts import (
    EXTRACT_NAMES,
    build_extracts,
    build_extracts_from_inputs,
    read_extracts,
    read_sources,
    build_load_inputs,
    write_extracts,
)
from quayline.plans.inspection import count_table_rows, verify_tables
from quayline.plans.loading import (
    LoadOptions,
    LoadValidationError,
    LoadReport,
    LoadCancelledError,
)
from quayline.schema.tables import TABLES, get_tables_with_ancestors
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.inputs import Inputs
from quayline.sources.store import Store
from quayline.workspace import resolve_output_folder

log = logging.getLogger(__name__)

_REMOVED_ROWS = ("duplicate_rows", "orphan_rows", "rejected_rows")


class _LoadContext:
    """The inputs, extract folder and target store for a single load."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None) -> None:
        folder = resolve_output_folder(spark, out_dir)
        self.inputs = Inputs(spark, data_dir)
        self.extracts = CsvFolder(spark, f"{folder}/extracts")
        self.store = Store(spark, f"{folder}/store")

    def start_from_stored_tables(self) -> None:
        self.inputs.copy_store(self.store.root)

    def extract(self, tables: Collection[str] = TABLES) -> None:
        write_extracts(build_extracts_from_inputs(self.inputs, tables), self.extracts)

    def load(self, options: LoadOptions = loading.DEFAULT_OPTIONS) -> LoadReport:
        return loading.load_store(
            self.store.spark, self.extracts.path, self.store.root, options
        )

    def load_from_sources(
        self, options: LoadOptions = loading.DEFAULT_OPTIONS
    ) -> LoadReport:
        load_inputs = build_load_inputs(self.inputs.feed(), self.inputs.register())
        return loading.load_tables(self.store, load_inputs, options)

    def load_with_parents(self, table: str) -> DataFrame:
        """Load a table from its CSV extract, and its parent tables directly from the sources."""
        tables = get_tables_with_ancestors(table)
        sources = read_sources(self.inputs, tables)
        write_extracts(build_extracts(*sources, [table]), self.extracts)
        load_inputs = build_load_inputs(
            *sources, set(tables) - {table}
        ) | read_extracts(self.extracts, [table])
        report = loading.load_tables(self.store, load_inputs)
        return report.after.read(table).select(*TABLES[table].columns)


def load_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite all seven stored tables from their extracts and return audit row counts."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    ctx.start_from_stored_tables()
    ctx.extract()
    summary = ctx.load().summary()
    published_rows = F.col("rows_after").alias("loaded_rows")
    return summary.select(
        "table_name", "rows_before", "rows_read", *_REMOVED_ROWS, published_rows
    )


def load_all_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load in strict mode: any invalid row leaves the store unchanged and ``published`` false."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    ctx.start_from_stored_tables()
    try:
        report = ctx.load_from_sources(LoadOptions(strict=True))
    except LoadValidationError as exc:
        log.warning("%s", exc)
        report = exc.report
    return report.summary().select(
        "table_name",
        (F.col("loaded_rows") + F.col("rejected_rows")).alias("staged_rows"),
        F.col("rejected_rows").alias("violating_rows"),
        "published",
        "rows_after",
    )


def rebuild_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop and recreate the store from new extracts, then list its tables."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    feed = ctx.inputs.feed()
    register = ctx.inputs.register()
    options = LoadOptions(recreate=True)
    loading.extract_and_load(feed, register, ctx.extracts.path, ctx.store.root, options)
    return verify_tables(ctx.store.current())


def load_missing_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivered: Collection[str] = ("vendor", "purchase_order", "demand"),
) -> DataFrame:
    """Load only the delivered extracts. Deletes still cascade to child rows in skipped tables."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    ctx.start_from_stored_tables()
    ctx.extract(delivered)
    summary = ctx.load(LoadOptions(cascade=True)).summary()
    return summary.select("table_name", "outcome", "rows_before", "rows_after")


def load_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: str = "inventory",
) -> DataFrame:
    """Cancel a load during ``stop_at``, record the row counts visible to readers, then resume."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    ctx.start_from_stored_tables()
    ctx.extract()
    options = LoadOptions(load_id="two-sittings")
    try:
        ctx.load(replace(options, may_finish=lambda table: table != stop_at))
    except LoadCancelledError as exc:
        log.info("%s", exc)
    counts_while_stopped = count_table_rows(rows_while_stopped=ctx.store.current())
    summary = ctx.load(options).summary().join(counts_while_stopped, "table_name")
    return summary.select(
        "table_name", "staged_in_attempt", "rows_while_stopped", "rows_after"
    )


def load_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the records rejected by a full load, with one row per rule violation."""
    return _LoadContext(spark, data_dir, out_dir).load_from_sources().rejections()


def load_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a new store directly from the sources and return removed and loaded row counts."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    summary = loading.load_tables(
        ctx.store, build_extracts_from_inputs(ctx.inputs, folded=True)
    ).summary()
    return summary.select("table_name", "rows_read", *_REMOVED_ROWS, "loaded_rows")


def load_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "shipment",
) -> DataFrame:
    """Reload a table from its CSV extract against its stored parents and return audit counts."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    ctx.start_from_stored_tables()
    ctx.extract([table])
    summary = loading.load_tables(
        ctx.store, read_extracts(ctx.extracts, [table])
    ).summary()
    return summary.filter(F.col("table_name") == table).select(
        "table_name", "rows_read", *_REMOVED_ROWS, "loaded_rows"
    )


def table_refresh_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Collection[str] = ("demand", "inventory", "shipment"),
    delivered: Collection[str] = ("inventory", "shipment"),
) -> DataFrame:
    """Reload tables sequentially from the delivered extracts and return the refresh log."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    ctx.start_from_stored_tables()
    ctx.extract(delivered)

    def refresh_table(table: str) -> DataFrame:
        path = f"{ctx.extracts.path}/{EXTRACT_NAMES[table]}"
        return loading.load_csv(ctx.store, table, path).entries(table)

    return union_all(map(refresh_table, tables))


def table_replace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "vendor",
) -> DataFrame:
    """Overwrite a parent table with cascading deletes and return row counts for every table."""
    ctx = _LoadContext(spark, data_dir, out_dir)
    ctx.start_from_stored_tables()
    extracts = build_extracts_from_inputs(ctx.inputs, [table], folded=True)
    summary = loading.load_tables(
        ctx.store, extracts, LoadOptions(cascade=True)
    ).summary()
    return summary.select("table_name", "rows_before", "rows_after")


def load_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return the product table: each SKU's first record, if it has a type."""
    return _LoadContext(spark, data_dir, out_dir).load_with_parents("product")


def load_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return the warehouse table: each warehouse's first record, if it has a location."""
    return _LoadContext(spark, data_dir, out_dir).load_with_parents("warehouse")


def load_vendor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return the vendor table: each vendor's first record, if it passes validation."""
    return _LoadContext(spark, data_dir, out_dir).load_with_parents("vendor")


def load_purchase_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load products, vendors and then purchase orders, and return the orders."""
    return _LoadContext(spark, data_dir, out_dir).load_with_parents("purchase_order")


def load_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load parent tables, then load and return inventory (first record per warehouse and SKU)."""
    return _LoadContext(spark, data_dir, out_dir).load_with_parents("inventory")


def load_shipment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load orders and their parents, then load and return shipments (first event per shipment)."""
    return _LoadContext(spark, data_dir, out_dir).load_with_parents("shipment")


def load_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load products, then load and return demand (first record per date and SKU)."""
    return _LoadContext(spark, data_dir, out_dir).load_with_parents("demand")
