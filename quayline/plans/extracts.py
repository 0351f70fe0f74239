"""Split the wide feed and the order register into one extract per store table.

Extracts only select columns and drop exact duplicates. They do no validation or cleansing, so a
key can occur several times with different values; the load decides which row to keep. Every
extract tracks its row order in ``row_seq``, which the CSV files preserve as line order.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.concurrency import parallel_map
from quayline.frames import union_labelled
from quayline.functions.columns import named
from quayline.operators.dedup import distinct_rows, keep_first
from quayline.operators.joins import enrich, lookup_join
from quayline.operators.shaping import (
    copy_column,
    drop_nulls,
    fill_nulls,
    project,
    with_constant,
)
from quayline.schema.feeds import (
    DEFAULT_STATUS,
    FEED_COLUMNS,
    REGISTER_COLUMNS,
    ROW_SEQ,
)
from quayline.schema.rules import TableSpec
from quayline.schema.tables import (
    DEMAND,
    INVENTORY,
    PRODUCT,
    SHIPMENT,
    TABLES,
    VENDOR,
    WAREHOUSE,
)
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.inputs import Inputs

# The name of each table's CSV extract.
EXTRACT_NAMES = {
    "product": "products_data",
    "warehouse": "warehouse_data",
    "vendor": "vendor_data",
    "purchase_order": "purchase_order_data",
    "inventory": "inventory_data",
    "shipment": "shipment_data",
    "demand": "demand_data",
}

# The feed has no vendor rating. This is a placeholder, not a measurement.
DEFAULT_QUALITY_SCORE = 4.5

# Sort tiebreaker for extract rows that come from the same register row.
FEED_SEQ = "feed_seq"

# The number of consecutive same-key rows represented by a row of a folded extract.
ROW_WEIGHT = "stands_for"

_FEED_ORDER_COLUMNS = ("inspection_results", "manufacturing_costs")
_FEED_VENDOR_COLUMNS = [name for name in VENDOR.columns if name in FEED_COLUMNS]


def products(feed: DataFrame) -> DataFrame:
    """Return distinct (SKU, product type) pairs."""
    return distinct_rows(feed, list(PRODUCT.columns), ROW_SEQ)


def warehouses(feed: DataFrame) -> DataFrame:
    """Return distinct (warehouse, location) pairs."""
    return distinct_rows(feed, list(WAREHOUSE.columns), ROW_SEQ)


def _with_default_score(df: DataFrame) -> DataFrame:
    return with_constant(df, "quality_score", DEFAULT_QUALITY_SCORE)


def vendors(feed: DataFrame) -> DataFrame:
    """Return distinct vendor records with the default quality score."""
    return _with_default_score(distinct_rows(feed, _FEED_VENDOR_COLUMNS, ROW_SEQ))


def order_reports(feed: DataFrame) -> DataFrame:
    """Return the distinct inspection results and costs for each order in the feed."""
    reports = distinct_rows(feed, ["po_id", *_FEED_ORDER_COLUMNS], ROW_SEQ)
    return reports.withColumnRenamed(ROW_SEQ, FEED_SEQ)


def _with_full_receipt_qty(orders: DataFrame) -> DataFrame:
    return copy_column(orders, "po_qty", "actual_receipt_qty")


def purchase_orders(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Join each register row to all of its order reports, assuming orders are received in full."""
    orders = enrich(
        project(register, [ROW_SEQ, *REGISTER_COLUMNS]), order_reports(feed), ["po_id"]
    )
    value_cols = orders.drop(ROW_SEQ, FEED_SEQ).columns
    return _with_full_receipt_qty(orders.select(ROW_SEQ, FEED_SEQ, *value_cols))


def folded_purchase_orders(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Return the first ``purchase_orders`` row per register row, weighted by the group's size.

    A join key that is frequent in both sources, including null, makes the full extract grow
    quadratically. Loads and checks use only the first report per register row and count the
    rest through ``stands_for``, so this form gives the same results in linear time.
    """
    first_reports = keep_first(
        order_reports(feed), ["po_id"], [FEED_SEQ], **{ROW_WEIGHT: F.count("*")}
    )
    orders = project(register, [ROW_SEQ, *REGISTER_COLUMNS])
    orders = lookup_join(
        orders, first_reports.drop(FEED_SEQ), ["po_id"], match_nulls=True
    )
    return fill_nulls(_with_full_receipt_qty(orders), ROW_WEIGHT, 1)


def expand_orders(folded: DataFrame, feed: DataFrame) -> DataFrame:
    """Expand rows of the folded extract into the ``purchase_orders`` rows they represent."""
    orders = enrich(
        folded.drop(ROW_WEIGHT, *_FEED_ORDER_COLUMNS), order_reports(feed), ["po_id"]
    )
    return orders.select(ROW_SEQ, FEED_SEQ, *folded.drop(ROW_SEQ, ROW_WEIGHT).columns)


def inventory(feed: DataFrame) -> DataFrame:
    """Return distinct stock readings per warehouse and SKU, ignoring dates."""
    return distinct_rows(feed, list(INVENTORY.columns), ROW_SEQ)


def shipments(feed: DataFrame) -> DataFrame:
    """Return shipment events with an order ID, keeping duplicates and defaulting null statuses."""
    events = drop_nulls(project(feed, [ROW_SEQ, *SHIPMENT.columns]), ["order_id"])
    return fill_nulls(events, "status", DEFAULT_STATUS)


def demand(feed: DataFrame) -> DataFrame:
    """Return distinct demand readings per day and SKU, without aggregating."""
    return distinct_rows(feed, list(DEMAND.columns), ROW_SEQ)


def build_extracts(
    feed: DataFrame,
    register: DataFrame | None,
    tables: Iterable[str] = TABLES,
    folded: bool = False,
) -> dict[str, DataFrame]:
    """Build the extracts for the given tables. Only purchase orders require the register.

    Extracts that are only counted or staged may be ``folded``; see ``folded_purchase_orders``.
    """
    build_orders = folded_purchase_orders if folded else purchase_orders
    builders = {
        "product": products,
        "warehouse": warehouses,
        "vendor": vendors,
        "purchase_order": lambda df: build_orders(df, register),
        "inventory": inventory,
        "shipment": shipments,
        "demand": demand,
    }
    return {table: builders[table](feed) for table in tables}


def build_load_inputs(
    feed: DataFrame, register: DataFrame | None, tables: Iterable[str] = TABLES
) -> dict[str, DataFrame]:
    """Build each table's input directly from the sources, for a load that writes no extracts.

    Exact duplicates are kept to avoid one shuffle per table. The load deduplicates them anyway,
    so the resulting tables are the same; only the input row count is higher.
    """

    def build_input(table: str) -> DataFrame:
        if table == "purchase_order":
            return folded_purchase_orders(feed, register)
        if table == "shipment":
            return shipments(feed)
        if table == "vendor":
            return _with_default_score(project(feed, [ROW_SEQ, *_FEED_VENDOR_COLUMNS]))
        return project(feed, [ROW_SEQ, *TABLES[table].columns])

    return {table: build_input(table) for table in tables}


def read_sources(
    inputs: Inputs, tables: Collection[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Read the feed from a data folder, plus the register if any of the tables needs it."""
    return inputs.feed(), inputs.register() if "purchase_order" in tables else None


def build_extracts_from_inputs(
    inputs: Inputs, tables: Collection[str] = TABLES, folded: bool = False
) -> dict[str, DataFrame]:
    """Build the extracts for the given tables from the sources in a data folder."""
    return build_extracts(*read_sources(inputs, tables), tables, folded)


def get_sort_columns(extract: DataFrame) -> list[str]:
    """Return the columns that define an extract's row order."""
    return [ROW_SEQ, FEED_SEQ] if FEED_SEQ in extract.columns else [ROW_SEQ]


def row_weight(extract: DataFrame) -> Column:
    """Return the row weight column of a folded extract, or a literal 1 for any other extract."""
    return (
        F.col(ROW_WEIGHT) if ROW_WEIGHT in extract.columns else F.lit(1).cast("bigint")
    )


def write_extracts(
    extracts: Mapping[str, DataFrame], folder: CsvFolder
) -> dict[str, int]:
    """Overwrite the CSV extracts and return the number of rows written per table.

    Each extract scans only its own columns of a columnar feed, so the feed needs no caching.
    """

    def write_extract(table: str) -> int:
        df = extracts[table]
        return folder.overwrite(EXTRACT_NAMES[table], df, get_sort_columns(df))

    return dict(zip(extracts, parallel_map(folder.spark, write_extract, extracts)))


def get_extract_schema(spec: TableSpec) -> dict[str, str]:
    """Return the column types for reading a table's CSV extract.

    Dates are read as is and may include a time, which the load truncates after deduplication.
    """
    return {name: dtype for name, dtype in spec.columns.items() if dtype != "date"}


def read_extracts(
    folder: CsvFolder, tables: Collection[str] = TABLES
) -> dict[str, DataFrame]:
    """Read CSV extracts by column name with their declared types, skipping missing extracts."""

    def read_extract(table: str) -> DataFrame | None:
        return folder.read_optional(
            EXTRACT_NAMES[table], get_extract_schema(TABLES[table])
        )

    results = zip(tables, parallel_map(folder.spark, read_extract, tables))
    return {table: df for table, df in results if df is not None}


def describe_extracts(folder: CsvFolder) -> DataFrame:
    """Read the written extracts and return row and null counts for every column."""

    def profile_columns(df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.count("*").alias("row_count"),
                F.count_if(named(name).isNull()).alias("null_count"),
            )
            for position, name in enumerate(df.drop(ROW_SEQ).columns, start=1)
        )
        return df.select(F.inline(F.array(*column_stats)))

    extracts = read_extracts(folder)
    return union_labelled(
        {EXTRACT_NAMES[table]: profile_columns(df) for table, df in extracts.items()},
        "extract_name",
    )
