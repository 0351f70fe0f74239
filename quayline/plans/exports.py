"""Build analyst exports directly from the sources, bypassing the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.dates import calendar_parts, days_between
from quayline.functions.pricing import promotion_flag
from quayline.operators.dedup import enrich_with_latest
from quayline.operators.ordering import with_position
from quayline.operators.shaping import (
    fill_missing_column,
    conform_to_schema,
    drop_nulls,
    project,
    project_existing,
    require_columns,
)
from quayline.schema.feeds import FEED_COLUMNS, REGISTER_COLUMNS, ROW_SEQ
from quayline.schema.tables import PRODUCT, SHIPMENT, WAREHOUSE
from quayline.sources.csv_tables import CsvFolder

SORT_POSITION = "sort_position"

# The columns of the two wide exports, in output order.
LOGISTICS_COLUMNS = (
    *SHIPMENT.columns,
    "shipping_carrier_original",
    "shipping_cost_original",
    "location",
)
VENDOR_ORDER_COLUMNS = (
    "vendor_id",
    "supplier_name",
    "po_id",
    "po_date",
    "po_qty",
    "promised_delivery_date",
    "actual_receipt_qty",
    "inspection_results",
    "defect_rate",
    "manufacturing_lead_time",
    "lead_time_days",
    "manufacturing_costs",
    "production_volumes",
    "supplier_name_original",
    "inspection_results_original",
    "defect_rates_original",
)


def with_calendar_features(rows: DataFrame) -> DataFrame:
    """Add ``day``, ISO ``week`` and ``month`` of ``date``, and a 0/1 ``promotions`` flag."""
    return rows.withColumns(
        {**calendar_parts(F.col("date")), "promotions": promotion_flag()}
    )


def logistics(feed: DataFrame) -> DataFrame:
    """Select the feed's shipment columns unchanged, including the original carrier and cost."""
    return project(feed, [ROW_SEQ, *LOGISTICS_COLUMNS])


def build_vendor_orders(register: DataFrame, feed: DataFrame) -> DataFrame:
    """Enrich each register row with supplier, inspection and cost details from its last feed row.

    Details missing from the feed are null. A missing lead time defaults to the promised lead time.
    """
    require_columns(feed, [ROW_SEQ, "po_id"])
    register_cols = [name for name in VENDOR_ORDER_COLUMNS if name in REGISTER_COLUMNS]
    detail_cols = [
        name for name in VENDOR_ORDER_COLUMNS if name not in REGISTER_COLUMNS
    ]
    orders = enrich_with_latest(
        project(register, [ROW_SEQ, *register_cols]),
        project_existing(feed, [ROW_SEQ, "po_id", *detail_cols]),
        keys=["po_id"],
        order=[ROW_SEQ],
    )
    promised_days = days_between(F.col("po_date"), F.col("promised_delivery_date"))
    orders = fill_missing_column(orders, "lead_time_days", promised_days)
    types = {ROW_SEQ: "bigint", **FEED_COLUMNS, **REGISTER_COLUMNS}
    return conform_to_schema(
        orders, {name: types[name] for name in (ROW_SEQ, *VENDOR_ORDER_COLUMNS)}
    )


def _build_sorted_listing(df: DataFrame) -> DataFrame:
    return with_position(df.distinct(), df.columns, SORT_POSITION)


def product_catalog(feed: DataFrame) -> DataFrame:
    """Return distinct (SKU, product type) pairs, sorted with nulls last and numbered."""
    return _build_sorted_listing(project(feed, PRODUCT.columns))


def warehouse_directory(feed: DataFrame) -> DataFrame:
    """Return distinct non-null (warehouse, location) pairs, sorted and numbered."""
    return _build_sorted_listing(
        drop_nulls(project(feed, WAREHOUSE.columns), WAREHOUSE.columns)
    )


def write_export(
    rows: DataFrame, folder: CsvFolder, name: str, in_source_order: bool = False
) -> int:
    """Overwrite an export's CSV table, omitting ordering columns, and return the row count.

    The product and warehouse listings keep their existing sort order. Other exports are sorted
    only if ``in_source_order`` is set, because that requires a global sort.
    """
    if in_source_order and ROW_SEQ in rows.columns:
        return folder.overwrite(name, rows, [ROW_SEQ])
    return folder.overwrite(name, rows.drop(ROW_SEQ, SORT_POSITION))
