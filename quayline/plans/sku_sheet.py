"""Process the raw product sheet, which has about one row per SKU and its own column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import aliased
from quayline.operators.integrity import with_invalid_columns
from quayline.operators.shaping import conform_to_schema
from quayline.schema.feeds import get_feed_columns
from quayline.schema.rules import ALLOWED, BOUNDS
from quayline.schema.tables import get_feed_rules

# Maps sheet column names to feed column names where they differ.
FEED_COLUMN_MAPPING = {
    "sku": "sku_id",
    "defect_rates": "defect_rate",
    "lead_time": "lead_time_days",
    "stock_levels": "stock_available",
    "number_of_products_sold": "units_sold",
}

CONFORMED_COLUMNS = get_feed_columns(
    "sku_id",
    "product_type",
    "warehouse_id",
    "location",
    "vendor_id",
    "supplier_name",
    "defect_rate",
    "lead_time_days",
    "inspection_results",
    "stock_available",
    "price",
    "units_sold",
)

BREAKDOWN_DIMENSIONS = ("product_type", "transportation_modes", "routes")


def conform_to_feed(sheet_df: DataFrame) -> DataFrame:
    """Conform the sheet to the feed schema, and list each row's columns that violate store rules.

    Invalid values are reported, never corrected. For example, the sheet's defect rates are
    percentages, and silently rescaling them would hide the mismatch.
    """
    conformed_df = conform_to_schema(
        sheet_df.withColumnsRenamed(FEED_COLUMN_MAPPING), CONFORMED_COLUMNS
    )
    rules = [
        rule
        for rule in get_feed_rules(BOUNDS, ALLOWED)
        if rule.column in CONFORMED_COLUMNS
    ]
    return with_invalid_columns(conformed_df, rules)


def summarize_sales_and_costs(sheet_df: DataFrame) -> DataFrame:
    """Aggregate sales and transport cost over a cube of product type, transport mode and route.

    Exact duplicates count once. ``total_level`` is the grouping ID, with a bit set for each
    rolled-up dimension, which distinguishes a subtotal from a group with a null key.
    """
    measures = {
        "row_count": F.count("*"),
        "units_sold": F.sum("number_of_products_sold"),
        "revenue": F.sum("revenue_generated"),
        "transport_cost": F.sum("costs"),
    }
    total_level = F.grouping_id().cast("int").alias("total_level")
    totals_df = (
        sheet_df.distinct()
        .cube(*BREAKDOWN_DIMENSIONS)
        .agg(total_level, *aliased(measures))
    )
    return totals_df.select("total_level", *BREAKDOWN_DIMENSIONS, *measures)
