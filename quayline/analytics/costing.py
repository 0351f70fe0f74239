"""Cost of goods sold, including purchase cost and inbound freight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.analytics.logistics import is_cancelled
from quayline.functions.pricing import net_price
from quayline.operators.joins import lookup_join
from quayline.operators.ordering import (
    with_running_aggregates,
    running_sum,
    with_blocks,
)

_SKU_MONTH_KEY = ["sku_id", "month_start"]


def fifo_cost_of_sales(
    demand: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute monthly units sold, revenue and FIFO cost of sales for each SKU.

    A lot is a received order with a known cost, to which its freight is added. Lots and months are
    both mapped to ranges of cumulative units, and each month is charged for its overlap with each
    lot. This avoids joining individual sales to lots, so a SKU may have any number of lots. Sales
    beyond the last lot are reported as ``uncosted_units``.
    """
    monthly_sales = _monthly_sales(demand)
    lots = _purchase_lots(orders, shipments)
    month_range = F.struct("month_start", "sold_before", "sold_after")
    ranges_by_sku = monthly_sales.groupBy("sku_id").agg(
        F.collect_list(month_range).alias("months")
    )
    lot_start = F.col("bought_before")
    quantity = F.col("quantity")

    def overlaps_lot(month: Column) -> Column:
        return (lot_start < month["sold_after"]) & (
            month["sold_before"] - lot_start < quantity
        )

    allocations = lookup_join(lots, ranges_by_sku, ["sku_id"], "inner").select(
        *lots.columns, F.inline(F.filter("months", overlaps_lot))
    )
    sold_before = F.col("sold_before")
    sold_after = F.col("sold_after")
    allocated_qty = F.least(sold_after - lot_start, quantity) - F.greatest(
        sold_before - lot_start, F.lit(0)
    )
    costs = allocations.groupBy(*_SKU_MONTH_KEY).agg(
        F.sum(F.col("cost") * (allocated_qty / quantity)).alias("cost"),
        F.max(F.least(lot_start + quantity, sold_after)).alias("costed_up_to"),
    )
    return monthly_sales.join(costs, _SKU_MONTH_KEY, "left").select(
        *_SKU_MONTH_KEY,
        "units_sold",
        "revenue",
        F.zeroifnull("cost").alias("cost_of_sales"),
        (sold_after - F.coalesce("costed_up_to", sold_before)).alias("uncosted_units"),
    )


def _monthly_sales(demand: DataFrame) -> DataFrame:
    units = F.col("units_sold")
    monthly_sales = (
        demand.filter(units > 0)
        .groupBy("sku_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.sum(units).alias("units_sold"),
            F.sum(units * net_price()).alias("revenue"),
        )
    )
    running_total = F.sum(units).over(
        Window.partitionBy("sku_id").orderBy("month_start")
    )
    return monthly_sales.withColumns(
        {"sold_before": running_total - units, "sold_after": running_total}
    )


def _purchase_lots(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each lot's ``quantity``, ``cost`` and per-SKU FIFO offset (``bought_before``)."""
    charged_shipments = shipments.filter((F.col("shipping_cost") > 0) & ~is_cancelled())
    freight = charged_shipments.groupBy("order_id").agg(
        F.sum("shipping_cost").alias("freight")
    )
    received = orders.filter(
        (F.col("actual_receipt_qty") > 0) & (F.col("manufacturing_costs") >= 0)
    )
    received = with_blocks(received, F.unix_date("promised_delivery_date"))
    lots = lookup_join(received, freight, {"po_id": "order_id"}).withColumns(
        {
            "quantity": F.col("actual_receipt_qty"),
            "cost": F.col("manufacturing_costs") + F.zeroifnull("freight"),
            "unnamed": F.col("po_id").isNull(),
        }
    )
    fifo_order = ["promised_delivery_date", "unnamed", "po_id"]
    lots_with_offsets = with_running_aggregates(
        lots, ["sku_id"], fifo_order, bought_before=running_sum(F.col("quantity"))
    )
    return lots_with_offsets.select("sku_id", "quantity", "cost", "bought_before")
