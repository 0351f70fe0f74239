"""Measure how well purchase order size and frequency match demand.

As in the daily demand series, missing days are treated as zero sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import union_all
from quayline.functions.dates import week_start

DAYS_PER_YEAR = 365

# Annual holding cost as a fraction of unit purchase cost.
HOLDING_RATE = 0.25


def order_quantity_plan(
    demand: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    holding_rate: float = HOLDING_RATE,
) -> DataFrame:
    """Compute each SKU's economic order quantity (EOQ) and yearly saving over its mean order size.

    Uses the Harris-Wilson formula, with the SKU's mean freight per order as the ordering cost.
    SKUs without sales, costs or freight are excluded.
    """
    freight = shipments.groupBy(F.col("order_id").alias("po_id")).agg(
        F.sum("shipping_cost").alias("freight")
    )
    order_stats = (
        orders.filter((F.col("po_qty") > 0) & (F.col("manufacturing_costs") > 0))
        .join(freight, "po_id", "left")
        .groupBy("sku_id")
        .agg(
            F.avg("po_qty").alias("usual_quantity"),
            F.avg("freight").alias("cost_per_order"),
            (holding_rate * F.sum("manufacturing_costs") / F.sum("po_qty")).alias(
                "holding_cost"
            ),
        )
    )
    days_on_sale = F.datediff(F.max("date"), F.min("date")) + 1
    yearly_units = (F.sum("units_sold") / days_on_sale * DAYS_PER_YEAR).alias(
        "yearly_units"
    )
    sales = demand.groupBy("sku_id").agg(yearly_units)
    units, ordering_cost, holding_cost = map(
        F.col, ("yearly_units", "cost_per_order", "holding_cost")
    )

    def compute_yearly_cost(quantity: Column) -> Column:
        return units / quantity * ordering_cost + quantity / 2 * holding_cost

    mean_order_qty = F.col("usual_quantity")
    eoq = F.sqrt(2 * units * ordering_cost / holding_cost)
    eligible_skus = sales.join(order_stats, "sku_id").filter(
        (units > 0) & (ordering_cost > 0)
    )
    return eligible_skus.select(
        "sku_id",
        units,
        mean_order_qty,
        eoq.alias("economic_quantity"),
        (compute_yearly_cost(mean_order_qty) - compute_yearly_cost(eoq)).alias(
            "yearly_saving"
        ),
    )


def bullwhip_ratios(demand: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each SKU's ratio of weekly order variability to weekly sales variability.

    Variability is the squared coefficient of variation (variance over squared mean) across all
    weeks from the SKU's first to its last, including weeks with no activity. A ratio well above 1
    means that ordering amplifies demand fluctuations before they reach the vendors.
    """
    units_sold = F.col("units_sold").cast("double").alias("sold")
    movements = (
        demand.select("sku_id", week_start("date").alias("week"), units_sold),
        orders.select("sku_id", week_start("po_date").alias("week"), "po_qty"),
    )
    weekly = (
        union_all(movements)
        .groupBy("sku_id", "week")
        .agg(F.sum("sold").alias("sold"), F.sum("po_qty").alias("ordered"))
    )
    num_weeks = F.floor(F.datediff(F.max("week"), F.min("week")) / 7) + 1

    def compute_squared_cv(name: str) -> Column:
        return F.try_divide(num_weeks * F.sum(F.col(name) ** 2), F.sum(name) ** 2) - 1

    per_sku = weekly.groupBy("sku_id").agg(
        num_weeks.alias("weeks"),
        compute_squared_cv("sold").alias("sales_variability"),
        compute_squared_cv("ordered").alias("order_variability"),
    )
    return per_sku.withColumn(
        "bullwhip_ratio", F.try_divide("order_variability", "sales_variability")
    )
