"""Inventory control: reorder alerts, safety stock, days of cover and historical stock levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import all_of
from quayline.functions.dates import calendar_days
from quayline.operators.dedup import keep_last
from quayline.operators.joins import lookup_join
from quayline.operators.shaping import drop_nulls
from quayline.schema.feeds import ROW_SEQ

WAREHOUSE_SKU_KEY = ["warehouse_id", "sku_id"]

# The z-score for a 95% cycle service level.
SERVICE_FACTOR = 1.645


def stock_position() -> Column:
    """Return available plus in-transit stock."""
    return F.col("stock_available") + F.col("in_transit_qty")


def safety_stock(service_factor: float = SERVICE_FACTOR) -> Column:
    """Compute the safety stock that covers both demand and lead time variability.

    Requires ``mean_demand``, ``demand_variance``, ``mean_lead_days`` and ``lead_variance``.
    """
    demand_term = F.col("mean_lead_days") * F.col("demand_variance")
    lead_time_term = F.col("mean_demand") ** 2 * F.col("lead_variance")
    return service_factor * F.sqrt(demand_term + lead_time_term)


def last_used_vendors(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each SKU's most recently used vendor and its lead time, breaking ties by lowest id."""
    latest_first = F.struct(-F.unix_date("po_date"), "vendor_id")
    last_used = orders.groupBy("sku_id").agg(
        F.min(latest_first)["vendor_id"].alias("vendor_id")
    )
    return lookup_join(
        last_used, vendors.select("vendor_id", "lead_time_days"), ["vendor_id"]
    )


def reorder_alerts(
    inventory: DataFrame, orders: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Return stock positions at or below their reorder point, with the SKU's last used vendor."""
    shortfall = F.col("reorder_point") - stock_position()
    sku_vendors = last_used_vendors(orders, vendors)
    return lookup_join(
        inventory.filter(shortfall >= 0), sku_vendors, ["sku_id"]
    ).select(
        *WAREHOUSE_SKU_KEY,
        stock_position().alias("stock_position"),
        "reorder_point",
        shortfall.alias("shortfall"),
        (F.col("stock_available") < F.col("safety_stock")).alias("below_safety_stock"),
        "vendor_id",
        "lead_time_days",
    )


def safety_stock_plan(
    demand: DataFrame,
    orders: DataFrame,
    inventory: DataFrame,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute each SKU's planned safety stock and reorder point, and its current safety stock."""
    units = F.col("units_sold")
    lead_days = calendar_days("po_date", "promised_delivery_date")
    demand_stats = (
        demand.filter(units >= 0)
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("observed_days"),
            F.avg(units).alias("mean_demand"),
            F.var_pop(units).alias("demand_variance"),
        )
        .filter(F.col("observed_days") >= 2)
    )
    lead_times = (
        orders.filter(lead_days >= 0)
        .groupBy("sku_id")
        .agg(
            F.avg(lead_days).alias("mean_lead_days"),
            F.var_pop(lead_days).alias("lead_variance"),
        )
    )
    current_safety_stock = inventory.groupBy("sku_id").agg(
        F.sum("safety_stock").alias("held")
    )
    sku_stats = demand_stats.join(lead_times, "sku_id").join(
        current_safety_stock, "sku_id", "left"
    )
    planned_safety_stock = safety_stock(service_factor)
    return sku_stats.select(
        "sku_id",
        "mean_demand",
        "mean_lead_days",
        planned_safety_stock.alias("planned_safety_stock"),
        (F.col("mean_demand") * F.col("mean_lead_days") + planned_safety_stock).alias(
            "planned_reorder_point"
        ),
        F.zeroifnull("held").alias("current_safety_stock"),
    )


def stock_cover(
    inventory: DataFrame, demand: DataFrame, recent_days: int = 28
) -> DataFrame:
    """Compute each SKU's stock value at its latest price and days of cover from recent sales."""
    age_days = F.datediff(demand.select(F.max("date")).scalar(), "date")
    price_date = F.when(F.col("price").isNotNull(), F.col("date"))
    sales = (
        demand.withColumn("recent", F.when(age_days < recent_days, F.col("units_sold")))
        .groupBy("sku_id")
        .agg(
            F.max_by("price", price_date).alias("price"),
            F.sum("recent").alias("recent"),
        )
    )
    on_hand = F.col("on_hand_qty")
    recent_units = F.col("recent")
    stock_by_sku = inventory.groupBy("sku_id").agg(
        F.count("*").alias("warehouse_count"), F.sum(on_hand).alias("on_hand_qty")
    )
    return stock_by_sku.join(sales, "sku_id", "left").select(
        *stock_by_sku.columns,
        "price",
        (on_hand * F.col("price")).alias("stock_value"),
        F.zeroifnull(recent_units).alias("recent_units"),
        F.when(
            recent_units > 0, on_hand.cast("double") * recent_days / recent_units
        ).alias("days_of_cover"),
    )


def filter_valid_readings(feed: DataFrame, *quantity_cols: str) -> DataFrame:
    """Keep feed rows with a non-null warehouse, SKU and date, and non-null quantities >= 0."""
    readings = drop_nulls(feed, [*WAREHOUSE_SKU_KEY, "date"]).select(
        ROW_SEQ, *WAREHOUSE_SKU_KEY, "date", *quantity_cols
    )
    return readings.filter(all_of(F.col(name) >= 0 for name in quantity_cols))


def _latest_daily_readings(feed: DataFrame, *quantity_cols: str) -> DataFrame:
    """Deduplicate to the latest valid reading per warehouse, SKU and day.

    With at most one row per day, window partitions by warehouse and SKU stay bounded in size.
    """
    return keep_last(
        filter_valid_readings(feed, *quantity_cols),
        [*WAREHOUSE_SKU_KEY, "date"],
        [ROW_SEQ],
    )


def stockout_episodes(feed: DataFrame) -> DataFrame:
    """Return each run of zero-stock readings per warehouse and SKU, with its restock date."""
    warehouse_sku_window = Window.partitionBy(*WAREHOUSE_SKU_KEY).orderBy("date")
    in_stock = F.col("stock_available") > 0
    # Gaps and islands: zero-stock readings share an episode until the next in-stock reading.
    readings = _latest_daily_readings(feed, "stock_available").withColumns(
        {
            "episode": F.count_if(in_stock).over(warehouse_sku_window),
            "next_date": F.lead("date").over(warehouse_sku_window),
        }
    )
    return (
        readings.filter(~in_stock)
        .groupBy(*WAREHOUSE_SKU_KEY, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("readings"),
            F.max_by("next_date", "date").alias("restocked_date"),
        )
        .withColumn("days_out", calendar_days("start_date", "restocked_date"))
        .drop("episode")
    )


def stock_at_order_time(register: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each order's SKU stock, summing the latest warehouse readings as of the order date.

    Joining orders directly to readings would fan out the rows of a popular SKU. Instead, each
    reading is converted to a delta from the previous one. A running sum of the deltas per SKU and
    day gives the total across warehouses, which is then equi-joined to the orders.
    """
    sku_date_key = ["sku_id", "date"]
    quantity_cols = ["stock_available", "reorder_point"]
    sum_cols = ["warehouse_count", *quantity_cols]
    warehouse_sku_window = Window.partitionBy(*WAREHOUSE_SKU_KEY).orderBy("date")
    sku_window = Window.partitionBy("sku_id").orderBy("date")

    deltas = (
        _latest_daily_readings(feed, *quantity_cols)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(warehouse_sku_window)
                for name in quantity_cols
            }
        )
        .withColumn(
            "warehouse_count",
            (F.row_number().over(warehouse_sku_window) == 1).cast("int"),
        )
        .select(*sku_date_key, *sum_cols)
    )
    order_dates = drop_nulls(
        register.select("sku_id", "po_date").toDF(*sku_date_key), sku_date_key
    )
    running_totals = (
        deltas.unionByName(
            order_dates.withColumn("asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*sku_date_key)
        .agg(
            F.bool_or("asked").alias("asked"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .withColumns({name: F.sum(name).over(sku_window) for name in sum_cols})
    )
    return lookup_join(
        register.select(ROW_SEQ, "po_id", "sku_id", "po_date"),
        running_totals.filter("asked").drop("asked"),
        {"sku_id": "sku_id", "po_date": "date"},
    ).fillna(0, ["warehouse_count"])
