"""Reports on demand, stock, logistics and vendors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.analytics import (
    costing,
    demand,
    forecast_trials,
    inventory,
    logistics,
    planning,
    purchasing,
    replenishment,
    smoothing,
    tours,
    vendors,
)
from quayline.plans import sku_sheet
from quayline.sources.inputs import Inputs
from quayline.sources.store import Store
from quayline.workspace import resolve_output_folder


def _stored(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return list(map(Inputs(spark, data_dir).stored, tables))


def sku_sheet_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and transport cost by product type, transport mode and route, with subtotals."""
    return sku_sheet.summarize_sales_and_costs(Inputs(spark, data_dir).sku_sheet())


def demand_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, revenue and promotions by product type and ISO week."""
    return demand.weekly_summary(*_stored(spark, data_dir, "demand", "product"))


def demand_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per SKU, with forward-filled prices and moving averages."""
    return demand.daily_series(*_stored(spark, data_dir, "demand"))


def demand_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-of-week and month-of-year seasonal indexes per SKU."""
    return demand.seasonality(*_stored(spark, data_dir, "demand"))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a SKU's sales exceeded three times its mean over the previous four weeks."""
    return demand.detect_sales_spikes(*_stored(spark, data_dir, "demand"))


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next seven days of demand per SKU using double exponential smoothing."""
    return smoothing.smoothed_forecast(*_stored(spark, data_dir, "demand"))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's sales on promotional and regular days."""
    return demand.promotion_lift(*_stored(spark, data_dir, "demand"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's price elasticity of demand using net prices."""
    return demand.price_elasticity(*_stored(spark, data_dir, "demand"))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock positions at or below their reorder point, with the most recent vendor."""
    tables = _stored(spark, data_dir, "inventory", "purchase_order", "vendor")
    return inventory.reorder_alerts(*tables)


def safety_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's safety stock and reorder point from demand and lead time variability."""
    tables = _stored(spark, data_dir, "demand", "purchase_order", "inventory")
    return inventory.safety_stock_plan(*tables)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's inventory value and its days of cover at recent demand."""
    return inventory.stock_cover(*_stored(spark, data_dir, "inventory", "demand"))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods and restock dates per warehouse and SKU."""
    return inventory.stockout_episodes(Inputs(spark, data_dir).feed())


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate units and revenue lost to stockouts per warehouse and SKU."""
    return replenishment.stockout_losses(Inputs(spark, data_dir).feed())


def nearest_spare_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest warehouse that can cover each stock position below its reorder point."""
    inputs = Inputs(spark, data_dir)
    return replenishment.nearest_spare_stock(
        inputs.stored("inventory"), inputs.warehouse_sites()
    )


def stock_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan warehouse transfers that cover shortfalls from surplus stock before reordering."""
    return replenishment.rebalancing_transfers(*_stored(spark, data_dir, "inventory"))


def sku_abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify SKUs by revenue (ABC) and demand variability (XYZ) to guide stocking policy."""
    return replenishment.abc_xyz_classes(*_stored(spark, data_dir, "demand"))


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known stock across all warehouses as of each order date."""
    inputs = Inputs(spark, data_dir)
    return inventory.stock_at_order_time(inputs.register(), inputs.feed())


def order_quantity_plan(
    spark: SparkSession, data_dir: str, holding_rate: float = purchasing.HOLDING_RATE
) -> DataFrame:
    """Compute each SKU's economic order quantity (EOQ) from freight and holding costs."""
    tables = _stored(spark, data_dir, "demand", "purchase_order", "shipment")
    return purchasing.order_quantity_plan(*tables, holding_rate)


def order_bullwhip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's bullwhip ratio of weekly order variability to demand variability."""
    return purchasing.bullwhip_ratios(
        *_stored(spark, data_dir, "demand", "purchase_order")
    )


def replenishment_plan(
    spark: SparkSession, data_dir: str, as_of: date = date(2020, 8, 31), weeks: int = 12
) -> DataFrame:
    """Project weekly stock per SKU, with planned order quantities, vendors and order deadlines."""
    tables = _stored(spark, data_dir, "inventory", "demand", "purchase_order", "vendor")
    return planning.replenishment_plan(*tables, as_of, weeks)


def reorder_policy_backtest(
    spark: SparkSession, data_dir: str, safety_days: Sequence[int] = (0, 7, 14)
) -> DataFrame:
    """Simulate lost sales and stock levels per SKU for each ``safety_days`` value."""
    tables = _stored(spark, data_dir, "demand", "purchase_order")
    return planning.reorder_policy_backtest(*tables, safety_days)


def forecast_method_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four forecasting methods by error on holdout weeks and select the best per SKU."""
    return forecast_trials.select_methods(*_stored(spark, data_dir, "demand"))


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and FIFO cost of goods sold per SKU."""
    tables = _stored(spark, data_dir, "demand", "purchase_order", "shipment")
    return costing.fifo_cost_of_sales(*tables)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipment volume, on-time rate, delay and cost by carrier and month."""
    return logistics.carrier_scorecard(*_stored(spark, data_dir, "shipment"))


def approx_shipping_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each carrier's delay, transit time and cost."""
    return logistics.shipping_quantiles(*_stored(spark, data_dir, "shipment"))


def lane_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers on each lane by distance, cost per kilometre and transit time."""
    return logistics.lane_costs(
        Inputs(spark, data_dir).stored("shipment", logistics.travels())
    )


def cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost routes between locations to identify cross-docking savings."""
    shipments = Inputs(spark, data_dir).stored("shipment", logistics.travels())
    return logistics.cheapest_routes(shipments)


def shipment_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipment status transitions and their durations per carrier."""
    return logistics.status_durations(Inputs(spark, data_dir).feed())


def multi_stop_delivery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate shipments by origin and day into multi-stop tours and cross-dock transfers."""
    return tours.delivery_plan(*_stored(spark, data_dir, "shipment", "purchase_order"))


def overdue_orders(
    spark: SparkSession, data_dir: str, as_of: date = date(2020, 8, 31)
) -> DataFrame:
    """Return orders past their promised date with no delivered shipments, for buyer follow-up."""
    return vendors.overdue_orders(
        *_stored(spark, data_dir, "purchase_order", "shipment"), as_of
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by on-time rate and report their inspection pass rate, lead time and spend."""
    return vendors.scorecard(
        *_stored(spark, data_dir, "vendor", "purchase_order", "shipment")
    )


def vendor_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = vendors.RISK_MIN_ORDERS,
    min_bad_share: float = vendors.RISK_MIN_BAD_SHARE,
) -> DataFrame:
    """Return monthly alerts for vendors with high late delivery or inspection failure rates."""
    tables = _stored(spark, data_dir, "purchase_order", "shipment")
    return vendors.risk_alerts(*tables, min_orders, min_bad_share)


def vendor_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's fill rate and on-time in-full (OTIF) rate."""
    return vendors.fill_rates(*_stored(spark, data_dir, "purchase_order", "shipment"))


def vendor_cost_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unit costs across vendors of the same SKU and identify single-source SKUs."""
    orders = Inputs(spark, data_dir).stored("purchase_order", vendors.is_costed())
    return vendors.cost_benchmark(orders)


def vendor_terms_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each vendor's defect rate and lead time."""
    history = vendors.terms_history(Inputs(spark, data_dir).feed())
    store = Store(spark, f"{resolve_output_folder(spark, out_dir)}/store")
    return store.replace_table("vendor_terms_history", history)


def supply_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the vendor-SKU order graph to assess disruption exposure."""
    return vendors.supply_clusters(*_stored(spark, data_dir, "purchase_order"))
