"""Plan weekly replenishment and backtest reorder policies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.analytics.demand import sales_histories
from quayline.analytics.inventory import last_used_vendors
from quayline.frames import union_all
from quayline.functions.columns import record
from quayline.functions.dates import calendar_days

DAYS_PER_WEEK = 7

# Lookback period for estimating demand.
RECENT_DAYS = 28


def _clip_at_zero(quantity_col: str) -> Column:
    return F.greatest(quantity_col, F.lit(0))


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers and round up, avoiding the precision loss of casting to double."""
    return F.call_function("div", dividend + divisor - 1, divisor)


def replenishment_plan(
    inventory: DataFrame,
    demand: DataFrame,
    orders: DataFrame,
    vendors: DataFrame,
    as_of: date,
    weeks: int = 12,
) -> DataFrame:
    """Compute the minimum purchase that maintains safety stock, per stocked SKU and future week.

    Demand is projected from the last four weeks. Open orders are assumed to arrive in their
    promised week, and overdue ones are excluded. ``days_to_order`` is the time left to order from
    the last used vendor, and is negative if that deadline has passed.
    """
    due_day_offset = F.datediff("promised_delivery_date", F.lit(as_of)) - 1
    is_recent = F.datediff(F.lit(as_of), "date").between(0, RECENT_DAYS - 1)
    is_due = F.col("actual_receipt_qty").isNull() & due_day_offset.between(
        0, DAYS_PER_WEEK * weeks - 1
    )
    movements = (
        inventory.select(
            "sku_id", "stock_available", "safety_stock", F.lit(True).alias("stocked")
        ),
        demand.filter(is_recent).select("sku_id", "units_sold"),
        orders.filter(is_due).select(
            "sku_id", "po_qty", F.floor(due_day_offset / DAYS_PER_WEEK).alias("week")
        ),
    )
    scheduled_receipts = (
        F.when(F.col("week") == week, _clip_at_zero("po_qty")) for week in range(weeks)
    )
    per_sku = union_all(movements).groupBy("sku_id")
    per_sku = per_sku.agg(
        F.max("stocked").alias("stocked"),
        F.sum(_clip_at_zero("stock_available")).alias("opening"),
        F.sum(_clip_at_zero("safety_stock")).alias("safety_stock"),
        (F.sum(_clip_at_zero("units_sold")) / (RECENT_DAYS / DAYS_PER_WEEK)).alias(
            "demand_qty"
        ),
        F.array(
            *(F.zeroifnull(F.sum(quantity)) for quantity in scheduled_receipts)
        ).alias("due"),
    )

    def plan_next_week(plan: Column, due_qty: Column) -> Column:
        opening_stock = F.coalesce(
            F.try_element_at(plan, F.lit(-1))["closing_stock"], "opening"
        )
        projected_stock = opening_stock + due_qty - F.col("demand_qty")
        planned_qty = F.greatest(F.col("safety_stock") - projected_stock, F.lit(0))
        closing_stock = F.greatest(projected_stock, "safety_stock")
        week_plan = record(
            due_qty=due_qty, planned_qty=planned_qty, closing_stock=closing_stock
        )
        return F.array_append(plan, week_plan)

    plan_schema = (
        "array<struct<due_qty: double, planned_qty: double, closing_stock: double>>"
    )
    plan = F.aggregate("due", F.array().cast(plan_schema), plan_next_week)
    with_vendors = per_sku.filter("stocked").join(
        last_used_vendors(orders, vendors), "sku_id", "left"
    )
    days_to_week_start = 1 + DAYS_PER_WEEK * F.col("week")
    return with_vendors.select("*", F.posexplode(plan).alias("week", "plan")).select(
        "sku_id",
        F.date_add(F.lit(as_of), days_to_week_start).alias("week_start"),
        "safety_stock",
        "demand_qty",
        "plan.*",
        "vendor_id",
        (days_to_week_start - F.col("lead_time_days")).alias("days_to_order"),
    )


def reorder_policy_backtest(
    demand: DataFrame, orders: DataFrame, safety_days: Sequence[int] = (0, 7, 14)
) -> DataFrame:
    """Replay each SKU's sales per ``safety_days`` value to compare lost sales and stock levels.

    The policy reorders when stock plus open orders would not cover the SKU's mean lead time plus
    ``safety_days`` at the trailing four-week sales rate, and orders up to that level plus one week
    of demand. The simulation starts fully stocked after a four-week warm-up. Unmet demand is lost.
    SKUs with no lead time or no history beyond the warm-up are excluded.
    """
    lead_days = calendar_days("po_date", "promised_delivery_date")
    mean_lead_days = F.greatest(_ceil_div(F.sum(lead_days), F.count("*")), F.lit(1))
    lead_times = (
        orders.filter(lead_days >= 0)
        .groupBy("sku_id")
        .agg(mean_lead_days.alias("lead_days"))
    )
    histories = sales_histories(demand).filter(F.size("sales") > RECENT_DAYS)
    scenarios = histories.join(lead_times, "sku_id").withColumn(
        "safety_days", F.explode(F.lit([int(days) for days in safety_days]))
    )

    zero = F.lit(0).cast("bigint")
    recent_units = F.aggregate(
        F.slice("sales", 1, RECENT_DAYS), zero, lambda acc, x: acc + x
    )
    initial_state = record(
        recent=recent_units,
        stock=_units_to_cover(recent_units, DAYS_PER_WEEK),
        position=_units_to_cover(recent_units, DAYS_PER_WEEK),
        on_order=F.array().cast("array<struct<day: bigint, units: bigint>>"),
        **dict.fromkeys(("demand", "lost", "stockouts", "orders", "stock_days"), zero),
    )
    days = F.sequence(F.lit(RECENT_DAYS + 1), F.size("sales"))
    replay_days = (F.size("sales") - RECENT_DAYS).cast("bigint")
    final_state = F.col("end")
    return scenarios.withColumn(
        "end", F.aggregate(days, initial_state, _simulate_day)
    ).select(
        "sku_id",
        "safety_days",
        replay_days.alias("replay_days"),
        final_state["demand"].alias("demand_units"),
        final_state["lost"].alias("lost_units"),
        final_state["stockouts"].alias("stockout_days"),
        final_state["orders"].alias("orders_placed"),
        (final_state["stock_days"] / replay_days).alias("mean_stock"),
    )


def _units_to_cover(recent_units: Column, extra_days: int) -> Column:
    cover_days = F.col("lead_days") + F.col("safety_days") + extra_days
    return _ceil_div(recent_units * cover_days, F.lit(RECENT_DAYS))


def _simulate_day(state: Column, day: Column) -> Column:
    """Apply one day's receipts, sales and reorders. ``position`` is stock on hand plus on order."""
    demand_qty = F.get("sales", day - 1)
    oldest_order = F.get(state["on_order"], 0)
    recent_units = state["recent"] + demand_qty - F.get("sales", day - 1 - RECENT_DAYS)
    available = state["stock"] + F.when(
        oldest_order["day"] == day, oldest_order["units"]
    ).otherwise(0)
    sold_qty = F.least(demand_qty, available)
    position = state["position"] - sold_qty
    order_up_to_level = _units_to_cover(recent_units, DAYS_PER_WEEK)
    should_reorder = position < _units_to_cover(recent_units, 0)
    open_orders = F.filter(state["on_order"], lambda order: order["day"] > day)
    new_order = record(day=day + F.col("lead_days"), units=order_up_to_level - position)
    return record(
        recent=recent_units,
        stock=available - sold_qty,
        position=F.when(should_reorder, order_up_to_level).otherwise(position),
        on_order=F.when(
            should_reorder, F.array_append(open_orders, new_order)
        ).otherwise(open_orders),
        demand=state["demand"] + demand_qty,
        lost=state["lost"] + demand_qty - sold_qty,
        stockouts=state["stockouts"] + (sold_qty < demand_qty).cast("int"),
        orders=state["orders"] + should_reorder.cast("int"),
        stock_days=state["stock_days"] + available - sold_qty,
    )
