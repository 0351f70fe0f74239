"""Tests comparing backtests to Python references, and plans and costs to hand-computed values."""

import math
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from quayline.analytics import costing, planning
from tests.support import assert_rows, day, parametrize_query_runs, make_table_df

BACKTEST_DATASETS = ("medium", "awkward", "empty")


def load_sales_histories(run):
    sales_by_sku = defaultdict(dict)
    for row in run.ask("FROM stored_demand"):
        sales_by_sku[row["sku_id"]][row["date"].toordinal()] = max(
            row["units_sold"] or 0, 0
        )
    return {
        sku: [
            daily_sales.get(ordinal, 0)
            for ordinal in range(min(daily_sales), max(daily_sales) + 1)
        ]
        for sku, daily_sales in sales_by_sku.items()
    }


def compute_expected_forecasts(history):
    level, trend, size, interval, last_sale_day = history[0], 0, 0, 1, 0
    for units in history[1:]:
        new_level = 0.2 * units + 0.8 * (level + trend)
        level, trend = new_level, 0.05 * (new_level - level) + 0.95 * trend
    for day_num, units in enumerate(history, start=1):
        if units:
            alpha = 0.1 if last_sale_day else 1
            size = size + alpha * (units - size)
            interval = interval + alpha * (day_num - last_sale_day - interval)
            last_sale_day = day_num
    return {
        "last_week": history[-7:],
        "mean_28": [sum(history[-28:]) / 28] * 7,
        "smoothing": [max(level + horizon * trend, 0) for horizon in range(1, 8)],
        "intermittent": [size / interval] * 7,
    }


@parametrize_query_runs("forecast_method_selection", data=BACKTEST_DATASETS)
def test_forecast_methods_are_evaluated_on_held_out_weeks(run):
    squared_errors = defaultdict(lambda: defaultdict(list))
    for sku, sales in load_sales_histories(run).items():
        for origin in range(28, len(sales) - 6, 7):
            for method, forecast in compute_expected_forecasts(sales[:origin]).items():
                squared_errors[sku][method] += [
                    (a - b) ** 2 for a, b in zip(forecast, sales[origin:])
                ]
    assert len(run.rows) == 4 * len(squared_errors)
    for sku, method, days, rmse, is_selected in (row.values() for row in run.rows):
        rmses = {
            name: math.sqrt(sum(values) / len(values))
            for name, values in squared_errors[sku].items()
        }
        best_method = next(
            name for name in rmses if rmses[name] <= min(rmses.values()) + 1e-6
        )
        assert (days, is_selected) == (
            len(squared_errors[sku][method]),
            method == best_method,
        )
        assert rmse == pytest.approx(rmses[method])


def simulate_inventory(sales, lead_days, safety_days):
    def estimate_demand(day_num, days):
        return math.ceil(Fraction(sum(sales[day_num - 28 : day_num]) * days, 28))

    stock = estimate_demand(28, lead_days + safety_days + 7)
    arrivals = {}
    lost_sales = []
    closing_stock = []
    order_count = 0
    for day_num, demand in enumerate(sales[28:], start=29):
        stock += arrivals.pop(day_num, 0)
        lost_sales.append(max(demand - stock, 0))
        stock = max(stock - demand, 0)
        closing_stock.append(stock)
        if (position := stock + sum(arrivals.values())) < estimate_demand(
            day_num, lead_days + safety_days
        ):
            arrivals[day_num + lead_days] = (
                estimate_demand(day_num, lead_days + safety_days + 7) - position
            )
            order_count += 1
    stockouts = sum(map(bool, lost_sales))
    mean_stock = pytest.approx(sum(closing_stock) / len(closing_stock))
    return [
        len(lost_sales),
        sum(sales[28:]),
        sum(lost_sales),
        stockouts,
        order_count,
        mean_stock,
    ]


@parametrize_query_runs("reorder_policy_backtest", data=BACKTEST_DATASETS)
def test_reorder_policy_backtest_matches_daily_simulation(run):
    sales = load_sales_histories(run)
    lead_times = run.ask(
        """
        SELECT sku_id, greatest(ceil(avg(promised_delivery_date - po_date)), 1)::INT
        FROM stored_purchase_order WHERE promised_delivery_date >= po_date GROUP BY 1"""
    )
    expected = {
        (sku, safety_days): simulate_inventory(sales[sku], lead_days, safety_days)
        for sku, lead_days in (row.values() for row in lead_times)
        for safety_days in (0, 7, 14)
        if len(sales.get(sku, ())) > 28
    }
    rows = [list(row.values()) for row in run.rows]
    assert {
        (sku, safety_days): metrics for sku, safety_days, *metrics in rows
    } == expected


def test_replenishment_plan_orders_only_enough_to_maintain_safety_stock(spark):
    inventory_df = make_table_df(
        spark, "inventory", "sku_id stock_available safety_stock", ("A", 18, 5)
    )
    demand_df = make_table_df(
        spark, "demand", "sku_id date units_sold", ("A", day(1), 40)
    )
    orders_df = make_table_df(
        spark,
        "purchase_order",
        "sku_id vendor_id po_date po_qty promised_delivery_date",
        ("A", "V", day(1), 4.0, day(16)),
        ("A", "W", day(1), 99.0, day(2)),
    )
    vendors_df = make_table_df(spark, "vendor", "vendor_id lead_time_days", ("V", 3))
    assert_rows(
        planning.replenishment_plan(
            inventory_df, demand_df, orders_df, vendors_df, day(2), weeks=2
        ),
        [
            ("A", day(3), 5, 10, 0, 0, 8, "V", -2),
            ("A", day(10), 5, 10, 4, 3, 5, "V", 5),
        ],
    )


def test_fifo_costing_consumes_oldest_lots_and_includes_freight(spark):
    february = date(2021, 2, 1)
    sales = ("A", day(9), 15, 3.0), ("A", february + timedelta(3), 8, None)
    lots = ("A", None, day(1), 10.0, 40.0), ("A", "P", day(1), 10.0, 10.0)
    columns = (
        "sku_id po_id promised_delivery_date actual_receipt_qty manufacturing_costs"
    )
    shipments = ("P", "delivered", 5.0), ("P", "cancelled", 70.0)
    costs_df = costing.fifo_cost_of_sales(
        make_table_df(spark, "demand", "sku_id date units_sold price", *sales),
        make_table_df(spark, "purchase_order", columns, *lots),
        make_table_df(spark, "shipment", "order_id status shipping_cost", *shipments),
    )
    assert_rows(
        costs_df, [("A", day(1), 15, 45, 35, 0), ("A", february, 8, None, 20, 3)]
    )
