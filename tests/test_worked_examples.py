"""Test reports against hand-calculated results for small synthetic datasets."""

import math

import pytest

from quayline.analytics import purchasing
from quayline.operators.profiling import population_stability_index
from quayline.plans import checks, cleaning, diagnostics
from quayline.schema.tables import TABLES
from tests.support import assert_rows, day, make_feed_df, make_table_df, collect_tuples

SALES_COLUMNS = "sku_id date units_sold price"
ORDER_COLUMNS = "po_id sku_id vendor_id po_date po_qty manufacturing_costs"


def test_arrival_delay_is_relative_to_max_preceding_date(spark):
    feed_df = make_feed_df(
        spark, *({"date": day(day_number)} for day_number in (3, 5, 2, 5, 9, 6)), {}
    )
    assert_rows(diagnostics.summarize_arrival_delays(feed_df), [(0, 4, 1), (3, 2, 3)])


def test_economic_order_quantity_treats_missing_days_as_zero_sales(spark):
    demand_df = make_table_df(
        spark, "demand", SALES_COLUMNS, ("A", day(1), 4), ("A", day(10), 6)
    )
    orders_df = make_table_df(
        spark, "purchase_order", ORDER_COLUMNS, ("P", "A", "V", day(1), 365.0, 1460.0)
    )
    shipments_df = make_table_df(
        spark, "shipment", "order_id shipping_cost", ("P", 3.0), ("P", 4.3)
    )
    (plan,) = collect_tuples(
        purchasing.order_quantity_plan(demand_df, orders_df, shipments_df)
    )
    assert plan[1:] == pytest.approx((365, 365, 73, 7.3 + 182.5 - 73))


def test_bullwhip_ratio_for_single_order_in_four_weeks(spark):
    demand_df = make_table_df(
        spark, "demand", SALES_COLUMNS, ("A", day(4), 6), ("A", day(25), 6)
    )
    orders_df = make_table_df(
        spark, "purchase_order", ORDER_COLUMNS, ("P", "A", "V", day(12), 12.0)
    )
    assert_rows(purchasing.bullwhip_ratios(demand_df, orders_df), [("A", 4, 1, 3, 3)])


class TestDrift:
    def index(self, spark, baseline_expr, current_expr):
        dfs = (
            spark.range(100).selectExpr(f"{price_expr} AS price")
            for price_expr in (baseline_expr, current_expr)
        )
        return population_stability_index(*dfs, ["price"]).first().stability_index

    def test_psi_measures_change_in_price_proportions(self, spark):
        baseline_share = 50.5 / 101
        current_share = 20.5 / 101
        expected = (current_share - baseline_share) * math.log(
            current_share / (1 - current_share)
        )
        actual = self.index(spark, "if(id < 50, 1, 2)", "if(id < 20, 1, 2)")
        assert actual == pytest.approx(expected)

    @pytest.mark.parametrize("factor, shifted", [(1, False), (1.8, True), (0.99, True)])
    def test_psi_detects_shift_within_one_power_of_two(self, spark, factor, shifted):
        assert (
            self.index(spark, "65 + id % 5", f"(65 + id % 5) * {factor}") > 0.25
        ) == shifted


def test_integrity_checks_count_each_violation_type(spark, tmp_path):
    tables = {name: make_table_df(spark, name, "") for name in TABLES}
    tables["product"] = make_table_df(
        spark, "product", "sku_id product_type", ("A", "toy"), ("A", None)
    )
    tables["demand"] = make_table_df(
        spark, "demand", SALES_COLUMNS, ("A", day(1), -1), ("B", day(1), 1)
    )
    violations_df = checks.check_all_rules(tables, str(tmp_path)).filter(
        "violating_rows > 0"
    )
    assert_rows(
        violations_df.drop("rule_kind"),
        [
            ("product", "sku_id", 2, 2),
            ("product", "product_type", 2, 1),
            ("demand", "units_sold", 2, 1),
            ("demand", "sku_id", 2, 1),
        ],
    )


def test_cleaning_logs_every_change_and_is_idempotent(spark, store):
    clean_row = {
        "sku_id": "Aé",
        "status": "in_transit",
        "defect_rate": 0.05,
        "origin_lat": 9.0,
    }
    dirty_row = {
        "sku_id": " aé",
        "status": "In Transit",
        "defect_rate": 5.0,
        "origin_lat": 120.0,
    }
    rows = {**dirty_row, "origin_lng": 9.0, "price": -1.0}, {
        **clean_row,
        "origin_lng": 120.0,
    }
    cleaned = cleaning.clean_feed(make_feed_df(spark, *rows), store)
    assert_rows(
        cleaned.read(cleaning.CHANGES),
        [
            (1, "sku_id", " aé", "Aé"),
            (1, "status", "In Transit", "in_transit"),
            (1, "defect_rate", "5.0", "0.05"),
            (1, "origin_lat", "120.0", "9.0"),
            (1, "origin_lng", "9.0", "120.0"),
            (1, "price", "-1.0", None),
        ],
    )
    assert_rows(cleaned.read(cleaning.REPEATS), [(2,)])
    recleaned = cleaning.clean_feed(cleaned.read(cleaning.CLEAN_FEED), store)
    assert recleaned.read(cleaning.CHANGES).isEmpty() and recleaned.report == {
        "dropped_repeats": 0
    }
