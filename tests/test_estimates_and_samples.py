"""Validate approximate and sampling queries against exact results, within their error bounds."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from quayline.plans.loading import LoadOptions, load_store
from quayline.queries.upkeep_sql import STORE_INSPECTION
from quayline.schema.tables import TABLES
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.store import Store
from tests.support import ALL_DATASETS, parametrize_query_runs

DATASETS_WITH_MEDIUM = (*ALL_DATASETS, "medium")


@parametrize_query_runs("approx_key_counts", data=DATASETS_WITH_MEDIUM)
def test_distinct_estimates_are_within_five_percent(run):
    values = defaultdict(list)
    for name in ("sku_id", "warehouse_id", "vendor_id", "po_id", "shipment_id"):
        values[name, "all"] = []
        for row in run.ask(
            f"SELECT strftime(date, '%Y-%m') AS month, {name} FROM supply_feed"
        ):
            for period in filter(None, ("all", row["month"])):
                values[name, period] += [] if row[name] is None else [row[name]]

    assert sorted(
        (row["column_name"], row["period_name"]) for row in run.rows
    ) == sorted(values)
    for row in run.rows:
        non_null_values = values[row["column_name"], row["period_name"]]
        assert row["value_count"] == len(non_null_values)
        assert abs(row["distinct_estimate"] - len(set(non_null_values))) <= 0.05 * len(
            set(non_null_values)
        )


@parametrize_query_runs("approx_dominant_keys", data=DATASETS_WITH_MEDIUM)
def test_dominant_keys_meet_two_percent_frequency_threshold(run):
    expected = []
    for name in ("sku_id", "warehouse_id", "vendor_id"):
        counts = Counter(
            row[name] for row in run.ask(f"SELECT {name} FROM supply_feed")
        )
        del counts[None]
        total = counts.total()
        expected += [
            (name, key, total, n) for key, n in counts.items() if 50 * n >= total
        ]
    assert sorted(tuple(row.values()) for row in run.rows) == sorted(expected)


@parametrize_query_runs("approx_shipping_quantiles", data=DATASETS_WITH_MEDIUM)
def test_quantiles_are_observed_values_within_rank_error(run):
    groups = defaultdict(list)
    for shipment in run.ask("FROM stored_shipment WHERE status = 'delivered'"):
        for name in ("delay_hours", "shipping_time_days", "shipping_cost"):
            if shipment[name] is not None and not math.isnan(shipment[name]):
                groups[shipment["shipping_carrier"], name].append(shipment[name])

    assert len(run.rows) == len(groups)
    for row in run.rows:
        values = sorted(groups[row["shipping_carrier"], row["column_name"]])
        assert row["value_count"] == len(values)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in values
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.005) * len(values) - 1
            )


@parametrize_query_runs("store_sample_snapshot")
def test_snapshot_is_ten_percent_stratified_sample_with_related_rows(spark, run):
    stored_rows = {name: run.ask(f"FROM stored_{name}") for name in TABLES}

    def filter_by_ids(table, column, ids):
        return [
            row
            for row in stored_rows[table]
            if row[column] is not None and row[column] in ids
        ]

    skus = {row["key_1"] for row in run.rows if row["table_name"] == "product"}
    sample = {
        name: filter_by_ids(name, "sku_id", skus)
        for name in ("product", "purchase_order", "inventory", "demand")
    }
    for name, join_key, related_table, related_key in (
        ("shipment", "order_id", "purchase_order", "po_id"),
        ("vendor", "vendor_id", "purchase_order", "vendor_id"),
        ("warehouse", "warehouse_id", "inventory", "warehouse_id"),
    ):
        sample[name] = filter_by_ids(
            name, join_key, {row[related_key] for row in sample[related_table]}
        )

    stratum_sizes = Counter(
        row["product_type"]
        for row in stored_rows["product"]
        if row["sku_id"] is not None
    )
    sample_sizes = Counter(row["product_type"] for row in sample["product"])
    assert sample_sizes == {
        product_type: math.ceil(size / 10)
        for product_type, size in stratum_sizes.items()
    }

    def make_row_key(name, row):
        keys = [None if row[key] is None else str(row[key]) for key in TABLES[name].key]
        return (name, *keys, None)[:3]

    expected = Counter(
        make_row_key(name, row) for name, rows in sample.items() for row in rows
    )
    assert Counter(tuple(row.values()) for row in run.rows) == expected
    shipments_df = CsvFolder(spark, f"{run.out_dir}/snapshot").read("shipment_data")
    assert shipments_df.drop("row_seq").columns == list(
        TABLES["shipment"].stored_columns
    )
    assert Store(spark, f"{run.out_dir}/store").current().number == 1


@parametrize_query_runs("store_sample_snapshot", data=["small"])
def test_snapshot_loads_in_strict_mode_and_preserves_audit_timestamps(
    spark, store, run
):
    report = load_store(
        spark, f"{run.out_dir}/snapshot", store.root, LoadOptions(strict=True)
    )
    loaded_counts = {
        name: table.audit()["loaded_rows"] for name, table in report.staged.items()
    }
    assert Counter(loaded_counts) == Counter(row["table_name"] for row in run.rows)
    stored_rows = run.ask("FROM stored_shipment")
    assert all(
        row in stored_rows
        for row in report.after.read("shipment").toArrow().to_pylist()
    )


@parametrize_query_runs("table_preview")
def test_preview_shows_the_first_rows_by_key(run):
    preview_keys = Counter(
        (
            row["table_name"],
            json.loads(row["row_json"]).get(TABLES[row["table_name"]].key[0]),
        )
        for row in run.rows
    )
    first_rows = run.ask(f"FROM ({STORE_INSPECTION}) WHERE preview_position > 0")
    assert preview_keys == Counter(
        (row["table_name"], row["key_1"]) for row in first_rows
    )
