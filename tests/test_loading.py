"""Tests for the side effects of loads, merges and deletes on a store."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from quayline.operators.shaping import ColumnMismatchError
from quayline.plans import checks, exports, extracts, incremental, loading
from quayline.plans.deletion import delete_rows
from quayline.plans.inspection import count_table_rows
from quayline.plans.loading import LoadOptions
from quayline.plans.staging import quarantine_table_name
from quayline.queries import extracts_sql, loads_sql, upkeep
from quayline.schema.tables import DEMAND, PRODUCT, TABLES
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.store import Store
from tests.support import (
    query_duckdb,
    assert_rows,
    assert_tables_equal,
    day,
    make_feed_df,
    make_df,
    make_sequenced_df,
    make_register_df,
    parametrize_query_runs,
    collect_tuples,
)

MONDAY = datetime(2021, 1, 4)
TUESDAY = datetime(2021, 1, 5)

# Synthetic input files that pass strict validation, formatted as an external tool would write them.
INPUT_CSV_FILES = {
    "products_data": "product_type,sku_id\nskincare,A\nhaircare,A\nskincare,B\n",
    "warehouse_data": "warehouse_id,location\nW,Harbour\n",
    "vendor_data": "vendor_id,supplier_name,lead_time_days\nV,Acme,7.0\n",
    "purchase_order_data": "po_id,sku_id,vendor_id,po_date,po_qty,promised_delivery_date\n"
    "P,A,V,2021-01-01,5,2021-01-01\n",
    "inventory_data": "warehouse_id,sku_id,stock_available\nW,A,3\nW,B,4\n",
    "shipment_data": "shipment_id,order_id,status,event_timestamp,actual_delivery_date,"
    "shipping_carrier\n"
    "S1,P,delivered,2021-01-02 10:00:00,2021-01-02,Fast\n"
    "S2,unknown,pending,2021-01-02,,Fast\n"
    "S2,P,pending,2021-01-02,,Fast\n",
    "demand_data": "date,sku_id,units_sold\n2021-01-01,A,2\n2021-01-01,B,\n",
}
EXPECTED_ROW_COUNTS = dict.fromkeys(TABLES, 1) | {
    "product": 2,
    "inventory": 2,
    "demand": 2,
}


def write_input_files(folder: Path, **files: str) -> str:
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def collect_row_counts(store: Store) -> dict[str, int]:
    return dict(collect_tuples(count_table_rows(rows=store.current())))


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("load")
    options = LoadOptions(strict=True, load_time=MONDAY)
    return loading.load_store(
        spark,
        write_input_files(folder, **INPUT_CSV_FILES),
        str(folder / "store"),
        options,
    )


@pytest.fixture
def loaded(store, first_load):
    store.attach(first_load.after.tables)
    return store


def test_valid_strict_load_is_published_with_audit(first_load):
    release = first_load.after.store.current()
    assert collect_row_counts(release.store) == EXPECTED_ROW_COUNTS
    assert collect_tuples(release.read("product").orderBy("sku_id"))[0] == (
        "A",
        "skincare",
        MONDAY,
        MONDAY,
    )
    assert collect_tuples(
        release.read("shipment"), "event_timestamp", "delay_hours"
    ) == [(day(2), 0)]
    audit = release.report["loaded"]["shipment"]
    assert (audit["rows_read"], audit["duplicate_rows"], audit["orphan_rows"]) == (
        3,
        1,
        1,
    )


def test_strict_load_with_invalid_row_leaves_store_unchanged(spark, loaded, tmp_path):
    folder = write_input_files(
        tmp_path, demand_data="date,sku_id,price\n2021-02-01,A,1\n2021-02-01,B,-1\n"
    )
    before = loaded.current()
    with pytest.raises(loading.LoadValidationError) as exc_info:
        loading.load_store(spark, folder, loaded.root, LoadOptions(strict=True))
    assert loaded.current() == before
    assert collect_tuples(
        exc_info.value.report.rejections(), "key_2", "column_name"
    ) == [("B", "price")]


def test_same_day_timestamps_are_quarantined_as_duplicate_keys(spark, loaded, tmp_path):
    csv_text = "date,sku_id\n2021-01-01 08:00:00,A\n2021-01-01 17:00:00,A\n2021-01-01 08:00:00,B\n"
    release = loading.load_store(
        spark, write_input_files(tmp_path, demand_data=csv_text), loaded.root
    ).after
    assert collect_tuples(release.read("demand"), "date", "sku_id") == [(day(1), "B")]
    rejected_df = release.read(quarantine_table_name("demand"))
    assert (
        collect_tuples(rejected_df, "sku_id", "broken_rules")
        == [("A", "unique:date+sku_id")] * 2
    )


def test_header_only_file_truncates_table_and_missing_files_are_skipped(
    spark, loaded, tmp_path, caplog
):
    loading.load_store(
        spark, write_input_files(tmp_path, demand_data="date,sku_id\n"), loaded.root
    )
    assert collect_row_counts(loaded) == EXPECTED_ROW_COUNTS | {"demand": 0}
    assert "no table named vendor_data" in caplog.text


def test_empty_file_raises_instead_of_truncating_table(spark, loaded, tmp_path):
    with pytest.raises(ColumnMismatchError, match="no header"):
        loading.load_store(
            spark, write_input_files(tmp_path, demand_data=""), loaded.root
        )


def test_replacing_parent_requires_cascade_even_with_same_keys(spark, loaded, tmp_path):
    folder = write_input_files(tmp_path, vendor_data=INPUT_CSV_FILES["vendor_data"])
    with pytest.raises(loading.CascadeNotAllowedError):
        loading.load_store(spark, folder, loaded.root)
    assert loaded.current().number == 1
    loading.load_store(spark, folder, loaded.root, LoadOptions(cascade=True))
    assert collect_row_counts(loaded) == EXPECTED_ROW_COUNTS | {
        "purchase_order": 0,
        "shipment": 0,
    }


def test_load_csv_applies_date_pattern_and_sql_filter(loaded, tmp_path):
    write_input_files(tmp_path, sales="date,sku_id\n02.01.2021,A\n02.01.2021,B\n")
    stock_filter = {"sku_id": "SELECT sku_id FROM inventory WHERE stock_available > 3"}
    options = LoadOptions(filters=stock_filter, date_pattern="dd.MM.yyyy")
    report = loading.load_csv(loaded, "demand", str(tmp_path / "sales.csv"), options)
    assert collect_tuples(report.after.read("demand"), "date", "sku_id") == [
        (day(2), "B")
    ]
    assert report.staged["demand"].audit()["orphan_rows"] == 1


def test_append_rejects_unknown_column(spark, loaded):
    df = make_sequenced_df(
        spark, {"sku_id": "string", "colour": "string"}, {"sku_id": "A"}
    )
    with pytest.raises(ColumnMismatchError, match="colour"):
        incremental.append_rows(loaded, DEMAND, df)


def test_delete_cascades_transitively_and_keeps_unrelated_rows(spark, loaded):
    delete_rows(
        loaded, {"product": make_df(spark, "sku_id string", [("A",), ("A",), (None,)])}
    )
    emptied_counts = {"purchase_order": 0, "shipment": 0}
    assert collect_row_counts(loaded) == dict.fromkeys(TABLES, 1) | emptied_counts
    assert_rows(
        loaded.current().read("inventory"), [("W", "B", 4, 0, 0, 0, 0, MONDAY, MONDAY)]
    )
    assert loaded.current().report["deleted"]["shipment"] == 1


def test_merge_preserves_created_at_and_is_idempotent(spark, loaded):
    changes = [{"sku_id": sku, "product_type": "toys"} for sku in ("A", None)]
    batch = {"product": make_sequenced_df(spark, PRODUCT.columns, *changes)}
    assert_rows(
        incremental.merge_extracts(loaded, batch, TUESDAY), [("product", 1, 1, 0, 1, 3)]
    )
    assert_rows(incremental.merge_extracts(loaded, batch), [("product", 0, 0, 2, 1, 3)])
    assert_rows(
        loaded.current().read("product"),
        [
            ("A", "toys", MONDAY, TUESDAY),
            ("B", "skincare", MONDAY, MONDAY),
            (None, "toys", TUESDAY, TUESDAY),
        ],
    )


@parametrize_query_runs("demand_append", "inventory_upsert", data=["small"])
def test_incremental_update_is_idempotent(spark, run):
    table = run.name.split("_")[0]
    store = Store(spark, f"{run.out_dir}/store")
    before = store.current()
    getattr(upkeep, run.name)(spark, str(run.data_dir), str(run.out_dir), TUESDAY)
    assert_tables_equal(
        store.current().read(table).toArrow(), before.read(table).toArrow()
    )
    assert not before.read(quarantine_table_name(table)).isEmpty()


@parametrize_query_runs("demand_append", data=["small"])
def test_append_does_not_rewrite_existing_files(spark, run):
    folders = Store(spark, f"{run.out_dir}/store").current().tables["demand"].folders
    assert len(folders) == 2 and folders[0].endswith("stored_demand.parquet")


@parametrize_query_runs("load_restart", data=["small"])
def test_resumed_load_matches_uninterrupted_load(spark, run):
    release = Store(spark, f"{run.out_dir}/store").current()
    for audit in run.ask(loads_sql.LOAD_ALL):
        name = audit["table_name"]
        expected = query_duckdb(
            run.data_dir, getattr(loads_sql, f"LOAD_{name.upper()}")
        )
        assert_tables_equal(
            release.read(name).select(*TABLES[name].columns).toArrow(), expected
        )
        assert (
            release.read(quarantine_table_name(name)).count() == audit["rejected_rows"]
        )


@parametrize_query_runs("extract_all", data=["awkward"])
def test_full_and_weighted_order_extracts_load_identically(spark, store, run):
    report = loading.load_store(spark, str(run.out_dir), store.root)
    audit_df = report.summary().select("table_name", *loading.AUDIT_COUNTS)
    assert_tables_equal(
        audit_df.toArrow(), query_duckdb(run.data_dir, loads_sql.LOAD_AUDIT)
    )
    orders_df = report.after.read("purchase_order").drop("created_at", "updated_at")
    assert_tables_equal(
        orders_df.toArrow(), query_duckdb(run.data_dir, loads_sql.LOAD_PURCHASE_ORDER)
    )


@parametrize_query_runs("check_value_bounds", data=["small"])
def test_check_records_violation_count_for_every_rule(run):
    files = run.out_dir.glob(f"findings-*/*/{checks.COUNTS_FILE}")
    counts = [
        n for path in files for n in json.loads(path.read_text())["violations"].values()
    ]
    assert (len(counts), sum(counts)) == (22, len(run.rows))


@parametrize_query_runs(
    "check_required_values", "check_primary_keys", "check_foreign_keys", data=["small"]
)
def test_written_order_violations_match_recorded_counts(spark, run):
    (folder,) = run.out_dir.glob("findings-*/purchase_order")
    counts = json.loads((folder / checks.COUNTS_FILE).read_text())["violations"]
    written_df = spark.read.parquet(str(folder))
    violations = [
        rule
        for (rules,) in collect_tuples(written_df, "broken_rules")
        for rule in rules.split(",")
    ]
    assert violations and {rule: violations.count(rule) for rule in counts} == counts
    assert extracts.ROW_WEIGHT not in written_df.columns


@parametrize_query_runs(
    "rebuild_store", "load_all", "load_purchase_order", data=["awkward"]
)
def test_every_job_writes_full_order_extract(spark, run):
    written_df = CsvFolder(spark, f"{run.out_dir}/extracts").read("purchase_order_data")
    expected = query_duckdb(run.data_dir, extracts_sql.EXTRACT_PURCHASE_ORDERS)
    expected_without_seq = expected.drop_columns(["row_seq", "feed_seq"])
    assert_tables_equal(written_df.drop("row_seq").toArrow(), expected_without_seq)


def test_load_csv_skips_missing_file_and_reports_full_duplicate_rows(
    loaded, tmp_path, caplog
):
    release_number = loaded.current().number
    assert not loading.load_csv(loaded, "demand", str(tmp_path / "sales.csv")).published
    assert "Skipped demand" in caplog.text and loaded.current().number == release_number
    write_input_files(
        tmp_path, sales="date,sku_id,units_sold\n2021-01-02,A,1\n2021-01-02,A,2\n"
    )
    report = loading.load_csv(loaded, "demand", str(tmp_path / "sales.csv"))
    assert report.duplicates == {
        "demand": [{"date": "2021-01-02", "sku_id": "A", "units_sold": 2}]
    }
    assert "'units_sold': 2" in caplog.text


def test_resumed_load_restages_changed_extracts(spark, store, tmp_path):
    write_input_files(tmp_path, **INPUT_CSV_FILES)
    cancel_options = LoadOptions(
        load_id="week", may_finish=lambda table: table != "demand"
    )
    with pytest.raises(loading.LoadCancelledError):
        loading.load_store(spark, str(tmp_path), store.root, cancel_options)
    write_input_files(
        tmp_path, products_data=INPUT_CSV_FILES["products_data"] + "toys,C\n"
    )
    report = loading.load_store(
        spark, str(tmp_path), store.root, LoadOptions(load_id="week")
    )
    assert report.after.read("product").count() == 3


class TestExports:
    @parametrize_query_runs("vendor_order_enrichment", data=["awkward"])
    def test_written_orders_match_returned_orders(self, spark, run):
        written_df = (
            CsvFolder(spark, str(run.out_dir)).read("vendor_order_data").drop("row_seq")
        )
        assert_tables_equal(written_df.toArrow(), run.result.drop_columns("row_seq"))

    @parametrize_query_runs("product_catalog", "warehouse_directory", data=["awkward"])
    def test_listings_are_written_in_sorted_order(self, spark, run):
        written_df = (
            CsvFolder(spark, str(run.out_dir)).read(run.name).orderBy("row_seq")
        )
        expected = run.result.sort_by("sort_position").drop_columns("sort_position")
        assert written_df.drop("row_seq").toArrow().to_pylist() == expected.to_pylist()

    def test_order_enrichment_handles_missing_optional_feed_columns(self, spark):
        order = {"po_id": "P", "po_date": day(1), "promised_delivery_date": day(11)}
        feed_df = make_feed_df(
            spark, {"po_id": "P", "supplier_name": "Acme", "lead_time_days": 3}
        )
        partial_feed_df = feed_df.select("row_seq", "po_id", "supplier_name")
        orders_df = exports.build_vendor_orders(
            make_register_df(spark, order), partial_feed_df
        )
        assert orders_df.columns == ["row_seq", *exports.VENDOR_ORDER_COLUMNS]
        details_df = orders_df.select("supplier_name", "lead_time_days", "defect_rate")
        assert_rows(details_df, [("Acme", 10, None)])

    def test_missing_required_column_fails_fast(self, spark):
        feed_df = make_feed_df(spark).drop("location")
        with pytest.raises(ColumnMismatchError, match="location"):
            exports.logistics(feed_df)
        with pytest.raises(ColumnMismatchError, match="location"):
            extracts.build_extracts(feed_df, make_register_df(spark))
