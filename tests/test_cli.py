"""End-to-end CLI tests: convert CSV sources, build a store and query it."""

import pandas as pd
import pytest

from quayline.cli import main
from quayline.queries import extracts_sql, loads_sql
from quayline.sources.store import Store
from tests.support import query_duckdb, assert_tables_equal


def quayline(*args):
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def sources(data_dirs, tmp_path_factory):
    """Return CLI arguments for feed and register CSVs, written by pandas in order without ``row_seq``."""
    source_dir = tmp_path_factory.mktemp("sources")
    args = []
    for flag, name in (("--feed", "supply_feed"), ("--register", "po_register")):
        source_pdf = pd.read_parquet(
            data_dirs["small"] / f"{name}.parquet"
        ).sort_values("row_seq")
        source_pdf.drop(columns="row_seq").to_csv(
            source_dir / f"{name}.csv", index=False
        )
        args += [flag, source_dir / f"{name}.csv"]
    return args


@pytest.fixture(scope="module")
def site(spark, sources, tmp_path_factory):
    """Return a data directory containing the converted sources and a store built from them."""
    data_dir = tmp_path_factory.mktemp("site")
    assert quayline("convert", *sources, "--data", data_dir) == 0
    input_args = [
        "--feed",
        data_dir / "supply_feed.parquet",
        "--register",
        data_dir / "po_register.parquet",
    ]
    output_args = ["--extracts", data_dir / "extracts", "--store", data_dir / "store"]
    assert quayline("build", *input_args, *output_args, "--recreate") == 0
    return data_dir


def test_csv_and_parquet_sources_build_same_store(spark, data_dirs, site):
    shipments_df = Store(spark, f"{site}/store").current().read("shipment")
    expected = query_duckdb(data_dirs["small"], loads_sql.LOAD_SHIPMENT)
    assert_tables_equal(
        shipments_df.drop("created_at", "updated_at").toArrow(), expected
    )


def test_runs_parameterized_query_against_store(site, tmp_path):
    options = [
        "--data",
        site,
        "--set",
        "as_of=2021-03-01",
        "--save",
        tmp_path / "overdue",
    ]
    assert quayline("run", "overdue_orders", *options) == 0
    promised_dates = pd.read_parquet(
        tmp_path / "overdue"
    ).promised_delivery_date.astype(str)
    assert "2021-01-01" < promised_dates.max() < "2021-03-01"


def test_inspect_prints_schema_and_sql_prints_results(site, capsys):
    assert quayline("inspect", "--store", site / "store") == 0
    assert "warehouse (warehouse_id string, location string," in capsys.readouterr().out
    query = "SELECT DISTINCT broken_rules FROM _rejected_demand"
    assert quayline("sql", query, "--store", site / "store") == 0
    assert "required:date" in capsys.readouterr().out


def test_rejected_load_exits_with_error_message(site, tmp_path, capsys):
    (tmp_path / "sales.csv").write_text("date,sku_id\n2021-01-01,unknown\n")
    options = ["--store", site / "store", "--strict"]
    assert quayline("load-table", "demand", tmp_path / "sales.csv", *options) == 1
    assert "Load refused" in capsys.readouterr().err


def test_sql_error_is_reported_in_one_line(site, capsys):
    assert quayline("sql", "SELECT colour FROM product", "--store", site / "store") == 1
    assert "quayline: [UNRESOLVED_COLUMN" in capsys.readouterr().err


def test_append_is_idempotent(spark, tmp_path, capsys):
    (tmp_path / "new.csv").write_text("sku_id,product_type\nA,toys\n")
    for expected_output in ("'loaded_rows': 1", "'skipped_rows': 1"):
        assert (
            quayline(
                "append", "product", tmp_path / "new.csv", "--store", tmp_path / "s"
            )
            == 0
        )
        assert expected_output in capsys.readouterr().out


def test_export_can_preserve_source_order(spark, data_dirs, sources, tmp_path):
    options = ["--out", tmp_path, "--in-source-order"]
    assert quayline("export", "vendor_order_data", *sources, *options) == 0
    actual = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("vendor_order_data/*.csv")))
    )
    expected = query_duckdb(
        data_dirs["small"], extracts_sql.VENDOR_ORDER_ENRICHMENT
    ).to_pandas()
    assert list(actual.po_id.fillna("")) == list(
        expected.sort_values("row_seq").po_id.fillna("")
    )


def test_queries_are_listed_with_their_parameters(capsys):
    assert quayline("list") == 0
    assert "overdue_orders(as_of): Orders past" in capsys.readouterr().out
