"""Tests that releases are atomic and that inspection handles missing or corrupt stores."""

import pytest
from pyspark.errors import AnalysisException

from quayline.operators.shaping import ColumnMismatchError
from quayline.plans import incremental, inspection
from quayline.queries import upkeep
from quayline.schema.tables import PRODUCT
from quayline.sources.store import PublishConflictError, Store, StoredTable
from quayline.workspace import resolve_output_folder
from tests.support import assert_rows, make_df, collect_tuples


def ids(spark, *values):
    return make_df(spark, "id string", [(value,) for value in values])


def test_current_returns_latest_release_for_any_release_count(store):
    for number in range(19):
        assert store.current().number == number
        store.current().publish(step=number)
    assert store.release(5).report == {"step": 4}


def test_staged_rows_are_invisible_until_published_and_old_releases_stay_readable(
    spark, store
):
    store.replace_table("things", ids(spark, "old"))
    draft = store.current().with_tables(
        {"things": store.stage("things", ids(spark, "new"))}
    )
    assert_rows(store.current().read("things"), [("old",)])
    draft.publish()
    assert_rows(
        store.current().sql("SELECT id FROM things WHERE id > :low", low="a"),
        [("new",)],
    )
    assert_rows(store.release(1).read("things"), [("old",)])


def test_publishing_stale_draft_raises_conflict(store):
    draft = store.current().with_created([PRODUCT])
    store.current().publish()
    with pytest.raises(PublishConflictError):
        draft.publish()
    assert store.current().table_names() == []


def test_append_rejects_schema_mismatch(store):
    draft = store.current().with_created([PRODUCT])
    with pytest.raises(ColumnMismatchError):
        draft.with_appended({"product": StoredTable({"a": "int"})})


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    for value in "ab":
        staged_table = store.stage("things", ids(spark, value))
        store.current().with_appended({"things": staged_table}).publish()
    old_folders = store.current().tables["things"].folders
    assert store.unused_folders() == []
    assert_rows(incremental.compact(store, "things").read("things"), [("a",), ("b",)])
    assert store.unused_folders() == sorted(old_folders)


def test_inspection_reports_missing_store_or_table_without_failing(
    spark, store, tmp_path, caplog
):
    assert inspection.inspect_store(store) == []
    assert "There is no store" in caplog.text
    assert not (tmp_path / "store").exists()

    valid_table = store.stage("sound", ids(spark, None, *"fedcba"))
    missing_table = StoredTable({"id": "string"}, [str(tmp_path / "gone")])
    release = store.attach(
        {"lost": missing_table, "sound": valid_table, "_hidden": valid_table}
    )
    missing_report, valid_report = inspection.inspect_store(store)
    assert (missing_report.name, missing_report.row_count) == (
        "lost",
        None,
    ) and "gone" in missing_report.error
    assert (valid_report.row_count, [row["id"] for row in valid_report.preview]) == (
        7,
        list("abcde"),
    )
    assert collect_tuples(inspection.list_tables(release, exclude="L%")) == [
        ("sound", "sound (id string)")
    ]


def test_scratch_output_uses_unique_folder_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_folder(spark).startswith(f"{checkpoint_dir}/")
    assert resolve_output_folder(spark) != resolve_output_folder(spark)


def test_sql_is_isolated_per_store_and_preserves_caller_temp_views(tuned, tmp_path):
    spark = tuned({"spark.sql.session.timeZone": "Asia/Tokyo"})
    populated_store, empty_store = (
        Store(spark, str(tmp_path / name)) for name in ("full", "bare")
    )
    populated_store.replace_table("things", ids(spark, "stored"))
    ids(spark, "own").createTempView("things")
    result_df = populated_store.current().sql(
        "SELECT id, current_timezone() FROM things"
    )
    assert collect_tuples(result_df) == [("stored", "Asia/Tokyo")]
    assert collect_tuples(spark.table("things")) == [("own",)]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        empty_store.current().sql("SELECT * FROM things")


def test_inspection_reports_actual_files_on_disk(spark, tmp_path):
    ids(spark, "stray").write.parquet(str(tmp_path / "stored_extra.parquet"))
    ids(spark, "A").toDF("sku_id").write.parquet(
        str(tmp_path / "stored_product.parquet")
    )
    (tmp_path / "stored_vendor.parquet").write_text("damaged on purpose for the test")
    assert_rows(
        upkeep.store_inspection(spark, str(tmp_path)),
        [
            ("extra", 1, "stray", None, 1, "extra (id string)"),
            ("product", 1, "A", None, 1, "product (sku_id string)"),
            ("vendor", 0, None, None, None, "vendor ()"),
        ],
    )
