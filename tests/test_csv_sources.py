"""CSV reads resolve columns by name and preserve row order and values across input splits.

The test files are synthetic, and some are intentionally malformed.
"""

import csv
import gzip
from datetime import date, datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from quayline.plans import ingest
from quayline.sources import raw_files
from quayline.sources.csv_files import read_csv, materialize_with_row_numbers
from quayline.sources.csv_tables import (
    CsvFolder,
    IncompleteTableError,
    with_record_numbers,
)
from quayline.sources.inputs import read_source
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows, make_df, collect_tuples

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 200,
    "spark.sql.files.openCostInBytes": 0,
}

VALUES = st.tuples(
    st.none() | st.text() | st.text('",\r\n\\ \t#\0﻿'),
    st.none() | st.floats(allow_nan=False),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.dates(),
    st.none() | st.datetimes(),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(VALUES, min_size=60, max_size=60))
@example(
    rows=[
        (text, 5e-324, None, date(1582, 10, 10), datetime.max)
        for text in EDGE_CASE_STRINGS
    ]
)
def test_round_trip_preserves_values_and_row_order(spark, tmp_path_factory, rows):
    folder = CsvFolder(spark, str(tmp_path_factory.mktemp("csv")))
    schema = "seq bigint, text string, size double, count bigint, day date, time timestamp_ntz"
    input_df = make_df(
        spark, schema, [(seq, *row) for seq, row in enumerate(rows)][::-1]
    )
    assert folder.overwrite("table", input_df, ["seq"]) == len(rows)
    actual = (
        folder.read("table").orderBy("row_seq").drop("row_seq").toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == rows


def test_row_order_is_preserved_across_part_files(tuned, tmp_path):
    spark = tuned({"spark.sql.adaptive.coalescePartitions.enabled": False})
    folder = CsvFolder(spark, str(tmp_path))
    folder.overwrite(
        "numbers", spark.range(500).selectExpr("-id AS seq", "id"), ["seq"]
    )
    assert len(list(tmp_path.glob("numbers/*.csv"))) > 1
    ids = [
        row_id
        for (row_id,) in collect_tuples(folder.read("numbers").orderBy("row_seq"), "id")
    ]
    assert ids == list(reversed(range(500)))


def test_large_partition_is_split_on_read_and_preserves_order(spark, tmp_path):
    padding_columns = (f"string(null) AS blank_{i}" for i in range(49))
    folder = CsvFolder(spark, str(tmp_path))
    folder.overwrite(
        "wide",
        spark.range(0, 100_000, numPartitions=2).selectExpr("id", *padding_columns),
    )
    result_df = folder.read("wide").select("row_seq", "id")
    assert result_df.rdd.getNumPartitions() > 2
    assert (
        with_record_numbers(result_df, "number").filter("number = id + 1").count()
        == 100_000
    )


def test_failed_write_is_not_visible_and_retry_replaces_table(spark, tmp_path):
    def simulate_failed_write():
        failing_df = spark.range(8).selectExpr(
            "if(id < 7, 'half', raise_error('stopped')) AS id"
        )
        with pytest.raises(PySparkException, match="stopped"):
            folder.overwrite("ids", failing_df)

    def read_with_spark_csv():
        path = str(tmp_path / "ids")
        return collect_tuples(
            spark.read.csv(path, header=True, recursiveFileLookup=True)
        )

    folder = CsvFolder(spark, str(tmp_path))
    assert folder.read_optional("ids") is None
    simulate_failed_write()
    with pytest.raises(IncompleteTableError):
        folder.read_optional("ids")

    folder.overwrite("ids", make_df(spark, "id string", [("old",)]))
    simulate_failed_write()
    assert (
        collect_tuples(folder.read("ids"), "id") == read_with_spark_csv() == [("old",)]
    )
    folder.overwrite("ids", make_df(spark, "id string", [("new",)]))
    assert (
        collect_tuples(folder.read("ids"), "id") == read_with_spark_csv() == [("new",)]
    )
    assert any(
        "old" in part.read_text() for part in tmp_path.glob("_editions/ids/*/*.csv")
    )


def test_overwrite_rejects_unmanaged_directory(spark, tmp_path):
    (tmp_path / "ids").mkdir()
    with pytest.raises(FileExistsError):
        CsvFolder(spark, str(tmp_path)).overwrite("ids", spark.range(1))


class TestFilesFromOtherTools:
    @pytest.fixture
    def path(self, tmp_path):
        text = 'No.,gaps,note,sent\r\n1,7.0,"a ""b"",\nc",2021-01-02 10:30:00\r\n2,NA,N/A,\r\n'
        (tmp_path / "sheet.csv").write_bytes(text.encode("utf-8-sig"))
        return str(tmp_path / "sheet.csv")

    def test_types_are_inferred_from_all_values(self, spark, path):
        df = (
            read_csv(spark, path, parse_dates=["sent"])
            .orderBy("row_seq")
            .drop("row_seq")
        )
        expected_types = ["bigint", "double", "string", "timestamp_ntz"]
        assert df.dtypes == list(zip(["No.", "gaps", "note", "sent"], expected_types))
        first_row = (1, 7.0, 'a "b",\nc', datetime(2021, 1, 2, 10, 30))
        assert collect_tuples(df) == [first_row, (2, None, None, None)]

    def test_declared_types_apply_by_name_and_type_mismatch_raises(self, spark, path):
        df = read_csv(spark, path, {"gaps": "bigint"}).orderBy("row_seq")
        assert collect_tuples(df, "gaps") == [(7,), (None,)]
        with pytest.raises(PySparkException, match="Unreadable value in note"):
            read_csv(spark, path, {"note": "double"}).collect()

    def test_row_numbers_follow_file_order_across_splits(self, tuned, tmp_path):
        path = tmp_path / "feed.csv"
        path.write_text("line\n" + "".join(f"{number}\n" for number in range(1, 400)))
        df = read_source(tuned(SMALL_SPLITS_CONF), str(path), {"line": "bigint"})
        assert_rows(df, [(number, number) for number in range(1, 400)])

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_multiline_csv_is_splittable(self, tuned, tmp_path, line_end):
        notes = [
            *filter(None, EDGE_CASE_STRINGS),
            '"\n"',
            "a\n\n\nb",
            "c\r\nd\re",
            'x,"y"\n' * 90,
        ] * 3
        with open(tmp_path / "notes", "w", newline="") as file:
            writer = csv.writer(
                file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
            )
            writer.writerows([("line", "note"), *enumerate(notes, start=1)])
        df = read_csv(
            tuned(SMALL_SPLITS_CONF), file.name, {"line": "bigint"}, missing_tokens=[""]
        )
        assert df.select("row_seq.split").distinct().count() > 3
        assert_rows(
            materialize_with_row_numbers(df),
            [(n, n, note) for n, note in enumerate(notes, 1)],
        )

    def test_quotes_in_unquoted_fields_do_not_merge_records(self, spark, tmp_path):
        (tmp_path / "pipes").write_text('size,note\n5" pipe,a\nplain,"b\nc"\n7",d\n')
        df = read_csv(spark, str(tmp_path / "pipes"), {}).drop("row_seq")
        assert collect_tuples(df) == [('5" pipe', "a"), ("plain", "b\nc"), ('7"', "d")]

    def test_reads_directory_in_path_order_with_custom_date_format(
        self, spark, tmp_path
    ):
        names = ["a b/feed.csv.gz", "a!/feed.csv.gz", "a/feed.csv.gz", "b/a.gz", "c.gz"]
        for number, name in enumerate(names, start=1):
            (tmp_path / name).parent.mkdir(exist_ok=True)
            text = "day,time\n" + f"0{number}/03/2021,14/03/2021 02:30:00\n" * number
            (tmp_path / name).write_bytes(gzip.compress(text.encode()))
        column_types = {"day": "date", "time": "timestamp_ntz"}
        expected_dates = [
            date(2021, 3, number) for number in range(1, 6) for _ in range(number)
        ]
        assert_rows(
            read_source(spark, str(tmp_path), column_types, "dd/MM/yyyy"),
            [
                (*row, datetime(2021, 3, 14, 2, 30))
                for row in enumerate(expected_dates, start=1)
            ],
        )


class TestStandardizing:
    def test_multiline_records_from_same_split_share_partition(self, tuned, tmp_path):
        (tmp_path / "sent").write_text("note\n" + 'plain\n"two\nlines"\n' * 60)
        df = read_csv(tuned(SMALL_SPLITS_CONF), str(tmp_path / "sent"), {})
        split_partition_pairs = set(
            collect_tuples(df.selectExpr("row_seq.split.start", "spark_partition_id()"))
        )
        assert len(split_partition_pairs) == len(dict(split_partition_pairs)) > 3


def test_landing_files_preserve_header_and_line_numbers_across_splits(tuned, tmp_path):
    lines = ["units_sold,sku_id", *(f"{number},ART-1" for number in range(2, 150))]
    lines[40], lines[99], lines[140] = "", "many,ART-1", "141"
    (tmp_path / "demand").mkdir()
    (tmp_path / "demand" / "week 1+2.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "demand" / "bare.csv").write_text("date\n")

    files = raw_files.read_landing_folder(tuned(SMALL_SPLITS_CONF), str(tmp_path))
    assert files.pieces.count() > 5
    assert_rows(
        ingest.rejected_lines(files),
        [
            (
                "demand",
                "week 1+2.csv",
                100,
                "bad_value",
                "units_sold",
                "many",
                "many,ART-1",
            ),
            ("demand", "week 1+2.csv", 141, "malformed", None, None, "141"),
        ],
    )


def test_archived_file_written_as_part_files_reads_back_in_order(tuned, tmp_path):
    spark = tuned({"spark.sql.adaptive.coalescePartitions.enabled": False})
    archive_df = spark.range(1, 3000).selectExpr(
        "-id AS line_seq",
        "'feed' AS source_name",
        "'' AS file_name",
        "string(3000 - id) AS line",
    )
    raw_files.write_landing_files(archive_df, str(tmp_path / "landing"))
    assert len(list(tmp_path.rglob("part-*"))) > 1
    lines_df = raw_files.read_landing_folder(
        spark, str(tmp_path / "landing")
    ).data_lines()
    assert_rows(
        lines_df, [("feed", "", number, str(number)) for number in range(2, 3000)]
    )
