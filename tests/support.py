"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import inspect
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from quayline.frames import ColumnTypes, to_ddl
from quayline.schema.feeds import FEED_COLUMNS, REGISTER_COLUMNS, ROW_SEQ
from quayline.schema.tables import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ALL_DATASETS = ("small", "awkward", "empty")


def day(day_of_month: int) -> date:
    """Return the date for the given day in January 2021."""
    return date(2021, 1, day_of_month)


def noon(day_of_month: int) -> datetime:
    """Return noon on the given day in January 2021."""
    return datetime(2021, 1, day_of_month, 12)


def make_arrow_table(
    columns: ColumnTypes, records: Sequence[Mapping[str, object]]
) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with nulls."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as ``"id string, size bigint"``."""
    columns = dict(column.rsplit(" ", 1) for column in schema.split(", "))
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(columns, records), to_ddl(columns))


def make_sequenced_df(
    spark: SparkSession, columns: ColumnTypes, *records: dict
) -> DataFrame:
    """Build a DataFrame with ``row_seq`` assigned in record order."""
    rows = [
        {ROW_SEQ: position, **record}
        for position, record in enumerate(records, start=1)
    ]
    columns = {ROW_SEQ: "bigint", **columns}
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def make_feed_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a DataFrame with the full feed schema, filling missing fields with nulls."""
    return make_sequenced_df(spark, FEED_COLUMNS, *records)


def make_register_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a DataFrame with the full order register schema, filling missing fields with nulls."""
    return make_sequenced_df(spark, REGISTER_COLUMNS, *records)


def make_table_df(
    spark: SparkSession, table: str, column_names: str, *rows: Sequence[object]
) -> DataFrame:
    """Build a store table from values for the space-separated ``column_names``; others are null."""
    records = (dict(zip(column_names.split(), row)) for row in rows)
    return make_sequenced_df(spark, TABLES[table].columns, *records).drop(ROW_SEQ)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = Counter(collect_tuples(df))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)}, missing {list(expected - actual)}"


@cache
def _connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 1})
    for path in data_dir.glob("*.parquet"):
        # Parquet statistics exclude NaN, so DuckDB would otherwise assume the data has no NaNs.
        scan = f"read_parquet('{path}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
    return connection


def query_duckdb(data_dir: Path, statement: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    return _connect_duckdb(data_dir).sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[dict]:
    columns_floats_last = sorted(
        table.schema, key=lambda column: column.type == pa.float64()
    )
    return table.sort_by(
        [(column.name, "ascending") for column in columns_floats_last]
    ).to_pylist()


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_tables_equal(found: pa.Table, wanted: pa.Table) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    schemas = [
        [(column.name, column.type) for column in table.schema]
        for table in (found, wanted)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} should be {schemas[1]}"
    for row, expected in zip(_sorted_rows(found), _sorted_rows(wanted)):
        assert all(
            map(_same_value, row.values(), expected.values())
        ), f"{row} is not {expected}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows, not {wanted.num_rows}"


@dataclass(frozen=True)
class QueryRun:
    """The result of a built-in query, along with its input and output directories."""

    name: str
    data_dir: Path
    out_dir: Path
    result: pa.Table

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        query: Callable[..., DataFrame],
        data_dir: Path,
        out_dir: Path,
    ) -> QueryRun:
        accepts_out_dir = "out_dir" in inspect.signature(query).parameters
        df = query(
            spark,
            str(data_dir),
            **({"out_dir": str(out_dir)} if accepts_out_dir else {}),
        )
        return cls(query.__name__, data_dir, out_dir, df.toArrow())

    @property
    def rows(self) -> list[dict]:
        return self.result.to_pylist()

    def ask(self, statement: str) -> list[dict]:
        """Run a DuckDB query against this run's input tables and return the rows."""
        return query_duckdb(self.data_dir, statement).to_pylist()


def parametrize_query_runs(
    *query_names: str, data: Sequence[str] = ALL_DATASETS
) -> pytest.MarkDecorator:
    """Parametrize the ``run`` fixture with every combination of query and dataset."""
    run_ids = [f"{name}@{dataset}" for name in query_names for dataset in data]
    return pytest.mark.parametrize("run", run_ids, indirect=True)
