"""Read-only inspection of a store's tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.concurrency import parallel_map
from quayline.frames import frame_from_records, union_all
from quayline.operators.ordering import sort_rows
from quayline.schema.tables import TABLES
from quayline.sources.store import Snapshot, Store

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class TableReport:
    """A table's definition, row count and preview rows, or the ``error`` if the read failed."""

    name: str
    definition: str
    key: Sequence[str]
    row_count: int | None = None
    preview: Sequence[dict[str, object]] = ()
    error: str | None = None


def _format_table_definition(snapshot: Snapshot, name: str) -> str:
    columns = snapshot.tables[name].columns
    return f"{name} ({', '.join(f'{column} {dtype}' for column, dtype in columns.items())})"


def _get_key_columns(snapshot: Snapshot, name: str) -> Sequence[str]:
    """Return the declared key columns, or all columns if the table has no declared key."""
    return TABLES[name].key if name in TABLES else list(snapshot.tables[name].columns)


def count_table_rows(**snapshots: Snapshot) -> DataFrame:
    """Count rows in each user table's files, returning ``table_name`` and a count per snapshot."""
    spark = next(iter(snapshots.values())).store.spark
    names = {name for snapshot in snapshots.values() for name in snapshot.table_names()}
    tables_df = frame_from_records(
        spark, [(name,) for name in names], {"table_name": "string"}
    )
    tables_df = tables_df.withColumns(
        dict.fromkeys(snapshots, F.lit(None).cast("boolean"))
    )
    labelled_dfs = (
        snapshot.read(name).select(
            F.lit(name).alias("table_name"), F.lit(True).alias(label)
        )
        for label, snapshot in snapshots.items()
        for name in snapshot.table_names()
    )
    counts = (F.count(label).alias(label) for label in snapshots)
    return union_all([tables_df, *labelled_dfs]).groupBy("table_name").agg(*counts)


def list_tables(snapshot: Snapshot, exclude: str | None = None) -> DataFrame:
    """List user tables and definitions, sorted, omitting those that match LIKE ``exclude``."""
    records = [
        (name, _format_table_definition(snapshot, name))
        for name in snapshot.table_names()
    ]
    tables_df = frame_from_records(
        snapshot.store.spark,
        records,
        {"table_name": "string", "table_definition": "string"},
    )
    return (
        tables_df
        if exclude is None
        else tables_df.filter(~F.col("table_name").ilike(exclude))
    )


def verify_tables(snapshot: Snapshot) -> DataFrame:
    """Return each user table's ``row_count`` and its ``column_names`` in declared order."""
    records = [
        (name, ",".join(snapshot.tables[name].columns))
        for name in snapshot.table_names()
    ]
    columns_df = frame_from_records(
        snapshot.store.spark,
        records,
        {"table_name": "string", "column_names": "string"},
    )
    return count_table_rows(row_count=snapshot).join(columns_df, "table_name")


def preview(snapshot: Snapshot, name: str, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return a table's first ``limit`` rows, sorted by key so the result is deterministic."""
    return sort_rows(snapshot.read(name), _get_key_columns(snapshot, name)).limit(limit)


def inspect_store(store: Store, limit: int = PREVIEW_ROWS) -> list[TableReport]:
    """Report on every user table in the latest snapshot."""
    return inspect_release(store.current(), limit)


def inspect_release(snapshot: Snapshot, limit: int = PREVIEW_ROWS) -> list[TableReport]:
    """Report on every user table. A read failure in one table does not stop the others."""
    store = snapshot.store
    if not snapshot.number and not snapshot.tables:
        log.warning("There is no store at %s", store.root)

    def inspect_table(name: str) -> TableReport:
        metadata = (
            name,
            _format_table_definition(snapshot, name),
            _get_key_columns(snapshot, name),
        )
        try:
            rows = [row.asDict() for row in preview(snapshot, name, limit).collect()]
            return TableReport(*metadata, snapshot.read(name).count(), rows)
        except (PySparkException, Py4JJavaError) as error:
            message = str(getattr(error, "java_exception", error)).splitlines()[0]
            log.warning("Table %s cannot be read: %s", name, message)
            return TableReport(*metadata, error=message)

    return parallel_map(store.spark, inspect_table, snapshot.table_names())


def summarize_inspection(
    spark: SparkSession, reports: Sequence[TableReport]
) -> DataFrame:
    """Return each preview row's key as strings; a table with no preview gets a position 0 row."""
    records = []
    for report in reports:
        for position, row in list(enumerate(report.preview, start=1)) or [(0, {})]:
            values = [*map(row.get, report.key), None][:2]
            keys = [None if value is None else str(value) for value in values]
            records.append(
                (report.name, position, *keys, report.row_count, report.definition)
            )
    schema = {
        "table_name": "string",
        "preview_position": "int",
        "key_1": "string",
        "key_2": "string",
        "row_count": "bigint",
        "table_definition": "string",
    }
    return frame_from_records(spark, records, schema)
