"""Read source datasets and the previous load's tables from a data folder."""

from __future__ import annotations

import re
from functools import cached_property
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from quayline.concurrency import parallel_map
from quayline.frames import ColumnTypes, to_ddl
from quayline.operators.shaping import nan_to_null
from quayline.schema.tables import TABLES
from quayline.sources.csv_files import read_csv, materialize_with_row_numbers
from quayline.sources.files import Folder
from quayline.sources.store import Snapshot, Store, StoredTable

FEED = "supply_feed"
REGISTER = "po_register"
SKU_SHEET = "sku_sheet"

_STORED_FILE = re.compile(r"stored_(.+)\.parquet")

RAW_LINE_COLUMNS = {
    "line_seq": "bigint",
    "source_name": "string",
    "file_name": "string",
    "line": "string",
}


def read_source(
    spark: SparkSession,
    path: str,
    csv_types: ColumnTypes | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Read a source file or folder, detecting whether it is Parquet or CSV with a header.

    Only columns present in the files are returned, so jobs can detect when a sender omits one.
    CSV rows are numbered in file order as ``row_seq``; see ``read_csv`` for the other arguments.
    """
    if path.rstrip("/").endswith(".parquet") or _contains_parquet(spark, path):
        return nan_to_null(spark.read.parquet(path))
    return materialize_with_row_numbers(
        read_csv(spark, path, csv_types, date_pattern=date_pattern)
    )


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return any(Folder(spark, unquote(file)).starts_with(b"PAR1") for file in files[:1])


class Inputs:
    """A read-only input data folder.

    Each source is stored as ``<name>.parquet``. Tables from the previous load are either in a store
    under the ``store`` subfolder or exported individually as ``stored_<table>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the Parquet path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def feed(self) -> DataFrame:
        """Read the wide operational feed."""
        return read_source(self.spark, self.path(FEED))

    def register(self) -> DataFrame:
        """Read the purchase order register."""
        return read_source(self.spark, self.path(REGISTER))

    def sku_sheet(self) -> DataFrame:
        """Read the raw product sheet."""
        return read_source(self.spark, self.path(SKU_SHEET))

    def warehouse_sites(self) -> DataFrame:
        """Read the warehouse locations. Corrections appear as later rows."""
        return read_source(self.spark, self.path("warehouse_sites"))

    def raw_lines(self) -> DataFrame:
        """Read the archive of source CSV files, one row per line."""
        return self.spark.read.schema(to_ddl(RAW_LINE_COLUMNS)).parquet(
            self.path("csv_lines")
        )

    @cached_property
    def _stored_tables(self) -> dict[str, StoredTable]:
        exported = {
            name: StoredTable(spec.stored_columns, [self.path(f"stored_{name}")])
            for name, spec in TABLES.items()
        }
        return {
            **exported,
            **Store(self.spark, f"{self.folder}/store").current().tables,
        }

    def stored(self, name: str, prefilter: Column | None = None) -> DataFrame:
        """Read a stored table as of the previous load; see ``StoredTable.read``."""
        return self._stored_tables[name].read(self.spark, prefilter)

    def discover_store(self) -> Snapshot:
        """Return a snapshot of the stored tables found in the folder, with their actual schemas.

        A table whose files cannot be read is listed with an empty schema.
        """
        matches = (
            _STORED_FILE.fullmatch(name)
            for name in Folder(self.spark, self.folder).names()
        )
        paths = {match[1]: f"{self.folder}/{match[0]}" for match in matches if match}

        def describe_table(path: str) -> StoredTable:
            try:
                return StoredTable(dict(self.spark.read.parquet(path).dtypes), [path])
            except (PySparkException, Py4JJavaError):
                return StoredTable({}, [path])

        exported = dict(
            zip(paths, parallel_map(self.spark, describe_table, paths.values()))
        )
        snapshot = Store(self.spark, f"{self.folder}/store").current()
        return snapshot.with_tables(exported | dict(snapshot.tables))

    def copy_store(self, root: str, *table_names: str) -> Store:
        """Open the store at ``root``, initializing a new one as a shallow clone of the stored tables.

        The clone shares their data files. Store files are immutable, so the originals are safe and
        cloning time is independent of data size. All seven tables are cloned by default.
        """
        store = Store(self.spark, root)
        if not store.exists():
            store.attach(
                {name: self._stored_tables[name] for name in table_names or TABLES}
            )
        return store
