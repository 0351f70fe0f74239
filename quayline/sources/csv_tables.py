"""Write named CSV tables with headers losslessly and read them back in row order.

A table named ``x`` is written as ``x/part-*.csv``, where any CSV reader sees exactly the rows of
the last complete write. A new version is staged in ``_editions/x`` and then swapped with the
previous one, which is archived there. An interrupted run therefore never mixes old and new rows,
and nothing is deleted. External tables can also be read from ``x.csv``, ``x.csv.gz`` or ``x/``.
"""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from quayline.frames import ColumnTypes, to_ddl, frame_from_records
from quayline.functions.csv_text import part_number
from quayline.operators.ordering import sort_rows
from quayline.schema.feeds import ROW_SEQ
from quayline.sources.csv_files import read_csv
from quayline.sources.csv_records import QUOTE_OPTIONS
from quayline.sources.files import Folder
from quayline.workspace import materialize

log = logging.getLogger(__name__)

VERSIONS_DIR = "_editions"

# Stores the schema and row count. Written last, so it also marks a version as complete.
VERSION_METADATA_FILE = "_edition.json"

_CSV_OPTIONS = {"header": True, "lineSep": "\n", **QUOTE_OPTIONS}

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_ID_BITS = 33

# Values may contain line breaks, so files are not splittable. This limits each to tens of megabytes.
FIELDS_PER_FILE = 2_000_000

_SPLIT = "_split"


class IncompleteTableError(RuntimeError):
    """Raised when an interrupted write has left a CSV table present but unusable."""


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=FIELDS_PER_FILE // len(df.columns),
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _parse_file_counter(name: str) -> int:
    """Return the per-task file counter from a name like ``part-00012-...-c003.csv``."""
    match = re.search(r"[-.]c(\d+)\.csv$", name)
    return int(match[1]) if match else 0


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> int:
    """Write a new folder of size-limited CSV files with headers and return the row count.

    Rows are globally sorted by the ``order_by`` columns, which are dropped from the output.
    Reading the files in sequence restores the order.
    """
    if order_by:
        df = sort_rows(df, order_by).drop(*order_by)
    observation = Observation()
    _build_csv_writer(df.observe(observation, F.count("*").alias("written"))).csv(path)
    return observation.get["written"]


def _write_in_scan_order(scanned_df: DataFrame, folder: Folder, name: str) -> int:
    """Write each split without a shuffle, then renumber the output files in split order.

    The ``name`` folder is created only after all rows have been read.
    """
    staging_dir = f"{VERSIONS_DIR}/splits-{uuid.uuid4().hex}"
    split = F.col(ROW_SEQ)["split"]
    observation = Observation()
    split_hashes = F.sort_array(F.collect_set(F.struct(split, _SPLIT)))[_SPLIT]
    df = scanned_df.withColumn(_SPLIT, F.xxhash64(split))
    df = df.observe(
        observation, F.count("*").alias("written"), split_hashes.alias("splits")
    )
    df = df.withColumn(ROW_SEQ, F.col(ROW_SEQ)["row_id"]).sortWithinPartitions(
        _SPLIT, ROW_SEQ
    )
    _build_csv_writer(df.drop(ROW_SEQ)).partitionBy(_SPLIT).csv(
        folder.subfolder(staging_dir).path
    )

    metrics = observation.get
    files = [
        f"{partition_dir}/{file}"
        for partition_dir in (
            f"{staging_dir}/{_SPLIT}={key}" for key in metrics["splits"]
        )
        for file in sorted(
            folder.subfolder(partition_dir).names(), key=_parse_file_counter
        )
    ]
    if not files:
        return write_csv(scanned_df.drop(ROW_SEQ).limit(0), folder.subfolder(name).path)
    folder.subfolder(name).create()
    for index, file in enumerate(files):
        folder.rename(file, f"{name}/part-{index:09d}-c000.csv")
    return metrics["written"]


def _read_csv_output(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    """Read the output of ``write_csv``, treating ``NA`` and empty strings as values, not nulls."""
    reader = spark.read.schema(to_ddl(schema)).options(
        **_CSV_OPTIONS,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        # Spark's default, the empty string, would also read quoted empty fields as null.
        nullValue=uuid.uuid4().hex,
    )
    df = reader.csv(path)
    if ROW_SEQ in schema:
        return df
    name = F.col("_metadata.file_name")
    files = df.inputFiles()
    file_index = part_number(name)
    files_per_task = 1 + max(map(_parse_file_counter, files), default=0)
    if files_per_task > 1:
        counter = F.substring_index(F.substring_index(name, "-c", -1), ".", 1).cast(
            "bigint"
        )
        file_index = file_index * files_per_task + counter
    row_id = F.monotonically_increasing_id().bitwiseAND(2**_ROW_ID_BITS - 1)
    return df.select(
        (F.shiftleft(file_index, _ROW_ID_BITS) + row_id).alias(ROW_SEQ), "*"
    )


def with_record_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add 1-based record numbers, in file order, to a table this module wrote without ``row_seq``.

    On read, each file's rows get consecutive ``row_seq`` values, so a per-file offset numbers them
    without a sort. The input must be unfiltered.
    """
    indexed_df = materialize(df).withColumn(
        "_file", F.shiftright(ROW_SEQ, _ROW_ID_BITS)
    )
    file_stats = indexed_df.groupBy("_file").agg(F.min(ROW_SEQ), F.count("*")).collect()
    offsets, next_number = [], 1
    for file_index, first_seq, row_count in sorted(file_stats):
        offsets.append((file_index, next_number - first_seq))
        next_number += row_count
    offsets_df = frame_from_records(
        df.sparkSession, offsets, {"_file": "bigint", "_shift": "bigint"}
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_file")
    return joined_df.withColumn(name, F.col(ROW_SEQ) + F.col("_shift")).drop(
        "_file", "_shift"
    )


def read_if_present(
    location: Folder, column_types: ColumnTypes | None = None
) -> DataFrame | None:
    """Read a CSV file or folder with its row order in ``row_seq``, or return ``None`` if missing.

    ``column_types`` overrides types by column name. Other columns keep the type they were written
    with or, for external files, the type assigned by ``read_csv``.
    """
    if not location.holds():
        return None
    if location.is_file() or not location.holds(VERSION_METADATA_FILE):
        return read_csv(location.spark, location.path, column_types)
    stored_schema = location.read_json(VERSION_METADATA_FILE)["columns"]
    schema = {
        column: (column_types or {}).get(column, dtype)
        for column, dtype in stored_schema.items()
    }
    return _read_csv_output(location.spark, location.path, schema)


class CsvFolder:
    """A folder of named CSV tables, such as the extracts of one run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def overwrite(self, name: str, df: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Overwrite the table with ``df``, creating folders as needed, and return the row count.

        Raises ``FileExistsError`` rather than replace a path that this class did not write.
        """
        schema = {
            column: dtype for column, dtype in df.dtypes if column not in order_by
        }
        return self._replace(
            name, schema, lambda dest: write_csv(df, f"{self.path}/{dest}", order_by)
        )

    def overwrite_as_scanned(self, name: str, scanned_df: DataFrame) -> int:
        """Overwrite the table in the ``row_seq`` order from ``read_csv``, without a shuffle.

        The input must not have been repartitioned since it was read.
        """
        schema = {
            column: dtype for column, dtype in scanned_df.dtypes if column != ROW_SEQ
        }
        return self._replace(
            name,
            schema,
            lambda dest: _write_in_scan_order(scanned_df, self._folder, dest),
        )

    def _replace(
        self, name: str, schema: ColumnTypes, write: Callable[[str], int]
    ) -> int:
        folder = self._folder
        versions_dir = f"{VERSIONS_DIR}/{name}"
        if folder.holds(name) and not folder.holds(f"{name}/{VERSION_METADATA_FILE}"):
            raise FileExistsError(
                f"{self.path}/{name} is in the way, and is no table of ours"
            )
        staging_dir = f"{versions_dir}/draft-{uuid.uuid4().hex}"
        row_count = write(staging_dir)
        folder.subfolder(staging_dir).add_json(
            VERSION_METADATA_FILE, {"columns": schema, "rows": row_count}
        )
        if folder.holds(name):
            folder.rename(name, f"{versions_dir}/replaced-{time.time_ns()}")
        folder.rename(staging_dir, name)
        log.info("Wrote %d rows to %s/%s", row_count, self.path, name)
        return row_count

    def read_optional(
        self, name: str, column_types: ColumnTypes | None = None
    ) -> DataFrame | None:
        """Read the table with ``read_if_present``, or warn and return ``None`` if it is missing."""
        if not self._folder.holds(name) and self._folder.holds(
            f"{VERSIONS_DIR}/{name}"
        ):
            raise IncompleteTableError(
                f"The last write of {self.path}/{name} did not finish"
            )
        for candidate in (name, f"{name}.csv", f"{name}.csv.gz"):
            if (
                df := read_if_present(self._folder.subfolder(candidate), column_types)
            ) is not None:
                return df
        log.warning("%s holds no table named %s", self.path, name)
        return None

    def read(self, name: str, column_types: ColumnTypes | None = None) -> DataFrame:
        """Read the table, raising ``FileNotFoundError`` if it is missing."""
        df = self.read_optional(name, column_types)
        if df is None:
            raise FileNotFoundError(f"{self.path} holds no table named {name}")
        return df
