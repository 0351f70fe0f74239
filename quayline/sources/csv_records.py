"""Read CSV files with headers in parallel, even when quoted fields contain line breaks.

Spark splits a CSV file only when ``multiLine`` is off; otherwise a single task reads the whole
file. This module always reads lines in splits, and treats a line as a record continuation if an odd
number of quotes precede it in its file. The text is never shuffled: each task merges the lines of
its own splits and receives only the remainder of any record that crosses a split boundary.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.frames import to_ddl
from quayline.functions.csv_text import (
    part_number,
    unescape_path,
    strip_carriage_return,
)
from quayline.operators.shaping import ColumnMismatchError
from quayline.workspace import checkpoint, with_fixed_partitions

log = logging.getLogger(__name__)

POSITION = "_position"

# Quotes are escaped by doubling. The default charToEscapeQuoteEscaping drops NUL characters.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or all files under a folder, into string columns named by the header.

    The first column, ``POSITION``, is a sort key that orders records by path and then by position
    in the file. All records from the same split are in the same partition.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
        **QUOTE_OPTIONS,
    )
    multiline_df = reader.csv(path, multiLine=True)
    if not multiline_df.columns:
        raise ColumnMismatchError(f"{path} has no header")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    position = _position(_split(F.col("_metadata")), F.monotonically_increasing_id())
    if lines.filter(_has_odd_quote_count() | _has_embedded_carriage_return()).isEmpty():
        return reader.csv(path, multiLine=False).select(position, "*")
    records = _assemble_records(lines)
    if records is None:
        log.warning(
            "%s has stray quotes or unlike headers, so one task reads each file", path
        )
        return multiline_df.select(position, "*")
    return _parse_records(records, multiline_df.columns)


def _split(metadata: Column) -> Column:
    path = unescape_path(metadata["file_path"])
    name = metadata["file_name"]
    part = part_number(name)
    # Sort Spark part files numerically, since part numbers can exceed their zero padding.
    stem = F.when(part.isNull(), path).otherwise(
        F.regexp_replace(path, "(/part-)[^/]*$", "$1")
    )
    file = F.struct(stem.alias("stem"), part.alias("part"), name)
    return F.struct(file.alias("file"), metadata["file_block_start"].alias("start"))


def _position(split: Column, row_id: Column) -> Column:
    return F.struct(split.alias("split"), row_id.alias("row_id")).alias(POSITION)


def _has_odd_quote_count() -> Column:
    return (
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    ) % 2 == 1


def _has_embedded_carriage_return() -> Column:
    return strip_carriage_return(F.col("value")).contains("\r")


def _is_blank() -> Column:
    return F.col("value").isin("", "\r")


def _assemble_records(text_df: DataFrame) -> DataFrame | None:
    """Assemble lines into data records, or return ``None`` for stray quotes or mismatched headers."""
    split_keys = ["file_path", "file_name", "file_block_start"]
    row_id = F.col("row_id")
    lines = text_df.select(
        *(f"_metadata.{name}" for name in split_keys), F.col("value").cast("binary")
    )
    lines = with_fixed_partitions(
        lines.withColumn("row_id", F.monotonically_increasing_id())
    )
    lines = lines.withColumn("value", F.col("value").cast("string"))
    splits = checkpoint(_summarize_splits(lines, split_keys))

    # A split's leading lines may continue a record from an earlier split. Excluding them and
    # closing the split's last record leaves balanced pairs of opening and closing lines.
    is_remainder = F.col("starts_open") & (
        row_id <= F.coalesce("first_odd_id", "last_id")
    )
    is_truncated = F.col("ends_open") & (row_id == F.col("last_id"))
    lines = lines.join(F.broadcast(splits), split_keys).withColumns(
        {
            "is_rest": is_remainder,
            "flips": ~is_remainder & (_has_odd_quote_count() != is_truncated),
        }
    )
    if _has_irregular_format(lines):
        return None

    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_block_start", row_id, "value"))
    )["value"]
    remainders = lines.filter("is_rest").groupBy(F.col("cut_off_id").alias("row_id"))
    remainders = remainders.agg(F.array_join(sorted_lines, "\n").alias("rest"))
    local_lines = lines.filter("NOT is_rest").join(
        F.broadcast(remainders), "row_id", "left"
    )
    merged_value = F.concat_ws("\n", "value", "rest").cast("binary").alias("value")
    records = _merge_lines_within_partitions(
        local_lines.select("first_id", row_id, "flips", merged_value)
    )
    records = records.join(F.broadcast(splits), "first_id")
    is_data = ~row_id.eqNullSafe(F.col("header_id")) & ~_is_blank()
    return records.filter(is_data).select(_position(F.col("split"), row_id), "value")


def _summarize_splits(lines: DataFrame, split_keys: Sequence[str]) -> DataFrame:
    """Return one row per split: whether it starts or ends mid-record, and its header row ID, if any.

    If a split starts mid-record, ``cut_off_id`` is the last line of the split where that record began.
    """
    row_id = F.col("row_id")
    odd_line_count = F.col("odd_lines")
    splits = lines.groupBy(*split_keys).agg(
        F.min(row_id).alias("first_id"),
        F.max(row_id).alias("last_id"),
        F.min(F.when(_has_odd_quote_count(), row_id)).alias("first_odd_id"),
        F.min(F.when(~_is_blank(), row_id)).alias("filled_id"),
        F.count_if(_has_odd_quote_count()).alias("odd_lines"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumns(
        {
            "split": _split(F.struct(*split_keys)),
            "starts_open": F.zeroifnull(F.sum(odd_line_count).over(preceding)) % 2 == 1,
            "ends_open": F.sum(odd_line_count).over(file_window) % 2 == 1,
            "header_id": F.when(
                F.count("filled_id").over(preceding) == 0, F.col("filled_id")
            ),
            "cut_off_id": F.last(
                F.when(odd_line_count > 0, F.col("last_id")), True
            ).over(preceding),
        }
    )


def _has_irregular_format(lines: DataFrame) -> bool:
    """Return whether the files have stray quotes or mismatched headers."""
    line = F.col("value")
    is_header = F.col("row_id").eqNullSafe(F.col("header_id"))

    def is_malformed(in_quotes: Column) -> Column:
        balanced = F.concat_ws(
            "",
            F.when(in_quotes, '"'),
            line,
            F.when(in_quotes != _has_odd_quote_count(), '"'),
        )
        needs_validation = F.when(in_quotes, line.contains('"')).otherwise(
            _has_odd_quote_count() | _has_embedded_carriage_return()
        )
        return needs_validation & (is_header | ~balanced.rlike(_RECORD_PATTERN))

    def select_errors_and_headers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        was_in_quotes = False
        for batch in batches:
            quote_toggles = batch["flips"].to_numpy(zero_copy_only=False)
            in_quotes = np.logical_xor.accumulate(
                np.append(was_in_quotes, quote_toggles)
            )
            was_in_quotes = in_quotes[-1]
            malformed = pc.if_else(
                pa.array(in_quotes[:-1]), batch["if_open"], batch["otherwise"]
            )
            checked_batch = pa.record_batch(
                {"stray": malformed, "header": batch["header"]}
            )
            yield checked_batch.filter(pc.or_(malformed, batch["header"].is_valid()))

    checks = lines.select(
        "flips",
        is_malformed(F.lit(True)).alias("if_open"),
        is_malformed(F.col("is_rest")).alias("otherwise"),
        F.when(is_header, strip_carriage_return(line)).cast("binary").alias("header"),
    ).mapInArrow(select_errors_and_headers, "stray boolean, header binary")
    return bool(
        checks.agg(F.bool_or("stray") | (F.min("header") != F.max("header"))).first()[0]
    )


def _merge_lines_within_partitions(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by each pair of ``flips`` flags, keeping the first line's IDs."""

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            in_quotes = np.logical_xor.accumulate(table["flips"].to_numpy())
            offsets = np.append(0, np.flatnonzero(~in_quotes) + 1).astype(np.int32)
            pending_batches = table.slice(offsets[-1]).to_batches()
            values = table["value"].combine_chunks()
            grouped = pa.ListArray.from_arrays(offsets, values)
            merged_values = pc.binary_join(grouped, pa.scalar(b"\n", values.type))
            ids = table.select(["first_id", "row_id"]).take(offsets[:-1])
            yield from ids.append_column("value", merged_values).to_batches()

    records = lines.mapInArrow(
        merge_lines, "first_id bigint, row_id bigint, value binary"
    )
    return records.withColumn("value", F.col("value").cast("string"))


def _parse_records(records: DataFrame, header: Sequence[str]) -> DataFrame:
    schema = to_ddl(dict.fromkeys(header, "string"))
    options = {"mode": "FAILFAST", **QUOTE_OPTIONS}
    fields = F.from_csv(strip_carriage_return(F.col("value")), schema, options)
    # Unlike selecting the struct's fields, a generator makes Spark parse each record once, in full.
    return records.select(POSITION, F.inline(F.array(fields)))
