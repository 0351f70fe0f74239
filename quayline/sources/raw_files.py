"""Read source CSV files as numbered lines, keeping each file's own header.

In a landing folder, a file is either ``<source>/<file name>`` or a sequence of part files named
``source_name=<source>/file_name=<file name>/part-*``. Files are read as splittable text, so even
a single very large file is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quayline.functions.columns import aliased
from quayline.functions.csv_text import (
    part_number,
    split_fields,
    unescape_path,
    strip_carriage_return,
)
from quayline.operators.ordering import BLOCK, with_blocks
from quayline.workspace import checkpoint

FILE_KEY = ["source_name", "file_name"]

# Broadcast the chunk metadata of scanned files up to this measured size to avoid shuffling lines.
MAX_BROADCAST_BYTES = 16 << 20

# Captures the end of a path: source folder, file folder (multipart files only) and base name.
_PATH_PATTERN = r"/(?:source_name=)?([^/]*)/(?:file_name=([^/]*)/)?([^/]*)$"
# The placeholder Spark writes in a directory name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class RawFiles:
    """Files split into chunks of bounded size, so no task has to process a whole file.

    Attributes:
        lines: One row per ``line``, with its chunk key (``piece``) and a ``line_id`` that is
            consecutive within the chunk.
        pieces: One row per chunk, with its file key, the file's ``header`` fields (empty if their
            quoting is malformed), its ``first_id`` and its line offset in the file (``lines_before``).
        join_hint: Strategy for joining chunk metadata to lines. Without a hint, Spark may broadcast
            highly compressed lines and then parse them all in a single task.
    """

    lines: DataFrame
    pieces: DataFrame
    join_hint: str = "shuffle_hash"

    def of_sources(self, source_names: Collection[str]) -> RawFiles:
        """Filter to files from the given sources."""
        return replace(
            self, pieces=self.pieces.filter(F.col("source_name").isin(*source_names))
        )

    def headers(self) -> DataFrame:
        """Return one row per file with its ``header``."""
        return self.pieces.filter(F.col("lines_before") == 0).select(
            *FILE_KEY, "header"
        )

    def data_lines(self, **file_columns: Column) -> DataFrame:
        """Return non-header lines with their file key and ``line_number`` (the header is line 1).

        ``file_columns`` adds columns derived from the file's name and ``header``. They are computed
        once per chunk rather than once per line.
        """
        offset = (F.col("lines_before") - F.col("first_id") + 1).alias("shift")
        chunks = self.pieces.select("piece", *FILE_KEY, offset, *aliased(file_columns))
        joined_df = self.lines.join(chunks.hint(self.join_hint), "piece")
        line_number = (F.col("line_id") + F.col("shift")).alias("line_number")
        lines = joined_df.select(*FILE_KEY, line_number, "line", *file_columns)
        return lines.filter(F.col("line_number") > 1)


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    return lines.groupBy("piece").agg(
        F.count("*").alias("size"),
        F.min("line_id").alias("first_id"),
        F.min_by("line", "line_id").alias("first_line"),
    )


def _add_headers_and_offsets(chunks: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add the file header and line offset to chunk summaries, which must include ``FILE_KEY``."""
    file_window = Window.partitionBy(*FILE_KEY).orderBy(*order_by)
    with_offsets = chunks.withColumns(
        {
            "lines_before": F.sum("size").over(file_window) - F.col("size"),
            "first_line": F.first("first_line").over(file_window),
        }
    )
    return with_offsets.withColumn(
        "header", F.coalesce(split_fields(F.col("first_line")), F.array())
    )


def from_archive(archive: DataFrame) -> RawFiles:
    """Build ``RawFiles`` from an archive table with one row per line, ordered by ``line_seq``."""
    blocks_df = with_blocks(archive, F.col("line_seq"))
    lines = blocks_df.select(
        F.struct(*FILE_KEY, BLOCK).alias("piece"), "line_seq", "line"
    )
    chunk_window = Window.partitionBy("piece").orderBy("line_seq")
    lines = lines.select(
        "piece", F.row_number().over(chunk_window).alias("line_id"), "line"
    )
    chunks = _summarize_chunks(lines).select("*", "piece.*")
    return RawFiles(lines, _add_headers_and_offsets(chunks, BLOCK))


def write_landing_files(
    archive: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write archived lines to a new landing folder, partitioned by ``partition_by``, then by file."""
    partition_columns = [*partition_by, *FILE_KEY]
    sorted_df = archive.orderBy(*partition_columns, "line_seq").select(
        *partition_columns, "line"
    )
    sorted_df.write.partitionBy(*partition_columns).text(folder, lineSep="\r\n")


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Scan a landing folder in batch or streaming mode, producing the input for ``from_scan``.

    Lines end in LF or CRLF. A carriage return anywhere else is preserved as data.
    """
    text_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    split = F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    return text_df.select(
        split.alias("piece"), strip_carriage_return(F.col("value")).alias("line")
    )


def _decode_partition_value(value: Column) -> Column:
    return F.when(value == _HIVE_DEFAULT_PARTITION, "").otherwise(unescape_path(value))


def from_scan(scanned_df: DataFrame) -> RawFiles:
    """Build ``RawFiles`` from a landing folder scan, with one chunk per file split.

    A task reads each split's lines in order and assigns consecutive IDs. The IDs are checkpointed
    because Spark may compute different splits when it rescans on other executors.
    """
    lines = checkpoint(
        scanned_df.withColumn("line_id", F.monotonically_increasing_id())
    )
    source, parts_folder, base_name = (
        unescape_path(F.regexp_extract("piece.path", _PATH_PATTERN, group))
        for group in (1, 2, 3)
    )
    is_multipart = parts_folder != ""
    chunks = _summarize_chunks(lines).withColumns(
        {
            "source_name": F.when(
                is_multipart, _decode_partition_value(source)
            ).otherwise(source),
            "file_name": F.when(
                is_multipart, _decode_partition_value(parts_folder)
            ).otherwise(base_name),
            "part": part_number(base_name),
        }
    )
    chunks = checkpoint(_add_headers_and_offsets(chunks, "part", "piece"))
    size_bytes = (
        chunks.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return RawFiles(
        lines,
        chunks,
        "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash",
    )


def read_landing_folder(spark: SparkSession, folder: str) -> RawFiles:
    """Read all files in a landing folder."""
    return from_scan(scan_lines(spark.read, folder))
