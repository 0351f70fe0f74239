"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quayline.frames import ColumnTypes, to_ddl
from quayline.operators.shaping import nan_to_null
from quayline.schema.feeds import FEED_COLUMNS, REGISTER_COLUMNS, ROW_SEQ
from quayline.sources.store import Snapshot, Store, StoredTable
from quayline.streaming.state import compact_small_folders

# Stages a batch's changes and returns the draft snapshot that includes them.
BatchStep = Callable[[DataFrame, Snapshot], Snapshot]

BATCH_BYTES = 64 << 30


def build_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = BATCH_BYTES
) -> DataStreamReader:
    """Build a file stream reader that lifts Spark's default one-week ``maxFileAge`` limit.

    Each batch reads the oldest files up to ``batch_bytes``, and always at least one file. With
    ``None`` it reads all available files, for sources that already limit their delivery size.
    """
    limit_options = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return spark.readStream.options(maxFileAge="36500d", **limit_options)


def _read_parquet_stream(
    reader: DataStreamReader, folder: str, columns: ColumnTypes
) -> DataFrame:
    reader = reader.schema(to_ddl({ROW_SEQ: "bigint", **columns}))
    return nan_to_null(reader.parquet(folder, recursiveFileLookup=True))


def read_feed_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream feed rows from the Parquet files in a landing folder."""
    return _read_parquet_stream(
        build_file_stream_reader(spark, batch_bytes), folder, FEED_COLUMNS
    )


def read_register_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream order register rows from the Parquet files in a landing folder."""
    return _read_parquet_stream(
        build_file_stream_reader(spark, batch_bytes), folder, REGISTER_COLUMNS
    )


def start_job(
    name: str,
    stream_df: DataFrame,
    store: Store,
    table_schemas: Mapping[str, ColumnTypes],
    process_batch: BatchStep,
    interval: str | None = None,
) -> StreamingQuery:
    """Create any missing tables and start a query that applies ``process_batch`` to each batch.

    The batch ID is committed atomically with the batch's changes, so a batch that Spark replays
    after a crash is not written twice. The query triggers every ``interval`` (such as
    ``"1 minute"``) or, if none is given, processes all available data and stops.
    """
    snapshot = store.current()
    missing_tables = {
        table_name: StoredTable(table_schemas[table_name])
        for table_name in table_schemas
        if table_name not in snapshot.tables
    }
    if missing_tables:
        snapshot.with_tables(missing_tables).publish(created=list(missing_tables))

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_snapshot = store.current()
        if current_snapshot.progress.get(name, -1) < batch_id:
            draft = process_batch(batch_df, current_snapshot)
            for table_name, table in draft.tables.items():
                if table != current_snapshot.tables.get(table_name):
                    draft = compact_small_folders(draft, table_name)
            draft.with_progress(name, batch_id).publish()

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
