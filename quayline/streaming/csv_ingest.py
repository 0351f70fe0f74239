"""Ingest source CSV files as they land, parse them into typed rows and record them in a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayline.plans.ingest import raw_table_name, stage_lines, malformed_table_name
from quayline.schema.feeds import CSV_SOURCES
from quayline.sources.line_parser import LineParser
from quayline.sources.raw_files import from_scan, scan_lines
from quayline.sources.store import Snapshot, Store
from quayline.streaming.runner import BATCH_BYTES, build_file_stream_reader, start_job

LEDGER = "file_ledger"
QUARANTINE = malformed_table_name("lines")

LEDGER_COLUMNS = {
    "source_name": "string",
    "file_name": "string",
    "data_lines": "bigint",
    "empty_lines": "bigint",
    "rejected_lines": "bigint",
    "accepted_lines": "bigint",
    "absent_columns": "int",
}


def start(
    landing_folder: str,
    store: Store,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Ingest each file exactly once into ``raw_<source>``, the quarantine and ``file_ledger``."""
    parser = LineParser(CSV_SOURCES)

    def ingest_batch(batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        staged = stage_lines(store, from_scan(batch_df), parser)
        raw_tables = {
            raw_table_name(source): staged.typed(source) for source in CSV_SOURCES
        }
        ledger = store.stage(LEDGER, staged.ledger())
        return snapshot.with_appended(
            {**raw_tables, QUARANTINE: staged.quarantine(), LEDGER: ledger}
        )

    lines_df = scan_lines(
        build_file_stream_reader(store.spark, batch_bytes), landing_folder
    )
    return start_job(
        "csv_ingest", lines_df, store, {LEDGER: LEDGER_COLUMNS}, ingest_batch, interval
    )
