"""Streaming jobs that backfill from the data directory in batches, stopping after each batch.

The input is split into at least three batches, and into more if needed to limit each to about
``batch_bytes``. Only the columns that a job reads are written to the landing zone. Rerunning
with the same ``out_dir`` resumes the backfill.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayline.schema.rules import AUDIT_COLUMNS
from quayline.sources.files import Folder
from quayline.sources.inputs import FEED, REGISTER, Inputs, read_source
from quayline.sources.store import Snapshot, Store
from quayline.streaming import (
    carrier_delays,
    csv_ingest,
    demand_load,
    feed_validation,
    feedback,
    order_matching,
    reorder_alerts,
    shipment_tracking,
)
from quayline.streaming.backfill import LandingZone, backfill, estimate_delivery_count
from quayline.streaming.runner import (
    BATCH_BYTES,
    read_feed_stream,
    read_register_stream,
)
from quayline.workspace import resolve_output_folder


class _BackfillContext:
    """The inputs, store and landing zones for a single backfill run."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, batch_bytes: int
    ) -> None:
        self.spark, self.batch_bytes = spark, batch_bytes
        self.inputs = Inputs(spark, data_dir)
        self.folder = resolve_output_folder(spark, out_dir)
        self.store = Store(spark, f"{self.folder}/store")

    def deliveries(self, table: str) -> int:
        return estimate_delivery_count(
            Folder(self.spark, self.inputs.path(table)), self.batch_bytes
        )

    def inbox(self, table: str, columns: Sequence[str]) -> LandingZone:
        source_df = read_source(self.spark, self.inputs.path(table)).select(*columns)
        return LandingZone.of_rows(
            source_df, f"{self.folder}/{table}", self.deliveries(table)
        )

    def from_feed(
        self,
        columns: Sequence[str],
        start: Callable[[DataFrame, Store], StreamingQuery],
    ) -> Snapshot:
        landing_zone = self.inbox(FEED, columns)
        feed_stream = read_feed_stream(self.spark, landing_zone.path, batch_bytes=None)
        backfill(lambda: start(feed_stream, self.store), landing_zone)
        return self.store.current()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest raw CSV files as they arrive and return the ledger of line counts per file."""
    ctx = _BackfillContext(spark, data_dir, out_dir, batch_bytes)
    lines_df = ctx.inputs.raw_lines()
    num_deliveries = ctx.deliveries("csv_lines")
    landing_zone = LandingZone.of_files(lines_df, f"{ctx.folder}/files", num_deliveries)
    backfill(
        lambda: csv_ingest.start(landing_zone.path, ctx.store, batch_bytes=batch_bytes),
        landing_zone,
    )
    return ctx.store.current().read(csv_ingest.LEDGER)


def stream_feed_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate the feed stream, quarantine invalid rows and return the result for each row."""
    ctx = _BackfillContext(spark, data_dir, out_dir, batch_bytes)
    return feed_validation.get_validation_results(
        ctx.from_feed(["*"], feed_validation.start)
    )


def stream_demand_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Load the first streamed record per date and known SKU, and return the demand table."""
    ctx = _BackfillContext(spark, data_dir, out_dir, batch_bytes)
    job = demand_load
    ctx.inputs.copy_store(ctx.store.root, "product")
    return ctx.from_feed(job.FEED_INPUT, job.start).read(job.TABLE).drop(*AUDIT_COLUMNS)


def stream_shipment_tracking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Process the shipment event stream and return the current status of each shipment."""
    ctx = _BackfillContext(spark, data_dir, out_dir, batch_bytes)
    job = shipment_tracking
    return job.current_status(ctx.from_feed(job.FEED_INPUT, job.start))


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit one alert each time a warehouse's stock of a SKU falls to its reorder point."""
    ctx = _BackfillContext(spark, data_dir, out_dir, batch_bytes)
    job = reorder_alerts
    return ctx.from_feed(job.FEED_INPUT, job.start).read(job.ALERTS)


def stream_carrier_delays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute each carrier's shipment delay rate over sliding seven-day windows of the stream."""
    ctx = _BackfillContext(spark, data_dir, out_dir, batch_bytes)
    job = carrier_delays
    return ctx.from_feed(job.FEED_INPUT, job.start).read(job.WINDOWS)


def stream_order_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_days: int = 45,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join the order stream to the shipment events that follow within ``max_days``."""
    ctx = _BackfillContext(spark, data_dir, out_dir, batch_bytes)
    job = order_matching
    order_zone = ctx.inbox(REGISTER, job.REGISTER_INPUT)
    event_zone = ctx.inbox(FEED, job.FEED_INPUT)
    streams = read_register_stream(spark, order_zone.path, None), read_feed_stream(
        spark, event_zone.path, None
    )
    backfill(
        lambda: job.start(*streams, ctx.store, max_days=max_days),
        order_zone,
        event_zone,
    )
    return ctx.store.current().read(job.MATCHES)


def learning_feedback_loop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Learn from stored history and then the feed stream, and return the resulting decisions."""
    ctx = _BackfillContext(spark, data_dir, out_dir, batch_bytes)
    ctx.inputs.copy_store(ctx.store.root)
    return feedback.get_current_decisions(
        ctx.from_feed(feedback.FEED_INPUT, feedback.start)
    )
