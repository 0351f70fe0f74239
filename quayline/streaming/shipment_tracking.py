"""Track each shipment's current status, tolerating late, out-of-order and duplicate events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.operators.shaping import drop_nulls, fill_nulls, project
from quayline.schema.feeds import DEFAULT_STATUS, ROW_SEQ, get_feed_columns
from quayline.sources.store import Snapshot, Store
from quayline.streaming.runner import start_job

# These columns all come from a shipment's latest event.
LATEST_VALUES = (
    "order_id",
    "status",
    "shipping_carrier",
    "estimated_delivery_date",
    "actual_delivery_date",
)
FEED_INPUT = (ROW_SEQ, "shipment_id", "event_timestamp", *LATEST_VALUES)

TRACKING = "shipment_tracking"

_COLUMNS = {
    **get_feed_columns("shipment_id", *LATEST_VALUES),
    "first_event": "timestamp_ntz",
    "last_event": "timestamp_ntz",
    "ever_delayed": "boolean",
    ROW_SEQ: "bigint",
}

# Min and max aggregates are unaffected by event order and duplicates.
_TOTALS = {
    **{
        name: f"max_by({name}, (last_event, {ROW_SEQ}))"
        for name in (*LATEST_VALUES, ROW_SEQ)
    },
    "first_event": "min(first_event)",
    "last_event": "max(last_event)",
    "ever_delayed": "max(ever_delayed)",
}


def _upsert(events: DataFrame, release: Snapshot) -> Snapshot:
    agg_exprs = (F.expr(expr).alias(name) for name, expr in _TOTALS.items())
    updates_df = events.groupBy("shipment_id").agg(*agg_exprs).select(*_COLUMNS)
    staged = release.store.stage(TRACKING, updates_df)
    return release.with_appended({TRACKING: replace(staged, totals=_TOTALS)})


def start(feed: DataFrame, store: Store, interval: str | None = None) -> StreamingQuery:
    """Incrementally update ``shipment_tracking``, which has one row per shipment.

    Each batch appends partial aggregates per shipment without reading existing data. The store
    merges them on read, so the Spark query is stateless.
    """
    events = drop_nulls(project(feed, FEED_INPUT), ["shipment_id", "event_timestamp"])
    events = fill_nulls(events, "status", DEFAULT_STATUS)
    event_time = F.col("event_timestamp")
    events = events.withColumns(
        {
            "first_event": event_time,
            "last_event": event_time,
            "ever_delayed": F.col("status") == "delayed",
        }
    )
    return start_job(TRACKING, events, store, {TRACKING: _COLUMNS}, _upsert, interval)


def current_status(release: Snapshot) -> DataFrame:
    """Return the tracking table without its ``row_seq`` column."""
    return release.read(TRACKING).drop(ROW_SEQ)
