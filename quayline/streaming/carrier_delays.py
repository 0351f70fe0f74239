"""Compute each carrier's share of delayed shipments over sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.frames import union_labelled
from quayline.operators.joins import lookup_join
from quayline.operators.pruning import DateRanges
from quayline.operators.shaping import drop_nulls
from quayline.schema.feeds import ROW_SEQ, get_feed_columns
from quayline.sources.store import Snapshot, Store
from quayline.streaming.runner import start_job

WINDOWS = "carrier_delay_windows"

_SHIPMENT = ["shipping_carrier", "shipment_id"]
FEED_INPUT = (ROW_SEQ, *_SHIPMENT, "event_timestamp", "status")

_SEEN = "_seen_shipment_days"
_COUNTS = ("shipments", "delayed_shipments")
_TABLES = {
    _SEEN: {**get_feed_columns(*_SHIPMENT), "day": "date", "delayed": "boolean"},
    WINDOWS: {
        "shipping_carrier": "string",
        "window_start": "date",
        **dict.fromkeys(_COUNTS, "bigint"),
        "delayed_share": "double",
    },
}


def _compute_window_increments(
    earlier: DataFrame, arrived: DataFrame, window_days: int
) -> DataFrame:
    """Return 0/1 increments per shipment and window for newly seen and newly delayed shipments."""
    already_counted = F.col("sighting") == "earlier"
    is_delayed = F.col("delayed")
    newly_seen = ~F.bool_or(already_counted)
    newly_delayed = F.bool_or(is_delayed) & ~F.bool_or(is_delayed & already_counted)
    window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")
    # Shuffle before exploding into windows, while there is one row per shipment, day and batch.
    return (
        union_labelled({"earlier": earlier, "arrived": arrived}, "sighting")
        .repartition(*_SHIPMENT)
        .withColumn("window_start", F.explode(window_starts))
        .groupBy(*_SHIPMENT, "window_start")
        .agg(
            newly_seen.cast("bigint").alias("shipments"),
            newly_delayed.cast("bigint").alias("delayed_shipments"),
        )
    )


def start(
    feed: DataFrame, store: Store, interval: str | None = None, window_days: int = 7
) -> StreamingQuery:
    """Incrementally update ``carrier_delay_windows``, with a window starting every midnight.

    Distinct counts are exact. Each batch looks up its shipments' history on nearby days and adds
    only what a window has not yet counted, however late the data arrives.
    """

    def update_windows(batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        date_ranges = DateRanges.of(batch_df, "day")
        if date_ranges is None:
            return snapshot
        shipment_days_df = batch_df.groupBy(*_SHIPMENT, "day").agg(
            F.bool_or("delayed").alias("delayed")
        )
        staged = store.stage(_SEEN, shipment_days_df.sortWithinPartitions("day"))
        incoming_df = staged.read(store.spark)
        history_df = snapshot.read(_SEEN).filter(
            date_ranges.covers("day", window_days - 1)
        )
        matched_history_df = lookup_join(
            history_df, incoming_df.select(*_SHIPMENT), _SHIPMENT, "left_semi"
        )

        windows_df = (
            snapshot.read(WINDOWS)
            .unionByName(
                _compute_window_increments(
                    matched_history_df, incoming_df, window_days
                ),
                allowMissingColumns=True,
            )
            .groupBy("shipping_carrier", "window_start")
            .agg(*(F.sum(name).alias(name) for name in _COUNTS))
            .withColumn(
                "delayed_share", F.col("delayed_shipments") / F.col("shipments")
            )
        )
        draft = snapshot.with_appended({_SEEN: staged})
        return draft.with_tables({WINDOWS: store.stage(WINDOWS, windows_df)})

    events_df = drop_nulls(feed, [*_SHIPMENT, "event_timestamp"]).select(
        *_SHIPMENT,
        F.to_date("event_timestamp").alias("day"),
        F.col("status").eqNullSafe("delayed").alias("delayed"),
    )
    return start_job(
        "carrier_delays", events_df, store, _TABLES, update_windows, interval
    )
