"""Join a stream of orders to a stream of shipment events, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.frames import union_labelled
from quayline.functions.dates import calendar_days
from quayline.operators.joins import lookup_join
from quayline.operators.pruning import DateRanges
from quayline.operators.shaping import drop_nulls
from quayline.schema.feeds import ROW_SEQ, get_feed_columns
from quayline.sources.store import OUTCOME, Snapshot, Store
from quayline.streaming.runner import start_job

MATCHES = "order_matches"

FEED_INPUT = (ROW_SEQ, "order_id", "shipment_id", "event_timestamp")
REGISTER_INPUT = (ROW_SEQ, "po_id", "po_date")

# Both sides of the join share one schema. ``day`` is the order date or the event date.
_SIGHTING = {
    "po_id": "string",
    "day": "date",
    **get_feed_columns("shipment_id", "event_timestamp"),
}
_SEEN = {"order": "_seen_orders", "event": "_seen_order_events"}
_TABLES = {
    **dict.fromkeys(_SEEN.values(), _SIGHTING),
    MATCHES: {
        **get_feed_columns("po_id", "po_date", "shipment_id", "event_timestamp"),
        "days_since_order": "bigint",
    },
}


def _join_orders_to_events(
    orders: DataFrame, events: DataFrame, max_days: int
) -> DataFrame:
    """Run a binned range join, exploding each order into the one or two date bins it spans."""

    def date_bin(offset_days: int) -> Column:
        return F.floor((F.unix_date("day") + offset_days) / (max_days + 1))

    order_bins = F.explode(F.sequence(date_bin(0), date_bin(max_days))).alias("period")
    binned_orders_df = orders.select("po_id", F.col("day").alias("po_date"), order_bins)
    return (
        lookup_join(
            events.withColumn("period", date_bin(0)),
            binned_orders_df,
            ["po_id", "period"],
            "inner",
        )
        .withColumn("days_since_order", calendar_days("po_date", "day"))
        .filter(F.col("days_since_order").between(0, max_days))
        .select(*_TABLES[MATCHES])
    )


def _union_orders_and_events(register: DataFrame, feed: DataFrame) -> DataFrame:
    orders_df = drop_nulls(register, ["po_id", "po_date"]).select(
        "po_id", F.col("po_date").alias("day")
    )
    events_df = drop_nulls(feed, ["order_id", "shipment_id", "event_timestamp"]).select(
        F.col("order_id").alias("po_id"),
        F.to_date("event_timestamp").alias("day"),
        "shipment_id",
        "event_timestamp",
    )
    return union_labelled({"order": orders_df, "event": events_df}, OUTCOME)


def start(
    register: DataFrame,
    feed: DataFrame,
    store: Store,
    interval: str | None = None,
    max_days: int = 45,
) -> StreamingQuery:
    """Append each event dated 0 to ``max_days`` days after its order to ``order_matches``.

    Each batch is first deduplicated against stored orders and events. New orders are then joined
    to all events, and new events to existing orders, so every match is emitted exactly once.
    """

    def match_batch(batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        date_ranges = DateRanges.of(batch_df, "day")
        if date_ranges is None:
            return snapshot
        existing_orders_df, existing_events_df = (
            snapshot.read(name).filter(date_ranges.covers("day", max_days))
            for name in _SEEN.values()
        )
        existing_df = existing_orders_df.union(existing_events_df).filter(
            date_ranges.covers("day")
        )
        new_df = lookup_join(
            batch_df.distinct(),
            existing_df,
            list(_SIGHTING),
            "left_anti",
            match_nulls=True,
        )
        staged = store.stage_by_outcome("sightings", new_df, _SEEN, sort_by=["day"])
        additions = {name: staged.table(side) for side, name in _SEEN.items()}

        new_orders_df, new_events_df = (
            table.read(store.spark) for table in additions.values()
        )
        matches_df = _join_orders_to_events(
            new_orders_df, existing_events_df.unionByName(new_events_df), max_days
        ).union(_join_orders_to_events(existing_orders_df, new_events_df, max_days))
        return snapshot.with_appended(
            {**additions, MATCHES: store.stage(MATCHES, matches_df)}
        )

    return start_job(
        "order_matching",
        _union_orders_and_events(register, feed),
        store,
        _TABLES,
        match_batch,
        interval,
    )
