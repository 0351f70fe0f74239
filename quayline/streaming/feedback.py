"""Update forecasts, buffers, route choices and vendor alerts from live data by online learning.

The ``quayline.learning.live_rates`` model is bootstrapped from the store's history. Each batch
adds previously unseen observations and writes only the affected series. Observations dated
implausibly far in the future are deferred until the feed's current day is close enough.

All decisions depend on the current day, so the ``decisions`` table is recomputed whenever the
feed advances to a new day. ``get_current_decisions`` computes them on demand.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.frames import union_all
from quayline.learning import live_rates
from quayline.operators.joins import lookup_join
from quayline.operators.pruning import DateRanges
from quayline.operators.shaping import conform_to_schema, copy_column
from quayline.schema.feeds import ROW_SEQ
from quayline.sources.store import OUTCOME, Snapshot, Store, StoredTable
from quayline.streaming.runner import start_job
from quayline.streaming.state import UpsertTable

log = logging.getLogger(__name__)

DECISIONS = "decisions"
OBSERVATIONS = "_seen_observations"
DEFERRED_OBSERVATIONS = "_rejected_observations"
MODEL = UpsertTable(
    "learned_rates",
    {**live_rates.MODEL_COLUMNS, "version": "int"},
    live_rates.SERIES_KEY,
    ["version"],
)

_DAILY_OBSERVATION_COUNTS = "_observations_per_day"

FEED_INPUT = tuple(live_rates.INPUT_COLUMNS)


def get_current_decisions(release: Snapshot) -> DataFrame:
    """Derive decisions from the snapshot's model state and inventory."""
    return live_rates.derive_decisions(MODEL.read(release), release.read("inventory"))


def _infer_current_day(daily_counts_df: DataFrame) -> int:
    return live_rates.estimate_current_day(dict(daily_counts_df.collect()))


def _split_due_and_future(
    release: Snapshot, incoming_table: StoredTable, current_day: int
) -> tuple[StoredTable, StoredTable]:
    """Split new and deferred observations, rewriting new ones only if some are not yet due."""
    store, spark = release.store, release.store.spark
    is_due = F.col("day") <= F.date_from_unix_date(
        F.lit(current_day + live_rates.MAX_DAYS_AHEAD)
    )
    due_folders = incoming_table.folders
    pending_folders = release.tables[DEFERRED_OBSERVATIONS].folders
    if not incoming_table.read(spark).filter(~is_due).isEmpty():
        due_folders, pending_folders = [], [*due_folders, *pending_folders]
    if not pending_folders:
        return incoming_table, release.tables[DEFERRED_OBSERVATIONS]
    pending_df = replace(incoming_table, folders=pending_folders).read(spark)
    classified_df = pending_df.withColumn(
        OUTCOME, F.when(is_due, "due").otherwise("early")
    )
    staged = store.stage_by_outcome(
        OBSERVATIONS, classified_df, ["due", "early"], sort_by=["day"]
    )
    if staged.counts["early"]:
        log.warning("%d observations are dated too far ahead", staged.counts["early"])
    return replace(
        incoming_table, folders=[*due_folders, *staged.table("due").folders]
    ), staged.table("early")


def _apply_observations(release: Snapshot, observations_df: DataFrame) -> Snapshot:
    """Stage new observations and the affected series, and refresh decisions if the day changed."""
    store, spark = release.store, release.store.spark
    incoming_table = store.stage(
        OBSERVATIONS, observations_df.sortWithinPartitions("day")
    )
    counts_df = release.read(_DAILY_OBSERVATION_COUNTS).union(
        incoming_table.read(spark).select(F.unix_date("day"), F.lit(1))
    )
    counts_table = store.stage(
        _DAILY_OBSERVATION_COUNTS,
        counts_df.groupBy("day").agg(F.sum("count").alias("count")),
    )
    current_day = _infer_current_day(counts_table.read(spark))
    due_table, deferred_table = _split_due_and_future(
        release, incoming_table, current_day
    )

    due_df = due_table.read(spark)
    model_updates_df = live_rates.update_model(
        due_df, MODEL.rows_for(release, due_df).drop("version")
    )
    draft = (
        MODEL.upsert(
            release, model_updates_df.withColumn("version", F.lit(release.number))
        )
        .with_appended({OBSERVATIONS: due_table})
        .with_tables(
            {
                DEFERRED_OBSERVATIONS: deferred_table,
                _DAILY_OBSERVATION_COUNTS: counts_table,
            }
        )
    )
    if DECISIONS in release.tables and current_day == _infer_current_day(
        release.read(_DAILY_OBSERVATION_COUNTS)
    ):
        return draft
    return draft.with_tables(
        {DECISIONS: store.stage(DECISIONS, get_current_decisions(draft))}
    )


def bootstrap_model(store: Store) -> None:
    """Initialize the model from the store's demand, orders and shipments, unless one exists."""
    snapshot = store.current()
    if MODEL.name in snapshot.tables:
        return
    orders_df = snapshot.read("purchase_order")
    promised_dates_df = orders_df.select(
        "po_id", "vendor_id", "po_date", "promised_delivery_date"
    )
    shipments_df = copy_column(snapshot.read("shipment"), "order_id", "po_id")
    history_df = union_all(
        conform_to_schema(df, live_rates.INPUT_COLUMNS, {ROW_SEQ: 0})
        for df in (
            snapshot.read("demand"),
            orders_df,
            lookup_join(shipments_df, promised_dates_df, ["po_id"]),
        )
    )
    observations_df = live_rates.deduplicate_observations(
        live_rates.extract_facts(history_df)
    )
    empty_tables = {
        MODEL.name: MODEL.empty,
        DEFERRED_OBSERVATIONS: StoredTable(dict(observations_df.dtypes)),
        _DAILY_OBSERVATION_COUNTS: StoredTable({"day": "int", "count": "bigint"}),
    }
    _apply_observations(snapshot.with_tables(empty_tables), observations_df).publish()


def _update_model(facts: DataFrame, release: Snapshot) -> Snapshot:
    date_ranges = DateRanges.of(facts, "day")
    if date_ranges is None:
        return release
    existing_df = (
        release.read(OBSERVATIONS)
        .unionByName(release.read(DEFERRED_OBSERVATIONS))
        .filter(date_ranges.covers("day"))
    )
    return _apply_observations(
        release, live_rates.deduplicate_observations(facts, existing_df)
    )


def start(feed: DataFrame, store: Store, interval: str | None = None) -> StreamingQuery:
    """Incrementally update ``learned_rates`` and ``decisions``, bootstrapping from store history."""
    bootstrap_model(store)
    return start_job(
        "feedback", live_rates.extract_facts(feed), store, {}, _update_model, interval
    )
