"""Raise one alert each time a warehouse's stock of a SKU falls to its reorder point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.analytics.inventory import (
    WAREHOUSE_SKU_KEY,
    filter_valid_readings,
    stock_position,
)
from quayline.concurrency import run_concurrently
from quayline.operators.dedup import keep_last
from quayline.operators.ordering import (
    BLOCK,
    with_running_aggregates,
    running_max,
    with_blocks,
)
from quayline.schema.feeds import ROW_SEQ, get_feed_columns
from quayline.sources.store import Snapshot, Store
from quayline.streaming.runner import start_job
from quayline.streaming.state import UpsertTable

ALERTS = "reorder_alerts"

_QUANTITIES = ("stock_available", "in_transit_qty", "reorder_point")
FEED_INPUT = (ROW_SEQ, *WAREHOUSE_SKU_KEY, "date", *_QUANTITIES)

_READING = {
    ROW_SEQ: "bigint",
    **get_feed_columns(*WAREHOUSE_SKU_KEY, "date"),
    "stock_position": "bigint",
    "reorder_point": "bigint",
}
_NEWEST = UpsertTable(
    "_newest_stock_readings", _READING, key=WAREHOUSE_SKU_KEY, order=["date", ROW_SEQ]
)


def _generate_alerts(batch: DataFrame, release: Snapshot) -> Snapshot:
    """Detect drops to or below the reorder point and upsert the latest reading per warehouse/SKU.

    A reading is stale if one that arrived earlier has a later date. The effective reading is
    therefore the running maximum by date and ``row_seq``, which can be computed in parallel
    even if the whole batch is skewed to a single key.
    """
    state_df = _NEWEST.rows_for(release, batch)
    readings_df = state_df.withColumns(
        {BLOCK: F.lit(-1), "is_new": F.lit(False)}
    ).unionByName(with_blocks(batch, F.col(ROW_SEQ)).withColumn("is_new", F.lit(True)))
    is_low = F.col("stock_position") <= F.col("reorder_point")
    previous_reading = F.col("in_force")
    latest_reading_agg = running_max(F.struct("date", ROW_SEQ, is_low.alias("low")))
    with_previous_df = with_running_aggregates(
        readings_df, WAREHOUSE_SKU_KEY, [ROW_SEQ], in_force=latest_reading_agg
    )

    follows_sufficient_stock = (
        previous_reading["date"] <= F.col("date")
    ) & ~previous_reading["low"]
    alerts_df = with_previous_df.filter(
        F.col("is_new")
        & is_low
        & (previous_reading.isNull() | follows_sufficient_stock)
    )
    staged_alerts, draft = run_concurrently(
        release.store.spark,
        lambda: release.store.stage(ALERTS, alerts_df.select(*_READING)),
        lambda: _NEWEST.upsert(release, keep_last(batch, _NEWEST.key, _NEWEST.order)),
    )
    return draft.with_appended({ALERTS: staged_alerts})


def start(feed: DataFrame, store: Store, interval: str | None = None) -> StreamingQuery:
    """Append low-stock alerts to ``reorder_alerts``. Batches must arrive in ``row_seq`` order."""
    readings_df = filter_valid_readings(feed, *_QUANTITIES).withColumn(
        "stock_position", stock_position()
    )
    table_schemas = {ALERTS: _READING, _NEWEST.name: _NEWEST.empty.columns}
    return start_job(
        "reorder_alerts",
        readings_df.select(*_READING),
        store,
        table_schemas,
        _generate_alerts,
        interval,
    )
