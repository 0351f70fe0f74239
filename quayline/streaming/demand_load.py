"""Incrementally load a demand table from the live feed, keeping only the first row per key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayline.operators.integrity import VIOLATED_RULES
from quayline.operators.joins import lookup_join
from quayline.operators.pruning import DateRanges
from quayline.operators.shaping import drop_nulls, project
from quayline.plans.staging import (
    LOADED,
    deduplicate_and_validate,
    quarantine_table_name,
    stage_validated_rows,
)
from quayline.schema.feeds import ROW_SEQ
from quayline.schema.rules import AUDIT_COLUMNS
from quayline.schema.tables import DEMAND
from quayline.sources.store import Snapshot, Store
from quayline.streaming.runner import start_job

TABLE = "live_demand"
QUARANTINE = quarantine_table_name(TABLE)

FEED_INPUT = (ROW_SEQ, *DEMAND.columns)

_TABLES = {
    TABLE: {**DEMAND.columns, ROW_SEQ: "bigint", **AUDIT_COLUMNS},
    QUARANTINE: {ROW_SEQ: "bigint", **DEMAND.columns, VIOLATED_RULES: "string"},
}
# Rows for unknown products are dropped rather than quarantined.
_SPEC = replace(DEMAND, name=TABLE, foreign_keys=())


def _load_batch(batch: DataFrame, release: Snapshot) -> Snapshot:
    date_ranges = DateRanges.of(batch, "date")
    if date_ranges is None:
        return release
    deduplicated_df = deduplicate_and_validate(batch, _SPEC, release)
    products_df = release.read("product")
    matched_df = lookup_join(
        deduplicated_df, products_df.select("sku_id"), ["sku_id"], "left_semi"
    )
    loaded_keys_df, rejected_keys_df = (
        release.read(name).select(*DEMAND.key) for name in _TABLES
    )
    processed_keys_df = loaded_keys_df.union(rejected_keys_df).filter(
        date_ranges.covers("date")
    )
    staged = stage_validated_rows(
        release.store,
        _SPEC,
        lookup_join(matched_df, processed_keys_df, DEMAND.key, "left_anti"),
    )
    loaded_table = staged.output.table(LOADED, columns=_TABLES[TABLE])
    return release.with_appended({TABLE: loaded_table, QUARANTINE: staged.quarantine()})


def start(feed: DataFrame, store: Store, interval: str | None = None) -> StreamingQuery:
    """Append the first reading per day and SKU, for SKUs in the store's ``product`` table.

    Batches must arrive in ``row_seq`` order. The quarantine table also serves as deduplication
    state: a key whose first row was rejected is never loaded.
    """
    readings_df = drop_nulls(project(feed, FEED_INPUT), DEMAND.key)
    return start_job("demand_load", readings_df, store, _TABLES, _load_batch, interval)
