"""Incremental loads that preserve a store's history: append, merge and upsert.

Each job is idempotent and publishes once, on completion.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.concurrency import parallel_map, run_concurrently
from quayline.frames import frame_from_records
from quayline.operators.dedup import keep_last
from quayline.operators.integrity import VIOLATED_RULES, resolve_audit_time
from quayline.operators.joins import with_match_flag
from quayline.operators.merge import CHANGE_KINDS, merge_by_key
from quayline.operators.pruning import DateRanges
from quayline.operators.shaping import project
from quayline.plans.inspection import count_table_rows
from quayline.plans.loading import stage_tables
from quayline.plans.staging import (
    SKIPPED,
    StagedTable,
    deduplicate_and_validate,
    quarantine_table_name,
    stage_validated_rows,
    with_violations,
)
from quayline.schema.feeds import ROW_SEQ
from quayline.schema.rules import TableSpec, required
from quayline.schema.tables import INVENTORY, TABLES
from quayline.sources.store import (
    INTERNAL_PREFIX,
    OUTCOME,
    Snapshot,
    PartitionedOutput,
    Store,
)

log = logging.getLogger(__name__)

# A stock reading must satisfy the inventory table's rules and have a date.
_STOCK_READING_SPEC = replace(INVENTORY, rules=(*required("date"), *INVENTORY.rules))


def skipped_table_name(table: str) -> str:
    """Return the name of the internal table of existing keys skipped by the last append."""
    return f"{INTERNAL_PREFIX}skipped_{table}"


def _read_candidate_keys(
    snapshot: Snapshot, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Read the stored keys that could match ``df``, pruned to its dates for date-keyed tables."""
    stored_keys = snapshot.read(spec.name).select(*spec.key)
    for column in set(spec.key) & set(spec.date_columns) & set(df.columns):
        if ranges := DateRanges.of(
            df.select(F.col(column).try_cast("date").alias(column)), column
        ):
            stored_keys = stored_keys.filter(
                ranges.covers(column) | F.col(column).isNull()
            )
    return stored_keys


def append_rows(
    store: Store, spec: TableSpec, df: DataFrame, load_time: datetime | None = None
) -> StagedTable:
    """Append the first row for each new key, without rewriting existing rows.

    Columns are matched by name and unknown columns are rejected. ``df`` must include ``row_seq``.
    """
    snapshot = store.current().with_created([spec])
    validated_df = deduplicate_and_validate(df, spec, snapshot)
    stored_keys = _read_candidate_keys(snapshot, spec, df)
    validated_df = with_match_flag(
        validated_df, stored_keys, spec.key, "_stored", match_nulls=True
    )
    outcome = F.when(F.col("_stored"), SKIPPED).otherwise(F.col(OUTCOME))
    validated_df = validated_df.withColumn(OUTCOME, outcome).drop("_stored")
    staged = stage_validated_rows(store, spec, validated_df, load_time)
    internal_tables = {
        quarantine_table_name(spec.name): staged.quarantine(),
        skipped_table_name(spec.name): staged.output.table(SKIPPED, columns=spec.key),
    }
    draft = snapshot.with_appended({spec.name: staged.loaded()}).with_tables(
        internal_tables
    )
    draft.publish(appended={spec.name: staged.audit()})
    return staged


def _stage_merge(
    snapshot: Snapshot, spec: TableSpec, incoming: DataFrame, load_time: datetime | None
) -> PartitionedOutput:
    merged = merge_by_key(snapshot.read(spec.name), incoming, spec, load_time)
    output = snapshot.store.stage_by_outcome(
        spec.name,
        merged.withColumnRenamed("change_kind", OUTCOME),
        CHANGE_KINDS,
        spec.file_order,
    )
    log.info("Merged %s: %s", spec.name, output.counts)
    return output


def merge_extracts(
    store: Store, extracts: Mapping[str, DataFrame], load_time: datetime | None = None
) -> DataFrame:
    """Upsert by key the rows that a full load would accept; nothing is deleted.

    Returns one row per merged table with the count of each kind of change and ``rows_after``.
    """
    spark, load_time = store.spark, resolve_audit_time(load_time)
    snapshot = store.current().with_created(TABLES.values())
    incoming = stage_tables(snapshot, extracts)

    def merge_table(table: StagedTable) -> PartitionedOutput:
        return _stage_merge(snapshot, table.spec, table.loaded().read(spark), load_time)

    outputs = dict(zip(incoming, parallel_map(spark, merge_table, incoming.values())))
    tables = {name: output.table(*CHANGE_KINDS) for name, output in outputs.items()}
    quarantines = {
        quarantine_table_name(name): table.quarantine()
        for name, table in incoming.items()
    }
    counts = {name: output.counts for name, output in outputs.items()}
    new_snapshot = snapshot.with_tables(tables | quarantines).publish(merged=counts)

    changes = frame_from_records(
        spark,
        [(name, *map(counts[name].get, CHANGE_KINDS)) for name in counts],
        {"table_name": "string", **{f"{kind}_rows": "bigint" for kind in CHANGE_KINDS}},
    )
    return changes.join(count_table_rows(rows_after=new_snapshot), "table_name")


def upsert_inventory(
    store: Store, feed: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Upsert the feed's latest valid stock reading for each warehouse and SKU.

    Unlike a load, this validates all readings before picking the latest by date, so an invalid or
    late-arriving row cannot mask a good one. Returns the new table with each row's ``change_kind``.
    """
    snapshot, name = store.current(), INVENTORY.name
    readings = project(feed, [ROW_SEQ, "date", *INVENTORY.columns])
    readings = with_violations(readings, _STOCK_READING_SPEC, snapshot)
    is_valid = F.col(VIOLATED_RULES).isNull()
    latest_df = keep_last(readings.filter(is_valid), INVENTORY.key, ["date", ROW_SEQ])

    merged, quarantine = run_concurrently(
        store.spark,
        lambda: _stage_merge(snapshot, INVENTORY, latest_df, load_time),
        lambda: store.stage(quarantine_table_name(name), readings.filter(~is_valid)),
    )
    tables = {
        name: merged.table(*CHANGE_KINDS),
        quarantine_table_name(name): quarantine,
    }
    snapshot.with_tables(tables).publish(merged={name: merged.counts})
    return merged.read(store.spark).withColumnRenamed(OUTCOME, "change_kind")


def compact(store: Store, name: str, sort_by: Sequence[str] = ()) -> Snapshot:
    """Compact the small files left by repeated appends, without changing the table's rows.

    The files are sorted by ``sort_by``, falling back to the table's declared order, if any.
    """
    snapshot = store.current()
    df = snapshot.read(name)
    sort_cols = sort_by or (TABLES[name].file_order if name in TABLES else ())
    df = df.orderBy(*sort_cols) if sort_cols else df.hint("rebalance")
    return snapshot.with_tables({name: store.stage(name, df)}).publish(compacted=name)
