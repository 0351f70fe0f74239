"""Cascade deletes to all rows that reference the deleted rows, directly or transitively."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.concurrency import parallel_map
from quayline.frames import empty_frame, union_labelled
from quayline.operators.integrity import key_as_text
from quayline.operators.joins import lookup_join
from quayline.operators.shaping import drop_nulls
from quayline.schema.rules import TableSpec
from quayline.schema.tables import (
    PRODUCT,
    TABLES,
    VENDOR,
    WAREHOUSE,
    group_independent_tables,
)
from quayline.sources.store import (
    OUTCOME,
    Snapshot,
    PartitionedOutput,
    Store,
    StoredTable,
)

log = logging.getLogger(__name__)

KEPT = "kept"
DELETED = "deleted"


@dataclass(frozen=True)
class DeletionResult:
    """The draft snapshot after a delete, and the staged output of each table with deleted rows."""

    draft: Snapshot
    outputs: Mapping[str, PartitionedOutput]

    def counts(self) -> dict[str, int]:
        """Return the deleted row count per table, excluding truncated tables."""
        return {name: output.counts[DELETED] for name, output in self.outputs.items()}

    def deleted_keys(self) -> DataFrame:
        """Return each deleted key and its cascade ``depth`` (0 if requested, 1 for a child, ...)."""
        spark = self.draft.store.spark
        if not self.outputs:
            string_columns = dict.fromkeys(("table_name", "key_1", "key_2"), "string")
            return empty_frame(spark, {**string_columns, "depth": "int"})
        keys = {
            name: output.table(DELETED)
            .read(spark)
            .select(*key_as_text(TABLES[name].key), "depth")
            for name, output in self.outputs.items()
        }
        return union_labelled(keys, "table_name")


def _split_deleted_rows(
    snapshot: Snapshot,
    spec: TableSpec,
    keys: DataFrame | None,
    deleted: Mapping[str, DataFrame],
) -> PartitionedOutput:
    """Stage a table as kept and deleted rows, based on ``keys`` and deleted parent rows."""
    delete_sources = [
        (deleted[fk.parent], {fk.column: fk.parent_key}, F.col("depth") + 1)
        for fk in spec.foreign_keys
        if fk.parent in deleted
    ]
    if keys is not None:
        delete_sources.append(
            (keys.select(*spec.key).distinct(), dict(zip(spec.key, spec.key)), F.lit(0))
        )

    df = snapshot.read(spec.name).withColumn("depth", F.lit(None).cast("int"))
    for source_df, on, depth in delete_sources:
        joined_df = lookup_join(
            df, source_df.select(*on.values(), depth.alias("_hit_at")), on
        )
        df = joined_df.withColumn("depth", F.least("depth", "_hit_at")).drop("_hit_at")
    df = df.withColumn(
        OUTCOME, F.when(F.col("depth").isNull(), KEPT).otherwise(DELETED)
    )
    return snapshot.store.stage_by_outcome(
        spec.name, df, (KEPT, DELETED), spec.file_order
    )


def stage_deletion(
    snapshot: Snapshot,
    keys: Mapping[str, DataFrame] | None = None,
    cleared: Collection[str] = (),
) -> DeletionResult:
    """Stage a cascading delete of ``keys`` per table and of all rows in the ``cleared`` tables.

    Null keys never match, and rows that were already orphaned are kept.
    """
    keys, spark = keys or {}, snapshot.store.spark
    deleted = {
        name: snapshot.read(name).withColumn("depth", F.lit(0))
        for name in cleared
        if snapshot.has_files(name)
    }
    tables = {name: StoredTable(TABLES[name].stored_columns) for name in cleared}
    outputs = {}

    def split_table(spec: TableSpec) -> PartitionedOutput:
        return _split_deleted_rows(snapshot, spec, keys.get(spec.name), deleted)

    remaining = [
        name for name in TABLES if name not in cleared and snapshot.has_files(name)
    ]
    for group in group_independent_tables(remaining):
        affected = [
            spec for spec in group if spec.name in keys or spec.parents & deleted.keys()
        ]
        for spec, output in zip(affected, parallel_map(spark, split_table, affected)):
            if output.counts[DELETED]:
                outputs[spec.name] = output
                deleted[spec.name] = output.table(DELETED).read(spark)
                tables[spec.name] = output.table(
                    KEPT, columns=snapshot.tables[spec.name].columns
                )
    return DeletionResult(snapshot.with_tables(tables), outputs)


def delete_rows(store: Store, keys: Mapping[str, DataFrame]) -> DeletionResult:
    """Cascade-delete the given keys per table and publish the result as a single snapshot."""
    deletion = stage_deletion(store.current(), keys)
    counts = dict.fromkeys(TABLES, 0) | deletion.counts()
    deletion.draft.publish(deleted=counts)
    log.info("Deleted rows per table: %s", counts)
    return deletion


def delete_missing_from_feed(store: Store, feed: DataFrame) -> DeletionResult:
    """Delete the products, warehouses and vendors that no longer appear in the feed."""
    snapshot = store.current()

    def find_missing_keys(spec: TableSpec) -> DataFrame:
        stored_keys = drop_nulls(snapshot.read(spec.name).select(*spec.key), spec.key)
        return stored_keys.join(
            feed.select(*spec.key).distinct(), list(spec.key), "left_anti"
        )

    return delete_rows(
        store,
        {spec.name: find_missing_keys(spec) for spec in (PRODUCT, WAREHOUSE, VENDOR)},
    )
