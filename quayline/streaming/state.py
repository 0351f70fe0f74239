"""Streaming job state, persisted in store tables.

These jobs must never drop late data, so no watermark could evict rows from Spark's state store.
State grows in tables on cheap storage instead, and a batch reads only the days or keys it needs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import ColumnTypes
from quayline.operators.joins import lookup_join
from quayline.sources.store import Snapshot, StoredTable

# Number of folders at one compaction level that are merged into one folder at the next level.
FOLDERS_PER_COMPACTION = 16

# Upsert table files are sorted by this column, a hash of the key modulo NUM_BUCKETS.
BUCKET = "key_bucket"
NUM_BUCKETS = 256


def _parse_compaction_level(folder: str) -> int:
    match = re.search(r"\.merged(\d+)-\w+$", folder)
    return int(match[1]) if match else 0


def compact_small_folders(
    snapshot: Snapshot, name: str, count: int = FOLDERS_PER_COMPACTION
) -> Snapshot:
    """Repeatedly merge a table's latest ``count`` folders while they share a compaction level.

    For a table that gains a folder with every batch, this keeps both the folder count and the
    write amplification logarithmic in the number of batches.
    """
    store = snapshot.store
    while True:
        table = snapshot.tables[name]
        older_folders = table.folders[:-count]
        latest_folders = table.folders[-count:]
        levels = set(map(_parse_compaction_level, latest_folders))
        if len(latest_folders) < count or len(levels) > 1:
            return snapshot
        df = replace(table, folders=latest_folders).read(store.spark).hint("rebalance")
        df = df.sortWithinPartitions(BUCKET) if BUCKET in table.columns else df
        compacted = store.stage(f"{name}.merged{levels.pop() + 1}", df)
        snapshot = snapshot.with_tables(
            {name: replace(table, folders=[*older_folders, *compacted.folders])}
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with the latest row per ``key``, by the non-null ``order`` columns.

    An upsert appends only the changed rows, so its cost scales with the batch, not the table.
    Readers see only the latest rows, and superseded rows are removed during compaction.
    """

    name: str
    columns: ColumnTypes
    key: Sequence[str]
    order: Sequence[str]

    @property
    def empty(self) -> StoredTable:
        """The empty table, before its first upsert."""
        value_columns = (name for name in self.columns if name not in self.key)
        # Avoid a struct where possible: it forces sort aggregation instead of hash aggregation.
        order_expr = (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )
        agg_exprs = {name: f"max_by({name}, {order_expr})" for name in value_columns}
        return StoredTable({**self.columns, BUCKET: "int"}, totals=agg_exprs)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.key), F.lit(NUM_BUCKETS)).alias(BUCKET)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        return snapshot.read(self.name).drop(BUCKET)

    def rows_for(self, snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
        """Return the latest rows for the batch's keys, skipping Parquet pages of other buckets."""
        if not snapshot.has_files(self.name):
            return self.read(snapshot)
        buckets = [
            bucket for (bucket,) in batch_df.select(self._bucket()).distinct().collect()
        ]
        candidates_df = (
            snapshot.read(self.name).filter(F.col(BUCKET).isin(buckets)).drop(BUCKET)
        )
        return lookup_join(
            candidates_df, batch_df.select(*self.key).distinct(), self.key, "left_semi"
        )

    def upsert(self, snapshot: Snapshot, updates_df: DataFrame) -> Snapshot:
        """Stage the updates and return a draft snapshot that includes them."""
        bucketed_df = updates_df.select(
            *self.columns, self._bucket()
        ).sortWithinPartitions(BUCKET)
        staged = replace(
            snapshot.store.stage(self.name, bucketed_df), totals=self.empty.totals
        )
        return snapshot.with_appended({self.name: staged})
