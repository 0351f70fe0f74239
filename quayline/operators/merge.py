"""Upsert incoming rows into a stored table by key, maintaining the audit columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import struct_of
from quayline.functions.dates import timestamp_ntz_literal
from quayline.operators.integrity import resolve_audit_time
from quayline.schema.rules import AUDIT_COLUMNS, TableSpec

CHANGE_KINDS = ("inserted", "updated", "unchanged", "retained")


def merge_by_key(
    target_df: DataFrame,
    source_df: DataFrame,
    spec: TableSpec,
    load_time: datetime | None = None,
) -> DataFrame:
    """Return the upserted table with a ``change_kind`` for each row. No rows are deleted.

    A source row fully replaces the matching target row, including with nulls, and key matching is
    null-safe. Keys must be unique on both sides, so the join has no hot key.
    """
    row_struct = struct_of(spec.columns)
    old = F.col("old")
    new = F.col("new")
    joined_df = target_df.select(row_struct.alias("old"), *AUDIT_COLUMNS).join(
        source_df.select(row_struct.alias("new")),
        [old[name].eqNullSafe(new[name]) for name in spec.key],
        "full",
    )
    change_expr = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    audit_time = timestamp_ntz_literal(resolve_audit_time(load_time))
    change_kind = F.col("change_kind")
    created_at = F.when(change_kind == "inserted", audit_time).otherwise(
        F.col("created_at")
    )
    updated_at = F.when(change_kind.isin("inserted", "updated"), audit_time).otherwise(
        F.col("updated_at")
    )
    return joined_df.withColumns(
        {"merged": F.coalesce(new, old), "change_kind": change_expr}
    ).select(
        "merged.*",
        created_at.alias("created_at"),
        updated_at.alias("updated_at"),
        change_kind,
    )
