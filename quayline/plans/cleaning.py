"""Clean the feed before loading or model training, and log every change.

Loads never modify values, so an extra space or a rate given as a percentage gets the whole row
rejected. Cleaning is a separate, audited step that fixes unambiguous errors. It is idempotent.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.concurrency import run_concurrently
from quayline.functions.columns import join_matching_labels
from quayline.functions.text import lower_ascii, upper_ascii
from quayline.operators.dedup import keep_first
from quayline.operators.shaping import project
from quayline.schema.feeds import DESTINATION, FEED_COLUMNS, ORIGIN, ROW_SEQ
from quayline.schema.rules import ALLOWED, BOUNDS
from quayline.schema.tables import get_feed_rules
from quayline.sources.store import Snapshot, Store

log = logging.getLogger(__name__)

CLEAN_FEED = "clean_feed"
CHANGES = "feed_changes"
REPEATS = "dropped_repeats"

UPPER_CASE_COLUMNS = tuple(name for name in FEED_COLUMNS if name.endswith("_id"))
LOWER_CASE_COLUMNS = ("product_type", "status", "inspection_results")
STATUS_ALIASES = {"in transit": "in_transit", "canceled": "cancelled"}

_RULES = get_feed_rules(BOUNDS, ALLOWED)
_REPAIRABLE_COLUMNS = sorted(
    {*UPPER_CASE_COLUMNS, *LOWER_CASE_COLUMNS, *(rule.column for rule in _RULES)}
)


def clean_feed(feed_df: DataFrame, store: Store) -> Snapshot:
    """Publish ``clean_feed``, ``feed_changes`` and ``dropped_repeats`` in a single snapshot.

    Rows are deduplicated after repair, keeping the first along with its ``changed_columns``. The
    change log records every modified value as a string, including those in dropped duplicates.
    """
    spark = store.spark
    repaired_df = repair_feed(feed_df)
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col("old")[name])
        for name in _REPAIRABLE_COLUMNS
    }
    labelled_df = repaired_df.withColumn(
        "changed_columns", join_matching_labels(change_flags)
    ).drop("old")
    clean_table, changes_table = run_concurrently(
        spark,
        lambda: store.stage(
            CLEAN_FEED, keep_first(labelled_df, list(FEED_COLUMNS), [ROW_SEQ])
        ),
        lambda: store.stage(CHANGES, _build_change_log(repaired_df, change_flags)),
    )
    duplicates_table = store.stage(
        REPEATS, feed_df.select(ROW_SEQ).join(clean_table.read(spark), ROW_SEQ, "anti")
    )
    duplicate_count = duplicates_table.read(spark).count()
    log.info("Cleaning dropped %d repeated rows", duplicate_count)
    tables = {
        CLEAN_FEED: clean_table,
        CHANGES: changes_table,
        REPEATS: duplicates_table,
    }
    return store.current().with_tables(tables).publish(dropped_repeats=duplicate_count)


def repair_feed(feed_df: DataFrame) -> DataFrame:
    """Repair each row, null out values that remain invalid, and keep the originals in ``old``."""
    normalized_strings = {
        **{name: upper_ascii(F.trim(name)) for name in UPPER_CASE_COLUMNS},
        **{name: lower_ascii(F.trim(name)) for name in LOWER_CASE_COLUMNS},
    }
    valid_or_null = {
        rule.column: F.when(~rule.is_broken(), F.col(rule.column)) for rule in _RULES
    }
    rate = F.col("defect_rate")
    return (
        project(feed_df, [ROW_SEQ, *FEED_COLUMNS])
        .withColumn("old", F.struct(*_REPAIRABLE_COLUMNS))
        .withColumns(normalized_strings)
        .replace(STATUS_ALIASES, subset=["status"])
        .withColumn(
            "defect_rate",
            F.when((rate > 1) & (rate <= 100), rate / 100).otherwise(rate),
        )
        .withColumns(
            _fix_swapped_coordinates(*ORIGIN) | _fix_swapped_coordinates(*DESTINATION)
        )
        .withColumns(valid_or_null)
    )


def _fix_swapped_coordinates(lat_col: str, lng_col: str) -> dict[str, Column]:
    lat, lng = F.col(lat_col), F.col(lng_col)
    is_swapped = (F.abs(lat) > 90) & (F.abs(lat) <= 180) & (F.abs(lng) <= 90)
    return {
        lat_col: F.when(is_swapped, lng).otherwise(lat),
        lng_col: F.when(is_swapped, lat).otherwise(lng),
    }


def _build_change_log(
    repaired_df: DataFrame, change_flags: dict[str, Column]
) -> DataFrame:
    def build_entry(name: str) -> Column:
        old, new = (value.cast("string") for value in (F.col("old")[name], F.col(name)))
        fields = (
            F.lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(change_flags[name], F.struct(*fields))

    entries = F.inline(F.array(*map(build_entry, change_flags)))
    return repaired_df.select(ROW_SEQ, entries).filter(F.col("column_name").isNotNull())
