"""Report on data lost to keep-first deduplication and on mismatches between feed and register."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.frames import union_labelled
from quayline.functions.columns import join_matching_labels
from quayline.functions.dates import calendar_days
from quayline.operators.dedup import (
    count_duplicates,
    first_duplicate_rows,
    keep_first,
    keep_last,
)
from quayline.operators.integrity import key_as_text
from quayline.operators.joins import with_match_flag
from quayline.operators.ordering import (
    with_running_aggregates,
    running_max,
    with_blocks,
)
from quayline.operators.shaping import drop_nulls
from quayline.plans.extracts import ROW_WEIGHT, row_weight
from quayline.schema.feeds import ROW_SEQ
from quayline.schema.tables import TABLES
from quayline.workspace import materialize

# The key column and descriptive attribute of each entity denormalized into the feed.
ENTITY_COLUMNS = {
    "product": ("sku_id", "product_type"),
    "warehouse": ("warehouse_id", "location"),
    "vendor": ("vendor_id", "supplier_name"),
}

# Order columns present in both the register and the feed.
SHARED_ORDER_COLUMNS = ("po_date", "promised_delivery_date", "sku_id", "vendor_id")

_TEXT_KEY = ["key_1", "key_2"]


def _union_extract_keys(extracts: Mapping[str, DataFrame]) -> DataFrame:
    def select_keys(name: str) -> DataFrame:
        df = extracts[name]
        weight = row_weight(df).alias(ROW_WEIGHT)
        return df.select(*key_as_text(TABLES[name].key), ROW_SEQ, weight)

    return union_labelled({name: select_keys(name) for name in extracts}, "table_name")


def count_extract_duplicates(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each extract that duplicate an earlier row's key."""
    counts = {
        name: count_duplicates(df, TABLES[name].key, weight=row_weight(df))
        for name, df in extracts.items()
    }
    return union_labelled(counts, "table_name")


def sample_extract_duplicates(
    extracts: Mapping[str, DataFrame], sample_size: int = 5
) -> DataFrame:
    """Return each extract's first ``sample_size`` duplicates and its total duplicate count."""
    keys = materialize(_union_extract_keys(extracts))
    group_cols = ["table_name"]
    # Cap the explode: only the first sample_size + 1 copies of a folded row can be sampled.
    num_copies = F.least(ROW_WEIGHT, F.lit(sample_size + 1))
    exploded_df = keys.withColumn("copy", F.explode(F.sequence(F.lit(1), num_copies)))
    samples = first_duplicate_rows(
        exploded_df, _TEXT_KEY, [ROW_SEQ, "copy"], sample_size, group_cols
    )
    totals = count_duplicates(keys, _TEXT_KEY, group_cols, F.col(ROW_WEIGHT))
    return samples.join(totals, group_cols).select(
        *group_cols, "sample_position", *_TEXT_KEY, ROW_SEQ, "surplus_rows"
    )


def find_key_conflicts(feed: DataFrame) -> DataFrame:
    """Find entities with conflicting attribute values, with their first and most frequent value.

    The load keeps the first value, so rows where the two differ need review.
    """
    value_counts = {
        name: drop_nulls(feed, [key])
        .groupBy(F.col(key).alias("entity_id"), F.col(attribute).alias("value"))
        .agg(F.count("*").alias("mentions"), F.min(ROW_SEQ).alias("first_seq"))
        for name, (key, attribute) in ENTITY_COLUMNS.items()
    }
    return (
        union_labelled(value_counts, "table_name")
        .groupBy("table_name", "entity_id")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("mentions").alias("row_count"),
            F.min_by("value", "first_seq").alias("first_seen_value"),
            F.min_by("value", F.struct(-F.col("mentions"), "first_seq")).alias(
                "usual_value"
            ),
            F.max("mentions").alias("usual_rows"),
        )
        .filter(F.col("value_count") > 1)
    )


def reconcile_orders(register: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each order's first register row with its last feed row.

    A column counts as a mismatch only if both values are non-null.
    """

    def select_orders(df: DataFrame) -> DataFrame:
        return drop_nulls(df, ["po_id"]).select("po_id", ROW_SEQ, *SHARED_ORDER_COLUMNS)

    register_orders = keep_first(
        select_orders(register), ["po_id"], [ROW_SEQ], register_rows=F.count("*")
    )
    feed_orders = keep_last(
        select_orders(feed), ["po_id"], [ROW_SEQ], feed_rows=F.count("*")
    )
    differences = join_matching_labels(
        {
            name: F.col(f"register.{name}") != F.col(f"feed.{name}")
            for name in SHARED_ORDER_COLUMNS
        }
    )
    outcome = (
        F.when(F.col("feed_rows") == 0, "register_only")
        .when(F.col("register_rows") == 0, "feed_only")
        .when(F.col("differing_columns").isNotNull(), "mismatch")
        .otherwise("match")
    )
    return (
        register_orders.alias("register")
        .join(feed_orders.alias("feed"), "po_id", "full")
        .select(
            "po_id",
            "register_rows",
            "feed_rows",
            differences.alias("differing_columns"),
        )
        .fillna(0, ["register_rows", "feed_rows"])
        .withColumn("outcome", outcome)
    )


def find_orphan_shipments(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Find shipments whose first order ID is not in the register, with any later ID that is."""
    order_refs = (
        drop_nulls(feed, ["order_id"])
        .groupBy("shipment_id", "order_id")
        .agg(F.min(ROW_SEQ).alias(ROW_SEQ), F.count("*").alias("event_rows"))
    )
    order_ids = register.select("po_id").distinct()
    first_order_refs = keep_first(
        with_match_flag(order_refs, order_ids, {"order_id": "po_id"}, "known"),
        ["shipment_id"],
        [ROW_SEQ],
        event_rows=F.sum("event_rows"),
        later_order_id=F.min_by("order_id", F.when(F.col("known"), F.col(ROW_SEQ))),
    )
    return first_order_refs.filter(~F.col("known")).select(
        "shipment_id", ROW_SEQ, "order_id", "event_rows", "later_order_id"
    )


def summarize_arrival_delays(feed: DataFrame) -> DataFrame:
    """Count rows by ``days_late``, measured against the latest date in any preceding row.

    This shows how long to wait for late-arriving data before treating a day's figures as final.
    """
    dates_df = drop_nulls(feed, ["date"]).select(ROW_SEQ, "date")
    running_max_df = with_running_aggregates(
        with_blocks(dates_df, F.col(ROW_SEQ)),
        [],
        [ROW_SEQ],
        newest=running_max(F.col("date")),
    )
    days_late = calendar_days("date", F.greatest("date", "newest")).alias("days_late")
    return running_max_df.groupBy(days_late).agg(
        F.count("*").alias("row_count"), F.min(ROW_SEQ).alias("first_seq")
    )
