"""Apply row-level validation to the live feed, loading valid rows and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.frames import union_all
from quayline.operators.integrity import INVALID_COLUMNS, with_invalid_columns
from quayline.plans.staging import LOADED, REJECTED, quarantine_table_name
from quayline.schema.feeds import ROW_SEQ, STOCK_QUANTITIES
from quayline.schema.rules import ALLOWED, BOUNDS, DATE_ORDER, REQUIRED, Rule, required
from quayline.schema.tables import get_feed_rules
from quayline.sources.store import OUTCOME, Snapshot, Store
from quayline.streaming.runner import start_job

CLEAN = "clean_feed"
QUARANTINE = quarantine_table_name("feed")

# Uniqueness and foreign key checks depend on other rows, so they run during the load.
ROW_RULES = (
    *required(
        "date", "sku_id", "product_type", "warehouse_id", "location", "supplier_name"
    ),
    *required(*STOCK_QUANTITIES),
    *(
        Rule(REQUIRED, column, f"order_id IS NULL OR {column} IS NOT NULL", "order_id")
        for column in ("event_timestamp", "shipping_carrier")
    ),
    *get_feed_rules(BOUNDS, ALLOWED, DATE_ORDER),
)


def start(feed: DataFrame, store: Store, interval: str | None = None) -> StreamingQuery:
    """Append valid rows to ``clean_feed`` and quarantine invalid rows with rejection reasons."""
    columns = dict(feed.dtypes)
    table_schemas = {CLEAN: columns, QUARANTINE: {**columns, INVALID_COLUMNS: "string"}}

    def validate_batch(batch_df: DataFrame, snapshot: Snapshot) -> Snapshot:
        outcome = F.when(F.col(INVALID_COLUMNS).isNull(), LOADED).otherwise(REJECTED)
        validated_df = with_invalid_columns(batch_df, ROW_RULES).withColumn(
            OUTCOME, outcome
        )
        output = store.stage_by_outcome(CLEAN, validated_df, (LOADED, REJECTED))
        return snapshot.with_appended(
            {
                CLEAN: output.table(LOADED, columns=columns),
                QUARANTINE: output.table(REJECTED),
            }
        )

    return start_job(
        "feed_validation", feed, store, table_schemas, validate_batch, interval
    )


def get_validation_results(snapshot: Snapshot) -> DataFrame:
    """Return each processed row's ``accepted`` flag and, if rejected, its ``broken_columns``."""
    results_df = union_all(
        snapshot.read(name).withColumn("accepted", F.lit(name == CLEAN))
        for name in (CLEAN, QUARANTINE)
    )
    return results_df.select(ROW_SEQ, "accepted", INVALID_COLUMNS)
