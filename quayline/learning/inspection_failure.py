"""Predict which purchase orders will fail inspection, from vendor history and product data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.analytics.vendors import failed_inspection
from quayline.learning.backtest import Backtest, record_backtest
from quayline.learning.classifier import (
    classifier_quality,
    fit_classifier,
    with_probability,
)
from quayline.learning.features import FeatureSet
from quayline.operators.joins import lookup_join
from quayline.operators.shaping import drop_nulls

_VENDOR_HISTORY_SCHEMA = "vendor_id string, past_failures bigint, past_passes bigint"

# Smoothing constant: a vendor's history gets a weight of 0.5 at this many inspections.
PRIOR_INSPECTIONS = 20


def _order_features() -> FeatureSet:
    """Build order features, centred on a typical order so missing numbers are imputed as typical."""
    failures = F.col("past_failures")
    passes = F.col("past_passes")
    history_weight = (failures + passes) / (failures + passes + PRIOR_INSPECTIONS)
    days_allowed = F.datediff("promised_delivery_date", "po_date")
    return FeatureSet(
        numbers={
            "stated_defects": F.ln((F.col("defect_rate") + 0.001) / 0.03),
            "record_size": history_weight,
            "record": history_weight * F.ln((failures + 1) / (passes + 1)),
            "rating": F.col("quality_score") - 4.5,
            "quantity": F.ln(F.col("po_qty") / 100),
            "haste": (F.col("lead_time_days") - days_allowed) / 10,
        },
        categories={"product_type": F.lower(F.trim("product_type"))},
    )


def _with_context(
    orders: DataFrame, vendors: DataFrame, products: DataFrame, model_dir: str
) -> DataFrame:
    vendor_history = orders.sparkSession.read.schema(_VENDOR_HISTORY_SCHEMA).parquet(
        f"{model_dir}/vendor_records"
    )
    vendor_attrs = vendors.select(
        "vendor_id", "defect_rate", "lead_time_days", "quality_score"
    )
    orders = lookup_join(
        orders, vendor_attrs.join(vendor_history, "vendor_id", "full"), ["vendor_id"]
    )
    return lookup_join(orders, products.select("sku_id", "product_type"), ["sku_id"])


def fit(
    orders: DataFrame, vendors: DataFrame, products: DataFrame, model_dir: str
) -> None:
    """Train on inspected orders and save the model and vendor history to a new directory."""
    inspected_df = drop_nulls(
        orders.withColumn("failed", failed_inspection()), ["failed"]
    )
    outcome_conditions = {
        "past_failures": F.col("failed"),
        "past_passes": ~F.col("failed"),
    }
    vendor_history = inspected_df.groupBy("vendor_id").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        )
    )
    vendor_history.write.parquet(f"{model_dir}/vendor_records")
    # Exclude each order's own result from its vendor counts (leave-one-out) to avoid target leakage.
    train_df = _with_context(inspected_df, vendors, products, model_dir).withColumns(
        {
            name: F.col(name) - condition.cast("int")
            for name, condition in outcome_conditions.items()
        }
    )
    fit_classifier(train_df, _order_features(), "failed", f"{model_dir}/classifier")


def score(
    orders: DataFrame, vendors: DataFrame, products: DataFrame, model_dir: str
) -> DataFrame:
    """Add each order's ``failure_probability`` using the saved model."""
    scored_df = with_probability(
        _with_context(orders, vendors, products, model_dir),
        _order_features(),
        f"{model_dir}/classifier",
        "failure_probability",
    )
    return scored_df.select(*orders.columns, "failure_probability")


def backtest(
    orders: DataFrame,
    vendors: DataFrame,
    products: DataFrame,
    cutoff: date,
    model_dir: str,
) -> Backtest:
    """Train on orders placed before ``cutoff`` and evaluate on those placed on or after it."""
    po_date = F.col("po_date")
    fit(orders.filter(po_date < cutoff), vendors, products, model_dir)
    scored_df = score(orders.filter(po_date >= cutoff), vendors, products, model_dir)
    return record_backtest(
        scored_df.select(
            "po_id", failed_inspection().alias("failed"), "failure_probability"
        ),
        lambda df: classifier_quality(df, "failed", "failure_probability"),
        model_dir,
    )
