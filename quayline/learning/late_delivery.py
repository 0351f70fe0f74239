"""Predict which shipments will miss their estimated delivery date, from data known at dispatch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.analytics.logistics import is_late
from quayline.functions.geo import great_circle_km, grid_cell
from quayline.learning.backtest import Backtest, record_backtest
from quayline.learning.classifier import (
    classifier_quality,
    fit_classifier,
    with_probability,
)
from quayline.learning.features import FeatureSet
from quayline.schema.feeds import DESTINATION, ORIGIN


def _dispatch_features() -> FeatureSet:
    """Build features using log ratios to a typical shipment, so nulls are imputed as typical."""
    days_allowed = F.datediff("estimated_delivery_date", "event_timestamp")
    return FeatureSet(
        numbers={
            "distance": F.ln((1 + great_circle_km(ORIGIN, DESTINATION)) / 200),
            "days_allowed": F.ln((1 + days_allowed) / 3),
            "cost": F.ln((1 + F.col("shipping_cost")) / 20),
        },
        categories={
            "carrier": F.col("shipping_carrier"),
            "weekday": F.weekday("event_timestamp"),
            "origin": grid_cell(ORIGIN),
        },
        category_slots=4096,
    )


def fit(shipments: DataFrame, model_dir: str) -> None:
    """Train on delivered shipments and save the model to a new directory."""
    train_df = shipments.withColumn("is_late", is_late())
    fit_classifier(train_df, _dispatch_features(), "is_late", f"{model_dir}/classifier")


def score(shipments: DataFrame, model_dir: str) -> DataFrame:
    """Add each shipment's ``late_probability`` using the saved model."""
    path = f"{model_dir}/classifier"
    return with_probability(shipments, _dispatch_features(), path, "late_probability")


def backtest(shipments: DataFrame, cutoff: date, model_dir: str) -> Backtest:
    """Train on shipments dispatched before ``cutoff`` and evaluate on those on or after it."""
    dispatched_at = F.col("event_timestamp")
    fit(shipments.filter(dispatched_at < cutoff), model_dir)
    scored_df = score(shipments.filter(dispatched_at >= cutoff), model_dir)
    return record_backtest(
        scored_df.select("shipment_id", is_late().alias("is_late"), "late_probability"),
        lambda df: classifier_quality(df, "is_late", "late_probability"),
        model_dir,
    )
