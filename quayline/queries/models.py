"""ML jobs that train on historical data, save the model, and reload it to score later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.learning import demand_forecast as forecast
from quayline.learning import inspection_failure, late_delivery, zones
from quayline.sources.inputs import Inputs
from quayline.sources.store import Store
from quayline.workspace import make_unique_path, resolve_output_folder


def _new_model_folder(spark: SparkSession, out_dir: str | None) -> str:
    return make_unique_path(resolve_output_folder(spark, out_dir), "model")


def demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the latest four weeks of daily demand from the preceding history."""
    tables = map(Inputs(spark, data_dir).stored, ("demand", "product"))
    return forecast.backtest(*tables, _new_model_folder(spark, out_dir)).predictions


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2020, 6, 1),
) -> DataFrame:
    """Predict the probability of a missed ETA for shipments dispatched on or after ``cutoff``."""
    shipments = Inputs(spark, data_dir).stored("shipment")
    return late_delivery.backtest(
        shipments, cutoff, _new_model_folder(spark, out_dir)
    ).predictions


def inspection_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2020, 5, 1),
) -> DataFrame:
    """Predict the probability of inspection failure for orders placed on or after ``cutoff``."""
    tables = map(
        Inputs(spark, data_dir).stored, ("purchase_order", "vendor", "product")
    )
    return inspection_failure.backtest(
        *tables, cutoff, _new_model_folder(spark, out_dir)
    ).predictions


def delivery_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster shipments into twelve zones and write the centres as candidate cross-dock sites."""
    shipments = Inputs(spark, data_dir).stored("shipment")
    centres = zones.fit_centres(shipments)
    store = Store(spark, f"{resolve_output_folder(spark, out_dir)}/store")
    store.replace_table("zone_centres", zones.centres_table(spark, centres))
    return zones.assign_zones(shipments, centres)
