"""Tests that models score every held-out row, even with nulls, and outperform naive baselines."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayline.learning import demand_forecast, zones
from quayline.sources.inputs import Inputs
from quayline.sources.store import Store
from tests.support import assert_rows, make_df, parametrize_query_runs, collect_tuples

DATASETS = ("medium", "awkward", "empty")

# Per model: key, label and probability columns, SQL for the held-out rows, and minimum ROC AUC.
CLASSIFIERS = {
    "late_delivery_model": (
        ["shipment_id", "is_late", "late_probability"],
        """SELECT shipment_id, CASE WHEN status = 'delivered'
                  THEN actual_delivery_date > estimated_delivery_date END
           FROM stored_shipment WHERE event_timestamp >= '2020-06-01'""",
        0.70,
    ),
    "inspection_failure_model": (
        ["po_id", "failed", "failure_probability"],
        """SELECT po_id, CASE inspection_results WHEN 'fail' THEN true WHEN 'pass' THEN false END
           FROM stored_purchase_order WHERE po_date >= '2020-05-01'""",
        0.63,
    ),
}


def read_quality_report(run):
    (path,) = run.out_dir.glob("model-*/quality.json")
    return json.loads(path.read_text())


@parametrize_query_runs(*CLASSIFIERS, data=DATASETS)
def test_classifier_scores_every_held_out_row(run):
    columns, holdout_sql, _ = CLASSIFIERS[run.name]
    scored = [tuple(row.values()) for row in run.rows]
    expected = [tuple(row.values()) for row in run.ask(holdout_sql)]
    assert run.result.column_names == columns
    assert sorted((row[:2] for row in scored), key=str) == sorted(expected, key=str)
    assert all(0 <= probability <= 1 for _, _, probability in scored)


@parametrize_query_runs(*CLASSIFIERS, data=["medium"])
def test_classifier_meets_min_auc_and_is_calibrated_on_held_out_rows(run):
    (_, label_col, probability_col), _, min_auc = CLASSIFIERS[run.name]
    labeled_pdf = run.result.to_pandas().dropna(subset=[label_col])
    is_positive = labeled_pdf[label_col].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    auc = (
        labeled_pdf[probability_col].rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert len(labeled_pdf) >= 500
    assert auc >= min_auc
    assert labeled_pdf[probability_col].mean() == pytest.approx(
        is_positive.mean(), abs=0.07
    )
    assert read_quality_report(run)["area_under_roc"] == pytest.approx(auc, abs=0.002)


@parametrize_query_runs("demand_forecast", data=DATASETS)
def test_forecast_covers_last_four_weeks_with_historical_mean_baseline(run):
    expected = run.ask("""
        WITH days AS (SELECT *, max(date) OVER () - date < 28 AS held_out FROM stored_demand)
        SELECT date, sku_id, units_sold,
               coalesce(avg(units_sold) FILTER (NOT held_out) OVER (PARTITION BY sku_id),
                        avg(units_sold) FILTER (NOT held_out) OVER (), 0) AS baseline_units
        FROM days QUALIFY held_out""")

    def get_baselines(rows):
        return {tuple(row.values())[:3]: row["baseline_units"] for row in rows}

    assert len(run.rows) == len(expected)
    assert get_baselines(run.rows) == pytest.approx(get_baselines(expected))
    assert all(0 <= row["predicted_units"] < math.inf for row in run.rows)


@parametrize_query_runs("demand_forecast", data=["medium"])
def test_forecast_outperforms_mean_baseline(run):
    labeled_pdf = run.result.to_pandas().dropna(subset=["units_sold"])
    errors = (
        labeled_pdf[["predicted_units", "baseline_units"]]
        .sub(labeled_pdf.units_sold, axis=0)
        .abs()
        .sum()
    )
    ratio = errors.predicted_units / errors.baseline_units
    assert ratio <= 0.8
    assert read_quality_report(run)["error_ratio"] == pytest.approx(ratio)


@parametrize_query_runs("demand_forecast", data=["medium"])
def test_saved_forecast_model_reproduces_predictions_without_labels(spark, run):
    inputs, (model_dir,) = Inputs(spark, str(run.data_dir)), run.out_dir.glob("model-*")
    last_day_df = inputs.stored("demand").where(F.col("date") == date(2020, 8, 31))
    predictions_df = demand_forecast.predict(
        last_day_df.drop("units_sold"), inputs.stored("product"), str(model_dir)
    )
    expected = {
        r["sku_id"]: r["predicted_units"]
        for r in run.rows
        if r["date"] == date(2020, 8, 31)
    }
    assert expected and dict(
        collect_tuples(predictions_df, "sku_id", "predicted_units")
    ) == pytest.approx(expected)


@parametrize_query_runs("delivery_zones", data=(*DATASETS, "small"))
def test_zone_clustering_converges(spark, run):
    destinations = {
        row["shipment_id"]: (row["destination_lat"], row["destination_lng"])
        for row in run.ask("FROM stored_shipment")
        if None not in (row["destination_lat"], row["destination_lng"])
        and abs(row["destination_lat"]) <= 90
        and abs(row["destination_lng"]) <= 180
    }
    centres = sorted(
        {(row["zone_id"], row["centre_lat"], row["centre_lng"]) for row in run.rows}
    )
    assert sorted((row["shipment_id"] for row in run.rows), key=str) == sorted(
        destinations, key=str
    )
    assert [zone for zone, _, _ in centres] == list(
        range(1, 13) if destinations else []
    )
    assert centres == sorted(centres, key=lambda centre: centre[1:])
    assert_rows(
        Store(spark, f"{run.out_dir}/store").current().read("zone_centres"), centres
    )
    if not destinations:
        return

    points = np.array([destinations[row["shipment_id"]] for row in run.rows])
    assignments = run.result["zone_id"].to_numpy() - 1
    centroids = np.array(centres)[:, 1:]
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments]
    assert assigned_sq_distances == pytest.approx(sq_distances.min(axis=1))
    means = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
    assert np.linalg.norm(means - centroids, axis=1).max() <= 0.05
    assert (
        assigned_sq_distances.sum() <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_few_distinct_destinations_in_one_grid_cell_get_separate_zones(spark):
    destinations = [(10.1, 20.1), (10.2, 20.7), (10.9, 20.2)]
    shipments_df = make_df(
        spark, "destination_lat double, destination_lng double", destinations * 7
    )
    assert np.array(zones.fit_centres(shipments_df)) == pytest.approx(
        np.array(destinations)
    )
