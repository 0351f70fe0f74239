"""Cluster shipment destinations into delivery zones by k-means, with distances in degrees.

Spark runs Lloyd's algorithm over all destinations; each iteration collects one row per zone. To
converge quickly and avoid a poor local optimum, it starts from the best of several clusterings of
a one-degree histogram, which has at most 181 x 361 cells regardless of input size. Spark ML's
``KMeans`` is not used because it may leave zones empty and does not accept initial centres.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.frames import frame_from_records
from quayline.functions.geo import on_globe
from quayline.schema.feeds import DESTINATION

Centre = tuple[float, float]

SEEDING_TRIALS = 12
SEEDING_STEPS = 25


def _nearest_centre(centres: Sequence[Centre]) -> Column:
    """Return a struct of the nearest centre's squared distance (``gap``) and ``zone_id``."""
    lat, lng = map(F.col, DESTINATION)
    candidates = []
    for zone_id, (centre_lat, centre_lng) in enumerate(centres, start=1):
        delta_lat = lat - centre_lat
        delta_lng = lng - centre_lng
        squared_distance = delta_lat * delta_lat + delta_lng * delta_lng
        candidates.append(
            F.struct(squared_distance.alias("gap"), F.lit(zone_id).alias("zone_id"))
        )
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def _initial_centres(cells: np.ndarray, num_zones: int, seed: int) -> list[Centre]:
    """Return the best centres from several k-means++ runs on (lat, lng, weight) histogram rows."""
    points, weights = cells[:, :2], cells[:, 2]
    if len(points) <= num_zones:
        return [tuple(point) for point in points.tolist()]
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def run_trial() -> np.ndarray:
        centres = np.empty((0, 2))
        seeding_weights = weights
        while len(centres) < num_zones and seeding_weights.sum() > 0:
            centres = np.vstack(
                [centres, rng.choice(points, p=seeding_weights / seeding_weights.sum())]
            )
            seeding_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(SEEDING_STEPS):
            labels = squared_distances(centres).argmin(axis=1)
            for zone in np.unique(labels):
                in_zone = labels == zone
                centres[zone] = (
                    weights[in_zone] @ points[in_zone] / weights[in_zone].sum()
                )
        return centres

    trials = (run_trial() for _ in range(SEEDING_TRIALS))
    best = min(
        trials, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return [tuple(centre) for centre in best.tolist()]


def fit_centres(
    shipments: DataFrame, num_zones: int = 12, tolerance: float = 0.02, seed: int = 0
) -> list[Centre]:
    """Find the sorted centres of non-empty zones, each within ``tolerance`` of its zone's mean.

    Returns fewer than ``num_zones`` centres only if there are fewer distinct destinations.
    """
    lat, lng = DESTINATION
    points = shipments.filter(on_globe(DESTINATION)).select(lat, lng)
    means = F.avg(lat).alias("lat"), F.avg(lng).alias("lng")
    cells = sorted(
        points.groupBy(F.floor(lat), F.floor(lng)).agg(*means, F.count("*")).collect()
    )
    if not cells:
        return []

    centres = sorted(
        _initial_centres(np.array(cells, dtype=float)[:, 2:], num_zones, seed)
    )
    # Every iteration reduces the sum of squared distances, so the loop terminates.
    while True:
        assigned = points.withColumn("nearest", _nearest_centre(centres)).select(
            lat, lng, "nearest.*"
        )
        zone_stats = (
            assigned.groupBy("zone_id")
            .agg(*means, F.max("gap").alias("widest"))
            .collect()
        )
        mean_by_centre = {
            centres[zone.zone_id - 1]: (zone.lat, zone.lng) for zone in zone_stats
        }
        if len(zone_stats) < num_zones and any(zone.widest > 0 for zone in zone_stats):
            # Reseed an empty zone with the destination farthest from its centre.
            outlier = assigned.orderBy(F.desc("gap"), lat, lng).first()
            centres = sorted([*mean_by_centre, (outlier[lat], outlier[lng])])
        elif all(
            math.dist(centre, mean) <= tolerance
            for centre, mean in mean_by_centre.items()
        ):
            return sorted(mean_by_centre)
        else:
            centres = sorted(mean_by_centre.values())


def centres_table(spark: SparkSession, centres: Sequence[Centre]) -> DataFrame:
    """Return the centres as a DataFrame of ``zone_id``, ``centre_lat`` and ``centre_lng``."""
    return frame_from_records(
        spark,
        [(zone_id, *centre) for zone_id, centre in enumerate(centres, start=1)],
        {"zone_id": "int", "centre_lat": "double", "centre_lng": "double"},
    )


def assign_zones(shipments: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Return the nearest zone and its centre for each shipment with a valid destination."""
    zone = _nearest_centre(centres)["zone_id"] if centres else F.lit(None).cast("int")
    assigned = shipments.filter(on_globe(DESTINATION)).select(
        "shipment_id", zone.alias("zone_id")
    )

    def get_coordinate(axis: int) -> Column:
        values = F.lit([centre[axis] for centre in centres]).cast("array<double>")
        return F.get(values, F.col("zone_id") - 1)

    return assigned.withColumns(
        {"centre_lat": get_coordinate(0), "centre_lng": get_coordinate(1)}
    )
