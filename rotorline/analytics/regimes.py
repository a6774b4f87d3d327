"""Operating regimes: k-means over wind, power, generator speed and blade pitch.

MLlib's ``KMeans`` initializes randomly and scans all points in every iteration. This implementation
initializes from equal-width power bins, so it is deterministic and never fits worse than those
bins. Early iterations run on a coarse, fixed-size grid, so only the last few need a full scan of
the readings.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.operators.domains import Domains
from rotorline.operators.series import get_in_range_readings
from rotorline.workspace import materialize

FEATURES = ("power", "wind_speed", "generator_speed", "blade_pitch_angle")
REGIMES = 5

# Three grid steps per power bin; the grid has at most 15 ** 4 = 50,625 cells.
_GRID_STEPS = 3 * REGIMES
_GRID_ITERATIONS = 200
_CONVERGENCE_FRACTION = 0.99
_DISTANCE_TOLERANCE = 1e-24


def assign_regimes(readings: DataFrame, domains: Domains) -> DataFrame:
    """Assign a ``regime`` to every usable reading, numbered from 1 by ascending mean power."""
    scaled_features = {}
    for name in FEATURES:
        low, high = domains.bounds[name]
        scaled_features[name] = (F.col(name) - low) / (high - low)
    points = get_in_range_readings(readings, domains, *FEATURES).withColumns(
        scaled_features
    )
    points = materialize(points.select("id", "turbine_id", "ts", *FEATURES))
    centroids, means = _refine_centroids(points, _init_centroids_from_grid(points))
    regime_ids = F.lit((means[:, 0].argsort().argsort() + 1).tolist())
    return points.select(
        "id",
        "turbine_id",
        "ts",
        regime_ids[_nearest_centroid(centroids)].alias("regime"),
    )


def _init_centroids_from_grid(points: DataFrame) -> np.ndarray:
    """Compute initial centroids by running k-means on grid cells weighted by point count."""
    grid_keys = [
        F.least(F.floor(F.col(f) * _GRID_STEPS), F.lit(_GRID_STEPS - 1))
        for f in FEATURES
    ]
    cells, counts, sums = _collect_group_totals(points, grid_keys)
    if not len(cells):
        return np.zeros((1, len(FEATURES)))
    labels = cells[:, 0] * REGIMES // _GRID_STEPS
    cell_means = sums / counts[:, None]
    for _ in range(_GRID_ITERATIONS):
        centroids = _cluster_means(labels, counts, sums)
        new_labels = ((cell_means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means until few assignments change; return the centroids and their cluster means."""
    previous = None
    while True:
        centroid_sets = [centroids] if previous is None else [centroids, previous]
        labels, counts, sums = _collect_group_totals(
            points, [_nearest_centroid(c) for c in centroid_sets]
        )
        if not len(labels):
            return centroids, centroids
        unchanged_fraction = counts[labels[:, 0] == labels[:, -1]].sum() / counts.sum()
        if previous is not None and unchanged_fraction >= _CONVERGENCE_FRACTION:
            return previous, centroids
        previous = centroids
        centroids = _cluster_means(labels[:, 0], counts, sums)
        if len(centroids) < REGIMES:
            # Reseed an empty cluster with the point farthest from its nearest centroid.
            distance, *farthest = points.agg(
                F.max(F.array(_min_squared_distance(centroids), *FEATURES))
            ).first()[0]
            if distance > _DISTANCE_TOLERANCE:
                previous = None
                centroids = np.vstack([centroids, farthest])


def _collect_group_totals(
    points: DataFrame, keys: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect keys, row counts and feature sums per group. Key cardinality must be bounded."""
    groups = points.groupBy(*(key.alias(f"key_{i}") for i, key in enumerate(keys)))
    rows = sorted(groups.agg(F.count("*"), *map(F.sum, FEATURES)).collect())
    totals = np.array(rows, dtype=float).reshape(-1, len(keys) + 1 + len(FEATURES))
    return (
        totals[:, : len(keys)].astype(int),
        totals[:, len(keys)],
        totals[:, len(keys) + 1 :],
    )


def _cluster_means(
    labels: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    cluster_masks = (labels == label for label in np.unique(labels))
    return np.array(
        [sums[mask].sum(axis=0) / counts[mask].sum() for mask in cluster_masks]
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        deltas = [f"({name} - {x!r}D)" for name, x in zip(FEATURES, centroid)]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids.tolist()))})")


def _min_squared_distance(centroids: np.ndarray) -> Column:
    return F.array_min(_squared_distances(centroids))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    return (
        F.array_position(
            _squared_distances(centroids), _min_squared_distance(centroids)
        )
        - 1
    ).cast("int")
