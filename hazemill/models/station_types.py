"""Station type classification from sensor readings, using linear discriminant analysis (LDA)."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, hour, pandas_udf, when, xxhash64

from hazemill.functions import clock
from hazemill.functions.numeric import double_sql
from hazemill.operators.readings import parse_timestamps
from hazemill.rules import STANDARD_RULES
from hazemill.storage.files import Location
from hazemill.storage.scratch import checkpoint

# Maximum number of entries in a station-by-type distance matrix during prediction.
_MATRIX_ENTRIES = 2_000_000
# Ridge term added to the scatter matrix diagonal, so the model can be fitted on very few stations.
_RIDGE = 0.5

_LEVEL_MEASURES = ("pm10", "no2", "o3", "so2", "co")
# Times of day when traffic, work and heating raise particulates above the night-time baseline.
_DAY_PARTS = {
    "rush": f"hour in {STANDARD_RULES.rush_hours}",
    "midday": "hour between 11 and 15",
    "evening": "hour >= 20",
}
FEATURES = (*_LEVEL_MEASURES, *_DAY_PARTS, "weekend")


def station_features(readings: DataFrame) -> DataFrame:
    """Compute each station's mean log pollutant levels and daily and weekly particulate patterns.

    Only measures and timestamps are used. A feature is null if the station has no data for it.
    """

    def mean_difference_sql(condition: str, baseline_condition: str) -> str:
        differences = [
            f"avg({m}) filter (where {condition}) - avg({m}) filter (where {baseline_condition})"
            for m in ("pm25", "pm10")
        ]
        return f"coalesce(({' + '.join(differences)}) / 2, {', '.join(differences)})"

    log_readings = parse_timestamps(readings).select(
        "station_id",
        hour("timestamp").alias("hour"),
        clock.is_weekend().alias("at_weekend"),
        *(expr(f"ln({m}) as {m}") for m in ("pm25", *_LEVEL_MEASURES)),
    )
    return log_readings.groupBy("station_id").agg(
        *(avg(m).alias(m) for m in _LEVEL_MEASURES),
        *(
            expr(f"{mean_difference_sql(hours, 'hour < 6')} as {name}")
            for name, hours in _DAY_PARTS.items()
        ),
        expr(f"{mean_difference_sql('at_weekend', 'not at_weekend')} as weekend"),
    )


def listed_station_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return :func:`station_features` and ``listed_type`` for listed stations with readings."""
    labels = stations.selectExpr("station_id", "station_type as listed_type")
    return checkpoint(station_features(readings).join(labels, "station_id"))


@dataclass(frozen=True)
class TypeClassifier:
    """LDA model holding each type's station count and centroid, and the within-class scatter.

    Training stations are always classified leave-one-out, so a station's own label cannot leak into
    its prediction, and a mismatch with the listed type is worth investigating. The training set is
    the labelled stations whose id hashes to at most ``last_draw``.
    """

    means: list[float]
    spreads: list[float]
    counts: dict[str, int] = field(default_factory=dict)
    centres: list[list[float]] = field(default_factory=list)
    scatter: list[list[float]] = field(default_factory=list)
    last_draw: int = 0

    @classmethod
    def fit(cls, stations: DataFrame, max_labelled: int = 100_000) -> TypeClassifier:
        """Fit the model on at most ``max_labelled`` rows of :func:`listed_station_features`."""
        means_sql = ", ".join(f"coalesce(avg({name}), 0D)" for name in FEATURES)
        stddevs_sql = ", ".join(
            f"greatest(stddev_pop({name}), 1e-6)" for name in FEATURES
        )
        scaler = cls(
            *stations.selectExpr(f"array({means_sql})", f"array({stddevs_sql})").first()
        )
        sample = (
            scaler._add_vector(stations.where("listed_type is not null"))
            .select(xxhash64("station_id").alias("draw"), "listed_type", "vector")
            .orderBy("draw")
            .take(max_labelled)
        )
        if not sample:
            return scaler
        id_hashes, labels, vectors = zip(*sample)
        counts = dict(sorted(Counter(labels).items()))
        class_ids = pd.Index(list(counts)).get_indexer(labels)
        centroids = pd.DataFrame(vectors).groupby(class_ids).mean().to_numpy()
        residuals = np.array(vectors) - centroids[class_ids]
        fitted_params = (
            counts,
            centroids.tolist(),
            (residuals.T @ residuals).tolist(),
            id_hashes[-1],
        )
        return cls(scaler.means, scaler.spreads, *fitted_params)

    def predict(self, stations: DataFrame) -> DataFrame:
        """Add ``predicted_type``. Rows with a ``listed_type`` must be unchanged since fitting."""

        @pandas_udf("string")
        def classify(vectors: pd.Series, training_labels: pd.Series) -> pd.Series:
            if not self.counts:
                return pd.Series([None] * len(vectors), dtype=object)
            class_ids = pd.Index(list(self.counts)).get_indexer(training_labels)
            points = np.stack(vectors)
            num_chunks = math.ceil(len(class_ids) * len(self.counts) / _MATRIX_ENTRIES)
            predictions = map(
                self._likeliest,
                np.array_split(points, num_chunks),
                np.array_split(class_ids, num_chunks),
            )
            return pd.Series(
                np.array([*self.counts, None], object)[
                    np.concatenate(list(predictions))
                ]
            )

        training_label = when(
            xxhash64("station_id") <= self.last_draw, col("listed_type")
        )
        predicted_type = classify("vector", training_label).alias("predicted_type")
        return self._add_vector(stations).select(*stations.columns, predicted_type)

    def _likeliest(self, points: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
        """Return each point's leave-one-out predicted class index, or -1 if no class remains.

        ``class_ids`` holds each point's training class, or -1 if it was not in the training set.
        After whitening, the scatter matrix is the identity and removing a point is a rank-one
        downdate, so the Sherman-Morrison formula gives the leave-one-out distances.
        """
        cholesky_factor = np.linalg.cholesky(
            np.array(self.scatter) + _RIDGE * np.eye(len(FEATURES))
        )
        points, centroids = (
            np.linalg.solve(cholesky_factor, np.transpose(x)).T
            for x in (points, self.centres)
        )
        class_sizes = np.array(list(self.counts.values()))
        is_own_class = class_ids[:, None] == np.arange(len(class_sizes))
        loo_sizes = class_sizes - is_own_class
        loo_scale = np.where(
            class_ids < 0,
            0,
            class_sizes[class_ids] / np.maximum(class_sizes[class_ids] - 1, 1),
        )[:, None]
        residuals = points - centroids[class_ids]
        sq_distances = (
            (points**2).sum(1, keepdims=True)
            - 2 * points @ centroids.T
            + (centroids**2).sum(1)
        )
        projections = (points * residuals).sum(
            1, keepdims=True
        ) - residuals @ centroids.T
        sq_distances += (
            loo_scale
            * projections**2
            / (1 - loo_scale * (residuals**2).sum(1, keepdims=True))
        )
        sq_distances *= np.where(is_own_class, loo_scale**2, 1)
        costs = loo_sizes.sum(1, keepdims=True) * sq_distances - 2 * np.log(
            np.maximum(loo_sizes, 1)
        )
        return np.where(
            loo_sizes.any(1), np.where(loo_sizes > 0, costs, np.inf).argmin(1), -1
        )

    def save(self, folder: Location) -> None:
        (folder / "classifier.json").write_json(vars(self))

    @classmethod
    def load(cls, folder: Location) -> TypeClassifier:
        return cls(**(folder / "classifier.json").require_json())

    def _add_vector(self, stations: DataFrame) -> DataFrame:
        scaled_features = (
            f"coalesce(({name} - {double_sql(mean)}) / {double_sql(stddev)}, 0D)"
            for name, mean, stddev in zip(FEATURES, self.means, self.spreads)
        )
        return stations.withColumn(
            "vector", expr(f"array({', '.join(scaled_features)})")
        )
