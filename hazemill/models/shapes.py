"""Compare stations by the shape of their diurnal PM2.5 profile, independent of its level."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr, lit

from hazemill.operators.readings import filter_plausible_pm25, parse_valid_readings
from hazemill.operators.similarity import DEFAULT_SEARCH_FACTOR, find_nearest_neighbours
from hazemill.session import run_concurrently
from hazemill.storage.scratch import checkpoint

_HOURS = range(24)
# K-means can converge to a poor local optimum, so run it with each of these seeds concurrently.
_SEEDS = range(6)


def daily_shapes(readings: DataFrame) -> DataFrame:
    """Return each station's 24 hour-of-day PM2.5 means, normalised by their mean, as ``shape``.

    Stations with a missing hour or only zero values are excluded.
    """
    return (
        parse_valid_readings(filter_plausible_pm25(readings), "station_id")
        .groupBy("station_id", F.hour("timestamp").alias("hour"))
        .agg(avg("pm25").alias("pm25"))
        .groupBy("station_id")
        .agg(
            expr("sort_array(collect_list(struct(hour, pm25))) as hours"),
            avg("pm25").alias("mean"),
        )
        .filter(f"size(hours) = {len(_HOURS)} and mean > 0")
        .selectExpr("station_id", "transform(hours, hour -> hour.pm25 / mean) as shape")
    )


def similar_stations(
    readings: DataFrame, k: int = 5, search_factor: float = DEFAULT_SEARCH_FACTOR
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours by shape. A ``search_factor`` of 1 is exact."""
    shapes = checkpoint(daily_shapes(readings).toDF("id", "vector"))
    neighbours = find_nearest_neighbours(shapes, k, search_factor)
    return neighbours.toDF("station_id", "place", "similar_id", "distance")


def shape_clusters(readings: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return each station's k-means ``cluster`` and its ``distance`` from the cluster centroid."""
    shapes = checkpoint(daily_shapes(readings))
    n_clusters = min(n_clusters, shapes.select("shape").distinct().count())
    if n_clusters > 1:
        shapes = shapes.withColumn("features", array_to_vector("shape"))
        assignments = _fit_best_k_means(shapes, n_clusters).transform(shapes)
    else:
        assignments = shapes.withColumn("cluster", lit(0))
    centroid_sql = (
        f"array({', '.join(f'avg(shape[{hour}])' for hour in _HOURS)}) as centre"
    )
    centroids = assignments.groupBy("cluster").agg(expr(centroid_sql))
    squared_distance_sql = " + ".join(
        f"pow(shape[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "station_id", "cluster", f"sqrt({squared_distance_sql}) as distance"
    )


def _fit_best_k_means(features: DataFrame, n_clusters: int) -> KMeansModel:
    estimators = (
        KMeans(predictionCol="cluster", k=n_clusters, maxIter=100, seed=s)
        for s in _SEEDS
    )
    models = run_concurrently(
        features.sparkSession, *(partial(kmeans.fit, features) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
