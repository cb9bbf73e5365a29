"""Spatial PM2.5 analysis: neighbour comparison, interpolation and regional episodes.

Stations without coordinates are excluded.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, sort_array, try_divide

from hazemill.functions.geo import EARTH_RADIUS_KM, distance_km
from hazemill.functions.numeric import TOLERANCE, double_sql
from hazemill.operators.joins import Lookup
from hazemill.operators.linking import link_events
from hazemill.operators.nearby import add_nearest_neighbours
from hazemill.operators.readings import compute_daily_means, filter_plausible_pm25
from hazemill.rules import UNHEALTHY_PM25

# Grid spacing, in degrees of latitude and longitude.
GRID_STEP = 0.05


def _get_station_coordinates(stations: DataFrame) -> DataFrame:
    return stations.select("station_id", "latitude", "longitude").dropna()


def neighbour_check(
    readings: DataFrame, stations: DataFrame, count: int = 3, radius_km: float = 25.0
) -> DataFrame:
    """Compare each station's mean PM2.5 with the median of its nearest neighbours' means.

    A ``ratio`` far from 1 suggests a biased sensor or a local pollution source.
    """
    means = readings.groupBy("station_id").agg(avg("pm25").alias("avg_pm25")).dropna()
    points = means.join(_get_station_coordinates(stations), "station_id")
    median = "(get(levels, int((size(levels) - 1) / 2)) + get(levels, int(size(levels) / 2))) / 2"
    return (
        add_nearest_neighbours(points, "station_id", count, radius_km)
        .withColumn("levels", sort_array("nearest.avg_pm25"))
        .selectExpr(
            "station_id",
            "avg_pm25",
            "size(nearest) as neighbours",
            "get(nearest, 0).station_id as nearest_id",
            f"{median} as neighbour_pm25",
        )
        .withColumn("ratio", try_divide("avg_pm25", "neighbour_pm25"))
    )


def _get_nearby_grid_points(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per station and grid point within the radius, with their ``distance``."""
    step = double_sql(GRID_STEP)
    angular_radius = radius_km / EARTH_RADIUS_KM
    max_lat_index = round(90 / GRID_STEP)
    lon_steps = round(360 / GRID_STEP)
    lat_delta = double_sql(math.degrees(angular_radius) + TOLERANCE)
    # A circle that contains a pole spans all longitudes.
    lon_delta = f"""if(abs(latitude) + {lat_delta} >= 90, 180D,
        degrees(asin({double_sql(math.sin(angular_radius))} / cos(radians(latitude)))) + {TOLERANCE})"""
    south = f"greatest(floor((latitude - {lat_delta}) / {step}), {-max_lat_index})"
    north = f"least(floor((latitude + {lat_delta}) / {step}), {max_lat_index})"
    west = f"floor((longitude - width) / {step})"
    east = f"least(floor((longitude + width) / {step}), {west} + {lon_steps - 1})"
    distance = distance_km(
        "latitude", "longitude", f"lat_index * {step}", f"lon_index * {step}"
    )
    return (
        _get_station_coordinates(stations)
        .withColumn("width", expr(lon_delta))
        .withColumn("lat_index", expr(f"explode(sequence(int({south}), int({north})))"))
        .withColumn("unwrapped", expr(f"explode(sequence(int({west}), int({east})))"))
        .withColumn(
            "lon_index",
            expr(f"pmod(unwrapped + {lon_steps // 2}, {lon_steps}) - {lon_steps // 2}"),
        )
        .select("station_id", "lat_index", "lon_index", distance.alias("distance"))
        .filter(col("distance") <= radius_km)
    )


def pm25_map_grid(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = 10.0,
    min_distance_km: float = 0.1,
) -> DataFrame:
    """Interpolate daily PM2.5 at grid points near stations, weighted by inverse squared distance.

    Each station is exploded to its few nearby grid points, which avoids a search per point.
    Distances are clamped to at least ``min_distance_km``.
    """
    weight = 1 / greatest("distance", lit(min_distance_km)) ** 2
    # Force a sort-merge join: Spark estimates the exploded table to be as small as the station
    # list and might broadcast it.
    grid_weights = (
        _get_nearby_grid_points(stations, radius_km)
        .withColumn("weight", weight)
        .hint("merge")
    )
    return (
        compute_daily_means(filter_plausible_pm25(readings), "pm25")
        .join(grid_weights, "station_id")
        .groupBy("date", "lat_index", "lon_index")
        .agg(
            F.count("*").alias("stations"),
            expr("sum(weight * pm25) / sum(weight) as pm25"),
        )
    )


def regional_episodes(
    readings: DataFrame, stations: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Assign each unhealthy station-day to a regional episode.

    An episode is a connected component of station-days, linked when they are within the radius on
    the same or adjacent dates. It is identified by its first date and that date's lowest station ID.
    """
    unhealthy = compute_daily_means(readings, "pm25").filter(
        col("pm25") - UNHEALTHY_PM25 > TOLERANCE
    )
    components = link_events(
        unhealthy.drop("pm25").join(_get_station_coordinates(stations), "station_id"),
        radius_km,
    )
    episodes = components.groupBy("component").agg(
        expr("min(struct(date, station_id)) as origin"),
        F.count("*").alias("episode_size"),
    )
    return (
        Lookup(episodes, ["component"])
        .attach(components)
        .selectExpr(
            "station_id",
            "date",
            "origin.date as episode_date",
            "origin.station_id as episode_station",
            "episode_size",
        )
    )
