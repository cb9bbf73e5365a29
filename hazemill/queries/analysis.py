"""Exposure, statistical, district and spatial queries."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.analytics import districts, exposure, spatial, statistics
from hazemill.plans.coverage import CoverageSketches
from hazemill.sources.datasets import Network
from hazemill.sources.specs import read_specs
from hazemill.storage.warehouse import Warehouse


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly PM2.5 across short gaps from the hours on either side."""
    return exposure.gap_interpolation(Network(spark, data_dir).readings)


def rolling_24h_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour mean PM2.5 and its AQI for each station and hour."""
    return exposure.rolling_24h_aqi(Network(spark, data_dir).readings)


def ozone_daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum eight-hour mean ozone for each station-day."""
    return exposure.ozone_daily_max_8h(Network(spark, data_dir).readings)


def nowcast_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 nowcast, a current level for display, for each station and hour."""
    return exposure.nowcast_pm25(Network(spark, data_dir).readings)


def multi_pollutant_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's maximum index across pollutants, and the dominant pollutant."""
    network = Network(spark, data_dir)
    return exposure.multi_pollutant_index(
        network.readings, read_specs(network.measure_specs)
    )


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often and for how long each station exceeded each daily limit."""
    network = Network(spark, data_dir)
    return exposure.limit_exceedances(
        network.readings, read_specs(network.measure_specs)
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's sustained periods of unhealthy air."""
    return exposure.pollution_episodes(Network(spark, data_dir).readings)


def worst_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted stations for each day."""
    return exposure.worst_stations_daily(Network(spark, data_dir).readings)


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 trend at each station."""
    return statistics.station_trend(Network(spark, data_dir).readings)


def station_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and upper percentiles of each pollutant at each station."""
    return statistics.station_percentiles(Network(spark, data_dir).readings)


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each pollutant by station type."""
    return statistics.approx_percentiles(Network(spark, data_dir).readings)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between measures, by station type."""
    network = Network(spark, data_dir)
    return statistics.measure_correlations(
        network.readings, read_specs(network.measure_specs)
    )


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PM2.5 for the network, districts, station types and their combinations."""
    network = Network(spark, data_dir)
    return districts.district_rollup(network.readings, network.stations)


def background_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's local PM2.5 increment over its district's background level."""
    network = Network(spark, data_dir)
    return districts.background_increment(network.readings, network.stations)


def traffic_restriction_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much rush-hour restrictions would reduce each district's mean PM2.5."""
    network = Network(spark, data_dir)
    return districts.traffic_restriction_effect(network.readings, network.stations)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's mean PM2.5 with that of its three nearest neighbours."""
    network = Network(spark, data_dir)
    return spatial.neighbour_check(network.readings, network.stations)


def pm25_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 onto a map grid."""
    network = Network(spark, data_dir)
    return spatial.pm25_map_grid(network.readings, network.stations)


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unhealthy station-days in space and time into regional episodes."""
    network = Network(spark, data_dir)
    return spatial.regional_episodes(network.readings, network.stations)


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting and affected station counts by day, week and overall from daily sketches."""
    sketches = CoverageSketches(Warehouse.scratch(spark, "coverage"))
    sketches.summarise(Network(spark, data_dir).readings)
    return sketches.by_period()
