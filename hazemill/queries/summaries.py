"""Queries for the published summaries and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.analytics import dashboard, summaries
from hazemill.plans import export
from hazemill.sources.datasets import Network
from hazemill.storage.warehouse import Warehouse


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return means, extremes and counts of good and unhealthy hours per station-day."""
    return summaries.DAILY_STATS.of_raw(Network(spark, data_dir).readings)


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean pollution by hour of day across all stations."""
    return summaries.HOURLY_PATTERNS.of_raw(Network(spark, data_dir).readings)


def hourly_patterns_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean pollution by hour of day under the scheduled rules."""
    return summaries.HOURLY_PATTERNS_SCHEDULED.of_raw(Network(spark, data_dir).readings)


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and peak AQI and the shares of good and unhealthy readings per station."""
    return summaries.STATION_SUMMARY.of_raw(Network(spark, data_dir).readings)


def station_summary_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station summary under the scheduled rules."""
    return summaries.STATION_SUMMARY_SCHEDULED.of_raw(Network(spark, data_dir).readings)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the network's ten summary metrics as a JSON object and read it back."""
    summary = summaries.network_summary(Network(spark, data_dir).readings)
    return export.export_network_summary(Warehouse.scratch(spark, "summary"), summary)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline cards, with their display text."""
    return dashboard.kpi_cards(Network(spark, data_dir).readings)


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart series for PM2.5, NO2 and AQI by hour of day."""
    return dashboard.hourly_series(Network(spark, data_dir).readings)


def station_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5 and AQI for each station type."""
    return dashboard.station_type_means(Network(spark, data_dir).readings)


def station_type_ratio(
    spark: SparkSession, data_dir: str, baseline: str = "background"
) -> DataFrame:
    """Return the ratio of each station type's mean PM2.5 to that of the baseline type."""
    return dashboard.station_type_ratio(Network(spark, data_dir).readings, baseline)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of readings in each health band."""
    return dashboard.category_distribution(Network(spark, data_dir).readings)


def station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station table formatted for display."""
    return dashboard.station_report(Network(spark, data_dir).readings)


def rush_hour_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 uplift in rush hours compared with off-peak hours."""
    return dashboard.rush_hour_uplift(Network(spark, data_dir).readings)


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday PM2.5."""
    return dashboard.weekend_effect(Network(spark, data_dir).readings)


def weekly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean pollution by hour of week and station type."""
    return dashboard.weekly_cycle(Network(spark, data_dir).readings)


def health_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each district measured unhealthy air."""
    network = Network(spark, data_dir)
    return dashboard.health_risk_days(network.readings, network.stations)
