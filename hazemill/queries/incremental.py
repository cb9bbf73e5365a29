"""Incremental and streaming jobs, each run by replaying archived input in batches."""

import math
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from hazemill.plans import corrections, elt
from hazemill.plans.deliveries import DeliveredReadings
from hazemill.plans.refresh import DailyMetrics
from hazemill.sources import landing
from hazemill.sources.datasets import Network
from hazemill.storage.warehouse import Warehouse
from hazemill.streaming import districts, ingest, stations
from hazemill.streaming.job import StreamJob

_REPLAY_BATCHES = 3


def elt_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table after loading history, live feed, deliveries and corrections."""
    network = Network(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "incremental")
    batches = zip_longest(
        landing.split_by_arrival(network.messages, "received_at"),
        landing.split_by_arrival(network.deliveries, "delivered_at"),
        landing.split_by_arrival(network.corrections, "issued_at"),
    )
    for batch in batches:
        enriched = elt.run_incremental(warehouse, network.readings, *batch)
    return enriched


def extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings after replacing each station-day with its latest delivery."""
    network = Network(spark, data_dir)
    job = DeliveredReadings(Warehouse.scratch(spark, "deliveries"), network.readings)
    for batch in landing.split_by_arrival(network.deliveries, "delivered_at"):
        job.apply(batch)
    return job.read()


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into a stored copy of the readings and return it."""
    network = Network(spark, data_dir)
    job = corrections.CorrectedReadings(
        Warehouse.scratch(spark, "corrections"), network.readings
    )
    for batch in landing.split_by_arrival(network.corrections, "issued_at"):
        job.apply(batch)
    return job.read()


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days changed by corrections, with before and after metrics."""
    network = Network(spark, data_dir)
    return corrections.restated_days(network.readings, network.corrections)


def daily_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily metrics after an incremental refresh from the live feed."""
    network = Network(spark, data_dir)
    job = DailyMetrics(Warehouse.scratch(spark, "refresh"))
    job.start_from(network.readings)
    for batch in landing.split_by_arrival(network.messages, "received_at"):
        job.add(batch)
    return job.read()


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after ingesting the delivered extracts as a file stream."""
    warehouse = Warehouse.scratch(spark, "stream")
    landing_dir = warehouse.path("landing")
    file_count = landing.unpack_deliveries(
        Network(spark, data_dir).deliveries, landing_dir
    )
    return ingest.ExtractIngest(warehouse).catch_up(
        landing_dir, math.ceil(file_count / _REPLAY_BATCHES) or 1
    )


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    messages = Network(job.warehouse.spark, data_dir).messages
    landing_dir = job.warehouse.path("landing")
    return job.catch_up(
        landing_dir, landing.replay_messages(messages, landing_dir, _REPLAY_BATCHES)
    )


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live messages, impute nulls from each station's history and score them."""
    history = Network(spark, data_dir).readings
    return _replay(
        ingest.LiveEnrichment(Warehouse.scratch(spark, "stream"), history), data_dir
    )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics per station from the live feed, excluding late messages."""
    return _replay(stations.HourlyStats(Warehouse.scratch(spark, "stream")), data_dir)


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest PM2.5, AQI and health band from the live feed."""
    return _replay(stations.StationStatus(Warehouse.scratch(spark, "stream")), data_dir)


def stream_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station summary that the streaming job maintains from the live feed."""
    return _replay(
        stations.StationSummary(Warehouse.scratch(spark, "stream")), data_dir
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for stations that stopped reporting on the live feed."""
    return _replay(stations.SilenceAlerts(Warehouse.scratch(spark, "stream")), data_dir)


def stream_district_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's live PM2.5 over a trailing 24-hour window ending on each hour."""
    registry = Network(spark, data_dir).stations
    return _replay(
        districts.RollingLevels(Warehouse.scratch(spark, "stream"), registry), data_dir
    )


def stream_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's health advisories from the live feed."""
    registry = Network(spark, data_dir).stations
    return _replay(
        districts.Advisories(Warehouse.scratch(spark, "stream"), registry), data_dir
    )
