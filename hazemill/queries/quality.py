"""Data quality and sensor health checks."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.analytics import arrivals, quality, sensors
from hazemill.functions.clock import Period
from hazemill.operators.enrich import score
from hazemill.plans import assurance, cleanse, transform
from hazemill.plans.raw import raw_table
from hazemill.queries import DELIVERY_PERIOD, REPORTING_PERIOD
from hazemill.rules import SCHEDULED_RULES
from hazemill.sources import extracts
from hazemill.sources.datasets import Network
from hazemill.sources.specs import read_specs
from hazemill.storage.warehouse import Warehouse


def raw_null_audit(
    spark: SparkSession, data_dir: str, require_rows: bool = False
) -> DataFrame:
    """Return all row and null counts that the pipeline stages report for the raw table."""
    return quality.null_audit(
        Network(spark, data_dir).readings, require_rows=require_rows
    )


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows, failing if there are none."""
    return quality.null_audit(
        Network(spark, data_dir).readings, "row_count", require_rows=True
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return separate null counts for PM2.5 and NO2."""
    return quality.null_audit(
        Network(spark, data_dir).readings, "pm25_nulls", "no2_nulls"
    )


def incomplete_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows missing PM2.5, NO2 or ozone, and separately those missing PM2.5 or NO2."""
    readings = Network(spark, data_dir).readings
    return quality.null_audit(readings, "incomplete_rows", "rows_missing_pm25_or_no2")


def null_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined null count for PM2.5 and NO2."""
    return quality.null_audit(Network(spark, data_dir).readings, "null_cells")


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings missing PM2.5, NO2 or ozone."""
    return quality.incomplete_rows(Network(spark, data_dir).readings)


def transform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and mean AQI under the scheduled rules."""
    return quality.transform_stats(
        score(Network(spark, data_dir).readings, SCHEDULED_RULES)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals between the stored raw table and the enriched table built from it."""
    warehouse = Warehouse.scratch(spark, "layers")
    raw = raw_table(warehouse)
    raw.replace(Network(spark, data_dir).readings)
    transform.store_enriched(raw.read(), warehouse, SCHEDULED_RULES)
    return quality.reconcile_layers(
        raw.read(), transform.enriched_table(warehouse).read()
    )


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivered file: valid and invalid lines, dates, stations and missing data."""
    return quality.extract_profile(
        extracts.parse_deliveries(Network(spark, data_dir).deliveries)
    )


def delivery_timeliness(
    spark: SparkSession, data_dir: str, period: Period = DELIVERY_PERIOD
) -> DataFrame:
    """Check whether each district's daily extract arrived in time for the next morning's run."""
    network = Network(spark, data_dir)
    return arrivals.delivery_timeliness(network.deliveries, network.stations, period)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live message latency and duplicate counts per station."""
    return arrivals.feed_latency(Network(spark, data_dir).messages)


def feed_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live feed and extracts for missing and conflicting readings per station-day."""
    network = Network(spark, data_dir)
    return arrivals.feed_extract_reconciliation(network.messages, network.deliveries)


def quality_assured_record(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return validated and imputed hourly pollutants per registered station, with provenance."""
    network = Network(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "assurance")
    inputs = network.readings, network.stations, read_specs(network.measure_specs)
    return assurance.publish_assured_record(*inputs, period, warehouse).record.read()


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of station-mean imputation against observed PM2.5 values."""
    return quality.imputation_error(Network(spark, data_dir).readings)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's imputation counts and fill values."""
    return quality.imputation_audit(Network(spark, data_dir).readings)


def scoring_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare health bands for the same readings under the standard and scheduled rules."""
    return quality.scoring_disagreement(Network(spark, data_dir).readings)


def range_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings quarantined for an invalid station or timestamp, or out-of-range values."""
    network = Network(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "quarantine")
    specs = read_specs(network.measure_specs)
    _, quarantine = cleanse.quarantine_faults(network.readings, specs, warehouse)
    return quarantine.read()


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (station, timestamp) keys that occur more than once."""
    return quality.duplicate_readings(Network(spark, data_dir).readings)


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to hourly means per station and return the stored table."""
    warehouse = Warehouse.scratch(spark, "resample")
    return cleanse.resample_hourly(Network(spark, data_dir).readings, warehouse).read()


def station_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's status: unregistered, not reporting, type mismatch or valid."""
    network = Network(spark, data_dir)
    return quality.station_registry_check(network.readings, network.stations)


def station_hour_grid(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the reading count for every registered station and hour in the period."""
    network = Network(spark, data_dir)
    return sensors.station_hour_grid(network.readings, network.stations, period)


def station_completeness(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return data completeness per registered station and pollutant over the period."""
    network = Network(spark, data_dir)
    return sensors.station_completeness(network.readings, network.stations, period)


def outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals of consecutive hours in which a station sent no readings."""
    return sensors.outage_gaps(Network(spark, data_dir).readings)


def station_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each station's reported type."""
    return sensors.station_type_history(Network(spark, data_dir).readings)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive identical values from a PM2.5 sensor."""
    return sensors.stuck_sensor_runs(Network(spark, data_dir).readings)


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers relative to each station's median."""
    return sensors.spike_outliers(Network(spark, data_dir).readings)


def sensor_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours when drift is detected in a station's PM2.5 relative to its PM10."""
    return sensors.sensor_drift_alarms(Network(spark, data_dir).readings)
