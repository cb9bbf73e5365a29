"""Jobs that derive cleansed tables from the raw table and track the rows they exclude."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from hazemill.analytics.quality import add_faults
from hazemill.errors import DataError
from hazemill.functions import clock
from hazemill.functions.planning import estimate_num_partitions
from hazemill.operators import profiles
from hazemill.operators.readings import conform_to_schema, parse_valid_readings
from hazemill.schema import MEASURES
from hazemill.session import run_concurrently
from hazemill.sources.specs import MeasureSpec
from hazemill.storage.tables import Table
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_faults(
    readings: DataFrame, specs: Mapping[str, MeasureSpec], warehouse: Warehouse
) -> tuple[Table, Table]:
    """Overwrite the valid and quarantined readings tables, and return them in that order.

    Raises :class:`DataError` if their row counts do not reconcile with the input.
    """
    with_faults = add_faults(conform_to_schema(readings), specs)
    valid_table = warehouse.table("sound_readings")
    quarantine_table = warehouse.table("quarantined_readings")
    run_concurrently(
        warehouse.spark,
        lambda: valid_table.replace(with_faults.filter("faults = ''").drop("faults")),
        lambda: quarantine_table.replace(with_faults.filter("faults != ''")),
    )
    total_count = readings.count()
    valid_count = valid_table.read().count()
    quarantined_count = quarantine_table.read().count()
    if valid_count + quarantined_count != total_count:
        raise DataError(
            f"{valid_count} sound and {quarantined_count} quarantined rows do not add up to {total_count}"
        )
    log.info("quarantined %d of %d readings", quarantined_count, total_count)
    return valid_table, quarantine_table


def resample_hourly(readings: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the hourly table with the mean of each measure per station and hour.

    Exact duplicates are dropped, so neither they nor high-frequency stations get extra weight.
    Duplicates share a station and hour, so one shuffle covers both deduplication and aggregation.
    """
    hourly_means = (
        parse_valid_readings(conform_to_schema(readings), "station_id")
        .withColumn("hour_number", clock.hour_number())
        .repartition(estimate_num_partitions(readings), "station_id", "hour_number")
        .distinct()
        .groupBy("station_id", "hour_number")
        .agg(count("*").alias("readings"), *(avg(m).alias(m) for m in MEASURES))
        .select(
            "station_id", clock.hour_start().alias("hour_start"), "readings", *MEASURES
        )
    )
    table = warehouse.table("hourly_readings")
    table.replace(hourly_means)
    return table


def compare_with_profiles(
    readings: DataFrame,
    type_profiles: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
) -> DataFrame:
    """Join readings to their expected levels.

    Rows with an unknown type or invalid timestamp are written to ``unprofiled_readings``. With
    ``strict`` they raise :class:`DataError` instead.
    """
    profiled = profiles.join_profiles(conform_to_schema(readings), type_profiles)
    unprofiled = profiles.get_unprofiled_readings(profiled)
    if strict and (example := unprofiled.first()):
        raise DataError(f"a reading of {example.station_id} has {example.reason}")
    warehouse.table("unprofiled_readings").replace(unprofiled)
    return profiles.add_expected_levels(profiled)
