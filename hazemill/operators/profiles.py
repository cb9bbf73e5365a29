"""Expected station output: hourly coverage and baseline pollutant levels by station type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from hazemill.functions.clock import Period, parse_timestamp
from hazemill.operators.enrich import add_calendar_factors
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import parse_valid_readings
from hazemill.schema import READING_COLUMNS

PROFILED_MEASURES = ("pm25", "pm10", "no2")


def cross_join_dates(stations: DataFrame, period: Period) -> DataFrame:
    """Return one row per station and ``date`` in the period. The first column must be the id."""
    # The station list is small on disk, so repartition it before it grows by hundreds of times.
    num_partitions = stations.sparkSession.sparkContext.defaultParallelism
    return stations.repartition(num_partitions, stations.columns[0]).withColumn(
        "date", period.dates()
    )


def join_profiles(
    df: DataFrame, type_profiles: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the baseline levels for each row's ``station_type``.

    Levels are null for a type without a profile. If ``strict`` is true, such a row fails the job.
    """
    joined = Lookup(type_profiles, ["station_type"]).attach(df)
    if not strict:
        return joined
    raise_error_sql = (
        "raise_error('no profile for station type ' || coalesce(station_type, 'null'))"
    )
    return joined.filter(f"if(base_pm25 is null, {raise_error_sql}, true)")


def get_unprofiled_readings(profiled_readings: DataFrame) -> DataFrame:
    """Return the raw readings that :func:`add_expected_levels` drops, each with a ``reason``."""
    reason = when(col("base_pm25").isNull(), "unknown station type").when(
        parse_timestamp().isNull(), "no real time"
    )
    return profiled_readings.select(*READING_COLUMNS, reason.alias("reason")).filter(
        "reason is not null"
    )


def add_expected_levels(profiled_readings: DataFrame) -> DataFrame:
    """Add expected levels by type, hour and weekday, and the observed-to-expected PM2.5 ratio.

    Expects raw readings that have been passed through :func:`join_profiles`.
    """
    return (
        add_calendar_factors(parse_valid_readings(profiled_readings, "base_pm25"))
        .selectExpr(
            "station_id",
            "station_type",
            "timestamp",
            "pm25",
            "rush_factor",
            "weekend_factor",
            *(
                f"base_{m} * rush_factor * weekend_factor as expected_{m}"
                for m in PROFILED_MEASURES
            ),
        )
        .withColumn("pm25_ratio", try_divide("pm25", "expected_pm25"))
    )
