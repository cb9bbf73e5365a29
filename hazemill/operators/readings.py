"""Common transformations of raw readings: timestamp parsing, filtering, hourly and daily means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from hazemill import schema
from hazemill.functions import clock
from hazemill.functions.planning import with_pushdown_barrier
from hazemill.rules import PLAUSIBLE_PM25


def conform_to_schema(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and cast the eleven reading columns in schema order, followed by ``extra_cols``."""
    return rows.selectExpr(
        *(
            f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
            for f in schema.READINGS_SCHEMA
        ),
        *extra_cols,
    )


def parse_timestamps(readings: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string column. Invalid values become null."""
    return readings.withColumn("timestamp", clock.parse_timestamp())


def add_date(readings: DataFrame) -> DataFrame:
    """Add the ``date`` of each valid timestamp, leaving ``timestamp`` as a string."""
    return readings.withColumn("date", clock.parse_timestamp().cast("date"))


def parse_valid_readings(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Parse timestamps and drop rows with an invalid timestamp or a null in ``required_cols``."""
    parsed = readings.withColumn(
        "timestamp", with_pushdown_barrier(clock.parse_timestamp())
    )
    return parsed.filter(
        " and ".join(f"{name} is not null" for name in (*required_cols, "timestamp"))
    )


def filter_plausible_pm25(readings: DataFrame) -> DataFrame:
    """Keep readings whose PM2.5 is non-null and within the plausible range."""
    return readings.filter(col("pm25").between(*PLAUSIBLE_PM25))


def aggregate_station_days(
    readings: DataFrame, agg_sql: str, *required_cols: str
) -> DataFrame:
    """Return ``station_id``, ``date`` and ``hours``, an array of ``agg_sql`` per hour of day.

    One row per day means 24 times fewer rows to hash and shuffle than one row per hour.
    """
    hourly_aggs = ", ".join(
        f"{agg_sql} filter (where hour = {hour})" for hour in range(24)
    )
    return (
        parse_valid_readings(readings, "station_id", *required_cols)
        .withColumn("hour", F.hour("timestamp"))
        .groupBy("station_id", clock.date_of().alias("date"))
        .agg(expr(f"array({hourly_aggs}) as hours"))
    )


def compute_hourly_means(readings: DataFrame, measure: str) -> DataFrame:
    """Return ``station_id``, ``hour_number`` and the mean of ``measure`` for each hour with data.

    A station has at most 8,784 rows a year regardless of its reporting frequency, so per-station
    windows are safe. The result is already partitioned by station for that purpose.
    """
    return (
        aggregate_station_days(readings, f"avg({measure})", measure)
        .repartition("station_id")
        .selectExpr("station_id", "date", f"posexplode(hours) as (hour, {measure})")
        .filter(f"{measure} is not null")
        .selectExpr("station_id", "unix_date(date) * 24 + hour as hour_number", measure)
    )


def compute_daily_means(readings: DataFrame, measure: str) -> DataFrame:
    """Return the mean of ``measure`` by ``station_id`` and ``date``."""
    return (
        parse_valid_readings(readings, "station_id", measure)
        .groupBy("station_id", clock.date_of().alias("date"))
        .agg(avg(measure).alias(measure))
    )


def unpivot_measures(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], **columns: str
) -> DataFrame:
    """Unpivot to one row per measure, identified by ``measure_name``.

    Each keyword defines an output column as a SQL template, with ``{m}`` as the measure name.
    Aggregating in wide format and then unpivoting shuffles far fewer rows than the reverse.
    """
    fields = "".join(f", '{name}', {sql}" for name, sql in columns.items())
    structs = (
        f"named_struct('measure_name', '{m}'{fields.format(m=m)})" for m in measures
    )
    return rows.selectExpr(*keys, f"inline(array({', '.join(structs)}))")
