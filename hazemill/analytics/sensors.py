"""Station health metrics: coverage, outages, station type changes and sensor faults.

All functions take raw readings and do not impute missing values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, inline, lead, lit, size

from hazemill.functions import clock
from hazemill.functions.numeric import TOLERANCE, double_sql
from hazemill.functions.planning import estimate_num_partitions
from hazemill.functions.series import cusum_alarms
from hazemill.operators.joins import Lookup
from hazemill.operators.percentiles import Distributions
from hazemill.operators.profiles import cross_join_dates
from hazemill.operators.readings import (
    compute_hourly_means,
    unpivot_measures,
    aggregate_station_days,
    parse_valid_readings,
)
from hazemill.operators.runs import find_constant_runs
from hazemill.rules import VALID_DAY_HOURS
from hazemill.schema import KEY_POLLUTANTS

# Scales a median absolute deviation to a normal standard deviation (Iglewicz and Hoaglin, 1993).
_NORMAL_QUARTILE = 0.6745


def station_hour_grid(
    readings: DataFrame, stations: DataFrame, period: clock.Period
) -> DataFrame:
    """Count readings for every listed station and hour of the period, including empty hours."""
    counts = aggregate_station_days(readings.filter(period.covers()), "count(*)")
    return (
        cross_join_dates(stations.select("station_id", "station_type"), period)
        .join(counts, ["station_id", "date"], "left")
        .selectExpr(
            "*", "posexplode(coalesce(hours, array_repeat(0L, 24))) as (hour, readings)"
        )
        .select(
            "station_id",
            "station_type",
            clock.timestamp_at_hour().alias("hour_start"),
            "readings",
        )
    )


def station_completeness(
    readings: DataFrame,
    stations: DataFrame,
    period: clock.Period,
    measures: Sequence[str] = KEY_POLLUTANTS,
) -> DataFrame:
    """Count the period's hours with data and complete days per listed station and measure."""
    hour_counts = (
        clock.count_distinct_hours(where=f"{m} is not null").alias(m) for m in measures
    )
    totals = (
        parse_valid_readings(readings.filter(period.covers()), "station_id")
        .groupBy("station_id", clock.date_of())
        .agg(*hour_counts)
        .groupBy("station_id")
        .agg(
            *(F.sum(m).alias(f"{m}_hours") for m in measures),
            *(
                expr(f"count_if({m} >= {VALID_DAY_HOURS}) as {m}_days")
                for m in measures
            ),
        )
    )
    return unpivot_measures(
        stations.select("station_id").join(totals, "station_id", "left"),
        ["station_id"],
        measures,
        hours_with_data="coalesce({m}_hours, 0)",
        capture_pct=f"100D * coalesce({{m}}_hours, 0) / {period.hours}",
        complete_days="coalesce({m}_days, 0)",
    )


def outage_gaps(readings: DataFrame) -> DataFrame:
    """Find each station's gaps of missing clock hours, excluding leading and trailing gaps."""
    next_hour = lead("hour_number").over(
        Window.partitionBy("station_id").orderBy("hour_number")
    )
    return (
        compute_hourly_means(readings.withColumn("sent", lit(1)), "sent")
        .withColumn("resumed", next_hour)
        .filter("resumed > hour_number + 1")
        .select(
            "station_id",
            clock.hour_start("hour_number + 1").alias("gap_start"),
            clock.hour_start("resumed").alias("gap_end"),
            expr("bigint(resumed - hour_number - 1) as missing_hours"),
        )
    )


def station_type_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station types. The current row has a null ``valid_to``.

    If a station reports several types at one timestamp, the first in code-point order is used.
    """
    # A day has at most 86,400 distinct timestamps. A single-type day needs only its earliest one.
    type_count = count("*").over(Window.partitionBy("station_id", "day"))
    points = (
        parse_valid_readings(readings, "station_id", "station_type")
        .withColumn("day", clock.date_of())
        .repartition(estimate_num_partitions(readings), "station_id", "day")
        .groupBy("station_id", "day", "station_type")
        .agg(collect_set("timestamp").alias("times"))
        .withColumn("types", type_count)
        .withColumn(
            "timestamp", expr("explode(if(types > 1, times, array(array_min(times))))")
        )
        .groupBy("station_id", "day", "timestamp")
        .agg(F.min("station_type").alias("value"))
    )
    return find_constant_runs(points, "station_id").selectExpr(
        "station_id",
        "first_at as valid_from",
        "next_at as valid_to",
        "value as station_type",
    )


def stuck_sensor_runs(readings: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs of at least ``min_length`` timestamps with identical PM2.5 at a station.

    Timestamps are deduplicated by keeping the highest value, so duplicates do not lengthen a run.
    """
    points = (
        parse_valid_readings(readings, "station_id", "pm25")
        .withColumn("day", clock.date_of())
        .repartition(estimate_num_partitions(readings), "station_id", "day")
        .groupBy("station_id", "day", "timestamp")
        .agg(F.max("pm25").alias("value"))
    )
    return find_constant_runs(points, "station_id", min_length).selectExpr(
        "station_id", "first_at", "last_at", "length as readings", "value as pm25"
    )


def spike_outliers(
    readings: DataFrame,
    measures: Sequence[str] = KEY_POLLUTANTS,
    threshold: float = 3.5,
) -> DataFrame:
    """Return values whose absolute modified z-score within their station exceeds ``threshold``.

    The score uses the median and the median absolute deviation, which are robust to outliers.
    """
    stats = Distributions(readings, "station_id", measures).median_and_deviation()
    pivoted_stats = stats.groupBy("station_id").agg(
        *(
            expr(f"max({stat}) filter (where measure_name = '{m}') as {m}_{stat}")
            for m in measures
            for stat in ("median", "deviation")
        )
    )
    score = f"try_divide({double_sql(_NORMAL_QUARTILE)} * ({{m}} - {{m}}_median), {{m}}_deviation)"
    limit = double_sql(threshold + TOLERANCE)
    outlier_readings = (
        Lookup(pivoted_stats, ["station_id"])
        .attach(readings, "inner")
        .filter(" or ".join(f"abs({score.format(m=m)}) > {limit}" for m in measures))
    )
    return unpivot_measures(
        outlier_readings,
        ["station_id", "timestamp"],
        measures,
        value="{m}",
        station_median="{m}_median",
        score=score,
    ).filter(f"abs(score) > {limit}")


def sensor_drift_alarms(
    readings: DataFrame,
    baseline_hours: int = 72,
    slack: float = 0.3,
    threshold: float = 5.0,
) -> DataFrame:
    """Return the hours at which CUSUM detects PM2.5 drift against the co-located PM10 sensor.

    Both sensors sample the same air, so their log ratio should stay at its initial baseline.
    """
    ratios = readings.filter("pm25 > 0 and pm10 > 0").withColumn(
        "ratio", expr("ln(pm25 / pm10)")
    )
    series = (
        compute_hourly_means(ratios, "ratio")
        .groupBy("station_id")
        .agg(expr("sort_array(collect_list(struct(hour_number, ratio))) as series"))
        .filter(size("series") > baseline_hours)
    )
    alarms = cusum_alarms(
        "series.ratio", baseline_hours, cap=1.0, slack=slack, threshold=threshold
    )
    return series.select("station_id", "series.hour_number", inline(alarms)).select(
        "station_id",
        clock.hour_start("hour_number[position]").alias("hour_start"),
        "direction",
        "score",
    )
