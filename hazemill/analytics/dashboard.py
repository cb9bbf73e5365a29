"""Datasets for the dashboard's KPI cards, charts, table and findings.

Unless noted otherwise, functions take raw readings and impute nulls using the standard rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if, try_divide

from hazemill.analytics.summaries import HOURLY_PATTERNS, band_percent_sql
from hazemill.functions import clock
from hazemill.functions.numeric import percent, rounded_sql
from hazemill.operators import tallies
from hazemill.operators.enrich import add_calendar, impute_nulls
from hazemill.operators.readings import parse_timestamps, parse_valid_readings
from hazemill.operators.tallies import (
    aggregate_with_imputation,
    band_count_sql,
    mean_sql,
)
from hazemill.rules import (
    GOOD,
    HAZARDOUS,
    MODERATE,
    SENSITIVE,
    STANDARD_RULES,
    UNHEALTHY,
    UNHEALTHY_PM25,
    VERY_UNHEALTHY,
)
from hazemill.storage.scratch import checkpoint


def _format_one_decimal_sql(value: str, suffix: str = "") -> str:
    formatted_sql = f"format_string('%.1f', {rounded_sql(value, 1)}) || '{suffix}'"
    return f"if({value} is null, null, {formatted_sql})"


def kpi_cards(readings: DataFrame) -> DataFrame:
    """Return six KPI rows, each with a ``metric`` name, its ``value`` and its ``display`` text."""
    totals_df = aggregate_with_imputation(readings, ["station_id"]).selectExpr(
        *tallies.merge_aggregates_sql(), "count(station_id) as total_stations"
    )
    metrics_df = totals_df.selectExpr(
        "readings as total_records",
        "total_stations",
        f"{rounded_sql(mean_sql('pm25'), 2)} as avg_pm25",
        f"{rounded_sql(mean_sql('aqi'), 2)} as avg_aqi",
        f"{band_percent_sql(GOOD)} as pct_good",
        f"{band_percent_sql(UNHEALTHY, HAZARDOUS)} as pct_unhealthy",
    )
    display_exprs = {
        "total_records": "format_number(total_records, 0)",
        "total_stations": "string(total_stations)",
        "avg_pm25": _format_one_decimal_sql("avg_pm25"),
        "avg_aqi": _format_one_decimal_sql("avg_aqi"),
        "pct_good": _format_one_decimal_sql("pct_good", "%"),
        "pct_unhealthy": _format_one_decimal_sql("pct_unhealthy", "%"),
    }
    stack_args = ", ".join(
        f"'{name}', double({name}), {expr}" for name, expr in display_exprs.items()
    )
    return metrics_df.selectExpr(
        f"stack({len(display_exprs)}, {stack_args}) as (metric, value, display)"
    )


def hourly_series(readings: DataFrame) -> DataFrame:
    """Return mean PM2.5, NO2 and AQI by zero-padded hour of day, in long format for charting."""
    metrics = ["pm25", "no2", "aqi"]
    return (
        HOURLY_PATTERNS.of_raw(readings)
        .filter("hour is not null")
        .selectExpr(
            "lpad(hour, 2, '0') as hour_label", *(f"avg_{m} as {m}" for m in metrics)
        )
        .unpivot("hour_label", metrics, "metric", "value")
    )


def station_type_means(readings: DataFrame) -> DataFrame:
    """Compute mean PM2.5 and AQI per reported station type, weighting all readings equally."""
    return aggregate_with_imputation(readings, ["station_type"]).selectExpr(
        "station_type",
        "readings",
        f"{mean_sql('pm25')} as avg_pm25",
        f"{mean_sql('aqi')} as avg_aqi",
    )


def station_type_ratio(readings: DataFrame, baseline: str = "background") -> DataFrame:
    """Compute the ratio of each station type's mean PM2.5 to that of the ``baseline`` type."""
    means_df = checkpoint(
        station_type_means(readings).select("station_type", "avg_pm25")
    )
    baseline_mean = (
        means_df.filter(col("station_type") == baseline).agg(F.max("avg_pm25")).scalar()
    )
    return means_df.withColumn("baseline_pm25", baseline_mean).withColumn(
        "ratio", try_divide("avg_pm25", "baseline_pm25")
    )


def category_distribution(readings: DataFrame) -> DataFrame:
    """Count the readings in each of four health bands. Unhealthy includes the more severe bands."""
    band_ranges = [
        (GOOD, GOOD),
        (MODERATE, MODERATE),
        (SENSITIVE, SENSITIVE),
        (UNHEALTHY, HAZARDOUS),
    ]
    stack_args = ", ".join(
        f"'{first.label}', {band_count_sql(first, last)}, {band_percent_sql(first, last)}"
        for first, last in band_ranges
    )
    totals_df = aggregate_with_imputation(readings, [])
    return totals_df.selectExpr(
        f"stack({len(band_ranges)}, {stack_args}) as (band, readings, pct)"
    )


def station_report(readings: DataFrame) -> DataFrame:
    """Return the station summary formatted for display, sorted by station id."""
    initial_sql = "left(station_type, 1)"
    upper_initial_sql = (
        f"if({initial_sql} between 'a' and 'z', upper({initial_sql}), {initial_sql})"
    )
    label_sql = f"{upper_initial_sql} || substr(station_type, 2)"
    return (
        aggregate_with_imputation(readings, ["station_id", "station_type"])
        .selectExpr(
            "station_id",
            f"{label_sql} as type_label",
            f"{rounded_sql(mean_sql('pm25'), 1)} as avg_pm25",
            f"{rounded_sql(mean_sql('aqi'), 1)} as avg_aqi",
            f"try_cast({rounded_sql('aqi_max', 0)} as bigint) as max_aqi",
            f"format_string('%.1f%%', {band_percent_sql(GOOD)}) as good",
            f"format_string('%.1f%%', {band_percent_sql(UNHEALTHY, VERY_UNHEALTHY)}) as unhealthy",
        )
        .orderBy(asc_nulls_last("station_id"), asc_nulls_last("type_label"))
    )


def _compare_pm25_means(
    readings: DataFrame,
    condition: Column,
    true_col: str,
    false_col: str,
    change_col: str,
):
    """Compute mean PM2.5 where ``condition`` is true and false, and the percentage difference."""
    totals_df = aggregate_with_imputation(
        parse_timestamps(readings).withColumn("inside", condition), ["inside"]
    )
    return totals_df.selectExpr(
        f"max({mean_sql('pm25')}) filter (where inside) as {true_col}",
        f"max({mean_sql('pm25')}) filter (where not inside) as {false_col}",
    ).selectExpr(
        "*", f"100 * (try_divide({true_col}, {false_col}) - 1) as {change_col}"
    )


def rush_hour_uplift(
    readings: DataFrame, rush_hours: Sequence[int] = STANDARD_RULES.rush_hours
) -> DataFrame:
    """Compute rush-hour and off-peak mean PM2.5, and the percentage uplift during rush hours."""
    is_rush_hour = clock.in_hours(rush_hours)
    return _compare_pm25_means(
        readings, is_rush_hour, "rush_avg_pm25", "other_avg_pm25", "uplift_pct"
    )


def weekend_effect(readings: DataFrame) -> DataFrame:
    """Compute weekend and weekday mean PM2.5, and the percentage change relative to weekdays."""
    is_weekend = clock.is_weekend()
    return _compare_pm25_means(
        readings, is_weekend, "weekend_avg_pm25", "weekday_avg_pm25", "change_pct"
    )


def weekly_cycle(readings: DataFrame) -> DataFrame:
    """Average pollutants by station type and hour of week, with PM2.5 relative to the type's mean.

    A station has nearly as many hour-of-week groups as readings, so pre-aggregation would save
    nothing here. Nulls are imputed row by row instead.
    """
    measures = ("pm25", "no2", "o3")
    hourly_df = (
        add_calendar(parse_valid_readings(impute_nulls(readings, measures)))
        .groupBy("station_type", "day_of_week", "hour")
        .agg(
            count("*").alias("readings"),
            *(avg(m).alias(f"avg_{m}") for m in measures),
            F.sum("pm25").alias("total"),
            count("pm25").alias("measured"),
        )
    )
    type_window = Window.partitionBy("station_type")
    type_mean = try_divide(
        F.sum("total").over(type_window), F.sum("measured").over(type_window)
    )
    relative_df = hourly_df.withColumn(
        "pm25_relative", try_divide("avg_pm25", type_mean)
    )
    return relative_df.drop("total", "measured")


def health_risk_days(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return district-days with unhealthy PM2.5, including exceedance counts and the peak value.

    Uses only registered stations and no imputation, as advisories must be based on measured values.
    """
    station_days_df = (
        parse_valid_readings(readings, "station_id", "pm25")
        .groupBy("station_id", clock.date_of().alias("date"))
        .agg(
            count("*").alias("measured"),
            count_if(col("pm25") > UNHEALTHY_PM25).alias("unhealthy"),
            F.max("pm25").alias("peak"),
        )
    )
    return (
        station_days_df.join(stations.select("station_id", "district_id"), "station_id")
        .groupBy("district_id", "date")
        .agg(
            F.sum("measured").alias("readings"),
            F.sum("unhealthy").alias("unhealthy_readings"),
            percent("sum(unhealthy)", "sum(measured)").alias("pct_unhealthy"),
            F.expr("count_if(unhealthy > 0) as stations_affected"),
            F.expr("min(struct(-peak, station_id)).station_id as worst_station"),
            F.max("peak").alias("peak_pm25"),
        )
        .filter("unhealthy_readings > 0")
    )
