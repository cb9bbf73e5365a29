"""Exposure metrics for health advisories and compliance: averages, exceedances and episodes.

All functions take raw readings. They aggregate to station-hours or station-days first, so the size
of a per-station window partition is bounded by the date range.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    row_number,
    when,
)

from hazemill.functions import aqi, clock
from hazemill.functions.numeric import (
    TOLERANCE,
    double_sql,
    rounded,
    row_count_sql,
    row_mean_sql,
)
from hazemill.functions.planning import with_pushdown_barrier
from hazemill.operators.readings import (
    compute_hourly_means,
    unpivot_measures,
    aggregate_station_days,
    parse_valid_readings,
)
from hazemill.operators.runs import consecutive_run_id
from hazemill.rules import UNHEALTHY_PM25, VALID_DAY_HOURS
from hazemill.schema import MEASURES
from hazemill.sources.specs import MeasureSpec

_STATION_HOUR_WINDOW = "partition by station_id order by hour_number"


def gap_interpolation(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate PM2.5 for each missing hour in gaps of up to ``max_gap_hours``."""
    return (
        compute_hourly_means(readings, "pm25")
        .selectExpr(
            "*",
            f"lead(hour_number) over ({_STATION_HOUR_WINDOW}) - hour_number - 1 as gap_hours",
            f"lead(pm25) over ({_STATION_HOUR_WINDOW}) as next_pm25",
        )
        .filter(col("gap_hours").between(1, max_gap_hours))
        .withColumn("step", expr("explode(sequence(1, gap_hours))"))
        .select(
            "station_id",
            clock.hour_start("hour_number + step").alias("hour_start"),
            "gap_hours",
            expr("pm25 + (next_pm25 - pm25) * step / (gap_hours + 1) as pm25"),
        )
    )


def rolling_24h_aqi(readings: DataFrame) -> DataFrame:
    """Compute rolling 24-hour mean PM2.5 and AQI per station-hour; null if coverage is too low."""
    over_24h_sql = f"over ({_STATION_HOUR_WINDOW} range 23 preceding)"
    return (
        compute_hourly_means(readings, "pm25")
        .selectExpr(
            "*",
            f"int(count(*) {over_24h_sql}) as hours_present",
            f"avg(pm25) {over_24h_sql} as mean",
        )
        .withColumn(
            "avg_pm25_24h", expr(f"if(hours_present >= {VALID_DAY_HOURS}, mean, null)")
        )
        .select(
            "station_id",
            clock.hour_start().alias("hour_start"),
            "hours_present",
            "avg_pm25_24h",
            aqi.concentration_to_aqi("avg_pm25_24h").alias("aqi"),
        )
    )


def ozone_daily_max_8h(
    readings: DataFrame, window_hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute the maximum ``window_hours``-hour rolling mean ozone within each station-day.

    A window is valid if at least ``min_hours`` of its hours have a value.
    """
    mean_exprs = []
    for start_hour in range(25 - window_hours):
        hour_exprs = [
            f"hours[{hour}]" for hour in range(start_hour, start_hour + window_hours)
        ]
        mean_exprs.append(
            f"if({row_count_sql(hour_exprs)} >= {min_hours}, {row_mean_sql(hour_exprs)}, null)"
        )
    return (
        aggregate_station_days(readings, "avg(o3)", "o3")
        .withColumn(
            "levels",
            with_pushdown_barrier(
                expr(f"array_compact(array({', '.join(mean_exprs)}))")
            ),
        )
        .selectExpr(
            "station_id",
            "date",
            "size(levels) as valid_periods",
            "array_max(levels) as max_8h_o3",
        )
        .filter("valid_periods > 0")
    )


def nowcast_pm25(
    readings: DataFrame, window_hours: int = 12, min_weight: float = 0.5
) -> DataFrame:
    """Compute the PM2.5 NowCast, an exponentially weighted mean over the last ``window_hours``.

    Each value is weighted by ``weight`` to the power of its age in hours; more variation in the
    window means faster decay. The NowCast is null unless one of the previous two hours has a value.
    """
    lags = range(window_hours)
    age_exprs = (
        f"hour_number - lag(hour_number, {i}) over ({_STATION_HOUR_WINDOW}) as age_{i}"
        for i in lags
    )
    lag_exprs = (
        f"lag(pm25, {i}) over ({_STATION_HOUR_WINDOW}) as pm25_{i}" for i in lags
    )
    recent_values_sql = ", ".join(
        f"if(age_{i} < {window_hours}, pm25_{i}, null)" for i in lags
    )
    min_max_ratio_sql = f"coalesce(try_divide(least({recent_values_sql}), greatest({recent_values_sql})), 1D)"
    weight_exprs = (
        f"if(age_{i} < {window_hours}, pow(weight, age_{i}), 0D) as share_{i}"
        for i in lags
    )
    weighted_sum_sql = " + ".join(f"share_{i} * coalesce(pm25_{i}, 0D)" for i in lags)
    total_weight_sql = " + ".join(f"share_{i}" for i in lags)
    return (
        compute_hourly_means(readings.filter("pm25 >= 0"), "pm25")
        .selectExpr("*", *age_exprs, *lag_exprs)
        .selectExpr(
            "*", f"greatest({min_max_ratio_sql}, {double_sql(min_weight)}) as weight"
        )
        .selectExpr("*", *weight_exprs)
        .select(
            "station_id",
            clock.hour_start().alias("hour_start"),
            "weight",
            expr(
                f"if(age_1 <= 2, ({weighted_sum_sql}) / ({total_weight_sql}), null) as nowcast"
            ),
        )
    )


def multi_pollutant_index(
    readings: DataFrame, specs: Mapping[str, MeasureSpec]
) -> DataFrame:
    """Return each reading's maximum AQI over measures with breakpoints, and the dominant pollutant."""
    curves = {name: spec.curve for name, spec in specs.items() if spec.curve}
    formulas = {m: aqi.index_sql(m, curve) for m, curve in curves.items()}
    subindex_exprs = (f"{formulas.get(m, 'double(null)')} as {m}" for m in MEASURES)
    dominant_cases = (
        f"when {m} >= overall_index - {TOLERANCE} then '{m}'" for m in sorted(MEASURES)
    )
    return (
        readings.selectExpr("station_id", "timestamp", *subindex_exprs)
        .withColumn("overall_index", greatest(*MEASURES))
        .selectExpr(
            "station_id",
            "timestamp",
            f"{row_count_sql(MEASURES)} as scored",
            "overall_index",
            f"case {' '.join(dominant_cases)} end as dominant",
        )
    )


def limit_exceedances(
    readings: DataFrame, specs: Mapping[str, MeasureSpec]
) -> DataFrame:
    """Report valid days, exceedance days and longest streak per station and measure with a limit."""
    limits = {
        m: double_sql(spec.daily_limit)
        for m, spec in specs.items()
        if spec.daily_limit is not None
    }
    measures = list(limits) or MEASURES
    daily_means_df = (
        parse_valid_readings(readings, "station_id")
        .groupBy("station_id", clock.hour_number().alias("hour_number"))
        .agg(*(avg(m).alias(m) for m in measures))
        .groupBy("station_id", expr("floor(hour_number / 24) as day"))
        .agg(*(when(count(m) >= VALID_DAY_HOURS, avg(m)).alias(m) for m in measures))
        .selectExpr(
            "*", *(f"{limits.get(m, 'double(null)')} as {m}_limit" for m in measures)
        )
    )
    group_keys = ["station_id", "measure_name"]
    flagged_df = unpivot_measures(
        daily_means_df,
        ["station_id", "day"],
        measures,
        mean="{m}",
        over=f"{{m}} - {{m}}_limit > {TOLERANCE}",
    )
    streaks_df = (
        flagged_df.filter("over is not null")
        .repartition(*group_keys)
        .withColumn("streak", consecutive_run_id([*group_keys, "over"], "day"))
        .groupBy(*group_keys, "over", "streak")
        .agg(count("*").alias("days"), F.max("mean").alias("highest"))
    )
    return streaks_df.groupBy(*group_keys).agg(
        F.sum("days").alias("valid_days"),
        expr("sum(if(over, days, 0)) as exceedance_days"),
        F.max("highest").alias("max_daily_mean"),
        expr("max(if(over, days, 0)) as longest_streak"),
    )


def pollution_episodes(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find each station's runs of at least ``min_hours`` consecutive hours with unhealthy PM2.5."""
    # min() over this struct selects the highest PM2.5, breaking ties by earliest timestamp.
    peak_sql = "struct(-pm25 as negated, timestamp)"
    return (
        parse_valid_readings(
            readings.filter(col("pm25") > UNHEALTHY_PM25), "station_id"
        )
        .groupBy("station_id", clock.hour_number().alias("hour_number"))
        .agg(expr(f"min({peak_sql}) as peak"))
        .withColumn("episode", consecutive_run_id(["station_id"], "hour_number"))
        .groupBy("station_id", "episode")
        .agg(
            F.min("hour_number").alias("start"),
            count("*").alias("hours"),
            F.min("peak").alias("peak"),
        )
        .filter(col("hours") >= min_hours)
        .select(
            "station_id",
            clock.hour_start("start").alias("episode_start"),
            clock.hour_start("start + int(hours)").alias("episode_end"),
            "hours",
            expr("-peak.negated as peak_pm25"),
            expr("peak.timestamp as peak_at"),
        )
    )


def worst_stations_daily(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's ``top_n`` stations by mean PM2.5, among those with enough hourly coverage.

    Spark applies the top-N limit within each task before the shuffle, so a date is not a hot key.
    """
    rank_window = Window.partitionBy("date").orderBy(desc("avg_pm25"), "station_id")
    return (
        parse_valid_readings(readings, "station_id", "pm25")
        .groupBy("station_id", clock.date_of().alias("date"))
        .agg(
            rounded("avg(pm25)", 2).alias("avg_pm25"),
            clock.count_distinct_hours().alias("hours"),
        )
        .filter(col("hours") >= VALID_DAY_HOURS)
        .select(
            "date",
            row_number().over(rank_window).alias("place"),
            "station_id",
            "avg_pm25",
        )
        .filter(col("place") <= top_n)
    )
