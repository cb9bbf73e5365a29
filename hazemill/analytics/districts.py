"""District PM2.5 reports, without imputation. District and type come from the station registry.

Readings are aggregated by station before joining to the registry, to avoid join skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from hazemill.functions import clock
from hazemill.functions.numeric import (
    double_sql,
    percent,
    percent_sql,
    row_count_sql,
    row_mean_sql,
    row_sum_sql,
)
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import filter_plausible_pm25, aggregate_station_days
from hazemill.rules import STANDARD_RULES, UNHEALTHY_PM25
from hazemill.storage.scratch import checkpoint


def district_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate PM2.5 for the whole network, by district, by station type and by both.

    Returns reading-weighted and station-weighted means, which differ when stations report unevenly.
    """
    station_totals_df = (
        readings.filter("pm25 is not null")
        .groupBy("station_id")
        .agg(
            count("*").alias("measured"),
            F.sum("pm25").alias("total"),
            count_if(col("pm25") > UNHEALTHY_PM25).alias("unhealthy"),
        )
    )
    dimensions = ["district_id", "station_type"]
    cube_df = (
        station_totals_df.join(stations, "station_id")
        .cube(*dimensions)
        .agg(
            F.expr(
                "array('district_type', 'district', 'type', 'network')[grouping_id()] as level"
            ),
            F.sum("measured").alias("readings"),
            count("*").alias("stations"),
            F.expr("sum(total) / sum(measured) as avg_pm25"),
            F.expr("avg(total / measured) as station_avg_pm25"),
            percent("sum(unhealthy)", "sum(measured)").alias("pct_unhealthy"),
        )
    )
    return cube_df.select(
        "level", *(name for name in cube_df.columns if name != "level")
    )


def background_increment(
    readings: DataFrame, stations: DataFrame, background_type: str = "background"
) -> DataFrame:
    """Compute each station's local PM2.5 increment over its district background, matched by hour."""
    is_background = col("station_type").eqNullSafe(background_type)
    registry_df = stations.select("station_id", "district_id", "station_type")
    station_days_df = checkpoint(
        aggregate_station_days(readings, "avg(pm25)", "pm25").join(
            registry_df, "station_id"
        )
    )
    join_keys = ["district_id", "date"]
    hourly_means_sql = ", ".join(f"avg(hours[{hour}])" for hour in range(24))
    background_means = F.expr(f"array({hourly_means_sql}) as backgrounds")
    return (
        Lookup(
            station_days_df.filter(is_background)
            .groupBy(*join_keys)
            .agg(background_means),
            join_keys,
        )
        .attach(station_days_df.filter(~is_background), "inner")
        .selectExpr(
            *registry_df.columns, "backgrounds", "posexplode(hours) as (hour, pm25)"
        )
        .withColumn("background", F.expr("backgrounds[hour]"))
        .filter("pm25 is not null and background is not null")
        .groupBy("station_id", "district_id", "station_type")
        .agg(
            count("*").alias("matched_hours"),
            avg("pm25").alias("avg_pm25"),
            avg("background").alias("avg_background"),
        )
        .withColumn("increment", F.expr("avg_pm25 - avg_background"))
    )


def traffic_restriction_effect(
    readings: DataFrame,
    stations: DataFrame,
    effectiveness: float = 0.5,
    rush_hours: Sequence[int] = STANDARD_RULES.rush_hours,
) -> DataFrame:
    """Estimate how much weekday rush-hour restrictions would reduce each district's mean PM2.5.

    The traffic contribution is modelled as a station's rush-hour excess over the off-peak hours
    of the same day, which controls for the station's baseline, weather and smoke. A restriction
    removes the fraction ``effectiveness`` of that excess; ``max_reduction_pct`` is the upper
    bound, with all of it removed. Other sources that peak in the same hours are attributed to
    traffic, so this is an estimate from the daily cycle rather than a measured effect.
    """
    if not 0 <= effectiveness <= 1:
        raise ValueError(f"effectiveness is a share from 0 to 1, not {effectiveness}")
    hour_exprs = [f"hours[{hour}]" for hour in range(24)]
    rush_exprs = [hour_exprs[hour] for hour in rush_hours]
    off_peak_exprs = [expr for expr in hour_exprs if expr not in rush_exprs]
    uplift = when(
        ~clock.is_weekend("date"),
        F.expr(f"{row_mean_sql(rush_exprs)} - {row_mean_sql(off_peak_exprs)}"),
    )
    station_totals_df = (
        aggregate_station_days(filter_plausible_pm25(readings), "avg(pm25)")
        .withColumns(
            {"uplift": uplift, "rush_hours": F.expr(row_count_sql(rush_exprs))}
        )
        .groupBy("station_id")
        .agg(
            F.expr(f"sum({row_count_sql(hour_exprs)}) as hours"),
            F.expr(f"sum({row_sum_sql(hour_exprs)}) as total"),
            F.expr("sum(rush_hours) filter (where uplift is not null) as rush_hours"),
            F.expr("sum(rush_hours * uplift) as excess"),
        )
    )
    districts_df = (
        station_totals_df.join(stations, "station_id")
        .groupBy("district_id")
        .agg(
            count("*").alias("stations"),
            F.sum("hours").alias("station_hours"),
            F.expr("sum(total) / sum(hours) as avg_pm25"),
            F.expr("try_divide(sum(excess), sum(rush_hours)) as rush_excess_pm25"),
            F.expr("greatest(sum(excess), 0D) / sum(hours) as ceiling"),
        )
    )
    reduction_sql = f"{double_sql(effectiveness)} * ceiling"
    return districts_df.selectExpr(
        "* except (ceiling)",
        f"avg_pm25 - {reduction_sql} as restricted_avg_pm25",
        f"{percent_sql(reduction_sql, 'avg_pm25')} as reduction_pct",
        f"{percent_sql('ceiling', 'avg_pm25')} as max_reduction_pct",
    )
