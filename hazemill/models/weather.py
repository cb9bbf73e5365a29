"""Weather normalisation: estimate PM2.5 under typical weather conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from hazemill.functions import clock
from hazemill.functions.planning import estimate_num_partitions
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import filter_plausible_pm25, parse_valid_readings
from hazemill.schema import WEATHER_MEASURES
from hazemill.storage.scratch import checkpoint

# Values outside these inclusive ranges, in °C and percent, are treated as sensor errors.
PLAUSIBLE_WEATHER = {"temperature": (-50.0, 60.0), "humidity": (0.0, 100.0)}
# Weight, in readings, of the network-wide prior that each station's fit is shrunk towards.
PRIOR_SAMPLE_SIZE = 240

# Centred cross-product sums for the regression: t = temperature, h = humidity, y = ln(PM2.5).
_CROSS_PRODUCTS = ("tt", "th", "hh", "ty", "hy")


def weather_normalised_pm25(readings: DataFrame) -> DataFrame:
    """Compute the observed and weather-normalised mean PM2.5 per station and day.

    Typical weather is the station's mean for the hour of day. For each station, ln(PM2.5) is
    regressed on temperature and humidity, stratified by hour of day and weekday or weekend, so
    daily and weekly emission cycles do not confound the weather effect. Each value is then
    adjusted to typical weather. The remaining variation in ``normalised_pm25`` reflects emissions
    and unmeasured weather, such as wind.
    """
    cleaned_weather = {
        name: when(col(name).between(*bounds), col(name))
        for name, bounds in PLAUSIBLE_WEATHER.items()
    }
    valid_readings = parse_valid_readings(
        filter_plausible_pm25(readings), "station_id"
    ).withColumns(cleaned_weather | {"hour": F.hour("timestamp")})
    effect_sql = """coalesce(per_degree * (temperature - typical_temperature[hour]), 0D)
                + coalesce(per_percent * (humidity - typical_humidity[hour]), 0D)"""
    return (
        Lookup(
            _fit_stations(valid_readings, estimate_num_partitions(readings)),
            ["station_id"],
        )
        .attach(valid_readings)
        .groupBy("station_id", clock.date_of().alias("date"))
        .agg(
            count("*").alias("readings"),
            avg("pm25").alias("observed_pm25"),
            expr(f"avg(pm25 * exp(-({effect_sql}))) as normalised_pm25"),
        )
        .withColumn("weather_effect", expr("observed_pm25 - normalised_pm25"))
    )


def _fit_stations(valid_readings: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each station's typical hourly weather and its regression slopes for ln(PM2.5).

    Rows are repartitioned first, or every task would hold partial aggregates for every station.
    """
    variables = {"t": "temperature", "h": "humidity", "y": "ln(pm25)"}
    is_complete = "temperature is not null and humidity is not null and pm25 > 0"
    hourly_stats = (
        valid_readings.withColumn("weekend", clock.is_weekend())
        .repartition(num_partitions, "station_id", "hour")
        .selectExpr(
            "*",
            *(f"if({is_complete}, {sql}, null) as {v}" for v, sql in variables.items()),
        )
        .groupBy("station_id", "hour", "weekend")
        .agg(
            count("y").alias("n"),
            *(
                expr(f"count(y) * covar_pop({a}, {b}) as {a}{b}")
                for a, b in _CROSS_PRODUCTS
            ),
            *(
                expr(f"{agg}({m}) as {agg}_{m}")
                for m in WEATHER_MEASURES
                for agg in ("sum", "count")
            ),
        )
        .repartition(num_partitions, "station_id")
    )

    def build_hourly_means(measure: str) -> Column:
        hour_filters = (f"filter (where hour = {hour})" for hour in range(24))
        means_sql = ", ".join(
            f"try_divide(sum(sum_{measure}) {h}, sum(count_{measure}) {h})"
            for h in hour_filters
        )
        return expr(f"array({means_sql}) as typical_{measure}")

    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) as {name}") for name in ("n", *_CROSS_PRODUCTS)
    )
    station_stats = checkpoint(
        hourly_stats.groupBy("station_id").agg(
            *sum_exprs, *map(build_hourly_means, WEATHER_MEASURES)
        )
    )
    network_means = station_stats.selectExpr(
        *(f"coalesce(try_divide(sum({p}), sum(n)), 0)" for p in _CROSS_PRODUCTS)
    )
    # A ridge term of 1 on the diagonal keeps the slopes near 0 where the weather hardly varies.
    regularised_sums = {
        p: col(p) + (PRIOR_SAMPLE_SIZE * mean + (p[0] == p[1]))
        for p, mean in zip(_CROSS_PRODUCTS, network_means.first())
    }
    return station_stats.withColumns(regularised_sums).selectExpr(
        "station_id",
        *(f"typical_{m}" for m in WEATHER_MEASURES),
        "(hh * ty - th * hy) / (tt * hh - th * th) as per_degree",
        "(tt * hy - th * ty) / (tt * hh - th * th) as per_percent",
    )
