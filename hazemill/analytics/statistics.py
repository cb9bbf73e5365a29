"""Distributions, correlations and trends of the measures, from raw, unimputed readings."""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, percentile_approx

from hazemill.functions.numeric import rounded_sql
from hazemill.functions.series import robust_trend
from hazemill.operators.joins import Lookup
from hazemill.operators.percentiles import Distributions
from hazemill.operators.readings import compute_daily_means, unpivot_measures
from hazemill.schema import KEY_POLLUTANTS, MEASURES
from hazemill.sources.specs import MeasureSpec

COMPLIANCE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
NETWORK_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_SORTED_MEASURES = sorted(MEASURES)


def station_percentiles(
    readings: DataFrame, measures: Sequence[str] = KEY_POLLUTANTS
) -> DataFrame:
    """Compute the exact median and upper percentiles per station and measure."""
    return Distributions(readings, "station_id", measures).percentiles(
        COMPLIANCE_PERCENTILES
    )


def approx_percentiles(
    readings: DataFrame, measures: Sequence[str] = KEY_POLLUTANTS, accuracy: int = 4000
) -> DataFrame:
    """Estimate percentiles per station type and measure, with rank error up to ``1 / accuracy``."""
    quantiles = list(NETWORK_PERCENTILES.values())
    stats_by_type = readings.groupBy("station_type").agg(
        *(count(m).alias(f"{m}_count") for m in measures),
        *(percentile_approx(m, quantiles, accuracy).alias(m) for m in measures),
    )
    columns = {name: f"{{m}}[{i}]" for i, name in enumerate(NETWORK_PERCENTILES)}
    unpivoted = unpivot_measures(
        stats_by_type, ["station_type"], measures, readings="{m}_count", **columns
    )
    return unpivoted.filter("readings > 0")


def measure_correlations(
    readings: DataFrame, specs: Mapping[str, MeasureSpec]
) -> DataFrame:
    """Compute Pearson correlations of plausible values per station type and measure pair.

    Uses pairwise-complete observations. To avoid exploding every reading by pair, readings are
    pre-aggregated by a bitmask of their non-null measures, and each pair sums the groups that have
    both measures. Centring on the station type's means keeps those sums numerically stable.
    """
    plausible = readings.withColumns(
        {
            name: expr(f"if({spec.plausible_sql()}, {name}, null)")
            for name, spec in specs.items()
        }
    )
    means = plausible.groupBy("station_type").agg(
        *(avg(m).alias(f"mean_{m}") for m in MEASURES)
    )
    non_null_mask = " + ".join(
        f"if({m} is null, 0, {1 << bit})" for bit, m in enumerate(MEASURES)
    )
    measure_aggs = (
        f"{agg}({m}) as {agg}_{m}" for m in MEASURES for agg in ("sum", "min", "max")
    )
    product_aggs = (
        f"sum({a} * {b}) as {a}_{b}"
        for a, b in combinations_with_replacement(_SORTED_MEASURES, 2)
    )
    partial_aggregates = (
        Lookup(means, ["station_type"], match_nulls=True)
        .attach(plausible)
        .selectExpr(
            "station_type",
            f"{non_null_mask} as present",
            *(f"{m} - mean_{m} as {m}" for m in MEASURES),
        )
        .groupBy("station_type", "present")
        .agg(*map(expr, ("count(*) as n", *measure_aggs, *product_aggs)))
    )

    def stats_sql(m: str) -> str:
        return f"named_struct('sum', sum_{m}, 'squares', {m}_{m}, 'min', min_{m}, 'max', max_{m})"

    pairs = [
        f"'{a}', '{b}', {stats_sql(a)}, {stats_sql(b)}, {a}_{b}"
        for a, b in combinations(_SORTED_MEASURES, 2)
    ]
    stack_sql = f"stack({len(pairs)}, {', '.join(pairs)}) as (measure_a, measure_b, a, b, product)"
    has_variance = " and ".join(f"min({v}.min) < max({v}.max)" for v in "ab")
    denominator = " * ".join(
        f"sqrt(sum({v}.squares) - pow(sum({v}.sum), 2) / sum(n))" for v in "ab"
    )
    pearson = (
        f"try_divide(sum(product) - sum(a.sum) * sum(b.sum) / sum(n), {denominator})"
    )
    return (
        partial_aggregates.selectExpr("station_type", "n", stack_sql)
        .withColumns(
            {name: expr(f"if(product is null, null, {name})") for name in "nab"}
        )
        .groupBy("station_type", "measure_a", "measure_b")
        .agg(
            expr("coalesce(sum(n), 0) as pairs"),
            expr(f"if({has_variance}, {pearson}, null) as correlation"),
        )
    )


def station_trend(readings: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the Theil-Sen slope and Kendall's S (direction) of each station's daily PM2.5."""
    point = f"struct(unix_date(date) as day, {rounded_sql('pm25', 2)} as pm25)"
    return (
        compute_daily_means(readings, "pm25")
        .groupBy("station_id")
        .agg(
            count("*").alias("days"),
            expr(f"sort_array(collect_list({point})) as series"),
        )
        .filter(col("days") >= max(min_days, 2))
        .withColumn("trend", robust_trend("series.day", "series.pm25"))
        .selectExpr(
            "station_id", "days", "trend.slope as slope_per_day", "trend.kendall_s"
        )
    )
