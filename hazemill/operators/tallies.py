"""Mergeable aggregates: the counts, sums, minima and maxima that all summaries derive from.

Missing values are imputed with the station mean, so imputation can run after aggregation: a
group's sum increases by ``null_count * mean``. Summaries therefore need one scan and no join back
to the readings. Stored aggregates can also be merged with new ones and re-imputed with the
updated mean.

An aggregate row has ``readings``; ``<name>_count`` and ``<name>_sum`` for each measure and for
``aqi``; ``pm25_min``, ``pm25_max`` and ``aqi_max``; and ``aqi_to_<bound>``, the number of readings
whose AQI is at most a band's upper bound.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazemill.functions.aqi import concentration_to_aqi
from hazemill.operators.enrich import score
from hazemill.rules import BANDS, STANDARD_RULES, HealthBand, ScoringRules

_BAND_UPPER_BOUNDS = [band.max_aqi for band in BANDS[:-1]]
_DEFAULT_MEASURES = ("pm25",)


def aggregates_sql(measures: Sequence[str] = _DEFAULT_MEASURES) -> dict[str, str]:
    """Map each aggregate column to its SQL expression over readings with an ``aqi`` column."""
    exprs = {"readings": "count(*)"}
    for name in (*measures, "aqi"):
        exprs |= {f"{name}_count": f"count({name})", f"{name}_sum": f"sum({name})"}
    exprs |= {"pm25_min": "min(pm25)", "pm25_max": "max(pm25)", "aqi_max": "max(aqi)"}
    return exprs | {
        f"aqi_to_{bound}": f"count_if(aqi <= {bound})" for bound in _BAND_UPPER_BOUNDS
    }


def mean_sql(name: str) -> str:
    """Return SQL for the mean of a measure or ``aqi`` from its aggregated sum and count."""
    return f"try_divide({name}_sum, {name}_count)"


def band_count_sql(first_band: HealthBand, last_band: HealthBand | None = None) -> str:
    """Return SQL counting readings in an inclusive band range. Unscored ones count as Hazardous."""
    upper_bound = (last_band or first_band).max_aqi
    cumulative_col = "readings" if upper_bound is None else f"aqi_to_{upper_bound}"
    band_index = BANDS.index(first_band)
    return (
        f"({cumulative_col} - aqi_to_{_BAND_UPPER_BOUNDS[band_index - 1]})"
        if band_index
        else cumulative_col
    )


def aggregate_scored(
    scored: DataFrame, keys: Sequence[str], measures: Sequence[str] = _DEFAULT_MEASURES
) -> DataFrame:
    """Aggregate readings that already have an ``aqi`` column by ``keys``."""
    agg_exprs = (
        expr(f"{sql} as {name}") for name, sql in aggregates_sql(measures).items()
    )
    return scored.groupBy(*keys).agg(*agg_exprs)


def aggregate_readings(
    readings: DataFrame,
    keys: Sequence[str],
    rules: ScoringRules = STANDARD_RULES,
    measures: Sequence[str] = _DEFAULT_MEASURES,
) -> DataFrame:
    """Score readings and aggregate them by ``keys``, without imputation."""
    return aggregate_scored(score(readings, rules), keys, measures)


def merge_aggregates_sql(measures: Sequence[str] = _DEFAULT_MEASURES) -> list[str]:
    """Return SQL expressions that merge partial aggregates, preserving column names."""
    exprs = []
    for name in aggregates_sql(measures):
        suffix = name.rpartition("_")[2]
        merge_sql = (
            f"{suffix}({name})"
            if suffix in ("min", "max")
            else f"coalesce(sum({name}), 0)"
        )
        exprs.append(f"{merge_sql} as {name}")
    return exprs


def merge_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = _DEFAULT_MEASURES,
) -> DataFrame:
    """Merge partial aggregates by ``keys``."""
    return aggregates.groupBy(*keys).agg(*map(expr, merge_aggregates_sql(measures)))


def impute_aggregates(
    aggregates: DataFrame, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Adjust aggregates as if missing values had been imputed before aggregation.

    The grouping keys must include ``station_id``, and the input must cover each station's full
    history. The window then runs over a few aggregate rows per station rather than its readings.
    """
    measures = [m for m in rules.filled if f"{m}_sum" in aggregates.columns]
    is_eligible = "true" if rules.fill_unidentified else "station_id is not null"
    station_window = "over (partition by station_id)"
    means = {
        m: f"try_divide(sum({m}_sum) {station_window}, sum({m}_count) {station_window})"
        for m in measures
    }
    # Clamp the mean so rounding error cannot push a station on a band boundary into the next band.
    station_min = f"min(pm25_min) {station_window}"
    station_max = f"max(pm25_max) {station_window}"
    means["pm25"] = f"least(greatest({means['pm25']}, {station_min}), {station_max})"
    with_fill_values = aggregates.selectExpr(
        "*",
        *(
            f"if({is_eligible} and {m}_count < readings, {means[m]}, null) as {m}_fill"
            for m in measures
        ),
    )
    updates = {
        "pm25_min": "least(pm25_min, pm25_fill)",
        "pm25_max": "greatest(pm25_max, pm25_fill)",
    }
    if rules.score_filled:
        with_fill_values = with_fill_values.withColumn(
            "aqi_fill", concentration_to_aqi("pm25_fill", rules.curve)
        )
        measures.append("aqi")
        updates["aqi_max"] = "greatest(aqi_max, aqi_fill)"
        for bound in _BAND_UPPER_BOUNDS:
            increment = f"if(aqi_fill <= {bound}, readings - aqi_count, 0)"
            updates[f"aqi_to_{bound}"] = f"aqi_to_{bound} + {increment}"
    for m in measures:
        increment = f"coalesce((readings - {m}_count) * {m}_fill, 0D)"
        updates[f"{m}_sum"] = f"coalesce({m}_sum, 0D) + {increment}"
        updates[f"{m}_count"] = f"if({m}_fill is null, {m}_count, readings)"
    return with_fill_values.selectExpr(
        *(f"{updates.get(name, name)} as {name}" for name in aggregates.columns)
    )


def aggregate_with_imputation(
    readings: DataFrame,
    keys: Sequence[str],
    rules: ScoringRules = STANDARD_RULES,
    measures: Sequence[str] = _DEFAULT_MEASURES,
) -> DataFrame:
    """Aggregate readings by ``keys``, imputing missing values with the station mean."""
    if "station_id" in keys:
        return impute_aggregates(
            aggregate_readings(readings, keys, rules, measures), rules
        )
    by_station = aggregate_readings(readings, ["station_id", *keys], rules, measures)
    return merge_aggregates(impute_aggregates(by_station, rules), keys, measures)
