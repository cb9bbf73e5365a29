"""Enrichment of raw readings: null imputation, AQI scoring, calendar fields and health bands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, hour, when

from hazemill.functions import aqi, clock
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import conform_to_schema, parse_timestamps
from hazemill.rules import RUSH_FACTOR, STANDARD_RULES, WEEKEND_FACTOR, ScoringRules
from hazemill.schema import READING_COLUMNS


def mean_columns(measures: Sequence[str]) -> list[Column]:
    """Build a ``mean_<measure>`` aggregate expression for each measure.

    Mean PM2.5 is clamped to the observed range. Otherwise, depending on summation order,
    floating-point error could push a station on a band boundary into the next band.
    """
    clamped_means = {"pm25": "least(greatest(avg(pm25), min(pm25)), max(pm25))"}
    return [expr(f"{clamped_means.get(m, f'avg({m})')} as mean_{m}") for m in measures]


def station_means(
    readings: DataFrame, measures: Sequence[str], unidentified: bool
) -> Lookup:
    """Compute each station's ``mean_<measure>`` over its full history.

    If ``unidentified`` is true, rows with a null station id are treated as one additional station.
    """
    means = readings.groupBy("station_id").agg(*mean_columns(measures))
    return Lookup(means, ["station_id"], match_nulls=unidentified)


def impute_nulls(
    readings: DataFrame, measures: Sequence[str], unidentified: bool = True
) -> DataFrame:
    """Replace nulls in ``measures`` with the station's mean, leaving them null if it has none.

    The means are aggregated and joined back; a window would move each station into one task. If
    they are too large to broadcast, only readings with missing values are shuffled for the join.
    """
    return _impute_from_means(
        station_means(readings, measures, unidentified), readings, measures
    )


def _impute_from_means(
    means: Lookup, readings: DataFrame, measures: Sequence[str]
) -> DataFrame:
    def fill_nulls(df: DataFrame) -> DataFrame:
        imputed = means.attach(df).withColumns(
            {m: coalesce(m, f"mean_{m}") for m in measures}
        )
        return imputed.drop(*(f"mean_{m}" for m in measures))

    if means.is_broadcast():
        return fill_nulls(readings)
    has_nulls = expr(" or ".join(f"{m} is null" for m in measures))
    return readings.filter(~has_nulls).unionByName(
        fill_nulls(readings.filter(has_nulls))
    )


def score(readings: DataFrame, rules: ScoringRules = STANDARD_RULES) -> DataFrame:
    """Add ``aqi``, computed from the current ``pm25`` value."""
    pm25_sql = "pm25" if rules.score_filled else "coalesce(pm25, 0D)"
    return readings.withColumn("aqi", aqi.concentration_to_aqi(pm25_sql, rules.curve))


def impute_and_score(
    readings: DataFrame,
    rules: ScoringRules = STANDARD_RULES,
    means: Lookup | None = None,
) -> DataFrame:
    """Impute nulls and add ``aqi``, in the order specified by ``rules``.

    Pass precomputed :func:`station_means` as ``means`` to avoid an extra scan.
    """
    means = means or station_means(readings, rules.filled, rules.fill_unidentified)
    if rules.score_filled:
        return score(_impute_from_means(means, readings, rules.filled), rules)
    return _impute_from_means(means, score(readings, rules), rules.filled)


def add_calendar(readings: DataFrame) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (Sunday is 0) and ``date``, from the parsed ``timestamp``."""
    return readings.withColumns(
        {
            "hour": hour("timestamp").cast("long"),
            "day_of_week": clock.day_of_week(),
            "date": clock.date_of(),
        }
    )


def add_calendar_factors(
    readings: DataFrame, rush_hours: Sequence[int] = STANDARD_RULES.rush_hours
) -> DataFrame:
    """Add the nominal ``rush_factor`` and ``weekend_factor`` for the parsed ``timestamp``."""
    return readings.withColumns(
        {
            "rush_factor": when(clock.in_hours(rush_hours), RUSH_FACTOR).otherwise(1.0),
            "weekend_factor": when(clock.is_weekend(), WEEKEND_FACTOR).otherwise(1.0),
        }
    )


def add_health_bands(readings: DataFrame) -> DataFrame:
    """Add ``health_category`` and ``health_color``, derived from ``aqi``."""
    return readings.withColumns(
        {"health_category": aqi.health_category(), "health_color": aqi.health_color()}
    )


def enrich(
    readings: DataFrame,
    rules: ScoringRules = STANDARD_RULES,
    means: Lookup | None = None,
) -> DataFrame:
    """Return one scored row per raw row: the eleven reading columns, then ``rules.derived``."""
    scored = impute_and_score(
        parse_timestamps(conform_to_schema(readings)), rules, means
    )
    return add_health_bands(add_calendar(scored)).select(
        *READING_COLUMNS, *rules.derived
    )
