"""Models fitted per station type, using only each type's means and covariances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ln

from hazemill.functions import clock
from hazemill.operators.joins import Lookup
from hazemill.operators.moments import (
    cov_column_name,
    compute_moments,
    apply_sweep_operator,
)
from hazemill.operators.readings import parse_valid_readings
from hazemill.rules import STANDARD_RULES
from hazemill.schema import TEXT_COLUMNS, WEATHER_MEASURES

# Station types with fewer valid readings than this are skipped.
MIN_READINGS = 100
# Directly emitted pollutants are correlated. Ozone forms in the atmosphere and does not track them.
EMITTED_POLLUTANTS = ("pm25", "pm10", "no2", "so2", "co")


def calendar_effects(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Fit an OLS regression of ln(PM2.5) on rush hour, weekend, temperature and humidity.

    Each coefficient approximates the relative change in PM2.5 with the other predictors held
    constant. Results are null for station types with constant or collinear predictors.
    """
    predictors = ("rush", "weekend", *WEATHER_MEASURES)
    variables = (*predictors, "y")
    train_df = parse_valid_readings(
        readings.filter("pm25 > 0"), *WEATHER_MEASURES
    ).withColumns(
        {
            "rush": clock.in_hours(STANDARD_RULES.rush_hours).cast("double"),
            "weekend": clock.is_weekend().cast("double"),
            "y": ln("pm25"),
        }
    )
    moments = compute_moments(train_df, ["station_type"], variables).filter(
        col("n") >= min_readings
    )
    mean_effect_sql = " + ".join(
        f"{cov_column_name(p, 'y')} * mean_{p}" for p in predictors
    )
    return apply_sweep_operator(moments, variables, predictors).selectExpr(
        "station_type",
        "n as readings",
        f"mean_y - ({mean_effect_sql}) as intercept",
        *(f"{cov_column_name(p, 'y')} as coef_{p}" for p in predictors),
        f"1 - try_divide({cov_column_name('y', 'y')}, variance_y) as r_squared",
    )


def multivariate_anomalies(
    readings: DataFrame,
    measures: Sequence[str] = EMITTED_POLLUTANTS,
    threshold: float = 25.0,
    min_readings: int = MIN_READINGS,
) -> DataFrame:
    """Return readings whose pollutant mix is an outlier for their station type.

    Each individual value may still be in its normal range. ``score`` is the squared Mahalanobis
    distance of the log-transformed values, so it is independent of units.
    """
    log_readings = readings.filter(
        " and ".join(f"{m} > 0" for m in measures)
    ).selectExpr(*TEXT_COLUMNS, *(f"ln({m}) as {m}" for m in measures))
    moments = compute_moments(log_readings, ["station_type"], measures).filter(
        col("n") >= min_readings
    )
    inverse_cov = Lookup(
        apply_sweep_operator(moments, measures, measures),
        ["station_type"],
        match_nulls=True,
    )
    quadratic_form = " + ".join(
        f"({a} - mean_{a}) * {cov_column_name(a, b)} * ({b} - mean_{b})"
        for a in measures
        for b in measures
    )
    scored = inverse_cov.attach(log_readings, "inner").selectExpr(
        *TEXT_COLUMNS, f"-({quadratic_form}) * (n - 1) / n as score"
    )
    return scored.filter(col("score") > threshold)
