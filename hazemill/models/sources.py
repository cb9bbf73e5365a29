"""PM2.5 source apportionment based on the mix of pollutants that each source emits.

Uses positive matrix factorisation (Paatero and Tapper, 1994): each air sample is a non-negative
combination of a few source profiles. An unconstrained factorisation has no unique solution and its
factors are unlabelled, so each profile is initialised from, and regularised towards, a reference
profile.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    median,
    pandas_udf,
    posexplode,
    struct,
    when,
)

from hazemill.functions import clock
from hazemill.functions.numeric import percent_sql, row_count_sql
from hazemill.models.by_type import EMITTED_POLLUTANTS
from hazemill.operators.moments import sum_over_batches
from hazemill.operators.readings import filter_plausible_pm25, parse_valid_readings
from hazemill.rules import STANDARD_RULES
from hazemill.storage.scratch import checkpoint

# Approximate PM2.5, PM10, NO2, SO2 (ug/m3) and CO (mg/m3) concentrations per 1 ug/m3 of PM2.5
# from each local source. Pass measured profiles instead where available.
SOURCE_PROFILES = {
    "traffic": (1.0, 1.8, 2.2, 0.05, 0.045),
    "industry": (1.0, 2.2, 0.7, 0.70, 0.012),
    "heating": (1.0, 1.3, 0.5, 0.25, 0.040),
}
# Profile for particulates from long-range transport, which arrive with almost no gases.
REGIONAL_PROFILE = (1.0, 1.2, 0.03, 0.01, 0.008)
# Regional particulates above the station's baseline count as smoke when the excess is more than
# this share of a sample.
SMOKE_SHARE = 0.5
# Strength of the regularisation towards the reference profiles, relative to the data.
PRIOR_WEIGHT = 0.25
# Stop when no profile entry changes in a pass by more than this fraction of its pollutant's maximum.
CONVERGENCE_TOLERANCE = 0.02
MAX_PASSES = 20


def source_apportionment(
    readings: DataFrame,
    stations: DataFrame,
    reference_profiles: Mapping[str, Sequence[float]] = SOURCE_PROFILES,
) -> DataFrame:
    """Return the mean PM2.5 contribution and share of each ``source`` at each listed station.

    The sources are the local sources plus ``regional`` and ``smoke``. The last two share a profile
    and are separated by their behaviour over time: regional haze is persistent, smoke is episodic.

    ``misfit_pct`` is the mean relative error between the fitted and measured pollutant mix. A high
    value indicates a source with no profile or a faulty instrument. Stations without PM2.5, or with
    fewer than three of the five pollutants, cannot be apportioned: their metrics are null and
    ``reason`` explains why. ``profiles_settled`` is false if the profile fit did not converge.
    """
    samples = checkpoint(_aggregate_by_day_part(readings))
    profiles, converged = fit_profiles(
        samples, np.array([*reference_profiles.values(), REGIONAL_PROFILE], float)
    )

    @pandas_udf("shares array<double>, distant double, misfit double")
    def apportion(mix: pd.DataFrame) -> pd.DataFrame:
        contributions, misfit = _solve_nnls(
            *_get_values_and_weights(mix.to_numpy(dtype=float), profiles), profiles
        )
        shares = contributions / contributions.sum(1, keepdims=True)
        return pd.DataFrame(
            {"shares": list(shares), "distant": shares[:, -1], "misfit": misfit}
        )

    apportioned = (
        samples.withColumn("fit", apportion(struct(*EMITTED_POLLUTANTS)))
        .withColumn(
            "usual", median("fit.distant").over(Window.partitionBy("station_id"))
        )
        .withColumn("excess", expr("try_divide(fit.distant - usual, 1 - usual)"))
        .withColumn(
            "smoke", when(col("excess") > SMOKE_SHARE, col("excess")).otherwise(0.0)
        )
    )
    shares = {name: f"fit.shares[{i}]" for i, name in enumerate(reference_profiles)}
    shares |= {"regional": "(fit.distant - smoke)", "smoke": "smoke"}
    contributions = (
        expr(_weighted_mean_sql(f"pm25 * {share}")) for share in shares.values()
    )
    return (
        apportioned.groupBy("station_id")
        .agg(
            array(*contributions).alias("amounts"),
            expr(_weighted_mean_sql("pm25")).alias("total"),
            expr(_weighted_mean_sql("100 * fit.misfit")).alias("misfit_pct"),
        )
        .join(stations, "station_id", "right")
        .select("*", posexplode(lit(list(shares))).alias("place", "source"))
        .withColumn("pm25", expr("amounts[place]"))
        .selectExpr(
            "station_id",
            "district_id",
            "station_type",
            "source",
            "pm25",
            f"{percent_sql('pm25', 'total')} as share_pct",
            "misfit_pct",
            "if(total is null, 'no PM2.5 beside two other pollutants', null) as reason",
            f"{converged} as profiles_settled",
        )
    )


def _weighted_mean_sql(value: str) -> str:
    """Return SQL for the mean of ``value``, weighted by each sample's reading count."""
    return f"sum(readings * {value}) / sum(readings)"


def _aggregate_by_day_part(readings: DataFrame) -> DataFrame:
    """Average pollutants by station, date and day part. Sources differ most between day parts."""
    day_part_sql = f"""case when hour(timestamp) in {STANDARD_RULES.rush_hours} then 'rush'
                    when hour(timestamp) < 7 then 'night'
                    when hour(timestamp) < 17 then 'day' else 'evening' end"""
    return (
        parse_valid_readings(filter_plausible_pm25(readings), "station_id")
        .groupBy("station_id", clock.date_of(), expr(day_part_sql))
        .agg(
            count("*").alias("readings"),
            *(
                expr(f"avg({m}) filter (where {m} >= 0) as {m}")
                for m in EMITTED_POLLUTANTS
            ),
        )
        .where(f"pm25 > 0 and {row_count_sql(EMITTED_POLLUTANTS)} >= 3")
        .select("station_id", "readings", *EMITTED_POLLUTANTS)
    )


def fit_profiles(
    samples: DataFrame, reference_profiles: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Refine the reference profiles on emitted pollutant samples by alternating least squares.

    In each pass, tasks solve for source contributions using the current profiles, and Spark sums
    the small normal equations used to update them. Returns the profiles and whether they converged.
    """
    n_sources, n_pollutants = reference_profiles.shape
    profiles = reference_profiles
    for _ in range(MAX_PASSES):
        batch_fn = partial(_normal_equations, profiles)
        system = sum_over_batches(
            samples.select(*EMITTED_POLLUTANTS),
            batch_fn,
            (n_pollutants, n_sources, n_sources + 1),
        )
        gram, rhs = system[:, :, :-1], system[:, :, -1]
        penalty = PRIOR_WEIGHT * np.einsum("pss->ps", gram) + 1e-9
        regularised = gram + penalty[:, :, None] * np.eye(n_sources)
        solution = np.linalg.solve(
            regularised, (rhs + penalty * reference_profiles.T)[:, :, None]
        )[:, :, 0].T
        solution = np.maximum(solution, 0.01 * reference_profiles)
        previous = profiles
        profiles = solution / solution[:, :1]
        if (
            np.abs(profiles - previous) <= CONVERGENCE_TOLERANCE * profiles.max(axis=0)
        ).all():
            return profiles, True
    return profiles, False


def _normal_equations(profiles: np.ndarray, mix: np.ndarray) -> np.ndarray:
    values, weights = _get_values_and_weights(mix, profiles)
    contributions, _ = _solve_nnls(values, weights, profiles)
    pairs = zip(weights.T, values.T)
    return np.array(
        [(contributions.T * w) @ np.column_stack([contributions, v]) for w, v in pairs]
    )


def _get_values_and_weights(
    mix: np.ndarray, profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sample values and relative-error weights. Missing values get a weight of 0."""
    floor = 0.1 * mix[:, :1] * profiles.mean(axis=0)
    return np.nan_to_num(mix), np.nan_to_num((mix + floor) ** -2.0)


def _solve_nnls(
    values: np.ndarray, weights: np.ndarray, profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample's non-negative least squares source contributions and relative error.

    There are few enough sources to find the exact optimum by solving for every subset.
    """
    n_sources = len(profiles)
    gram = np.einsum("np,sp,tp->nst", weights, profiles, profiles) * (
        1 + 1e-4 * np.eye(n_sources)
    )
    rhs = (weights * values) @ profiles.T
    contributions = np.zeros_like(rhs)
    best_gain = np.zeros(len(values))
    for size in range(1, n_sources + 1):
        for subset in map(list, combinations(range(n_sources), size)):
            candidate = np.zeros_like(rhs)
            solution = np.linalg.solve(
                gram[:, subset][:, :, subset], rhs[:, subset, None]
            )
            candidate[:, subset] = solution[:, :, 0]
            gain = (candidate * rhs).sum(1)
            is_better = (candidate >= 0).all(1) & (gain > best_gain)
            contributions[is_better], best_gain[is_better] = (
                candidate[is_better],
                gain[is_better],
            )
    squared_errors = weights * (values - contributions @ profiles) ** 2
    return contributions, np.sqrt(squared_errors.sum(1) / (weights > 0).sum(1))
