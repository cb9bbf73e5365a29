"""Daily network-wide PM2.5, adjusted for which stations reported on each date."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
)

from hazemill.errors import ConvergenceError
from hazemill.operators.readings import compute_daily_means, filter_plausible_pm25
from hazemill.storage.scratch import checkpoint

Vector = np.ndarray
_RELATIVE_RESIDUAL = 1e-13


def adjusted_network_level(readings: DataFrame) -> DataFrame:
    """Return the mean daily PM2.5 across stations, unadjusted and adjusted for station effects.

    Each station-day is modelled as the overall mean plus a station effect and a date effect, fitted
    by least squares with a ridge penalty of 1 on every effect. Station effects are eliminated in
    closed form, leaving one unknown per date, which the conjugate gradient method solves for in a
    few passes over the stations. Only vectors with one entry per date are collected to the driver.
    """
    station_window = Window.partitionBy("station_id")
    daily_df = checkpoint(
        compute_daily_means(filter_plausible_pm25(readings), "pm25").withColumns(
            {
                "n": count("*").over(station_window),
                "total": F.sum("pm25").over(station_window),
            }
        )
    )
    date_stats = (
        daily_df.groupBy("date")
        .agg(
            count("*").alias("stations"),
            avg("pm25").alias("plain_pm25"),
            expr("sum(n / (n + 1)) as coupling"),
            expr("sum(pm25 - total / (n + 1)) as unexplained"),
        )
        .toArrow()
        .sort_by("date")
    )
    levels = _fit_levels(daily_df, date_stats) if len(date_stats) else np.zeros(0)
    unadjusted = date_stats.select(["date", "stations", "plain_pm25"])
    result = unadjusted.append_column("adjusted_pm25", [levels])
    return readings.sparkSession.createDataFrame(result)


def _fit_levels(daily_df: DataFrame, date_stats: pa.Table) -> Vector:
    station_counts, daily_means, coupling, residual_sums = (
        column.to_numpy() for column in date_stats.columns[1:]
    )
    date_index = pa.table(
        {
            "date": date_stats["date"],
            "position": np.arange(len(date_stats), dtype=np.int32),
        }
    )
    # Stations with the same reporting dates contribute equally, so merge them into one weighted row.
    patterns = checkpoint(
        daily_df.join(
            broadcast(daily_df.sparkSession.createDataFrame(date_index)), "date"
        )
        .groupBy("station_id")
        .agg(sort_array(collect_list("position")).alias("positions"))
        .groupBy("positions")
        .agg(expr("count(*) / (size(positions) + 1) as weight"))
    )
    diagonal = station_counts + 1.0

    def matvec(effects: Vector) -> Vector:
        effects_col = from_json(lit(str(effects.tolist())), "array<double>")
        absorbed_sql = "weight * aggregate(positions, 0D, (total, i) -> total + effects[i]) as absorbed"
        sums = (
            patterns.withColumn("effects", effects_col)
            .selectExpr("positions", absorbed_sql)
            .selectExpr("explode(positions) as position", "absorbed")
            .groupBy("position")
            .sum("absorbed")
        )
        return diagonal * effects - np.array(
            [total for _, total in sorted(sums.collect())]
        )

    def precondition(residual: Vector) -> Vector:
        """Solve the system that would hold if all stations reported on the same dates."""
        scaled = coupling / diagonal
        return residual / diagonal + scaled * (scaled @ residual) / (
            coupling @ (1 - scaled)
        )

    overall_mean = np.average(daily_means, weights=station_counts)
    rhs = residual_sums - overall_mean * (station_counts - coupling)
    return overall_mean + _conjugate_gradients(matvec, precondition, rhs)


def _conjugate_gradients(
    matvec: Callable[[Vector], Vector],
    precondition: Callable[[Vector], Vector],
    rhs: Vector,
) -> Vector:
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    sq_norm = initial_sq_norm = residual @ direction
    # Exact arithmetic needs at most one iteration per unknown. Allow more for rounding error.
    for _ in range(3 * len(rhs) + 10):
        if sq_norm <= _RELATIVE_RESIDUAL**2 * initial_sq_norm:
            return solution
        product = matvec(direction)
        step = sq_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = precondition(residual)
        previous_sq_norm = sq_norm
        sq_norm = residual @ preconditioned
        direction = preconditioned + sq_norm / previous_sq_norm * direction
    raise ConvergenceError("the daily levels have not settled")
