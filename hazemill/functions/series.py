"""Trend estimation and change-point detection for time series.

Each function operates on a row holding one station's hourly or daily values. The array length is
bounded by the time range, regardless of the number of underlying readings.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

from hazemill.functions.numeric import double_sql

# Series up to this length enumerate all pairwise slopes. Longer series use inversion counting.
_MAX_BRUTE_FORCE_POINTS = 128


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs ``i < j`` with ``values[i] > values[j]``, using merge-sort recursion."""
    if len(values) <= _MAX_BRUTE_FORCE_POINTS:
        return int(np.triu(values[:, None] > values).sum())
    left, right = np.array_split(values, 2)
    return (
        _count_inversions(left)
        + _count_inversions(right)
        + int(np.searchsorted(np.sort(right), left).sum())
    )


def _find_kth_slope(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    """Find the pairwise slope at zero-based ``rank`` by bisection, without enumerating pairs.

    A pair's slope is below ``s`` if and only if the pair is an inversion in ``y - s * x``.
    """
    adjacent_slopes = np.diff(y) / np.diff(x)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    while high - low > 1e-15 * max(abs(low), abs(high), 1e-3):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _count_inversions(y - mid * x) <= rank else (low, mid)
        )
    return low


def _compute_trend(x: np.ndarray, y: np.ndarray) -> tuple[float, int]:
    if len(x) <= _MAX_BRUTE_FORCE_POINTS:
        i, j = np.nonzero(x[:, None] < x)
        dy = y[j] - y[i]
        return np.median(dy / (x[j] - x[i])), int(np.sign(dy).sum())
    num_pairs = len(x) * (len(x) - 1) // 2
    median_slopes = [
        _find_kth_slope(x - x[0], y, rank)
        for rank in {(num_pairs - 1) // 2, num_pairs // 2}
    ]
    return np.mean(median_slopes), _count_inversions(-y) - _count_inversions(y)


def robust_trend(x: str, y: str) -> Column:
    """Return the Theil-Sen ``slope`` and ``kendall_s`` of two arrays; ``x`` strictly increases."""

    @pandas_udf("slope double, kendall_s long")
    def trend_udf(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_compute_trend, xs, ys), columns=["slope", "kendall_s"])

    return trend_udf(x, y)


def cusum_alarms(
    values: str, warm_up: int, cap: float, slack: float, threshold: float
) -> Column:
    """Return the alarms raised by a two-sided CUSUM (Page, 1954) over an array.

    The baseline is the median of the first ``warm_up`` values. Each later value's deviation from
    it is clamped to ``cap``, reduced by ``slack`` and accumulated in an upper and a lower sum. A
    sum above ``threshold`` emits an alarm (``position``, ``direction``, ``score``) and resets both.
    """
    cap, slack, threshold = map(double_sql, (cap, slack, threshold))
    sorted_warm_up = f"sort_array(slice({values}, 1, {warm_up}))"
    deviation = f"least(greatest(value - state.baseline, -{cap}), {cap})"
    upper_sum = f"greatest(0D, state.up + {deviation} - {slack})"
    lower_sum = f"greatest(0D, state.down - {deviation} - {slack})"
    alarm = f"""named_struct('position', state.position,
        'direction', if({upper_sum} > {threshold}, 'up', 'down'), 'score', greatest({upper_sum}, {lower_sum}))"""

    def build_state_sql(
        upper_sum: str,
        lower_sum: str,
        alarms: str,
        position="state.position + 1",
        baseline="state.baseline",
    ):
        return f"""named_struct('baseline', {baseline}, 'position', {position},
                                'up', {upper_sum}, 'down', {lower_sum}, 'alarms', {alarms})"""

    empty_alarms = "cast(array() as array<struct<position: int, direction: string, score: double>>)"
    median = f"({sorted_warm_up}[{(warm_up - 1) // 2}] + {sorted_warm_up}[{warm_up // 2}]) / 2"
    return expr(f"""aggregate(
            slice({values}, {warm_up + 1}, size({values})),
            {build_state_sql("0D", "0D", empty_alarms, str(warm_up), median)},
            (state, value) -> if(
                greatest({upper_sum}, {lower_sum}) > {threshold},
                {build_state_sql("0D", "0D", f"array_append(state.alarms, {alarm})")},
                {build_state_sql(upper_sum, lower_sum, "state.alarms")}),
            state -> state.alarms)""")
