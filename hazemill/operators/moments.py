"""Per-group regression and covariance, using map-side partial aggregation.

Groups are never collected: each is reduced to one row of means and covariances, and the linear
algebra runs on that row as column expressions.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A variable is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10


def cov_column_name(a: str, b: str) -> str:
    """Return the covariance column name for two variables, regardless of their order."""
    return f"cov_{min(a, b)}_{max(a, b)}"


def compute_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute ``n``, each variable's ``mean_``, ``min_`` and ``max_``, and covariances per group.

    These are population covariances (divisor ``n``), named by :func:`cov_column_name`.
    """
    summary_exprs = (
        f"{agg}({v}) as {agg}_{v}" for v in variables for agg in ("mean", "min", "max")
    )
    covariance_exprs = (
        f"covar_pop({a}, {b}) as {cov_column_name(a, b)}"
        for a, b in combinations_with_replacement(variables, 2)
    )
    return df.groupBy(*keys).agg(
        *map(expr, ("count(*) as n", *summary_exprs, *covariance_exprs))
    )


def apply_sweep_operator(
    moments: DataFrame, variables: Sequence[str], pivots: Sequence[str]
) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to the matrix from :func:`compute_moments`.

    In the result, ``cov_column_name(p, y)`` holds the least-squares coefficient of pivot ``p`` for
    another variable ``y``, and ``cov_column_name(y, y)`` holds the residual variance. The pivot
    submatrix is replaced by its negative inverse. All entries are null if the pivots are constant
    or collinear. Each original variance is kept as ``variance_<name>``, null for a constant.
    """
    variance_exprs = (
        f"if(min_{v} < max_{v}, {cov_column_name(v, v)}, null) as variance_{v}"
        for v in variables
    )
    moments = moments.selectExpr("*", *variance_exprs)
    pairs = list(combinations_with_replacement(variables, 2))
    passthrough_columns = [
        name
        for name in moments.columns
        if name not in {cov_column_name(*pair) for pair in pairs}
    ]
    for p in pivots:
        pivot_sql = f"if({cov_column_name(p, p)} > {COLLINEARITY_TOLERANCE} * variance_{p}, {cov_column_name(p, p)}, null)"
        entry_exprs = []
        for a, b in pairs:
            if a == b == p:
                entry_sql = f"-1 / {pivot_sql}"
            elif p in (a, b):
                entry_sql = f"{cov_column_name(a, b)} / {pivot_sql}"
            else:
                entry_sql = f"{cov_column_name(a, b)} - {cov_column_name(a, p)} * {cov_column_name(p, b)} / {pivot_sql}"
            entry_exprs.append(f"{entry_sql} as {cov_column_name(a, b)}")
        moments = moments.selectExpr(*passthrough_columns, *entry_exprs)
    return moments


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum a small array over all rows, such as the normal equations of a global model.

    ``batch_fn`` receives a batch of double columns as a matrix, with NaN for null, and returns an
    array of the given ``shape``. Each task sums its batches, and Spark combines the partial sums.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch.to_tensor(null_to_nan=True).to_numpy())
        yield pa.record_batch(
            {"position": np.arange(total.size), "term": total.ravel()}
        )

    partial_sums = df.mapInArrow(sum_partition, "position long, term double")
    total = np.zeros(shape)
    for position, term in partial_sums.groupBy("position").sum("term").collect():
        total.flat[position] = term
    return total
