"""Rounding, ratios and limits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit, when

# Doubles this close count as equal. Sums depend on their order in the last bits, and a result
# must not flip with the partitioning.
TOLERANCE = 1e-9


def double_sql(value: float) -> str:
    """SQL for a double. A bare ``35.4`` would be a decimal."""
    return f"{float(value)!r}D"


def rounded_sql(value: str, places: int) -> str:
    """SQL that takes ``value`` to ``places`` decimals, with near-halves going away from zero."""
    return f"round(({value}) + signum({value}) * {double_sql(TOLERANCE)}, {places})"


def rounded(value: str, places: int) -> Column:
    """The SQL expression ``value`` to ``places`` decimals; see :func:`rounded_sql`."""
    return expr(rounded_sql(value, places))


def percent_sql(part: str, whole: str) -> str:
    """SQL for ``part`` as a percentage of ``whole``, null if that is 0."""
    return f"try_divide(100D * ({part}), {whole})"


def percent(part: str, whole: str) -> Column:
    """The SQL expression ``part`` as a percentage of ``whole``, null if that is 0."""
    return expr(percent_sql(part, whole))


def row_count_sql(values: Sequence[str]) -> str:
    """SQL for how many of one row's ``values`` are not null."""
    return f"({' + '.join(f'int({value} is not null)' for value in values)})"


def row_sum_sql(values: Sequence[str]) -> str:
    """SQL for the sum of one row's ``values``, skipping nulls."""
    return f"({' + '.join(f'coalesce({value}, 0D)' for value in values)})"


def row_mean_sql(values: Sequence[str]) -> str:
    """SQL for the mean of one row's ``values``, skipping nulls. It is null if they all are."""
    return f"try_divide({row_sum_sql(values)}, {row_count_sql(values)})"


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """``value`` limited to the given bounds. Null stays null."""
    limited = value if low is None else greatest(value, lit(low))
    limited = limited if high is None else least(limited, lit(high))
    return when(value.isNotNull(), limited)
