"""Measure specifications, as plain Python values that can be compiled into expressions."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazemill.functions.numeric import double_sql
from hazemill.rules import AQI_CURVE, Curve
from hazemill.schema import MEASURES


@dataclass(frozen=True)
class MeasureSpec:
    """A measure's valid range (inclusive), daily mean limit and AQI breakpoints."""

    measure_name: str
    min_valid: float
    max_valid: float
    daily_limit: float | None
    breakpoints: list[float | None] | None

    def plausible_sql(self) -> str:
        """Return a SQL predicate that checks the measure's valid range; null for a null value."""
        low = double_sql(self.min_valid)
        high = double_sql(self.max_valid)
        return f"({self.measure_name} >= {low} and {self.measure_name} <= {high})"

    @property
    def curve(self) -> Curve | None:
        """The AQI curve, or None unless breakpoints are complete, positive and increasing."""
        levels = [0.0, *(self.breakpoints or ())]
        if len(levels) != len(AQI_CURVE) or None in levels:
            return None
        if any(low >= high for low, high in pairwise(levels)):
            return None
        return tuple((level, aqi) for level, (_, aqi) in zip(levels, AQI_CURVE))


def read_specs(measure_specs: DataFrame) -> dict[str, MeasureSpec]:
    """Collect the specs of the known measures, in column order. There are at most eight."""
    rows = measure_specs.filter(col("measure_name").isin(*MEASURES)).collect()
    specs = {row.measure_name: MeasureSpec(**row.asDict()) for row in rows}
    return {measure: specs[measure] for measure in MEASURES if measure in specs}
