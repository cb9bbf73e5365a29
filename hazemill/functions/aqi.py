"""Air quality index (AQI) and health bands. Arguments are column names or SQL expressions."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from hazemill.functions.numeric import double_sql
from hazemill.rules import AQI_CURVE, BANDS, Curve


def index_sql(value: str, curve: Curve = AQI_CURVE) -> str:
    """Build SQL for piecewise linear interpolation over ``curve``, extrapolating at both ends."""
    cases = []
    for (x0, y0), (x1, y1) in pairwise(curve):
        x_start, y_start, dy, dx = map(double_sql, (x0, y0, y1 - y0, x1 - x0))
        clause = (
            "else" if x1 == curve[-1][0] else f"when {value} <= {double_sql(x1)} then"
        )
        cases.append(f"{clause} {y_start} + ({value} - {x_start}) * {dy} / {dx}")
    return f"case when {value} is null then null {' '.join(cases)} end"


def concentration_to_aqi(value: str, curve: Curve = AQI_CURVE) -> Column:
    """Convert a concentration to an unrounded AQI. Nulls stay null and negatives stay negative."""
    return expr(index_sql(value, curve))


def _lookup_by_band(aqi: str, values: Sequence[str], unscored: str | None) -> Column:
    cases = (
        f"when {aqi} <= {band.max_aqi} then '{value}'"
        for band, value in zip(BANDS, values[:-1])
    )
    band_value = expr(f"case {' '.join(cases)} else '{values[-1]}' end")
    return (
        band_value
        if unscored is None
        else when(expr(aqi).isNull(), unscored).otherwise(band_value)
    )


def health_category(aqi: str = "aqi", unscored: str | None = None) -> Column:
    """Return an AQI's band label. Null maps to ``unscored`` if given, otherwise to Hazardous."""
    return _lookup_by_band(aqi, [band.label for band in BANDS], unscored)


def health_color(aqi: str = "aqi", unscored: str | None = None) -> Column:
    """Return an AQI's band colour. Nulls are handled as in :func:`health_category`."""
    return _lookup_by_band(aqi, [band.color for band in BANDS], unscored)
