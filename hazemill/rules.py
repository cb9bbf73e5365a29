"""Scoring rules: AQI curves, health bands and the standard and scheduled job presets."""

from dataclasses import dataclass

Curve = tuple[tuple[float, float], ...]

# Air quality index breakpoints as (PM2.5 in ug/m^3, AQI). The curve is applied to individual
# readings, without truncation or a cap, so it does not match any official AQI.
AQI_CURVE: Curve = (
    (0.0, 0.0),
    (12.0, 50.0),
    (35.4, 100.0),
    (55.4, 150.0),
    (150.4, 200.0),
    (250.4, 300.0),
    (400.4, 400.0),
)


@dataclass(frozen=True)
class HealthBand:
    """An AQI health band. ``max_aqi`` is inclusive; the last band has no upper bound."""

    label: str
    color: str
    max_aqi: int | None


# Health bands in ascending order of severity, with their display colours.
GOOD = HealthBand("Good", "#00E400", 50)
MODERATE = HealthBand("Moderate", "#FFFF00", 100)
SENSITIVE = HealthBand("Unhealthy for Sensitive Groups", "#FF7E00", 150)
UNHEALTHY = HealthBand("Unhealthy", "#FF0000", 200)
VERY_UNHEALTHY = HealthBand("Very Unhealthy", "#8F3F97", 300)
HAZARDOUS = HealthBand("Hazardous", "#7E0023", None)
BANDS = (GOOD, MODERATE, SENSITIVE, UNHEALTHY, VERY_UNHEALTHY, HAZARDOUS)

# PM2.5 above this threshold falls in the Unhealthy band or worse.
UNHEALTHY_PM25 = 55.4
# PM2.5 outside this inclusive range is treated as a sensor fault.
PLAUSIBLE_PM25 = (0.0, 1000.0)
# Minimum number of distinct hours with data required to report a daily or 24-hour mean.
VALID_DAY_HOURS = 18
# A live message is late if it arrives more than this many hours after its event time.
GRACE_HOURS = 2
# Hour of day at which the scheduled job is expected to run.
DAILY_RUN_HOUR = 6

# Nominal rush-hour and weekend multipliers for traffic-related pollutants.
RUSH_FACTOR = 1.5
WEEKEND_FACTOR = 0.7


@dataclass(frozen=True)
class ScoringRules:
    """Configuration for imputing and scoring raw readings.

    Attributes:
        filled: measures whose nulls are imputed with the station mean.
        fill_unidentified: whether rows with a null station ID are imputed as a single group.
        score_filled: whether the AQI uses imputed PM2.5. If not, a null PM2.5 scores as 0.
        derived: the columns that enrichment adds, in order.
    """

    name: str
    curve: Curve
    filled: tuple[str, ...]
    fill_unidentified: bool
    score_filled: bool
    derived: tuple[str, ...]
    rush_hours: tuple[int, ...]


STANDARD_RULES = ScoringRules(
    name="standard",
    curve=AQI_CURVE,
    filled=("pm25", "pm10", "no2", "o3"),
    fill_unidentified=True,
    score_filled=True,
    derived=("aqi", "hour", "day_of_week", "date", "health_category", "health_color"),
    rush_hours=(7, 8, 9, 17, 18, 19),
)

SCHEDULED_RULES = ScoringRules(
    name="scheduled",
    curve=AQI_CURVE[:-1],
    filled=("pm25", "no2"),
    fill_unidentified=False,
    score_filled=False,
    derived=("aqi", "health_category"),
    rush_hours=(7, 8, 17, 18),
)

PRESETS = {rules.name: rules for rules in (STANDARD_RULES, SCHEDULED_RULES)}
