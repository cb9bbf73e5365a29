"""Impute missing PM2.5 values from the other measurements in each reading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr

from hazemill.functions import clock
from hazemill.functions.numeric import clamp, double_sql
from hazemill.models.linear import LinearModel
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import filter_plausible_pm25
from hazemill.rules import PLAUSIBLE_PM25, STANDARD_RULES
from hazemill.schema import POLLUTANTS
from hazemill.storage.files import Location
from hazemill.storage.tables import Table

_OTHER_POLLUTANTS = POLLUTANTS[1:]
# Larger deviations (in natural log units) indicate an instrument fault and are clamped.
_MAX_DEVIATION = 4
_CALENDAR_FEATURES = ("rush", "weekend")
_FALLBACK_FEATURES = (*(f"up_{m}" for m in _OTHER_POLLUTANTS[1:]), *_CALENDAR_FEATURES)
_FEATURES = (
    "up_pm10",
    "pm10_alone",
    *_FALLBACK_FEATURES,
    *(f"{name}_no_pm10" for name in _FALLBACK_FEATURES),
)


@dataclass(frozen=True)
class GapModel:
    """Predicts PM2.5's deviation from the station baseline from the other pollutants' deviations.

    Baselines are means of log values. PM10 is the strongest predictor, so the other features get an
    extra coefficient for when it is missing. Unseen stations fall back to the network baselines.
    """

    stations: Lookup
    network: dict[str, float]
    regression: LinearModel

    @classmethod
    def fit(cls, readings: DataFrame) -> GapModel:
        """Fit the model on readings with parsed timestamps."""
        observed = filter_plausible_pm25(readings).filter("pm25 > 0")
        level_exprs = (expr(f"avg(ln({m})) as level_{m}") for m in POLLUTANTS)
        station_levels = Lookup(
            observed.groupBy("station_id").agg(*level_exprs), ["station_id"]
        )
        network_df = station_levels.table.selectExpr(
            *(f"coalesce(avg(level_{m}), 0D) as {m}" for m in POLLUTANTS)
        )
        network_levels = network_df.first().asDict()
        train_df = _add_features(observed, station_levels, network_levels)
        return cls(
            station_levels,
            network_levels,
            LinearModel.fit(train_df, "ln(pm25) - level_pm25", _FEATURES),
        )

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_pm25`` to readings with parsed timestamps, ignoring observed PM2.5."""
        prediction = exp(col("level_pm25") + self.regression.predict())
        return _add_features(readings, self.stations, self.network).select(
            *readings.columns,
            clamp(prediction, *PLAUSIBLE_PM25).alias("predicted_pm25"),
        )

    def save(self, folder: Location) -> None:
        Table(folder, "station_levels").replace(self.stations.table)
        (folder / "network_levels.json").write_json(self.network)
        self.regression.save(folder)

    @classmethod
    def load(cls, folder: Location) -> GapModel:
        regression = LinearModel.load(folder)
        station_levels = Lookup(Table(folder, "station_levels").read(), ["station_id"])
        return cls(
            station_levels, (folder / "network_levels.json").read_json(), regression
        )


def _add_features(
    readings: DataFrame, station_levels: Lookup, network_levels: dict[str, float]
) -> DataFrame:
    baselines = {
        f"level_{m}": expr(f"coalesce(level_{m}, {double_sql(network_levels[m])})")
        for m in POLLUTANTS
    }
    deviations = {
        f"up_{m}": clamp(expr(f"ln({m}) - level_{m}"), -_MAX_DEVIATION, _MAX_DEVIATION)
        for m in _OTHER_POLLUTANTS
    }
    return (
        station_levels.attach(readings)
        .withColumns(baselines)
        .withColumns(deviations)
        .withColumns(
            {
                "rush": clock.in_hours(STANDARD_RULES.rush_hours),
                "weekend": clock.is_weekend(),
            }
        )
        .selectExpr(
            "*",
            # Smoke increases particulate levels much more than gas levels.
            "greatest(up_pm10 - coalesce(up_no2, up_so2) - 0.5, 0D) as pm10_alone",
            *(
                f"if(up_pm10 is null, {name}, null) as {name}_no_pm10"
                for name in _FALLBACK_FEATURES
            ),
        )
    )
