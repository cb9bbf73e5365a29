"""Day-ahead forecasts of hourly PM2.5 and the probability of an unhealthy day.

Features for each date use a window ending on the previous day. A single pass over the history
therefore backtests every day without look-ahead bias.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, expr, lit

from hazemill.functions import clock
from hazemill.functions.numeric import clamp, row_count_sql, row_mean_sql
from hazemill.models.linear import LinearModel
from hazemill.operators.readings import (
    filter_plausible_pm25,
    aggregate_station_days,
    parse_valid_readings,
)
from hazemill.rules import PLAUSIBLE_PM25, UNHEALTHY_PM25
from hazemill.storage.files import Location

_EVENING_START_HOUR = 18
_PRIOR_DAYS_WINDOW = """over (partition by station_id order by date
                    rows between unbounded preceding and 1 preceding)"""


def _filter_before_date(readings: DataFrame, date: dt.date) -> DataFrame:
    return readings.filter(col("timestamp") < str(date))


def _append_forecast_rows(daily_df: DataFrame, date: dt.date) -> DataFrame:
    """Append one placeholder row per station for ``date``, with null measurements."""
    forecast_rows = (
        daily_df.select("station_id").distinct().withColumn("date", lit(date))
    )
    return daily_df.unionByName(forecast_rows, allowMissingColumns=True)


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} as {name}" for name, sql in expressions.items()]


@dataclass(frozen=True)
class HourlyForecast:
    """Forecasts hourly log PM2.5 as a deviation from the station's historical mean.

    Features are the station's average diurnal profile, the previous day's overall and evening
    levels, and weekend flags for both days.
    """

    regression: LinearModel

    FEATURES = {
        "shape": "usual_shape",
        "weekend_shape": "usual_shape * int(weekend)",
        "is_weekend": "weekend",
        "was_weekend": "last_weekend",
        "weekend_share": "usual_weekend",
        "last_day": "last_level - usual_level",
        "last_evening": "last_evening_level - usual_evening",
        "last_evening_excess": "greatest(last_evening_level - usual_evening - 0.7, 0D)",
    }

    @classmethod
    def fit(cls, readings: DataFrame, before: dt.date) -> HourlyForecast:
        """Fit the model on raw readings dated earlier than ``before``."""
        train_df = cls._add_features(cls._days(_filter_before_date(readings, before)))
        return cls(
            LinearModel.fit(train_df, "log1p(pm25) - usual_level", list(cls.FEATURES))
        )

    def back_test(self, readings: DataFrame, start: dt.date) -> DataFrame:
        """Return actual and forecast PM2.5 from ``start`` for station-hours with prior history."""
        return self._apply(self._days(readings), start).filter(
            "actual_pm25 is not null"
        )

    def forecast(self, readings: DataFrame, date: dt.date) -> DataFrame:
        """Forecast all 24 hours of ``date`` for each station with earlier readings."""
        daily_df = _append_forecast_rows(
            self._days(_filter_before_date(readings, date)), date
        )
        return self._apply(daily_df, date).drop("actual_pm25")

    def save(self, folder: Location) -> None:
        self.regression.save(folder)

    @classmethod
    def load(cls, folder: Location) -> HourlyForecast:
        return cls(LinearModel.load(folder))

    def _apply(self, daily_df: DataFrame, start: dt.date) -> DataFrame:
        prediction = expm1(col("usual_level") + self.regression.predict())
        return (
            self._add_features(daily_df)
            .filter(col("date") >= start)
            .select(
                "station_id",
                clock.timestamp_at_hour().alias("hour_start"),
                col("pm25").alias("actual_pm25"),
                clamp(prediction, *PLAUSIBLE_PM25).alias("forecast_pm25"),
            )
        )

    @staticmethod
    def _days(readings: DataFrame) -> DataFrame:
        return aggregate_station_days(filter_plausible_pm25(readings), "avg(pm25)")

    @classmethod
    def _add_features(cls, daily_df: DataFrame) -> DataFrame:
        """Compute window features per station-day, then explode to one row per hour."""
        level_cols = [f"level_{hour}" for hour in range(24)]
        # Adding 1 to the count shrinks profiles based on few days towards a flat profile.
        shape_exprs = (
            f"sum({c} - level) {_PRIOR_DAYS_WINDOW} / (count({c}) {_PRIOR_DAYS_WINDOW} + 1)"
            for c in level_cols
        )
        return (
            daily_df.withColumn("weekend", clock.is_weekend("date"))
            .selectExpr(
                "*",
                *(f"log1p(hours[{hour}]) as {c}" for hour, c in enumerate(level_cols)),
            )
            .selectExpr(
                "*",
                f"{row_count_sql(level_cols)} as n",
                f"{row_mean_sql(level_cols)} as level",
                f"{row_mean_sql(level_cols[_EVENING_START_HOUR:])} as evening",
            )
            .selectExpr(
                "*",
                f"array({', '.join(shape_exprs)}) as shapes",
                f"sum(n * level) {_PRIOR_DAYS_WINDOW} / sum(n) {_PRIOR_DAYS_WINDOW} as usual_level",
                f"avg(evening) {_PRIOR_DAYS_WINDOW} as usual_evening",
                f"avg(int(weekend)) {_PRIOR_DAYS_WINDOW} as usual_weekend",
                f"last(level) {_PRIOR_DAYS_WINDOW} as last_level",
                f"last(evening) {_PRIOR_DAYS_WINDOW} as last_evening_level",
                f"last(weekend) {_PRIOR_DAYS_WINDOW} as last_weekend",
            )
            .filter("usual_level is not null")
            .selectExpr("*", "posexplode(shapes) as (hour, usual_shape)")
            .selectExpr("*", "hours[hour] as pm25", *_alias_expressions(cls.FEATURES))
        )


@dataclass(frozen=True)
class UnhealthyDayWarning:
    """Predicts the probability that a station records unhealthy PM2.5 at any time in a day.

    Features include the station's average daily peak and the previous day's peak, mean and
    evening levels.
    """

    regression: LinearModel

    FEATURES = {
        "usual_peak": f"avg(peak) {_PRIOR_DAYS_WINDOW}",
        "usual_level": f"avg(level) {_PRIOR_DAYS_WINDOW}",
        "unhealthy_odds": f"""ln(count_if(was_unhealthy) {_PRIOR_DAYS_WINDOW} + 0.5D)
                              - ln(count_if(not was_unhealthy) {_PRIOR_DAYS_WINDOW} + 0.5D)""",
        "last_peak": f"last(peak) {_PRIOR_DAYS_WINDOW}",
        "last_level": f"last(level) {_PRIOR_DAYS_WINDOW}",
        "last_evening": f"last(coalesce(evening, level)) {_PRIOR_DAYS_WINDOW}",
        "was_weekend": f"last(weekend) {_PRIOR_DAYS_WINDOW}",
        "is_weekend": "weekend",
    }

    @classmethod
    def fit(cls, readings: DataFrame, before: dt.date) -> UnhealthyDayWarning:
        """Fit the model on raw readings dated earlier than ``before``."""
        train_df = cls._add_features(cls._days(_filter_before_date(readings, before)))
        return cls(
            LinearModel.fit(
                train_df, "was_unhealthy", list(cls.FEATURES), logistic=True
            )
        )

    def back_test(self, readings: DataFrame, start: dt.date) -> DataFrame:
        """Return outcomes and probabilities from ``start`` for station-days with prior history."""
        return self._apply(self._days(readings), start)

    def forecast(self, readings: DataFrame, date: dt.date) -> DataFrame:
        """Predict the probability on ``date`` for each station with earlier readings."""
        daily_df = _append_forecast_rows(
            self._days(_filter_before_date(readings, date)), date
        )
        return self._apply(daily_df, date).drop("was_unhealthy")

    def save(self, folder: Location) -> None:
        self.regression.save(folder)

    @classmethod
    def load(cls, folder: Location) -> UnhealthyDayWarning:
        return cls(LinearModel.load(folder))

    def _apply(self, daily_df: DataFrame, start: dt.date) -> DataFrame:
        probability = self.regression.predict().alias("probability")
        features_df = self._add_features(daily_df).filter(col("date") >= start)
        return features_df.select("station_id", "date", "was_unhealthy", probability)

    @staticmethod
    def _days(readings: DataFrame) -> DataFrame:
        return (
            parse_valid_readings(filter_plausible_pm25(readings), "station_id")
            .groupBy("station_id", clock.date_of().alias("date"))
            .agg(
                (F.max("pm25") > UNHEALTHY_PM25).alias("was_unhealthy"),
                expr("log1p(max(pm25)) as peak"),
                expr("avg(log1p(pm25)) as level"),
                expr(
                    f"avg(log1p(pm25)) filter (where hour(timestamp) >= {_EVENING_START_HOUR}) as evening"
                ),
            )
        )

    @classmethod
    def _add_features(cls, daily_df: DataFrame) -> DataFrame:
        with_weekend = daily_df.withColumn("weekend", clock.is_weekend("date"))
        return with_weekend.selectExpr("*", *_alias_expressions(cls.FEATURES)).filter(
            "usual_level is not null"
        )
