"""Queries for the statistical models, machine learning models and their backtests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazemill.models import (
    by_type,
    network_level,
    shapes,
    sources,
    station_types,
    weather,
)
from hazemill.models.forecast import HourlyForecast, UnhealthyDayWarning
from hazemill.models.gaps import GapModel
from hazemill.operators.readings import parse_valid_readings
from hazemill.queries import HOLD_OUT_START
from hazemill.sources.datasets import Network
from hazemill.storage.files import Location
from hazemill.storage.scratch import checkpoint, create_scratch_folder


def _model_folder(spark: SparkSession, model_dir: str | None) -> Location:
    return Location(spark, model_dir or create_scratch_folder(spark, "model"))


def pm25_gap_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = HOLD_OUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit an imputation model on readings before the cutoff and predict holdout PM2.5."""
    readings = Network(spark, data_dir).readings
    is_holdout = col("timestamp") >= str(cutoff)
    model = GapModel.fit(
        parse_valid_readings(readings.filter(~is_holdout), "station_id")
    )
    model.save(_model_folder(spark, model_dir))
    predictions = model.predict(
        parse_valid_readings(readings.filter(is_holdout), "station_id")
    )
    return predictions.select("station_id", "timestamp", "pm25", "predicted_pm25")


def pm25_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = HOLD_OUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Return actual hourly PM2.5 and its day-ahead forecast from the cutoff onwards."""
    readings = Network(spark, data_dir).readings
    model = HourlyForecast.fit(readings, before=cutoff)
    model.save(_model_folder(spark, model_dir))
    return model.back_test(readings, cutoff)


def unhealthy_day_warning(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = HOLD_OUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of unhealthy air for each station-day from the cutoff onwards."""
    readings = Network(spark, data_dir).readings
    model = UnhealthyDayWarning.fit(readings, before=cutoff)
    model.save(_model_folder(spark, model_dir))
    return model.back_test(readings, cutoff)


def station_type_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each reporting station's registered type and the type predicted from its readings."""
    network = Network(spark, data_dir)
    labels = network.stations.selectExpr("station_id", "station_type as listed_type")
    features = station_types.station_features(network.readings)
    labelled_features = checkpoint(features.join(labels, "station_id"))
    model = station_types.TypeClassifier.fit(labelled_features)
    model.save(_model_folder(spark, model_dir))
    return model.predict(labelled_features).select(
        "station_id", "listed_type", "predicted_type"
    )


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five nearest neighbours by daily PM2.5 profile."""
    return shapes.similar_stations(Network(spark, data_dir).readings)


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stations into five clusters by daily PM2.5 profile."""
    return shapes.shape_clusters(Network(spark, data_dir).readings)


def calendar_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rush-hour and weekend effects on PM2.5 by station type, controlling for weather."""
    return by_type.calendar_effects(Network(spark, data_dir).readings)


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with an anomalous combination of pollutant values."""
    return by_type.multivariate_anomalies(Network(spark, data_dir).readings)


def adjusted_network_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's daily PM2.5, adjusted for which stations reported."""
    return network_level.adjusted_network_level(Network(spark, data_dir).readings)


def weather_normalised_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily PM2.5, normalised to typical weather."""
    return weather.weather_normalised_pm25(Network(spark, data_dir).readings)


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shares of traffic, industry, heating and smoke in each station's PM2.5."""
    network = Network(spark, data_dir)
    return sources.source_apportionment(network.readings, network.stations)
