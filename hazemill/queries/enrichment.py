"""Queries for the individual enrichment steps."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.functions import aqi
from hazemill.operators import enrich
from hazemill.operators.profiles import join_profiles
from hazemill.operators.readings import conform_to_schema, parse_timestamps
from hazemill.plans import cleanse
from hazemill.rules import SCHEDULED_RULES, STANDARD_RULES
from hazemill.sources.datasets import Network
from hazemill.storage.warehouse import Warehouse


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the readings to the schema and parse their timestamps."""
    return parse_timestamps(conform_to_schema(Network(spark, data_dir).readings))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the hour, day of the week and date to the readings."""
    return enrich.add_calendar(typed_projection(spark, data_dir))


def calendar_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the nominal rush-hour and weekend factors to the readings."""
    return enrich.add_calendar_factors(typed_projection(spark, data_dir))


def filled_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in four pollutants. Rows without a station id are treated as one group."""
    return enrich.impute_nulls(Network(spark, data_dir).readings, STANDARD_RULES.filled)


def filled_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in PM2.5 and NO2. Rows without a station id are left unchanged."""
    return enrich.impute_nulls(
        Network(spark, data_dir).readings, SCHEDULED_RULES.filled, unidentified=False
    )


def aqi_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the readings and compute the AQI from the imputed PM2.5."""
    return enrich.impute_and_score(Network(spark, data_dir).readings, STANDARD_RULES)


def aqi_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI under the scheduled rules without imputation. Missing PM2.5 scores 0."""
    return enrich.score(Network(spark, data_dir).readings, SCHEDULED_RULES)


def health_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the health category label to the scored readings."""
    return aqi_standard(spark, data_dir).withColumn(
        "health_category", aqi.health_category()
    )


def health_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the health category colour to the scored readings."""
    return aqi_standard(spark, data_dir).withColumn("health_color", aqi.health_color())


def station_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the readings to their station type's base levels, which are null for an unknown type."""
    network = Network(spark, data_dir)
    return join_profiles(network.readings, network.type_profiles)


def expected_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with the expected levels for their station type, hour and weekday."""
    network = Network(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "expected")
    return cleanse.compare_with_profiles(
        network.readings, network.type_profiles, warehouse
    )
