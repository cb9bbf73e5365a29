"""Extract: write readings as the CSV files that the load jobs ingest."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hazemill.functions import clock
from hazemill.operators.readings import conform_to_schema, parse_timestamps
from hazemill.schema import READINGS_SCHEMA
from hazemill.session import run_concurrently
from hazemill.storage import exports
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """Summary statistics for an extract. The date range covers valid timestamps only."""

    rows: int
    first_date: dt.date | None
    last_date: dt.date | None
    stations: int
    pm25_nulls: int
    no2_nulls: int


def extract_folder(warehouse: Warehouse) -> str:
    """Return the output folder of :func:`write_extract`."""
    return warehouse.export_path("csv", "extract")


def write_extract(
    readings_df: DataFrame, warehouse: Warehouse, date: str | None = None
) -> ExtractReport:
    """Overwrite the CSV extract with all readings, or those with a valid timestamp on ``date``.

    Values are written unchanged, including malformed timestamps. A date that is not a valid
    ``yyyy-MM-dd`` raises ``ValueError`` before the existing extract is modified.
    """
    extract_df = conform_to_schema(readings_df)
    if date is not None:
        period = clock.Period(clock.parse_date(date), 1)
        extract_df = extract_df.filter(
            period.covers() & clock.parse_timestamp().isNotNull()
        )
    folder = extract_folder(warehouse)
    _, report = run_concurrently(
        warehouse.spark,
        lambda: exports.write_csv(extract_df, folder),
        lambda: _build_report(extract_df),
    )
    log.info("wrote %s: %s", folder, report)
    return report


def read_extract(warehouse: Warehouse) -> DataFrame:
    """Read the CSV extract. Values round-trip unchanged, except that empty strings become null."""
    return exports.read_csv(warehouse.spark, extract_folder(warehouse), READINGS_SCHEMA)


def _build_report(extract_df: DataFrame) -> ExtractReport:
    station_stats_df = (
        parse_timestamps(extract_df)
        .groupBy("station_id")
        .agg(
            count("*").alias("rows"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            count("pm25").alias("pm25"),
            count("no2").alias("no2"),
        )
    )
    totals_df = station_stats_df.selectExpr(
        "coalesce(sum(rows), 0) as rows",
        "date(min(first_at)) as first_date",
        "date(max(last_at)) as last_date",
        "count(station_id) as stations",
        "coalesce(sum(rows - pm25), 0) as pm25_nulls",
        "coalesce(sum(rows - no2), 0) as no2_nulls",
    )
    return ExtractReport(**totals_df.first().asDict())
