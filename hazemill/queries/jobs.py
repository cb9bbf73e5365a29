"""Queries that run each batch job in a scratch warehouse and read back its output."""

import datetime as dt
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from hazemill.analytics import summaries
from hazemill.errors import NoExtractsError
from hazemill.functions import aqi
from hazemill.operators.enrich import enrich, score
from hazemill.plans import elt, export, extract, load, transform
from hazemill.plans.raw import raw_table
from hazemill.queries import TRIGGER_TIMES
from hazemill.rules import SCHEDULED_RULES
from hazemill.sources import extracts, landing
from hazemill.sources.datasets import Network
from hazemill.storage import exports
from hazemill.storage.tables import rebalance_by_day
from hazemill.storage.warehouse import Warehouse


def _prepare_landing(spark: SparkSession, data_dir: str) -> tuple[str, Warehouse]:
    """Unpack deliveries into a scratch warehouse and return the landing path and warehouse."""
    warehouse = Warehouse.scratch(spark, "extracts")
    landing.unpack_deliveries(
        Network(spark, data_dir).deliveries, warehouse.path("landing")
    )
    return warehouse.path("landing"), warehouse


def elt_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard job from delivered extracts to exports and return the network summary."""
    return elt.run_standard(*_prepare_landing(spark, data_dir))


def elt_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job from delivered extracts to validated analytics and return totals."""
    return elt.run_scheduled(*_prepare_landing(spark, data_dir), retry_delay=1)


def elt_run_log(
    spark: SparkSession, data_dir: str, triggers: Sequence[dt.datetime] = TRIGGER_TIMES
) -> DataFrame:
    """Run the scheduled job on the extracts delivered by each trigger time and return its log."""
    warehouse = Warehouse.scratch(spark, "runs")
    pending = Network(spark, data_dir).deliveries
    landing_dir = warehouse.path("landing")
    for trigger in sorted(triggers):
        is_delivered = f"delivered_at <= timestamp_ntz'{trigger}'"
        landing.unpack_deliveries(pending.filter(is_delivered), landing_dir)
        pending = pending.filter(f"not {is_delivered}")
        with suppress(NoExtractsError):
            elt.run_scheduled(landing_dir, warehouse, retry_delay=1)
    return elt.run_log(warehouse).read()


def init_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, populate and reinitialise a raw table, then return its column profile."""
    warehouse = Warehouse.scratch(spark, "init")
    table = load.init_raw_table(warehouse)
    initial_row_count = table.read().count()
    table.append(Network(spark, data_dir).readings)
    return load.describe_columns(load.init_raw_table(warehouse).read()).selectExpr(
        "column_name",
        "column_position",
        "data_type",
        f"{initial_row_count}L as rows_when_new",
        "row_count as rows_after",
        "null_count as nulls_after",
    )


def extract_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings to a CSV extract and read it back."""
    warehouse = Warehouse.scratch(spark, "extract")
    extract.write_extract(Network(spark, data_dir).readings, warehouse)
    return extract.read_extract(warehouse)


def extract_one_date(
    spark: SparkSession, data_dir: str, date: str = "2025-11-15"
) -> DataFrame:
    """Write the readings for one date to a CSV extract and read it back."""
    warehouse = Warehouse.scratch(spark, "extract")
    extract.write_extract(Network(spark, data_dir).readings, warehouse, date)
    return extract.read_extract(warehouse)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the delivered extract files and return accepted rows with their source file names."""
    landing_dir, _ = _prepare_landing(spark, data_dir)
    return extracts.select_accepted(
        extracts.read_extracts(spark, landing_dir), "file_name"
    )


def load_raw_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered extracts with the declared schema and return the raw table."""
    landing_dir, warehouse = _prepare_landing(spark, data_dir)
    load.load_declared(landing_dir, warehouse)
    return raw_table(warehouse).read()


def parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Parquet snapshot exported by a load, including the extracts' extra columns."""
    landing_dir, warehouse = _prepare_landing(spark, data_dir)
    load.load_declared(landing_dir, warehouse)
    return spark.read.parquet(load.snapshot_folder(warehouse))


def load_raw_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered extracts with schema inference and profile the raw table's columns."""
    landing_dir, warehouse = _prepare_landing(spark, data_dir)
    load.load_inferred(landing_dir, warehouse)
    return load.describe_columns(raw_table(warehouse).read()).drop("column_position")


def transform_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table that the standard transform stores, publishes and exports."""
    warehouse = Warehouse.scratch(spark, "transform")
    transform.transform_standard(Network(spark, data_dir).readings, warehouse)
    return transform.enriched_table(warehouse).read()


def transform_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table that the scheduled transform stores, publishes and exports."""
    warehouse = Warehouse.scratch(spark, "transform")
    transform.transform_scheduled(Network(spark, data_dir).readings, warehouse)
    return transform.enriched_table(warehouse).read()


def table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the enriched readings as a table and read it by its SQL name."""
    warehouse = Warehouse.scratch(spark, "materialize")
    table = transform.enriched_table(warehouse)
    table.replace(enrich(Network(spark, data_dir).readings))
    return spark.table(warehouse.publish_table(table))


def view_publish(
    spark: SparkSession, data_dir: str, view: str = "daily_stats"
) -> DataFrame:
    """Publish the standard views over the stored enriched table and return the requested one."""
    warehouse = Warehouse.scratch(spark, "views")
    transform.enriched_table(warehouse).replace(
        enrich(Network(spark, data_dir).readings)
    )
    transform.publish_views(warehouse, summaries.STANDARD_VIEWS)
    return spark.table(warehouse.sql_name(view))


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched readings and summaries as Parquet and return a manifest by date."""
    warehouse = Warehouse.scratch(spark, "export")
    enriched = rebalance_by_day(enrich(Network(spark, data_dir).readings))
    exported = export.export_readings(warehouse, enriched)
    datasets = {
        view.name: view.of_enriched(exported) for view in summaries.STANDARD_VIEWS
    }
    export.export_datasets(warehouse, datasets, "parquet")
    return export.build_parquet_manifest(exported)


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three standard summaries as JSON arrays and return a file manifest."""
    readings = Network(spark, data_dir).readings
    warehouse = Warehouse.scratch(spark, "export")
    datasets = {view.name: view.of_raw(readings) for view in summaries.STANDARD_VIEWS}
    export.export_datasets(warehouse, datasets, "json")
    return export.build_json_manifest(warehouse, list(datasets))


def json_records_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary as JSON arrays and read it back."""
    daily_stats = summaries.DAILY_STATS.of_raw(Network(spark, data_dir).readings)
    export_dir = Warehouse.scratch(spark, "export").export_path(
        "json", summaries.DAILY_STATS.name
    )
    exports.write_json_records(daily_stats, export_dir)
    return exports.read_json(spark, export_dir, daily_stats.schema)


def column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored table of scored readings after backfilling ``health_category``."""
    table = Warehouse.scratch(spark, "backfill").table("scored_readings")
    table.replace(score(Network(spark, data_dir).readings, SCHEDULED_RULES))
    transform.backfill_column(table, "health_category", aqi.health_category())
    return table.read()
