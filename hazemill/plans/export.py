"""Export: write the enriched readings and summaries as Parquet and JSON for downstream tools."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from hazemill.session import run_concurrently
from hazemill.storage import exports
from hazemill.storage.scratch import checkpoint
from hazemill.storage.warehouse import Warehouse

ENRICHED_EXPORT_NAME = "enriched_readings"
NETWORK_SUMMARY_EXPORT_NAME = "summary_stats"


def export_readings(warehouse: Warehouse, enriched_df: DataFrame) -> DataFrame:
    """Export enriched readings as Parquet, partitioned by ``date`` if that column exists.

    Partition the input by day first, or every task writes a file per day. Returns the exported rows.
    """
    folder = warehouse.export_path("parquet", ENRICHED_EXPORT_NAME)
    exports.write_parquet(
        enriched_df, folder, "date" if "date" in enriched_df.columns else None
    )
    return (
        warehouse.spark.read.schema(enriched_df.schema)
        .parquet(folder)
        .select(*enriched_df.columns)
    )


def export_datasets(
    warehouse: Warehouse, datasets: Mapping[str, DataFrame], *formats: str
) -> None:
    """Export each dataset under its name in all the given formats, computing it only once."""

    def export_dataset(name: str, df: DataFrame) -> None:
        df = checkpoint(df) if len(formats) > 1 else df
        write_tasks = (
            partial(exports.WRITERS[fmt], df, warehouse.export_path(fmt, name))
            for fmt in formats
        )
        run_concurrently(warehouse.spark, *write_tasks)

    run_concurrently(
        warehouse.spark,
        *(partial(export_dataset, *dataset) for dataset in datasets.items()),
    )


def export_network_summary(warehouse: Warehouse, summary_df: DataFrame) -> DataFrame:
    """Export the one-row network summary as a JSON object, and return the saved row."""
    folder = warehouse.export_path("json", NETWORK_SUMMARY_EXPORT_NAME)
    exports.write_json_object(summary_df, folder)
    return exports.read_json(warehouse.spark, folder, summary_df.schema)


def build_parquet_manifest(exported_df: DataFrame) -> DataFrame:
    """Summarise each date partition of the export, so that consumers can verify their copy."""
    return exported_df.groupBy("date").agg(
        count("*").alias("row_count"),
        count_distinct("station_id").alias("stations"),
        avg("pm25").alias("avg_pm25"),
        F.max("aqi").alias("max_aqi"),
    )


def build_json_manifest(
    warehouse: Warehouse, dataset_names: Sequence[str]
) -> DataFrame:
    """Read back the exported JSON summaries and return one row of statistics for each."""
    schema = "avg_pm25 double, measurements bigint, total_measurements bigint"
    manifest_dfs = (
        exports.read_json(
            warehouse.spark, warehouse.export_path("json", name), schema
        ).selectExpr(
            f"'{name}' as dataset",
            "count(*) as records",
            "coalesce(sum(measurements), sum(total_measurements), 0) as readings",
            "count_if(avg_pm25 is null) as null_means",
            "max(avg_pm25) as max_avg_pm25",
        )
        for name in dataset_names
    )
    return reduce(DataFrame.union, manifest_dfs)
