"""CSV, Parquet and JSON exports. Each overwrites the previous export in its folder."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from hazemill.session import TASK_ROWS
from hazemill.storage.files import Location, concurrent_writers

# These options let any text round-trip, including padding, quotes, commas and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_OPTIONS = {"ignoreNullFields": "false"}
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|\w+=")


def _get_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that the folder contains only export files."""
    for name in Location(rows.sparkSession, folder).names():
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"{folder} holds {name!r}, which is not part of an export"
            )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files with a header. Nulls and empty strings both become an empty field.

    Fields may contain line breaks, so the files are not splittable. Rows per file are capped at the
    per-task row limit, or at the session's ``maxRecordsPerFile`` if that is set and lower.
    """
    spark = rows.sparkSession
    limits = TASK_ROWS.of(spark), int(
        spark.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    writer = _get_overwrite_writer(rows, folder).option(
        "maxRecordsPerFile", min(n for n in limits if n > 0)
    )
    writer.options(**_CSV_OPTIONS, emptyValue="").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv`."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(folder)


def write_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write Parquet files, optionally partitioned by the ``partition_by`` column."""
    with concurrent_writers(rows.sparkSession):
        _get_overwrite_writer(rows, folder).parquet(folder, partitionBy=partition_by)


def _to_json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format a partition's JSON objects as the lines of a single JSON array."""
    array_started = False
    for batch in batches:
        if batch.num_rows:
            objects = batch.column(0).cast(pa.string())
            prefixes = pa.array(
                ["," if array_started else "["] + [","] * (len(objects) - 1)
            )
            yield pa.record_batch(
                [pc.binary_join_element_wise(prefixes, objects, "")], ["line"]
            )
            array_started = True
    yield pa.record_batch([pa.array(["]" if array_started else "[]"])], ["line"])


def write_json_records(rows: DataFrame, folder: str) -> None:
    """Write files that each contain one JSON array of row objects, preserving row order.

    Every task streams its own file, so no array is ever held in memory.
    """
    objects = rows.select(to_json(struct("*"), _JSON_OPTIONS))
    lines = objects.mapInArrow(_to_json_array, "line string")
    _get_overwrite_writer(lines, folder).option("maxRecordsPerFile", 0).text(folder)
    if Location(rows.sparkSession, folder).size() == 0:
        # Spark runs no tasks for a DataFrame it knows is empty, so write the empty array here.
        _get_overwrite_writer(rows.sparkSession.sql("select '[]'"), folder).text(folder)


def write_json_object(df: DataFrame, folder: str) -> None:
    """Write a single-row DataFrame as one file containing a pretty-printed JSON object."""
    json_df = df.select(to_json(struct("*"), _JSON_OPTIONS | {"pretty": "true"}))
    _get_overwrite_writer(json_df.repartition(1), folder).text(folder)


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read an export written by :func:`write_json_records` or :func:`write_json_object`."""
    return spark.read.schema(schema).json(folder, multiLine=True, mode="FAILFAST")


WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json_records}
