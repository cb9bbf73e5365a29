"""Tests that task and file counts scale with the input while their sizes stay bounded."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hazemill.queries.catalog import get_all_queries
from tests import networks
from tests.networks import make_reading

QUERIES = get_all_queries()
TASK_ROWS = 20


@pytest.fixture
def tasks(spark, configure) -> int:
    """Set the rows per task and return a task count above the default parallelism."""
    configure("spark.hazemill.taskRows", TASK_ROWS)
    return spark.sparkContext.defaultParallelism + 37


@pytest.fixture
def data_dir(tmp_path, tasks) -> str:
    """Write a synthetic single-station dataset with exactly ``tasks * TASK_ROWS`` readings."""
    tables = {
        "raw_readings": [
            make_reading("A", n / 2, float(n // 10)) for n in range(tasks * TASK_ROWS)
        ],
        "stations": [{"station_id": "A", "district_id": 1}],
    }
    return networks.write(tmp_path, tables)


@pytest.fixture
def shuffles_of(spark, data_dir, monkeypatch, capsys, configure):
    """Return a function that runs a query and lists each hash shuffle's keys and partition count.

    Covers the plans of Parquet writes, checkpoints and the returned DataFrame.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args, **kwargs: writer._df.explain()
        or original_write(writer, *args, **kwargs),
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    def get_shuffles(name: str) -> list[str]:
        QUERIES[name](spark, data_dir).explain()
        plans = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        return re.findall(r"Exchange hashpartitioning\((.*)\), [A-Z]", plans)

    return get_shuffles


@pytest.mark.parametrize("name", ["stuck_sensor_runs", "station_type_history"])
def test_run_detection_shuffles_once_into_bounded_partitions(shuffles_of, tasks, name):
    assert shuffles_of(name) == [
        "station_id, within_day, 8",
        f"station_id, day, {tasks}",
    ]


def test_weather_aggregation_is_partitioned_by_station(shuffles_of, tasks):
    fit_shuffles = shuffles_of("weather_normalised_pm25")[:2]
    assert fit_shuffles == [f"station_id, {tasks}", f"station_id, hour, {tasks}"]


@pytest.mark.parametrize(
    ("allowed", "most"), [(0, TASK_ROWS), (1000, TASK_ROWS), (15, 15)]
)
def test_csv_extract_limits_records_per_file(
    spark, data_dir, tasks, configure, allowed, most
):
    configure("spark.sql.files.maxRecordsPerFile", allowed)
    df = QUERIES["extract_to_csv"](spark, data_dir)
    rows_per_file = [n for _, n in df.groupBy("_metadata.file_name").count().collect()]
    assert (max(rows_per_file), sum(rows_per_file)) == (most, tasks * TASK_ROWS)


def test_assured_record_shuffles_full_readings_once(spark, shuffles_of, tasks):
    hours_shuffle, calendar_shuffle, stations_shuffle, readings_shuffle, *_ = (
        shuffles_of("quality_assured_record")
    )
    assert hours_shuffle == f"station_id, {tasks}"
    assert stations_shuffle == f"station_id, {spark.sparkContext.defaultParallelism}"
    assert calendar_shuffle == readings_shuffle == f"station_id, hour_number, {tasks}"


def test_resampling_shuffles_once_into_bounded_partitions(shuffles_of, tasks):
    assert shuffles_of("hourly_resample") == [f"station_id, hour_number, {tasks}"]


def test_enriched_readings_are_stored_and_exported_unsorted(
    spark, data_dir, tasks, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writes = []

    def record_write(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        if path.endswith("enriched_readings"):
            writes.append(
                (int(spark.conf.get(config_key)) > 0, spark.read.parquet(path).count())
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    QUERIES["transform_standard"](spark, data_dir)
    assert writes == [(True, tasks * TASK_ROWS)] * 2
    assert spark.conf.get(config_key, None) is None


def test_duplicate_detection_shuffles_once_into_bounded_partitions(shuffles_of, tasks):
    assert shuffles_of("duplicate_readings") == [f"station_id, timestamp, {tasks}"]
