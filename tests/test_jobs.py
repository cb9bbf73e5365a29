"""Tests for batch job outputs, input rejection and recovery after interruption."""

import datetime as dt
import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hazemill.errors import DataError, NoExtractsError
from hazemill.plans import cleanse, elt, extract, load, transform, validate
from hazemill.plans.raw import raw_table
from hazemill.queries import incremental, jobs, quality
from hazemill.queries.sql import build_statement
from hazemill.schema import READING_COLUMNS
from hazemill.session import WHOLE_FILE_BYTES
from hazemill.sources import extracts
from hazemill.sources.datasets import Network
from hazemill.sources.specs import read_specs
from hazemill.storage import exports
from hazemill.storage.files import Location
from hazemill.storage.warehouse import Warehouse
from tests.compare import assert_same_rows, run_sql
from tests.faults import stopping
from tests.networks import (
    HEADER,
    make_delivery,
    make_dataframe,
    make_csv_line,
    make_reading,
    write,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "one.csv").write_text(
        "\n".join(
            [HEADER, make_csv_line("007", 0, "6"), make_csv_line("007", 25, "NA")]
        )
    )
    (folder / "two.csv").write_text(
        f"volts,{HEADER}\n12.5,{make_csv_line('008', 0, '60')}\n"
    )
    return folder


def add_bad_files(landing: Path) -> None:
    # Synthetic malformed input files.
    (landing / "bad lines.csv").write_text(
        "\n".join([HEADER, make_csv_line(pm25="ERR"), "A,urban", HEADER])
    )
    (landing / "bad+header.csv").write_text(
        f"{HEADER.replace(',o3', '')}\n{make_csv_line()}"
    )
    (landing / "empty.csv").write_text("")


def local_export_path(warehouse: Warehouse, *path_parts: str) -> Path:
    return Path(warehouse.export_path(*path_parts).removeprefix("file:"))


def read_json_export(warehouse: Warehouse, name: str) -> list:
    files = sorted(local_export_path(warehouse, "json", name).glob("part-*"))
    return [json.loads(file.read_text()) for file in files]


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_load_quarantines_rejects_and_overwrites_raw_table(
    spark, warehouse, landing, configure, whole_file_bytes
):
    configure(WHOLE_FILE_BYTES.key, whole_file_bytes)
    load.load_declared(str(landing), warehouse)
    add_bad_files(landing)
    columns = tuple(sorted([*READING_COLUMNS, "volts"]))
    assert load.load_declared(str(landing), warehouse) == load.LoadReport(
        3, 1, 1, 0, 5, 2, 3, columns
    )
    assert {row[:3] for row in load.rejects_table(warehouse).read().collect()} == {
        ("bad lines.csv", "line", "a measure is not a finite number"),
        ("bad lines.csv", "line", "has 2 fields, not 11"),
        ("bad lines.csv", "line", "repeats the header"),
        ("bad+header.csv", "file", "lacks column o3"),
        ("empty.csv", "file", "empty file"),
    }
    assert tuple(raw_table(warehouse).read().columns) == READING_COLUMNS
    snapshot = spark.read.parquet(load.snapshot_folder(warehouse))
    assert snapshot.agg(count("*"), F.max("volts")).first() == (3, 12.5)


def test_loads_split_gzipped_and_bom_prefixed_files(warehouse, tmp_path, configure):
    configure(WHOLE_FILE_BYTES.key, 1000)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    folder = tmp_path / "in"
    folder.mkdir()
    text = "\r\n".join(
        ["", HEADER, *(make_csv_line("A", hour, "1") for hour in range(200))]
    )
    (folder / "large.csv").write_text(text)
    (folder / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (folder / "marked.csv").write_text(
        f"{HEADER}\n{make_csv_line()}", encoding="utf-8-sig"
    )
    assert load.load_declared(str(folder), warehouse, strict=True).row_count == 401


def test_loads_wide_file_alongside_regular_files(spark, warehouse, landing):
    extra_columns = [f"x{i}" for i in range(1001)]
    (landing / "wide.csv").write_text(
        f"{HEADER},{','.join(extra_columns)}\n{make_csv_line()}{',1' * 1000},text"
    )
    assert load.load_declared(str(landing), warehouse, strict=True).row_count == 4
    snapshot = spark.read.parquet(load.snapshot_folder(warehouse))
    assert snapshot.agg(F.max("x999"), F.max("x1000"), F.max("volts")).first() == (
        1,
        "text",
        12.5,
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_readers_handle_invalid_file_names_boms_and_blank_files_consistently(
    spark, tmp_path, configure, whole_file_bytes
):
    configure(WHOLE_FILE_BYTES.key, whole_file_bytes)
    # Synthetic file name that is invalid on any file system.
    file_name = "показания/" * 40
    files = [
        make_delivery(file_name, 30, f"\ufeff{HEADER}\n{make_csv_line()}"),
        make_delivery("blank.csv", 30, "\n\r\n\n"),
    ]
    folder = write(tmp_path, {"extract_files": files})
    profile = quality.extract_profile(spark, folder).select(
        "file_name", "accepted", "row_count"
    )
    assert sorted(profile.collect()) == [("blank.csv", False, 0), (file_name, True, 1)]
    assert [
        row.source_file for row in incremental.extract_upsert(spark, folder).collect()
    ] == [file_name]
    for query in (jobs.csv_scan, incremental.stream_extract_ingest):
        assert [row.file_name for row in query(spark, folder).collect()] == [file_name]
    parsed = extracts.read_extracts(spark, jobs._prepare_landing(spark, folder)[0])
    assert parsed.filter("file_name = 'blank.csv'").select("problem").collect() == [
        ("empty file",)
    ]


def test_completed_runs_are_logged_once_and_next_run_reloads_data(
    warehouse, landing, tmp_path
):
    (other_landing := tmp_path / "other").mkdir()
    with pytest.raises(NoExtractsError):
        elt.run_scheduled(str(other_landing), warehouse)
    (other_landing / "only.csv").write_text(f"{HEADER}\n{make_csv_line()}")
    with stopping(validate, "validate_layers"):
        elt.run_scheduled(str(landing), warehouse)
    assert elt.run_scheduled(str(other_landing), warehouse).first().raw_count == 1
    with stopping(elt, "_log_run"):
        elt.run_scheduled(str(landing), warehouse)
    assert elt.run_scheduled(str(landing), warehouse).first().raw_count == 3
    logged_runs = (
        elt.run_log(warehouse)
        .read()
        .select("run_number", "files", "raw_count", "pm25_nulls")
    )
    assert sorted(logged_runs.collect()) == [
        (1, 0, None, None),
        (2, 1, 1, 0),
        (3, 2, 3, 1),
    ]


def test_failed_load_preserves_raw_table(warehouse, landing, tmp_path):
    load.load_declared(str(landing), warehouse, strict=True)
    add_bad_files(landing)
    with pytest.raises(DataError, match="rejected"):
        load.load_inferred(str(landing), warehouse, strict=True)
    with pytest.raises(FileNotFoundError):
        load.load_declared(str(tmp_path / "nowhere"), warehouse)
    assert load.init_raw_table(warehouse).read().count() == 3


def test_standard_job_publishes_and_exports_all_outputs_after_interruption(
    spark, warehouse, landing
):
    with stopping(exports, "write_json_object"):
        elt.run_standard(str(landing), warehouse)
    summary = elt.run_standard(str(landing), warehouse).first()
    assert summary == (3, 2, 2, 24.0, 60.0, 67.47, 152.42, 66.7, 0.0, 33.3)
    assert read_json_export(warehouse, "summary_stats") == [summary.asDict()]
    for name, expected_count in {
        "daily_stats": 3,
        "hourly_patterns": 2,
        "station_summary": 2,
    }.items():
        view = spark.table(name)
        records = sum(read_json_export(warehouse, name), [])
        assert (
            view.count() == len(records) == expected_count
            and list(records[0]) == view.columns
        )
        parquet_df = spark.read.parquet(warehouse.export_path("parquet", name))
        assert parquet_df.intersect(view).count() == expected_count
    assert [
        row["hour"] for row in sum(read_json_export(warehouse, "hourly_patterns"), [])
    ] == [0, 1]
    partition_dirs = local_export_path(warehouse, "parquet", "enriched_readings").glob(
        "date=*"
    )
    assert sorted(path.name for path in partition_dirs) == [
        "date=2025-11-01",
        "date=2025-11-02",
    ]


@pytest.mark.parametrize("job", [elt.run_standard, elt.run_scheduled])
def test_job_extracts_from_dataframe_source(spark, warehouse, job):
    assert (
        job(
            make_dataframe(spark, [make_reading("A", 0, 6.0), make_reading("A", 1)]),
            warehouse,
        ).first()[0]
        == 2
    )


def test_snapshot_contains_loaded_rows_and_all_columns(spark, awkward_dir):
    snapshot = jobs.parquet_snapshot(spark, awkward_dir).toArrow()
    assert snapshot.column_names[11:] == ["PM25_", "a.b c", "note", "unused", "volts"]
    expected = run_sql(build_statement("load_raw_declared"), awkward_dir)
    assert_same_rows(snapshot.select(READING_COLUMNS), expected)


def test_publishes_tables_and_views_to_catalog(spark, tmp_path, landing):
    warehouse = Warehouse(spark, str(tmp_path / "root"), database="air")
    elt.run_standard(str(landing), warehouse)
    (landing / "three.csv").write_text(f"{HEADER}\n{make_csv_line('009')}")
    elt.run_standard(str(landing), warehouse)
    other_session = spark.newSession()
    assert other_session.table("air.landed_readings").count() == 4
    assert other_session.table("air.station_summary").count() == 3
    transform.store_enriched(
        make_dataframe(spark, [make_reading(), make_reading(timestamp=None)]), warehouse
    )
    assert {row.date for row in spark.table("air.daily_stats").collect()} == {
        dt.date(2025, 11, 1),
        None,
    }
    transform.transform_scheduled(raw_table(warehouse).read(), warehouse)
    assert not other_session.catalog.tableExists("air.station_summary")


def test_failed_transform_preserves_enriched_table(spark, warehouse):
    readings = make_dataframe(
        spark,
        [make_reading(), make_reading(timestamp="noon"), make_reading(timestamp=None)],
    )
    assert transform.transform_scheduled(readings, warehouse).raw == transform.RawCheck(
        3, 1, 3
    )
    with pytest.raises(DataError, match="malformed"):
        transform.transform_standard(readings.limit(2), warehouse, strict=True)
    with pytest.raises(DataError, match="empty"):
        transform.transform_standard(readings.limit(0), warehouse)
    assert transform.enriched_table(warehouse).read().count() == 3


def test_scheduled_job_resumes_from_first_incomplete_stage(spark, warehouse, landing):
    with stopping(transform, "publish_views"):
        elt.run_scheduled(str(landing), warehouse)
    (landing / "three.csv").write_text(f"{HEADER}\n{make_csv_line('009', 0, '0')}")
    assert elt.run_scheduled(str(landing), warehouse).first() == (
        3,
        1,
        1,
        3,
        True,
        59.14,
    )
    assert elt.run_scheduled(str(landing), warehouse).first().analytics_count == 4
    assert "volts" in raw_table(warehouse).read().columns
    stations = spark.table("station_summary_scheduled").collect()
    assert sorted(row.station_id for row in stations) == ["007", "008", "009"]


@pytest.mark.parametrize(("error", "attempts"), [(OSError, 4), (DataError, 1)])
def test_stage_retries_three_times_except_on_data_error(
    warehouse, landing, monkeypatch, error, attempts
):
    calls = []

    def failing_load(*args, **kwargs):
        calls.append(args)
        raise error("unavailable")

    monkeypatch.setattr(load, "load_inferred", failing_load)
    with pytest.raises(error):
        elt.run_scheduled(str(landing), warehouse, retry_delay=0)
    assert len(calls) == attempts


def test_validation_detects_stale_enriched_table(spark, warehouse):
    raw = load.init_raw_table(warehouse)
    raw.append(make_dataframe(spark, [make_reading("A", 0, 1.0)]))
    transform.transform_scheduled(raw.read(), warehouse)
    assert validate.validate_layers(warehouse, strict=True).passed
    raw.append(make_dataframe(spark, [make_reading("A", 30)]))
    result = validate.validate_layers(warehouse)
    assert (result.raw_count, result.raw_pm25_nulls, result.analytics_count) == (
        2,
        1,
        1,
    )
    assert not result.passed
    with pytest.raises(DataError, match="differ"):
        validate.validate_layers(warehouse, strict=True)


def test_extract_overwrites_previous_output_and_round_trips(spark, warehouse):
    readings = make_dataframe(
        spark,
        [
            make_reading(' "A", b', 0, 0.1 + 0.2),
            make_reading("B", 30),
            make_reading(None, 31),
        ],
    )
    date_range = dt.date(2025, 11, 1), dt.date(2025, 11, 2)
    assert extract.write_extract(readings, warehouse) == extract.ExtractReport(
        3, *date_range, 2, 2, 3
    )
    assert extract.write_extract(readings, warehouse, "2025-11-01").rows == 1
    for invalid_date in ("2025-11-31", "20251101"):
        with pytest.raises(ValueError):
            extract.write_extract(readings, warehouse, invalid_date)
    load.load_declared(extract.extract_folder(warehouse), warehouse, strict=True)
    assert raw_table(warehouse).read().collect() == readings.take(1)


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_backfill_preserves_all_rows(spark, warehouse, after):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    with stopping(Location, "write_json", after=after):
        transform.backfill_column(table, "twice", col("id") * 2)
    assert table.read().count() == 3
    assert transform.backfill_column(table, "twice", col("id") * 2) is not after
    assert not transform.backfill_column(table, "twice", lit(0))
    assert sorted(spark.read.parquet(*table.folders()).collect()) == [
        (0, 0),
        (1, 2),
        (2, 4),
    ]


def test_cleansing_accounts_for_every_row(spark, awkward_dir, warehouse):
    network = Network(spark, awkward_dir)
    raw = network.readings
    profiles = network.type_profiles
    valid_table, quarantine_table = cleanse.quarantine_faults(
        raw, read_specs(network.measure_specs), warehouse
    )
    assert raw.exceptAll(
        valid_table.read().union(quarantine_table.read().drop("faults"))
    ).isEmpty()
    compared = cleanse.compare_with_profiles(raw, profiles, warehouse)
    assert (
        compared.count() + warehouse.table("unprofiled_readings").read().count()
        == raw.count()
    )
    with pytest.raises(DataError):
        cleanse.compare_with_profiles(raw, profiles, warehouse, strict=True)
