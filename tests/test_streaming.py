"""Tests for the streaming jobs: state across batches, out-of-order input and crash recovery."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazemill.queries.sql import build_statement
from hazemill.schema import MESSAGES_SCHEMA, STATIONS_SCHEMA
from hazemill.sources.datasets import Network
from hazemill.storage.files import Location
from hazemill.storage.ledger import MessageLedger
from hazemill.streaming.districts import Advisories, RollingLevels
from hazemill.streaming.ingest import ExtractIngest, LiveEnrichment
from hazemill.streaming.job import TableJob
from hazemill.streaming.stations import (
    HourlyStats,
    SilenceAlerts,
    StationStatus,
    StationSummary,
)
from tests import networks
from tests.compare import assert_same_rows, run_sql
from tests.faults import stopping
from tests.networks import HEADER, at, make_dataframe, make_csv_line, make_message

JOBS = {
    "stream_enrich": (LiveEnrichment, "readings"),
    "stream_hourly_stats": (HourlyStats,),
    "stream_station_status": (StationStatus,),
    "stream_station_summary": (StationSummary,),
    "stream_silence_alerts": (SilenceAlerts,),
    "stream_district_rolling": (RollingLevels, "stations"),
    "stream_advisories": (Advisories, "stations"),
}


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def write_message_file(landing_dir: Path, messages: list[dict]) -> str:
    """Write a Parquet file of messages, setting its mtime so it is read after existing files."""
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        networks.table(messages, MESSAGES_SCHEMA), landing_dir / f"{file_index}.parquet"
    )
    os.utime(landing_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1))
    return str(landing_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql_with_out_of_order_input_and_crashes(
    spark, awkward_dir, warehouse, landing, name
):
    job_class, *input_names = JOBS[name]
    messages = networks.make_edge_case_network()["live_readings"]
    random.Random(1).shuffle(messages)
    for batch in (messages[:30], messages[30:200], messages[150:], messages[:5]):
        write_message_file(landing, batch)

    def run_job():
        input_dfs = (
            getattr(Network(spark, awkward_dir), table) for table in input_names
        )
        return job_class(warehouse, *input_dfs).catch_up(
            str(landing), files_per_batch=1
        )

    with stopping(job_class, "absorb", call=2, after=True):
        run_job()
    if issubclass(job_class, TableJob):
        for after in (False, True):
            with stopping(Location, "write_json", after=after):
                run_job()
    assert_same_rows(run_job().toArrow(), run_sql(build_statement(name), awkward_dir))


def test_late_and_invalid_messages_are_quarantined_once(warehouse, landing):
    messages = [
        make_message(1, "A", 0, 60.0, delay=2),
        make_message(2, "A", 0, 1.0, delay=2.001),
        make_message(3, None),
        make_message(4, timestamp="noon"),
    ]
    job = HourlyStats(warehouse)
    for _ in range(2):
        assert job.catch_up(write_message_file(landing, messages)).collect() == [
            ("A", at(0), 1, 60, 60, 1)
        ]
    quarantined = sorted(job.diverted().select("message_id", "reason").collect())
    assert quarantined == [(2, "late"), (3, "no station"), (4, "no real time")]


def test_silence_alert_is_opened_closed_and_corrected_by_late_data(warehouse, landing):
    def process_events(*events):
        messages = [
            make_message(hours, station, hours, delay=0) for station, hours in events
        ]
        return sorted(
            SilenceAlerts(warehouse)
            .catch_up(write_message_file(landing, messages))
            .collect()
        )

    assert process_events(("A", 22), (None, 25)) == []
    assert process_events((None, 26)) == [("A", at(22), None)]
    assert process_events(("A", 27)) == [("A", at(22), at(27))]
    assert process_events(("A", 24)) == []
    assert process_events(("A", -50)) == [("A", at(-50), at(22))]


def test_late_message_merges_two_advisories(spark, warehouse, landing):
    stations_df = make_dataframe(
        spark,
        [{"station_id": name, "district_id": 1} for name in "AB"],
        STATIONS_SCHEMA,
    )

    def process_events(*events):
        messages = [
            make_message(hours, station, hours, 60.0 + hours)
            for station, hours in events
        ]
        return sorted(
            Advisories(warehouse, stations_df)
            .catch_up(write_message_file(landing, messages))
            .collect()
        )

    long_episode = [("A", hours) for hours in range(10, 71, 3)]
    first = (1, at(1), at(1), 1, 1, 61)
    second = (1, at(10), at(70), 21, 1, 130)
    assert process_events(("A", 1), *long_episode, ("B", 76)) == [
        first,
        second,
        (1, at(76), at(76), 1, 1, 136),
    ]
    assert process_events(("A", 73), ("UNLISTED", 4)) == [
        first,
        (1, at(10), at(76), 23, 2, 136),
    ]


def test_lost_checkpoint_raises_instead_of_skipping_new_files(warehouse, landing):
    for message_id in range(2):
        StationSummary(warehouse).catch_up(
            write_message_file(landing, [make_message(message_id)])
        )
    restarted_job = StationSummary(warehouse)
    restarted_job.name = "another_checkpoint"
    with pytest.raises(StreamingQueryException, match="ahead of its stream"):
        restarted_job.catch_up(write_message_file(landing, [make_message(2)]))


def test_each_extract_is_ingested_once(warehouse, landing):
    (landing / "a.csv").write_text(
        f"{HEADER}\n{make_csv_line()}\n{make_csv_line()}\nshort"
    )
    (landing / "b.csv").write_text(f"{HEADER}\n{make_csv_line('B')}")
    (landing / "empty.csv").write_text("")
    with stopping(ExtractIngest, "absorb", after=True):
        ExtractIngest(warehouse).catch_up(str(landing), files_per_batch=2)
    ExtractIngest(warehouse).catch_up(str(landing))
    (landing / "old.csv").write_text(f"{HEADER}\n{make_csv_line()}")
    os.utime(landing / "old.csv", (1, 1))
    job = ExtractIngest(warehouse)
    file_names = sorted(row.file_name for row in job.catch_up(str(landing)).collect())
    assert file_names == ["a.csv", "a.csv", "b.csv", "old.csv"]
    assert sorted(row[:2] for row in job.rejects().collect()) == [
        ("a.csv", "line"),
        ("empty.csv", "file"),
    ]


def test_deduplication_reads_only_batches_that_may_contain_duplicates(
    spark, warehouse, monkeypatch
):
    ledger = MessageLedger(warehouse, "ledger", "pm25 double")
    scanned_batches = []
    original_read = ledger.read
    monkeypatch.setattr(
        ledger,
        "read",
        lambda batches: scanned_batches.extend(batches) or original_read(batches),
    )

    def ingest_batch(batch_id, message_ids):
        scanned_batches.clear()
        messages_df = make_dataframe(
            spark,
            [make_message(n, "A", n * 0.19) for n in message_ids],
            MESSAGES_SCHEMA,
        ).coalesce(1)
        new_df, _ = ledger.admit(messages_df, batch_id)
        return new_df, sorted(set(scanned_batches) - {batch_id})

    ingest_batch(0, range(5))
    for batch_id in range(1, 30):
        assert ingest_batch(batch_id, range(4 * batch_id, 4 * batch_id + 5))[1] == [
            batch_id - 1
        ]
    new_df, earlier_batches = ingest_batch(30, [1000, 10])
    assert (new_df.collect(), earlier_batches) == ([(1000, None)], [2])
    assert original_read().count() == 122


def test_batch_rewrites_only_affected_hourly_partitions(warehouse, landing):
    job = HourlyStats(warehouse)
    job.catch_up(
        write_message_file(
            landing, [make_message(hour, "A", hour, 1.0) for hour in range(5)]
        )
    )
    version = job.table.version()
    assert (
        job.catch_up(
            write_message_file(landing, [make_message(9, "A", 4.5, 3.0)])
        ).count()
        == 5
    )
    assert len(job.table.changed_since(version)) == 1
