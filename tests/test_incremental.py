"""Test that incremental merge jobs are order-independent, idempotent and safe to restart."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hazemill.errors import DataError
from hazemill.operators.joins import Lookup
from hazemill.plans import elt, raw, transform, validate
from hazemill.plans.corrections import CorrectedReadings, restated_days
from hazemill.plans.deliveries import DeliveredReadings
from hazemill.plans.refresh import DailyMetrics
from hazemill.queries.sql import build_statement
from hazemill.rules import SCHEDULED_RULES, STANDARD_RULES
from hazemill.schema import CORRECTIONS_SCHEMA, DELIVERIES_SCHEMA, MESSAGES_SCHEMA
from hazemill.sources import extracts
from hazemill.sources.datasets import Network
from hazemill.sources.landing import split_by_arrival
from hazemill.storage.files import Location
from hazemill.storage.tables import Table
from tests.compare import assert_same_rows, run_sql
from tests.costs import measuring
from tests.faults import stopping
from tests.networks import (
    HEADER,
    at,
    make_delivery,
    make_dataframe,
    make_csv_line,
    make_message,
    make_reading,
)


def test_deliveries_tolerate_out_of_order_input_failure_and_replay(
    spark, awkward_dir, warehouse
):
    network = Network(spark, awkward_dir)
    early_df = network.deliveries.filter("file_name < 'p'")
    late_df = network.deliveries.filter("file_name > 'e'")
    job = DeliveredReadings(warehouse, network.readings)
    with stopping(job.table, "_commit"):
        job.apply(late_df)
    job = DeliveredReadings(warehouse, network.readings)
    for batch_df in (late_df, early_df, early_df):
        job.apply(batch_df)
    assert_same_rows(
        job.read().toArrow(), run_sql(build_statement("extract_upsert"), awkward_dir)
    )
    rejected_df = extracts.select_rejected(
        extracts.parse_deliveries(network.deliveries)
    )
    assert job.rejects.read().count() == rejected_df.count() + 3


def test_corrections_tolerate_out_of_order_input_failure_and_replay(
    spark, awkward_dir, warehouse
):
    network = Network(spark, awkward_dir)
    job = CorrectedReadings(warehouse, network.readings)
    early_df, middle_df, late_df = split_by_arrival(network.corrections, "issued_at", 3)
    job.apply(late_df)
    with stopping(Location, "write_json", after=True):
        job.apply(early_df)
    for batch_df in (early_df, middle_df, late_df):
        job.apply(batch_df)
    assert_same_rows(
        job.read().toArrow(), run_sql(build_statement("corrections_merge"), awkward_dir)
    )


def test_older_correction_does_not_undo_delete(spark, warehouse):
    job = CorrectedReadings(
        warehouse, make_dataframe(spark, [make_reading("A", 0, 1.0)] * 2)
    )
    for correction_id, hours, is_delete in ((1, 50, True), (2, 40, False)):
        metadata = {
            "correction_id": correction_id,
            "issued_at": at(hours),
            "is_delete": is_delete,
        }
        job.apply(
            make_dataframe(
                spark, [make_reading("A", 0, 2.0) | metadata], CORRECTIONS_SCHEMA
            )
        )
    assert job.read().isEmpty()


def test_new_reading_updates_previously_imputed_value(spark, warehouse):
    job = DailyMetrics(warehouse)
    job.start_from(
        make_dataframe(
            spark,
            [
                make_reading("A", 0),
                make_reading("A", 24, 10.0),
                make_reading("B", 0, 5.0),
            ],
        )
    )
    job.add(
        make_dataframe(spark, [make_message(1, "A", 48, 110.0)] * 2, MESSAGES_SCHEMA)
    )
    daily_df = (
        job.read().orderBy("station_id", "date").select("avg_pm25", "unhealthy_hours")
    )
    assert daily_df.collect() == [(60, 1), (10, 0), (110, 1), (5, 0)]


@pytest.mark.parametrize("after", [False, True])
def test_daily_metrics_count_messages_exactly_once_across_failed_runs(
    spark, awkward_dir, warehouse, after
):
    network = Network(spark, awkward_dir)
    job = DailyMetrics(warehouse)
    early_df, late_df = split_by_arrival(network.messages, "received_at")
    job.start_from(network.readings)
    with stopping(Table, "rewrite", after=after):
        job.add(late_df)
    for batch_df in (early_df, late_df, early_df):
        job.add(batch_df)
    assert_same_rows(
        job.read().toArrow(),
        run_sql(build_statement("daily_stats_refresh"), awkward_dir),
    )


def test_refresh_does_not_rewrite_old_partitions_without_gaps(spark, warehouse):
    job = DailyMetrics(warehouse)
    job.start_from(
        make_dataframe(
            spark,
            [
                make_reading("A", 0),
                make_reading("A", 24, 10.0),
                make_reading("B", 0, 5.0),
            ],
        )
    )
    folder = Path(job.table.folder.uri.removeprefix("file:"))
    files_before = set(folder.rglob("*.parquet"))
    job.add(
        make_dataframe(
            spark,
            [make_message(1, "A", 48, 110.0), make_message(2, "B", 48, 1.0)],
            MESSAGES_SCHEMA,
        )
    )
    files_after = set(folder.rglob("*.parquet"))
    assert files_before < files_after
    written_partitions = {file.parents[1].name for file in files_after - files_before}
    assert written_partitions == {
        "shelf=2025-11-01_filled",
        "shelf=2025-11-03_measured",
    }


def test_prefilters_readings_when_corrections_are_too_large_to_broadcast(
    spark, sample_dir, warehouse, as_if_huge, monkeypatch
):
    network = Network(spark, sample_dir)
    original_attach = Lookup.attach
    join_input_counts = []

    def count_and_attach(lookup, df, *args):
        join_input_counts.append(df.count())
        return original_attach(lookup, df, *args)

    monkeypatch.setattr(Lookup, "attach", count_and_attach)
    CorrectedReadings(warehouse, network.readings).apply(network.corrections)
    actual = restated_days(network.readings, network.corrections).toArrow()
    assert_same_rows(actual, run_sql(build_statement("restated_days"), sample_dir))
    matched_df = network.readings.join(
        network.corrections, ["station_id", "timestamp"], "left_semi"
    )
    assert (
        len(join_input_counts) == 2
        and max(join_input_counts) < matched_df.count() + network.readings.count() / 100
    )


def test_incremental_elt_tolerates_out_of_order_sources_and_failures(
    spark, awkward_dir, warehouse
):
    network = Network(spark, awkward_dir)
    early_df, late_df = split_by_arrival(network.messages, "received_at")
    elt.run_incremental(warehouse, network.readings, corrections=network.corrections)
    assert raw.raw_table(warehouse).read().count() == network.readings.count()
    with stopping(CorrectedReadings, "apply"):
        elt.run_incremental(warehouse, deliveries=network.deliveries)
    for after in (False, True):
        with stopping(Table, "append", after=after):
            elt.run_incremental(warehouse, messages=late_df)
    enriched_df = elt.run_incremental(
        warehouse, network.readings, early_df.union(late_df)
    )
    assert_same_rows(
        enriched_df.toArrow(), run_sql(build_statement("elt_incremental"), awkward_dir)
    )
    assert (
        sum(row.measurements for row in spark.table("hourly_patterns").collect())
        == enriched_df.count()
    )


def test_date_partitioned_readings_are_enriched_without_extra_shuffle(
    spark, warehouse, monkeypatch, capsys
):
    history_df = make_dataframe(
        spark, [make_reading("A", 24 * day, 1.0) for day in range(20)]
    )
    raw.ensure_partitioned_raw_table(warehouse, history_df)
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer, path, *args, **options):
        writer._df.explain()
        plans[Path(path).name] = capsys.readouterr().out
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    enriched_df = elt.run_incremental(warehouse)
    assert sorted(row.date for row in enriched_df.collect()) == [
        at(24 * n).date() for n in range(20)
    ]
    assert "hashpartitioning" not in plans["enriched_readings"]
    # Only the corrections branch of the union may be shuffled.
    assert not re.search(r"(?s)hashpartitioning.*Union", plans["corrected_readings"])


def test_incremental_run_scans_readings_for_enrichment_but_not_for_counts(
    spark, warehouse
):
    history = [make_reading("A", n / 10, 1.0) for n in range(500)]
    elt.run_incremental(warehouse, make_dataframe(spark, history))
    with measuring(spark) as metrics:
        elt.run_incremental(warehouse)
    assert 2 * len(history) <= metrics["rows_read"] < 2.1 * len(history)
    assert spark.conf.get("spark.sql.sources.useV1SourceList", None) is None


@pytest.mark.parametrize("rules", [STANDARD_RULES, SCHEDULED_RULES])
def test_metadata_counts_match_full_scan(spark, awkward_dir, warehouse, rules):
    network = Network(spark, awkward_dir)
    # Synthetic invalid rows: one with a NaN value and two that are entirely null.
    invalid_rows = [
        make_reading("A", 0, float("nan")),
        *[dict.fromkeys(make_reading())] * 2,
    ]
    job = CorrectedReadings(
        warehouse, network.readings.union(make_dataframe(spark, invalid_rows))
    )
    job.apply(network.corrections)
    assert not job.table.read().filter("is_delete").isEmpty()
    transform.store_enriched(job.read(), warehouse, rules)
    metadata_report, scan_report = (
        validate.validate_layers(warehouse, True, source)
        for source in (job, job.read())
    )
    assert repr(metadata_report) == repr(scan_report)
    assert_same_rows(metadata_report.by_date.toArrow(), scan_report.by_date.toArrow())


def test_metadata_counts_detect_missing_file(spark, warehouse):
    elt.run_incremental(
        warehouse,
        make_dataframe(spark, [make_reading("A", 0, 1.0), make_reading("A", 24)]),
    )
    folder = Path(
        transform.enriched_table(warehouse).folders()[0].removeprefix("file:")
    )
    next(folder.glob("part-*")).unlink()
    corrected = CorrectedReadings(warehouse, raw.raw_table(warehouse))
    with pytest.raises(
        DataError, match="raw_count=2, raw_pm25_nulls=1, analytics_count=1"
    ):
        validate.validate_layers(warehouse, strict=True, source=corrected)


def test_incoming_data_is_not_rescanned_for_partition_dates_or_rejects(
    spark, warehouse
):
    # The last three lines are deliberately invalid.
    lines = [
        HEADER,
        *(make_csv_line("A", n / 10) for n in range(400)),
        HEADER,
        "torn",
        make_csv_line(""),
    ]
    job = DeliveredReadings(warehouse)
    with measuring(spark) as metrics:
        job.apply(
            make_dataframe(
                spark, [make_delivery("a", 50, "\n".join(lines))], DELIVERIES_SCHEMA
            )
        )
    assert metrics["rows_read"] <= 3 * len(lines)
    assert (job.read().count(), job.rejects.read().count()) == (400, 3)
    messages = [make_message(n, "B", 48 + n / 10, 1.0) for n in range(100)]
    with measuring(spark) as metrics:
        raw.append_messages(
            warehouse, make_dataframe(spark, messages * 2, MESSAGES_SCHEMA)
        )
    assert metrics["rows_read"] == len(messages)
