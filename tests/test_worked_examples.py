"""Tests for reports on small inputs, using hand-calculated results instead of the reference SQL."""

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException

from hazemill.analytics.summaries import STATION_SUMMARY
from hazemill.functions.clock import Period
from hazemill.operators.enrich import enrich
from hazemill.operators.profiles import join_profiles
from hazemill.plans.assurance import publish_assured_record
from hazemill.queries import analysis, quality
from hazemill.sources.datasets import Network
from hazemill.sources.specs import read_specs
from tests.networks import (
    HEADER,
    START,
    at,
    make_delivery,
    make_dataframe,
    make_csv_line,
    make_message,
    make_reading,
    write,
)

PM25_SPEC = {
    "measure_name": "pm25",
    "min_valid": 0.0,
    "max_valid": 500.0,
    "daily_limit": 25.0,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_fn, *args, **tables):
        return sorted(query_fn(spark, write(tmp_path, tables), *args).collect())

    return run_query


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_imputed_values_at_band_boundary_stay_in_same_band(spark, partitions):
    rows = [
        make_reading(str(v), h, v if h < 700 else None)
        for v in (35.4, 55.4)
        for h in range(720)
    ]
    readings_df = make_dataframe(spark, rows).repartition(partitions)
    assert [
        row.pct_unhealthy for row in STATION_SUMMARY.of_raw(readings_df).collect()
    ] == [0, 0]
    assert enrich(readings_df).select("pm25", "health_category").distinct().count() == 2


def test_nowcast_halves_weight_each_hour_when_pm25_changes_rapidly(run):
    rows = [
        make_reading("A", hour, pm25)
        for hour, pm25 in [(0, 8.0), (1, 10.0), (3, 40.0), (7, 5.0)]
    ]
    actual = [row[2:] for row in run(analysis.nowcast_pm25, raw_readings=rows)]
    steady_nowcast = (10 + 0.8 * 8) / 1.8
    rising_nowcast = (40 + 10 / 4 + 8 / 8) / (1 + 1 / 4 + 1 / 8)
    assert actual == [
        (1, None),
        (0.8, pytest.approx(steady_nowcast)),
        (0.5, pytest.approx(rising_nowcast)),
        (0.5, None),
    ]


def test_day_with_insufficient_coverage_breaks_exceedance_streak(run):
    days = [(18, 30.0), (24, 26.0), (17, 90.0), (18, 40.0), (24, 25.0)]
    rows = [
        make_reading("A", 24 * d + h, pm25)
        for d, (hours, pm25) in enumerate(days)
        for h in range(hours)
    ]
    actual = run(
        analysis.limit_exceedances, raw_readings=rows, measure_specs=[PM25_SPEC]
    )
    assert actual == [("A", "pm25", 4, 3, 40, 2)]


def test_map_grid_weights_stations_by_inverse_squared_distance(run):
    longitudes = {"A": 0.01, "B": -0.02}
    stations = [
        {"station_id": station_id, "latitude": 0.0, "longitude": lon}
        for station_id, lon in longitudes.items()
    ]
    rows = [make_reading("A", 0, 10.0), make_reading("B", 0, 60.0)]
    grid = {
        row[1:3]: row[3:]
        for row in run(analysis.pm25_map_grid, raw_readings=rows, stations=stations)
    }
    assert grid[0, 0] == (2, pytest.approx((4 * 10 + 60) / 5))
    assert grid[0, -2] == (1, pytest.approx(60)) and (0, 2) not in grid


def test_feed_latency_deduplicates_messages(run):
    delays = [(1, 0.5), (1, 0.5), (2, 3), (3, -0.5)]
    [row] = run(
        quality.feed_latency,
        live_readings=[make_message(n, delay=hours) for n, hours in delays],
    )
    assert (row.messages, row.copies, row.late, row.early) == (3, 1, 1, 1)


def test_imputation_error_uses_leave_one_out_mean(run):
    rows = [
        make_reading("A", hour, pm25)
        for hour, pm25 in enumerate([2.0, 4.0, 18.0, None])
    ]
    actual = run(
        quality.imputation_error, raw_readings=[*rows, make_reading("ALONE", 0, 1.0)]
    )
    assert actual == [("A", 3, (9 + 6 + 15) / 3, pytest.approx(100 / 3))]


def test_misdated_extract_is_reported_without_extending_period(run):
    deliveries = [
        make_delivery("late", 31, ""),
        make_delivery("old", 0, "") | {"extract_date": dt.date(1970, 1, 1)},
    ]
    tables = {
        "extract_files": deliveries,
        "stations": [{"station_id": "A", "district_id": 1}],
    }
    actual = run(quality.delivery_timeliness, Period(START.date(), 2), **tables)
    assert [row.status for row in actual] == ["late", "late", "missing"]
    assert actual[1].hours_late == 1


def test_feed_is_reconciled_against_latest_extract(run):
    latest_lines = [
        make_csv_line("A", 1, "10"),
        make_csv_line("A", 2, "10"),
        make_csv_line("A", 3, "NA"),
        make_csv_line("A", 4, "10"),
    ]
    deliveries = [
        make_delivery("z", 30, f"{HEADER}\n{make_csv_line('A', 0)}"),
        make_delivery("a", 31, "\n".join([HEADER, *latest_lines])),
    ]
    feed_readings = enumerate([(0, 10.0), (1, 10.0), (2, 10.0), (2, 20.0), (3, 7.0)])
    messages = [
        make_message(message_id, "A", hour, pm25)
        for message_id, (hour, pm25) in feed_readings
    ]
    actual = run(
        quality.feed_extract_reconciliation,
        live_readings=messages,
        extract_files=deliveries,
    )
    assert actual == [("A", START.date(), 1, 1, 1, 2, 2)]


def test_assured_record_withholds_invalid_values_imputes_gaps_and_sets_flags(
    spark, tmp_path, warehouse
):
    values = [
        (0, 1.0),
        (0, 1.0),
        (0, 3.0),
        (0, -999.0),
        *((h, 50.0) for h in range(1, 7)),
        (7, 16.0),
    ]
    tables = {
        "raw_readings": [
            make_reading("A", hour, pm25) for hour, pm25 in [*values, (15, 0.0)]
        ],
        "stations": [{"station_id": "A"}],
        "measure_specs": [PM25_SPEC],
    }
    network = Network(spark, write(tmp_path, tables))
    inputs = network.readings, network.stations, read_specs(network.measure_specs)
    result = publish_assured_record(*inputs, Period(START.date(), 1), warehouse)
    hourly_pm25 = [row.pm25 for row in sorted(result.record.read().collect())]
    assert hourly_pm25 == [2, 4, 6, 8, 10, 12, 14, 16, *[6] * 7, 0, *[6] * 8]
    hours_by_flag = {
        flag: hours
        for (measure, flag), hours in result.hours.items()
        if measure == "pm25"
    }
    assert hours_by_flag == {"measured": 3, "interpolated": 6, "station_mean": 15}
    assert result.hours["o3", "missing"] == 24
    assert sorted(result.withheld.read().collect()) == [
        ("A", at(0), "pm25", -999, "implausible"),
        *(("A", at(hour), "pm25", 50, "stuck") for hour in range(1, 7)),
    ]


def test_strict_profile_join_raises_for_unknown_station_type(spark, awkward_dir):
    readings_df = make_dataframe(spark, [make_reading(station_type="harbour")])
    profiles_df = Network(spark, awkward_dir).type_profiles
    assert join_profiles(readings_df, profiles_df).first().base_pm25 is None
    with pytest.raises(
        SparkRuntimeException, match="no profile for station type harbour"
    ):
        join_profiles(readings_df, profiles_df, strict=True).collect()
