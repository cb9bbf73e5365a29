"""Tests for the scoring rules and summaries against hand-calculated values."""

import contextlib
import datetime as dt
import itertools

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence

from hazemill.analytics import dashboard, quality, summaries
from hazemill.functions import aqi, clock
from hazemill.functions.numeric import rounded
from hazemill.operators.enrich import enrich
from hazemill.operators.readings import parse_timestamps
from hazemill.rules import AQI_CURVE, BANDS, SCHEDULED_RULES, STANDARD_RULES
from hazemill.sources.datasets import Network
from tests.compare import assert_same_rows
from tests.networks import (
    INVALID_TIMESTAMPS,
    EDGE_CASE_TIMESTAMPS,
    make_dataframe,
    make_reading,
)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        ("A", "urban", 7, 6.0, 10.0, 20.0, 30.0),
        ("A", "urban", 8, None, None, None, 50.0),
        ("A", "urban", 31, 84.8, 30.0, 40.0, None),
        ("B", "industrial", 7, 400.4, 100.0, 50.0, 40.0),
        ("B", "industrial", 8, 21.36, 100.0, None, 40.0),
        ("C", "background", 7, None, 5.0, 10.0, 20.0),
    ]
    field_names = ("station_id", "station_type", "hours", "pm25", "pm10", "no2", "o3")
    return make_dataframe(
        spark, [make_reading(**dict(zip(field_names, row))) for row in rows]
    )


def columns(df) -> dict[str, list]:
    return df.orderBy(df.columns[:3]).toArrow().to_pydict()


def test_standard_rules_score_imputed_value(readings):
    actual = columns(enrich(readings, STANDARD_RULES))
    assert actual["pm25"] == pytest.approx([6, 45.4, 84.8, 400.4, 21.36, None])
    assert (actual["pm10"][1], actual["no2"][1], actual["o3"][2]) == (20, 30, 40)
    assert actual["aqi"] == pytest.approx([25, 125, 165.47, 400, 70, None], abs=0.005)
    assert actual["health_category"] == [BANDS[i].label for i in (0, 2, 3, 5, 1, 5)]
    assert actual["health_color"] == [
        "#00E400",
        "#FF7E00",
        "#FF0000",
        "#7E0023",
        "#FFFF00",
        "#7E0023",
    ]
    assert actual["day_of_week"] == [6, 6, 0, 6, 6, 6]


def test_scheduled_rules_score_missing_value_as_zero(readings):
    actual = columns(enrich(readings, SCHEDULED_RULES))
    assert actual["pm25"] == pytest.approx([6, 45.4, 84.8, 400.4, 21.36, None])
    assert (actual["pm10"][1], actual["no2"][1], actual["o3"][2]) == (None, 30, None)
    assert actual["aqi"] == pytest.approx([25, 0, 165.47, 450, 70, 0], abs=0.005)
    assert actual["health_category"] == [BANDS[i].label for i in (0, 0, 3, 5, 1, 0)]


def test_only_scheduled_station_summary_counts_hazardous_as_unhealthy(readings):
    assert sorted(summaries.STATION_SUMMARY.of_raw(readings).collect()) == [
        ("A", "urban", 45.4, 105.16, 165.47, 3, 33.3, 33.3),
        ("B", "industrial", 210.88, 235, 400, 2, 0, 0),
        ("C", "background", None, None, None, 1, 0, 0),
    ]
    assert sorted(summaries.STATION_SUMMARY_SCHEDULED.of_raw(readings).collect()) == [
        ("A", "urban", 45.4, 63.5, 165, 66.7, 33.3),
        ("B", "industrial", 210.9, 260, 450, 0, 50),
        ("C", "background", None, 0, 0, 100, 0),
    ]


def test_network_summary_and_null_audit(readings):
    expected = (6, 2, 3, 111.59, 400.4, 157.09, 400, 16.7, 16.7, 50)
    assert summaries.network_summary(readings).first() == expected
    assert summaries.station_day_summaries(enrich(readings))[1].first() == expected
    assert quality.null_audit(readings).first() == (6, 2, 2, 1, 4, 3, 4, True)


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, SCHEDULED_RULES], ids=lambda rules: rules.name
)
def test_band_upper_bounds_are_inclusive(spark, rules):
    upper_bounds = [pm25 for pm25, _ in AQI_CURVE[1:-1]]
    values = [-6.0, 0.0, *upper_bounds, *(bound + 0.01 for bound in upper_bounds)]
    actual = columns(
        enrich(
            make_dataframe(
                spark, [make_reading("A", *pair) for pair in enumerate(values)]
            ),
            rules,
        )
    )
    labels = [band.label for band in BANDS]
    assert actual["aqi"][:7] == [-25, 0, 50, 100, 150, 200, 300]
    assert actual["health_category"] == ["Good", "Good", *labels[:-1], *labels[1:]]


@pytest.mark.parametrize(
    ("rules", "filled"), [(STANDARD_RULES, 10), (SCHEDULED_RULES, None)]
)
def test_imputation_with_null_station_id(spark, rules, filled):
    df = make_dataframe(spark, [make_reading(None, 0, 10.0), make_reading(None, 1)])
    assert columns(enrich(df, rules))["pm25"] == [10, filled]


def test_null_aqi_label_is_configurable(spark):
    null_aqi_df = spark.sql("select double(null) as aqi")
    labels_df = null_aqi_df.select(
        aqi.health_category(), aqi.health_category(unscored="Unknown")
    )
    assert labels_df.first() == ("Hazardous", "Unknown")


@pytest.mark.parametrize(
    "view",
    summaries.STANDARD_VIEWS + summaries.SCHEDULED_VIEWS,
    ids=lambda view: view.name,
)
def test_aggregate_imputation_matches_row_imputation_after_repartition(
    spark, awkward_dir, view
):
    raw_df = Network(spark, awkward_dir).readings
    results = [
        view.of_raw(raw_df.repartition(7)),
        view.of_enriched(enrich(raw_df, view.rules)),
    ]
    results = [result.toArrow() for result in results]
    assert_same_rows(*results)
    if view.ordered:
        assert all(
            result["hour"].to_pylist() == [*range(24), None] for result in results
        )


def test_rounds_half_away_from_zero(spark):
    expressions = ["1.005D", "-1.005D", "2.675D", "1.0049D", "(1.00D + 1.01D) / 2"]
    actual = spark.range(1).select(*(rounded(expr, 2) for expr in expressions)).first()
    assert actual == (1.01, -1.01, 2.68, 1.0, 1.01)


def test_parses_only_valid_timestamps_without_timezone_shift(spark):
    raw_df = make_dataframe(
        spark,
        [
            make_reading(timestamp=text)
            for text in INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS
        ],
    )
    parsed_df = parse_timestamps(raw_df).withColumn("hour_number", clock.hour_number())
    actual = parsed_df.select(
        "timestamp", clock.hour_start(), clock.epoch_hour_to_date()
    ).collect()
    expected = [
        (ts, ts.replace(minute=0, second=0), ts.date())
        for ts in map(dt.datetime.fromisoformat, EDGE_CASE_TIMESTAMPS)
    ]
    assert actual == [(None, None, None)] * len(INVALID_TIMESTAMPS) + expected


def test_rejects_malformed_hourly_timestamps(spark):
    fields = ["1", "01", "11", "24", "31", "001", " 1", "1 ", "+1", "1:1", ""]
    parts = (
        ["2025-", "20251-", "202-", "2 25-"],
        fields,
        "- :",
        fields,
        [" ", "T", " T"],
        fields,
    )
    candidates = ["".join(combo) + ":00:00" for combo in itertools.product(*parts)]
    expected = set()
    for text in candidates:
        with contextlib.suppress(ValueError):
            expected |= {text} & {str(dt.datetime.fromisoformat(text))}
    valid_df = spark.createDataFrame(pa.table({"text": candidates})).filter(
        clock.parse_timestamp("text").isNotNull()
    )
    assert {row.text for row in valid_df.collect()} == expected


def test_kpi_cards_and_station_report_are_formatted_for_display(spark, readings):
    replicated_df = readings.withColumn("copy", explode(sequence(lit(1), lit(200))))
    assert {
        row.metric: row.display for row in dashboard.kpi_cards(replicated_df).collect()
    } == {
        "total_records": "1,200",
        "total_stations": "3",
        "avg_pm25": "111.6",
        "avg_aqi": "157.1",
        "pct_good": "16.7%",
        "pct_unhealthy": "50.0%",
    }
    report = dashboard.station_report(
        readings.union(make_dataframe(spark, [make_reading(None)]))
    ).collect()
    assert report[0] == ("A", "Urban", 45.4, 105.2, 165, "33.3%", "33.3%")
    assert [row.station_id for row in report] == ["A", "B", "C", None]


def test_period_requires_at_least_one_day():
    with pytest.raises(ValueError, match="at least one day"):
        clock.Period(dt.date(2025, 11, 1), 0)
