"""Tests that feed/extract reconciliation compares value sets exactly with low shuffle volume."""

from itertools import combinations_with_replacement, product

import pytest

from hazemill.analytics.arrivals import feed_extract_reconciliation
from hazemill.schema import DELIVERIES_SCHEMA, MESSAGES_SCHEMA
from hazemill.session import BROADCAST_BYTES
from tests.costs import measuring
from tests.networks import (
    HEADER,
    START,
    make_delivery,
    make_dataframe,
    make_csv_line,
    make_message,
)


def reconcile(spark, messages: list[dict], lines: list[str]) -> list:
    deliveries_df = make_dataframe(
        spark, [make_delivery("a", 30, "\n".join([HEADER, *lines]))], DELIVERIES_SCHEMA
    )
    return sorted(
        feed_extract_reconciliation(
            make_dataframe(spark, messages, MESSAGES_SCHEMA), deliveries_df
        ).collect()
    )


def test_readings_are_not_shuffled_per_measure(spark):
    hours = [n / 50 for n in range(1000)]
    messages = [make_message(n, "A", hour, 10.0) for n, hour in enumerate(hours)]
    with measuring(spark) as metrics:
        actual = reconcile(
            spark, messages, [make_csv_line("A", hour) for hour in hours]
        )
    assert actual == [("A", START.date(), 0, 0, 0, 1000, 0)]
    assert 0 < metrics["rows_shuffled"] < 2.1 * len(hours)


def test_repeated_timestamp_does_not_cause_shuffle_skew(spark):
    messages = [make_message(n, "A", 0, float(n)) for n in range(5000)]
    with measuring(spark) as metrics:
        assert reconcile(spark, messages, [make_csv_line("A", 0)]) == [
            ("A", START.date(), 0, 0, 1, 0, 0)
        ]
    assert 0 < metrics["rows_shuffled"] < len(messages) / 10


@pytest.mark.parametrize("limit", [0, BROADCAST_BYTES.default])
def test_reconciles_all_pairs_of_small_value_sets(spark, configure, limit):
    configure(BROADCAST_BYTES.key, limit)
    values = [None, 1.0, 2.0, 3.0, 4.0]
    combos = [
        combo for n in range(4) for combo in combinations_with_replacement(values, n)
    ]
    messages, lines, expected = [], [], []
    for index, (feed_values, extract_values) in enumerate(product(combos, repeat=2)):
        station = f"S{index:04}"
        messages += [
            make_message(3 * index + n, station, 1, value)
            for n, value in enumerate(feed_values)
        ]
        lines += [
            make_csv_line(station, 0),
            *(make_csv_line(station, 1, value or "NA") for value in extract_values),
        ]
        feed_set = set(feed_values) - {None}
        extract_set = set(extract_values) - {None}
        in_both = bool(feed_values and extract_values)
        has_conflict = bool(feed_set and extract_set and feed_set != extract_set)
        # The reading at hour 0 appears only in the extracts.
        unmatched_counts = (
            bool(feed_values) - in_both,
            bool(extract_values) - in_both + 1,
        )
        is_recoverable = bool(feed_set and not extract_set)
        expected.append(
            (
                station,
                START.date(),
                *unmatched_counts,
                has_conflict,
                in_both - has_conflict,
                is_recoverable,
            )
        )
    assert reconcile(spark, messages, lines) == expected


def test_handles_special_floats_and_null_keys(spark):
    # Synthetic edge cases: negative zero, NaN, a null station and a null timestamp.
    messages = [
        make_message(1, "A", 0, -0.0),
        make_message(2, "A", 1, float("nan")),
        make_message(3, "A", 1, 10.0),
        make_message(4, "A", 2, 10.0, humidity=61.0),
        make_message(5, None, 0, 1.0),
        make_message(6, "A", 0, 1.0, timestamp=None),
    ]
    lines = [
        make_csv_line("A", 0, "0"),
        make_csv_line("A", 1),
        make_csv_line("A", 2),
        make_csv_line(""),
    ]
    assert reconcile(spark, messages * 2, lines) == [("A", START.date(), 0, 0, 2, 1, 0)]
    assert reconcile(spark, [], []) == []
