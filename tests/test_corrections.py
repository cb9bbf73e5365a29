"""Test that applying corrections scans each reading once, with or without a broadcast join."""

from collections import Counter

import pytest

from hazemill.plans.corrections import CorrectedReadings
from hazemill.schema import CORRECTIONS_SCHEMA
from hazemill.session import BROADCAST_BYTES
from tests.costs import measuring
from tests.faults import stopping
from tests.networks import at, make_dataframe, make_reading


def make_correction(correction_id: int, row: dict, is_delete: bool = False) -> dict:
    return row | {
        "correction_id": correction_id,
        "issued_at": at(100 + correction_id),
        "is_delete": is_delete,
    }


def collect_row_counts(job: CorrectedReadings) -> Counter:
    return Counter(job.read().select("station_id", "pm25", "correction_id").collect())


@pytest.mark.parametrize("limit", [0, BROADCAST_BYTES.default])
def test_apply_scans_each_reading_once(spark, warehouse, configure, limit):
    configure(BROADCAST_BYTES.key, limit)
    # Split the day across several tasks, as in production. One task would write only one file.
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    readings = [make_reading("A", n / 50, 1.0) for n in range(1000)]
    raw_table = warehouse.table("readings")
    raw_table.replace(make_dataframe(spark, readings).repartition(4))
    job = CorrectedReadings(warehouse, raw_table)
    for correction_id in (1, 2):
        with measuring(spark) as metrics:
            job.apply(
                make_dataframe(
                    spark,
                    [
                        make_correction(
                            correction_id, make_reading("A", correction_id, 2.0)
                        )
                    ],
                    CORRECTIONS_SCHEMA,
                )
            )
        assert len(readings) <= metrics["rows_read"] < 1.1 * len(readings)
    assert collect_row_counts(job) == {
        ("A", 1.0, None): 998,
        ("A", 2.0, 1): 1,
        ("A", 2.0, 2): 1,
    }


def test_handles_invalid_rows_failed_commit_and_replay_without_broadcast(
    spark, warehouse, as_if_huge
):
    # Synthetic invalid rows: null station, null timestamp, malformed timestamp. All are duplicated.
    invalid_rows = [
        make_reading(None, 0, 3.0),
        make_reading("B", 0, 4.0, timestamp=None),
        make_reading(timestamp="noon"),
    ]
    readings = [
        make_reading("A", 0, 1.0),
        make_reading("A", 24, 2.0),
        *invalid_rows,
    ] * 2
    job = CorrectedReadings(warehouse, make_dataframe(spark, readings))
    newer = [
        make_correction(3, make_reading("A", 24), True),
        make_correction(4, invalid_rows[2] | {"pm25": 5.0}),
    ]
    older = [
        make_correction(1, make_reading("A", 24, 6.0)),
        make_correction(2, make_reading("A", 48, 7.0)),
    ]
    expected = {
        ("A", 1.0, None): 2,
        (None, 3.0, None): 2,
        ("B", 4.0, None): 2,
        ("A", 5.0, 4): 1,
    }
    job.apply(make_dataframe(spark, newer, CORRECTIONS_SCHEMA))
    with stopping(job.table, "_commit"):
        job.apply(
            make_dataframe(
                spark,
                [make_correction(5, make_reading("A", 0), True)],
                CORRECTIONS_SCHEMA,
            )
        )
    assert collect_row_counts(job) == expected
    job.apply(make_dataframe(spark, older + newer * 2, CORRECTIONS_SCHEMA))
    assert collect_row_counts(job) == expected | {("A", 7.0, 2): 1}


def test_upserts_corrections_into_empty_table_without_broadcast(
    spark, warehouse, as_if_huge
):
    job = CorrectedReadings(warehouse, make_dataframe(spark, []))
    job.apply(
        make_dataframe(
            spark, [make_correction(1, make_reading("A", 0, 1.0))], CORRECTIONS_SCHEMA
        )
    )
    job.apply(
        make_dataframe(
            spark, [make_correction(2, make_reading("A", 24, 2.0))], CORRECTIONS_SCHEMA
        )
    )
    assert collect_row_counts(job) == {("A", 1.0, 1): 1, ("A", 2.0, 2): 1}


def test_corrected_hot_key_rows_are_shuffled_only_for_date_partitioning(
    spark, warehouse, as_if_huge
):
    readings = [make_reading("A", 0, float(n)) for n in range(1000)]
    job = CorrectedReadings(warehouse, make_dataframe(spark, readings))
    with measuring(spark) as metrics:
        job.apply(
            make_dataframe(
                spark,
                [make_correction(1, make_reading("A", 0, 2.0))],
                CORRECTIONS_SCHEMA,
            )
        )
    assert len(readings) <= metrics["rows_shuffled"] < 1.1 * len(readings)
    assert collect_row_counts(job) == {("A", 2.0, 1): 1}


def test_preserves_false_positives_from_saturated_bloom_filter(
    spark, warehouse, as_if_huge, monkeypatch
):
    monkeypatch.setattr("hazemill.operators.joins.FILTER_WORDS", 1)
    readings = [
        make_reading("A", 0, 1.0),
        make_reading(None, 0, 2.0),
        make_reading(None, 0, 3.0, timestamp=None),
    ]
    job = CorrectedReadings(
        warehouse, make_dataframe(spark, [*readings, make_reading("B", 0)] * 2)
    )
    deletes = [make_correction(n, make_reading("B", n / 20), True) for n in range(400)]
    job.apply(make_dataframe(spark, deletes, CORRECTIONS_SCHEMA))
    assert collect_row_counts(job) == {
        ("A", 1.0, None): 2,
        (None, 2.0, None): 2,
        (None, 3.0, None): 2,
    }
