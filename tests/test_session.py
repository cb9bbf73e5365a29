"""Tests for the Spark session helpers and the row comparison used by the other tests."""

from contextlib import ExitStack

import pyarrow as pa
import pytest

from hazemill.session import preferring, run_concurrently
from tests.compare import assert_same_rows


def test_preferred_config_respects_user_settings_and_is_reverted(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {user_set_key: 3, unset_key: 5}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_preferred_config_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with preferring(spark, {key: 5}):
            stack.enter_context(preferring(spark, {key: 5}))
        assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None


def test_run_concurrently_preserves_order_and_waits_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(2).count())
        )
    assert finished == [2]


@pytest.mark.parametrize(
    "other",
    [
        {"id": ["a", "b"], "x": [1.0, 0.0]},
        {"id": ["a", "b"], "x": [1.000001, None]},
        {"id": ["a", "b"], "x": [1.0, float("nan")]},
        {"id": ["a", None], "x": [1.0, None]},
        {"id": ["a", "b"], "x": [1, None]},
        {"id": ["a"], "x": [1.0]},
    ],
)
def test_assert_same_rows_ignores_only_row_order(other):
    table = pa.table({"id": ["a", "b"], "x": [1.0, None]})
    assert_same_rows(table, table.take([1, 0]))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
