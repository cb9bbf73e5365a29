"""Gaps-and-islands operators: consecutive numbers, constant-value runs and sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    hour,
    lag,
    lead,
    max_by,
    row_number,
)

from hazemill.functions import clock


def consecutive_run_id(keys: Sequence[str], sequence_col: str) -> Column:
    """Return a per-key id for each run of distinct, consecutive ``sequence_col`` values."""
    return col(sequence_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(sequence_col)
    )


def _running_start_count(start_flag_col: str, window: Window) -> Column:
    return count_if(start_flag_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def aggregate_time_slots(
    df: DataFrame, key: str, time_col: str, slot_hours: int
) -> DataFrame:
    """Return ``first_at`` and ``last_at`` for each key, day and time slot of ``slot_hours``.

    Gaps within a slot are always shorter than ``slot_hours``, so :func:`sessionize_spans` can run
    on these few rows per key instead of the full input.
    """
    slots = df.groupBy(key, clock.date_of(time_col), floor(hour(time_col) / slot_hours))
    spans = slots.agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")
    )
    return spans.select(key, "first_at", "last_at")


def sessionize_spans(spans: DataFrame, key: str, max_gap_hours: int) -> DataFrame:
    """Add ``chain``, a per-key session id for spans overlapping or within ``max_gap_hours``."""
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") - max_prior_end > expr(
        f"interval {max_gap_hours} hours"
    )
    flagged = spans.withColumn("starts", is_new_session)
    return flagged.withColumn("chain", _running_start_count("starts", window)).drop(
        "starts"
    )


def find_constant_runs(points: DataFrame, key: str, min_length: int = 1) -> DataFrame:
    """Find maximal runs of constant ``value``. Points must be unique by key and ``timestamp``.

    Returns the key, ``value``, ``first_at``, ``last_at``, ``length`` and ``next_at``, the
    timestamp of the first point after the run.

    A key may have a point every second, so its history is never sorted in a single task. Runs are
    found within each day, and only each day's first and last are merged across days. Input that
    has a ``day`` date column and is partitioned by key and day is not reshuffled.
    """
    day_window = Window.partitionBy(key, "day").orderBy("timestamp")
    with_day = (
        points if "day" in points.columns else points.withColumn("day", clock.date_of())
    )
    flagged = with_day.withColumns(
        {
            "starts": col("value") != lag("value").over(day_window),
            "next_at": lead("timestamp").over(day_window),
        }
    )
    daily_runs = (
        flagged.withColumn("piece", _running_start_count("starts", day_window))
        .groupBy(key, "day", "piece", "value")
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            count("*").alias("length"),
            max_by("next_at", "timestamp").alias("next_at"),
        )
        .withColumn(
            "within_day", expr("if(piece > 0 and next_at is not null, day, null)")
        )
        .filter(f"within_day is null or length >= {min_length}")
    )
    merge_window = Window.partitionBy(key, "within_day").orderBy("first_at")
    flagged_runs = daily_runs.withColumns(
        {
            "starts": (col("piece") > 0)
            | (col("value") != lag("value").over(merge_window)),
            "next_at": coalesce("next_at", lead("first_at").over(merge_window)),
        }
    )
    return (
        flagged_runs.withColumn("run", _running_start_count("starts", merge_window))
        .groupBy(key, "within_day", "run", "value")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("length").alias("length"),
            max_by("next_at", "first_at").alias("next_at"),
        )
        .filter(f"length >= {min_length}")
        .drop("within_day", "run")
    )
