"""Validate: reconcile row counts between the raw and enriched layers."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from hazemill.analytics.quality import MONITORED_MEASURES, reconcile_layers
from hazemill.errors import DataError
from hazemill.operators.readings import conform_to_schema
from hazemill.plans.corrections import CorrectedReadings
from hazemill.plans.raw import raw_table
from hazemill.plans.transform import enriched_table
from hazemill.storage.files import parquet_aggregate_pushdown
from hazemill.storage.scratch import checkpoint
from hazemill.storage.tables import DAY_COLUMN
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("raw_count", "raw_pm25_nulls", "analytics_count")


@dataclass(frozen=True)
class ValidationResult:
    """Total counts for both layers, with a breakdown by date."""

    raw_count: int
    raw_pm25_nulls: int
    analytics_count: int
    mismatched_days: int
    by_date: DataFrame = field(repr=False)

    @property
    def passed(self) -> bool:
        return self.mismatched_days == 0


def validate_layers(
    warehouse: Warehouse,
    strict: bool = False,
    source: DataFrame | CorrectedReadings | None = None,
) -> ValidationResult:
    """Reconcile the stored layers by date, without modifying either.

    With ``strict``, a row count mismatch on any date raises :class:`DataError`. ``source`` is used
    instead of the raw table if the transform read another input, such as corrected readings. For
    those, both layers are counted from Parquet footers if the enriched table is partitioned by day.
    """
    enriched = enriched_table(warehouse)
    if isinstance(source, CorrectedReadings) and enriched.stored_key() == DAY_COLUMN:
        with parquet_aggregate_pushdown(warehouse.spark):
            layer_counts = source.counts(MONITORED_MEASURES), enriched.counts(
                count("*").alias("rows")
            )
            result = _build_validation_result(
                reconcile_layers(*layer_counts, by_date=True, counted=True)
            )
    else:
        source = raw_table(warehouse) if source is None else source
        raw_df = conform_to_schema(
            source if isinstance(source, DataFrame) else source.read()
        )
        result = _build_validation_result(
            reconcile_layers(raw_df, enriched.read(), by_date=True)
        )
    log.info("validation %s: %s", "passed" if result.passed else "failed", result)
    if strict and not result.passed:
        raise DataError(f"the raw and enriched layers differ: {result}")
    return result


def _build_validation_result(days: DataFrame) -> ValidationResult:
    """Checkpoint the daily counts and sum them. One row per date is small enough to collect."""
    days = checkpoint(days.select("date", *_COUNT_COLUMNS, "counts_match"))
    daily_counts = days.drop("date").collect()
    totals = (sum(row[name] for row in daily_counts) for name in _COUNT_COLUMNS)
    return ValidationResult(
        *totals, sum(not row.counts_match for row in daily_counts), days
    )
