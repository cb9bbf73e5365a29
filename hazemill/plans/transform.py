"""Transform: build the enriched table from the raw table, then publish and export it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hazemill.analytics import quality, summaries
from hazemill.errors import DataError
from hazemill.functions import clock
from hazemill.operators.enrich import enrich, mean_columns
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import conform_to_schema
from hazemill.plans import export
from hazemill.rules import SCHEDULED_RULES, STANDARD_RULES, ScoringRules
from hazemill.session import run_concurrently
from hazemill.storage.scratch import checkpoint
from hazemill.storage.tables import DAY_COLUMN, Table
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_MISSING_ROWS_METRIC = "rows_missing_pm25_or_no2"
_VIEWS = summaries.STANDARD_VIEWS + summaries.SCHEDULED_VIEWS


@dataclass(frozen=True)
class RawCheck:
    """Data quality counts for the raw table before a transform."""

    rows: int
    malformed_times: int
    rows_with_gaps: int


@dataclass(frozen=True)
class TransformResult:
    """A transform's raw data quality counts and a one-row summary of its output."""

    raw: RawCheck
    summary: DataFrame


def enriched_table(warehouse: Warehouse, rules: ScoringRules = STANDARD_RULES) -> Table:
    """Return the enriched table: one row per raw row, scored under the latest transform's rules.

    It is partitioned by day if the ``rules`` derive a date, so that single-day queries benefit from
    partition pruning.
    """
    return warehouse.table(
        export.ENRICHED_EXPORT_NAME, DAY_COLUMN if DAY_COLUMN in rules.derived else None
    )


def publish_views(warehouse: Warehouse, views: Sequence[summaries.Summary]) -> None:
    """Publish the enriched table in SQL, with the given summaries as views over it.

    The other preset's views are dropped, since they would now read rows scored by different rules.
    """
    for known_view in _VIEWS:
        if known_view not in views:
            warehouse.withdraw_view(known_view.name)
    table_name = warehouse.publish_table(enriched_table(warehouse))
    for view in views:
        warehouse.publish_view(view.name, view.view_sql(table_name))


def transform_standard(
    raw: DataFrame, warehouse: Warehouse, strict: bool = False
) -> TransformResult:
    """Rebuild the enriched table, its three views and all exports under the standard rules.

    An empty raw table raises :class:`DataError` before anything is written, as does a malformed
    timestamp with ``strict``. Otherwise malformed timestamps are counted and stored as null.
    """
    raw_check = store_enriched(
        raw, warehouse, STANDARD_RULES, strict, require_rows=True
    )
    spark = warehouse.spark
    enriched_df = enriched_table(warehouse).read()

    def export_summaries() -> DataFrame:
        view_datasets, summary_df = summaries.station_day_summaries(enriched_df)
        return run_concurrently(
            spark,
            lambda: export.export_network_summary(warehouse, summary_df),
            lambda: export.export_datasets(warehouse, view_datasets, "parquet", "json"),
        )[0]

    hourly_datasets = {
        summaries.HOURLY_PATTERNS.name: summaries.HOURLY_PATTERNS.of_enriched(
            enriched_df
        )
    }
    exported_summary_df, (incomplete_row_count,), *_ = run_concurrently(
        spark,
        export_summaries,
        quality.null_audit(raw, _MISSING_ROWS_METRIC).first,
        lambda: export.export_datasets(warehouse, hourly_datasets, "parquet", "json"),
        lambda: export.export_readings(warehouse, enriched_df),
    )
    if incomplete_row_count != raw_check.rows_with_gaps:
        raise DataError("the raw table changed while it was being transformed")
    return TransformResult(raw_check, exported_summary_df)


def transform_scheduled(
    raw: DataFrame, warehouse: Warehouse, strict: bool = False
) -> TransformResult:
    """Rebuild the enriched table, its two views and its export under the scheduled rules.

    An empty raw table produces an empty enriched table. Malformed timestamps are handled as in
    :func:`transform_standard`.
    """
    raw_check = store_enriched(raw, warehouse, SCHEDULED_RULES, strict)
    enriched_df = enriched_table(warehouse).read()
    summary_df, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(quality.transform_stats(enriched_df)),
        lambda: export.export_readings(warehouse, enriched_df),
    )
    log.info("transformed under the scheduled rules: %s", summary_df.first())
    return TransformResult(raw_check, summary_df)


def store_enriched(
    raw: DataFrame,
    warehouse: Warehouse,
    rules: ScoringRules = STANDARD_RULES,
    strict: bool = False,
    require_rows: bool = False,
    by_day: bool = False,
) -> RawCheck:
    """Rebuild the enriched table and its views, without exporting anything.

    One scan validates the raw rows and computes the station means, and a second enriches them.
    Set ``by_day`` if the source table is already partitioned by day, to write without a shuffle.
    """
    count_exprs = {
        "rows": count("*"),
        "malformed_times": count("timestamp") - count(clock.parse_timestamp()),
        "rows_with_gaps": F.expr(quality.NULL_AUDIT[_MISSING_ROWS_METRIC]),
    }
    agg_exprs = (
        *mean_columns(rules.filled),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    station_stats_df = conform_to_schema(raw).groupBy("station_id").agg(*agg_exprs)
    observation = Observation()
    observed_df = station_stats_df.observe(
        observation, *(F.sum(name).alias(name) for name in count_exprs)
    )
    station_means = Lookup(
        observed_df.drop(*count_exprs),
        ["station_id"],
        match_nulls=rules.fill_unidentified,
    )
    raw_check = RawCheck(**{name: observation.get[name] or 0 for name in count_exprs})
    if require_rows and raw_check.rows == 0:
        raise DataError("the raw table is empty; load it first")
    if strict and raw_check.malformed_times:
        raise DataError(
            f"{raw_check.malformed_times} readings have a malformed timestamp"
        )
    log.log(
        logging.WARNING if raw_check.malformed_times else logging.INFO,
        "raw table: %s",
        raw_check,
    )
    enriched_table(warehouse, rules).replace(
        enrich(raw, rules, station_means), gathered=by_day
    )
    publish_views(warehouse, [view for view in _VIEWS if view.rules == rules])
    return raw_check


def backfill_column(table: Table, name: str, value: Column) -> bool:
    """Add a column to a stored table and backfill every row from the existing data.

    The change is atomic: readers never see a partial backfill, even after an interruption. If the
    column already exists, nothing is recomputed. Returns whether the column was added.
    """
    df = table.read()
    if name in df.columns:
        return False
    table.rewrite(df.withColumn(name, value))
    return True
