"""Incremental refresh of the daily metrics, without rescanning historical readings."""

import dataclasses
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hazemill.analytics.summaries import DAILY_STATS
from hazemill.operators import tallies
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import add_date
from hazemill.storage.ledger import MessageLedger
from hazemill.storage.scratch import checkpoint
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_METRICS = (
    "avg_pm25",
    "avg_aqi",
    "max_aqi",
    "measurements",
    "good_hours",
    "unhealthy_hours",
)
DAILY_PM25 = dataclasses.replace(
    DAILY_STATS,
    name="daily_pm25",
    measures=("pm25",),
    figures={name: DAILY_STATS.figures[name] for name in _METRICS},
)
_HAS_GAPS = "tally.pm25_count < tally.readings"


def _partition_key_sql(has_gaps_sql: str) -> str:
    return f"coalesce(string(date), 'undated') || if({has_gaps_sql}, '_filled', '_measured')"


def _add_partition_key(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumn("shelf", expr(_partition_key_sql(_HAS_GAPS)))


class DailyMetrics:
    """Incrementally maintained daily PM2.5 metrics for each station.

    A new reading changes its station's mean, which is used to impute that station's nulls on every
    earlier day. Each day stores its pre-imputation partial aggregates and is recomputed from those
    alone. A date's station-days without nulls have their own partition, unaffected by mean changes.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(DAILY_PM25.name, "shelf")
        self._ledger = MessageLedger(
            warehouse,
            f"{DAILY_PM25.name}_messages",
            "station_id string, station_type string, timestamp string, pm25 double",
        )

    def start_from(self, readings_df: DataFrame) -> None:
        """Initialise the metrics from existing raw readings, unless the table already exists."""
        if not self.table.exists():
            partial_aggs_df = tallies.aggregate_readings(
                add_date(readings_df), DAILY_PM25.keys
            )
            self.table.replace(
                _add_partition_key(DAILY_PM25.restatable(partial_aggs_df))
            )

    def add(self, messages: DataFrame) -> None:
        """Update the metrics from live messages, skipping those already ingested in any run."""
        batch_id = self.table.last_batch() + 1
        new_readings_df, _ = self._ledger.admit(messages, batch_id)
        new_aggs_df = checkpoint(
            tallies.aggregate_readings(add_date(new_readings_df), DAILY_PM25.keys)
        )
        changed_stations = Lookup(
            new_aggs_df.select("station_id").distinct(),
            ["station_id"],
            match_nulls=True,
        )
        existing_df = self.table.read()
        history_df = changed_stations.attach(existing_df, "left_semi")
        batch_partitions_df = new_aggs_df.selectExpr(
            f"explode(array({_partition_key_sql('true')}, {_partition_key_sql('false')}))"
        )
        affected_partitions_df = batch_partitions_df.union(
            history_df.filter(_HAS_GAPS).select("shelf")
        ).distinct()
        partitions = [partition for (partition,) in affected_partitions_df.collect()]
        recomputed_df = _add_partition_key(DAILY_PM25.restate(history_df, new_aggs_df))
        merged_df = recomputed_df.unionByName(
            changed_stations.attach(existing_df, "left_anti")
        )
        self.table.rewrite(
            merged_df.filter(col("shelf").isin(partitions)), partitions, batch_id
        )
        log.info("restated %d shelves of %s", len(partitions), self.table.folder)

    def read(self) -> DataFrame:
        return self.table.read().drop("tally", "shelf")
