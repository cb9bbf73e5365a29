"""Merge daily extracts into the raw table, with newer deliveries replacing older ones."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct, when

from hazemill.functions import clock
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import add_date
from hazemill.plans.raw import ensure_partitioned_raw_table
from hazemill.schema import READING_COLUMNS
from hazemill.session import run_concurrently
from hazemill.sources import extracts
from hazemill.storage.scratch import checkpoint
from hazemill.storage.tables import DAY_COLUMN, collect_distinct_days, rebalance_by_day
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_HAS_STATION_DAY = "station_id is not null and date is not null"


def _get_days_and_unkeyed_lines(parsed: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the days of accepted lines with a station-day key and all other lines, in one scan."""
    is_valid = expr(f"not is_header and problem is null and {_HAS_STATION_DAY}")
    observation = Observation()
    days_agg = (
        collect_set(when(is_valid, col("date"))).cast("array<string>").alias("days")
    )
    excluded_lines = checkpoint(
        add_date(parsed).observe(observation, days_agg).filter(~is_valid)
    )
    return list(observation.get["days"]), excluded_lines


class DeliveredReadings:
    """The raw table, with each station-day taken from the latest delivery that covers it.

    Each row records its source file and delivery time, so a late or replayed older file cannot
    overwrite newer data. Applying files is therefore idempotent and order-independent.
    """

    def __init__(self, warehouse: Warehouse, history: DataFrame | None = None) -> None:
        """``history`` predates all deliveries and seeds the raw table if it does not exist."""
        self.table = ensure_partitioned_raw_table(warehouse, history)
        self.rejects = warehouse.table("delivery_rejects", DAY_COLUMN)

    def apply(self, deliveries: DataFrame) -> None:
        """Merge delivered files, reading and rewriting only the day partitions they cover."""
        delivery_lookup = Lookup(
            deliveries.select("file_name", "delivered_at"), ["file_name"]
        )
        with extracts.held(extracts.parse_deliveries(deliveries)) as parsed:
            accepted = add_date(extracts.select_accepted(parsed, "file_name"))
            rows = delivery_lookup.attach(accepted.filter(_HAS_STATION_DAY)).selectExpr(
                *READING_COLUMNS, "file_name as source_file", "delivered_at", "date"
            )
            days, excluded_lines = _get_days_and_unkeyed_lines(parsed)
            unkeyed = extracts.select_accepted(excluded_lines, "file_name")
            run_concurrently(
                self.table.spark,
                lambda: self._merge(rows, days),
                lambda: self._set_aside(
                    extracts.select_rejected(excluded_lines), unkeyed, delivery_lookup
                ),
            )
        log.info("merged deliveries into %d days of %s", len(days), self.table.folder)

    def read(self) -> DataFrame:
        """Return the readings with their ``source_file``, which is null for the initial history."""
        return self.table.read().select(*READING_COLUMNS, "source_file")

    def _merge(self, rows: DataFrame, days: list[str]) -> None:
        """Keep each station-day's rows from its latest file, whether stored or incoming.

        Only delivered rows are aggregated. History rows are joined to the result without a sort.
        """
        stored = self.table.read(days)
        rows = rows.to(stored.schema.toNullable())
        # A replayed file ties with its own stored rows, and the stored rows take precedence.
        incoming, stored = (
            df.withColumn(
                "origin", struct("delivered_at", "source_file", lit(is_stored))
            )
            for df, is_stored in ((rows, False), (stored, True))
        )
        keys = ["station_id", "date"]
        delivered = incoming.unionByName(stored.filter("delivered_at is not null"))
        latest_lookup = Lookup(
            delivered.groupBy(*keys).agg(F.max("origin").alias("newest")), keys
        )
        incoming, stored = (
            latest_lookup.attach(df)
            .filter("newest is null or newest = origin")
            .drop("newest", "origin")
            for df in (incoming, stored)
        )
        retained = stored if latest_lookup.is_broadcast() else rebalance_by_day(stored)
        self.table.rewrite(incoming, days, kept=retained)

    def _set_aside(
        self, rejected: DataFrame, unkeyed: DataFrame, delivery_lookup: Lookup
    ) -> None:
        """Write rejects by delivery date, replacing earlier rejects from the same files."""
        unkeyed_rejects = unkeyed.selectExpr(
            "file_name",
            "'line' as scope",
            "'no station or no real time' as reason",
            f"to_csv(struct({', '.join(READING_COLUMNS)})) as line",
        )
        delivery_date = clock.date_of("delivered_at").alias("date")
        rows = delivery_lookup.attach(rejected.unionByName(unkeyed_rejects)).select(
            *rejected.columns, delivery_date
        )
        days = collect_distinct_days(delivery_lookup.table.select(delivery_date))
        if self.rejects.exists():
            rows = rows.unionByName(
                delivery_lookup.attach(self.rejects.read(days), "left_anti")
            )
        self.rejects.rewrite(rows, days)
