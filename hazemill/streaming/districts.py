"""Streaming jobs for district-level tables. Stations missing from the lookup are excluded."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, explode, expr, lit

from hazemill.functions import clock
from hazemill.operators import runs
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import parse_valid_readings
from hazemill.rules import UNHEALTHY_PM25
from hazemill.storage.ledger import MessageLedger
from hazemill.storage.tables import Day, collect_distinct_days
from hazemill.storage.warehouse import Warehouse
from hazemill.streaming.job import TableJob


class DistrictJob(TableJob):
    """Base job for messages that have a PM2.5 value, a valid timestamp and a district."""

    def __init__(self, warehouse: Warehouse, stations: DataFrame) -> None:
        super().__init__(warehouse)
        self._districts = Lookup(
            stations.select("station_id", "district_id"), ["station_id"]
        )
        self.ledger = MessageLedger(
            warehouse,
            f"{self.name}_messages",
            "district_id bigint, station_id string, timestamp timestamp_ntz, pm25 double",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        valid_df = parse_valid_readings(df, "station_id", "pm25")
        return valid_df.select(
            "message_id", "received_at", "station_id", "timestamp", "pm25"
        )

    def admit(self, df: DataFrame, batch: int) -> tuple[DataFrame, list[int]]:
        """Join districts and deduplicate, returning the new messages and their epoch hours."""
        return self.ledger.admit(
            self._districts.attach(df, "inner"), batch, clock.hour_number()
        )


class RollingLevels(DistrictJob):
    """Aggregates PM2.5 per district over 24-hour windows that slide by one hour.

    Late messages are never dropped. The table is partitioned by the window's end hour.
    """

    name = "live_district_rolling"
    partition_key = "hour_number"

    def merge(self, df: DataFrame, batch: int) -> None:
        new_df, hours = self.admit(df, batch)
        messages = new_df.withColumn("hour_number", clock.hour_number()).selectExpr(
            "district_id",
            "hour_number",
            "1L as readings",
            "pm25 as total",
            "pm25 as max_pm25",
        )
        # Pre-aggregate by hour so that only the aggregates are exploded into 24 windows.
        window_end = expr("explode(sequence(hour_number + 1, hour_number + 24))")
        updates = _aggregate_district_hours(messages).withColumn(
            "hour_number", window_end
        )
        end_hours = {hour + offset for hour in hours for offset in range(1, 25)}
        self.table.rewrite(
            _aggregate_district_hours(self.table.with_stored(updates, end_hours)),
            end_hours,
            batch,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "district_id",
            clock.hour_start().alias("period_end"),
            "readings",
            expr("total / readings as avg_pm25"),
            "max_pm25",
        )


def _aggregate_district_hours(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("readings", "total"))
    return df.groupBy("district_id", "hour_number").agg(
        *sums, F.max("max_pm25").alias("max_pm25")
    )


class Advisories(DistrictJob):
    """Sessionizes unhealthy messages at most ``pause_hours`` apart into district health advisories.

    A late message may extend an advisory or merge two; superseded rows are removed in the same
    commit. Distinct station counts are not additive, so the table stores one row per station
    alongside each advisory's summary row. All rows are partitioned by the advisory's end date.
    """

    name = "live_advisories"

    def __init__(
        self, warehouse: Warehouse, stations: DataFrame, max_gap_hours: int = 3
    ) -> None:
        super().__init__(warehouse, stations)
        self.pause_hours = max_gap_hours

    def prepare(self, df: DataFrame) -> DataFrame:
        return super().prepare(df.filter(col("pm25") > UNHEALTHY_PM25))

    def merge(self, df: DataFrame, batch: int) -> None:
        new_df, hours = self.admit(df, batch)
        bounds = Lookup(self._bounds(new_df, hours), ["district_id", "date"])
        affected_days = collect_distinct_days(bounds.table.filter("changed"))
        updates = new_df.selectExpr(
            "district_id",
            "cast(timestamp as date) as date",
            "station_id",
            "timestamp as last_at",
            "1L as readings",
            "pm25 as peak_pm25",
        )
        station_rows = self.table.with_stored(updates, affected_days).filter(
            "station_id is not null"
        )
        keys = ["district_id", "start", "end"]
        aggregates = F.sum("readings").alias("readings"), F.max("peak_pm25").alias(
            "peak_pm25"
        )
        advisories = (
            bounds.attach(station_rows, "inner")
            .filter("last_at between start and end")
            .groupBy(*keys, "station_id")
            .agg(*aggregates)
            .groupingSets([keys, [*keys, "station_id"]], *keys, "station_id")
            .agg(*aggregates, count("*").alias("stations"))
            .withColumnsRenamed({"start": "first_at", "end": "last_at"})
        )
        self.table.rewrite(
            advisories.withColumn("date", clock.date_of("last_at")),
            affected_days,
            batch,
        )

    def _bounds(self, new_df: DataFrame, hours: list[int]) -> DataFrame:
        """Compute each advisory's updated ``start`` and ``end``, and whether it has ``changed``.

        An advisory gets one row per ``date`` on which it has new messages or stored rows.
        """
        spans = runs.aggregate_time_slots(
            new_df, "district_id", "timestamp", self.pause_hours
        )
        spans = spans.withColumn("is_new", lit(True))
        if hours and self.table.exists():
            min_epoch_day = (min(hours) - self.pause_hours) // 24
            recent_days = [
                d
                for d in self.table.days()
                if (d - dt.date(1970, 1, 1)).days >= min_epoch_day
            ]
            stored_df = self.read(recent_days).withColumn("is_new", lit(False))
            spans = spans.union(stored_df.select(*spans.columns))
        return (
            runs.sessionize_spans(spans, "district_id", self.pause_hours)
            .groupBy("district_id", "chain")
            .agg(
                F.min("first_at").alias("start"),
                F.max("last_at").alias("end"),
                bool_or("is_new").alias("changed"),
                collect_set(clock.date_of("last_at")).alias("dates"),
            )
            .select(
                "district_id", "start", "end", "changed", explode("dates").alias("date")
            )
        )

    def read(self, days: list[Day] | None = None) -> DataFrame:
        """Return all advisories, or only those whose last message falls on one of ``days``."""
        advisories = self.table.read(days).filter("station_id is null")
        return advisories.select(
            "district_id", "first_at", "last_at", "readings", "stations", "peak_pm25"
        )
