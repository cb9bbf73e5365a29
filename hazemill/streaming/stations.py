"""Streaming jobs that maintain station-level tables from the live feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, struct, when

from hazemill.analytics.summaries import STATION_SUMMARY
from hazemill.functions import aqi, clock
from hazemill.operators import runs, tallies
from hazemill.operators.enrich import score
from hazemill.operators.readings import parse_valid_readings
from hazemill.rules import GRACE_HOURS, UNHEALTHY_PM25
from hazemill.schema import READINGS_SCHEMA
from hazemill.session import run_concurrently
from hazemill.storage.ledger import MessageLedger
from hazemill.storage.scratch import checkpoint
from hazemill.storage.tables import collect_distinct_days
from hazemill.storage.warehouse import Warehouse
from hazemill.streaming.job import TableJob


class HourlyStats(TableJob):
    """Aggregates PM2.5 statistics per station and hour from on-time messages.

    Lateness is based on each message's ``received_at`` rather than the stream's progress, so
    replays and backlogs produce the same table. Late and invalid messages go to a side table.
    """

    name = "live_hourly_stats"
    partition_key = "hour_number"

    def __init__(self, warehouse: Warehouse, grace_hours: int = GRACE_HOURS) -> None:
        super().__init__(warehouse)
        self.grace_hours = grace_hours
        self._counted = MessageLedger(
            warehouse,
            f"{self.name}_messages",
            "station_id string, hour_number int, pm25 double",
        )
        self._diverted = MessageLedger(
            warehouse,
            "diverted_messages",
            f"received_at timestamp_ntz, {READINGS_SCHEMA.toDDL()}, reason string",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        reason_sql = f"""case when station_id is null then 'no station'
                          when time is null then 'no real time'
                          when received_at - time > interval {self.grace_hours} hours then 'late'
                     end"""
        parsed_df = df.withColumn("time", clock.parse_timestamp())
        return parsed_df.withColumns(
            {"reason": expr(reason_sql), "hour_number": clock.hour_number("time")}
        )

    def merge(self, df: DataFrame, batch: int) -> None:
        (new_df, hours), _ = run_concurrently(
            df.sparkSession,
            lambda: self._counted.admit(
                df.filter("reason is null"), batch, col("hour_number")
            ),
            lambda: self._diverted.admit(df.filter("reason is not null"), batch),
        )
        updates = new_df.select(
            "hour_number",
            "station_id",
            lit(1).alias("readings"),
            expr("int(pm25 is not null) as measured"),
            col("pm25").alias("total"),
            when(col("pm25") > UNHEALTHY_PM25, 1)
            .otherwise(0)
            .alias("unhealthy_readings"),
            col("pm25").alias("max_pm25"),
        )
        sums = (
            F.sum(n).alias(n)
            for n in ("readings", "measured", "total", "unhealthy_readings")
        )
        groups = self.table.with_stored(updates, hours).groupBy(
            "hour_number", "station_id"
        )
        self.table.rewrite(
            groups.agg(*sums, F.max("max_pm25").alias("max_pm25")), hours, batch
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "station_id",
            clock.hour_start().alias("hour_start"),
            "readings",
            expr("try_divide(total, measured) as avg_pm25"),
            "max_pm25",
            "unhealthy_readings",
        )

    def diverted(self) -> DataFrame:
        """Return the deduplicated late and invalid messages, each with its ``reason``."""
        return self._diverted.read()


class StationStatus(TableJob):
    """Tracks each station's latest PM2.5, AQI and health category for a live dashboard.

    The latest message is a running maximum, so duplicates and out-of-order messages are harmless.
    The state is one row per station, so Spark's state store can hold it without a watermark.
    """

    name = "live_station_status"
    output_mode = "update"
    partition_key = None

    def prepare(self, df: DataFrame) -> DataFrame:
        latest = F.max(struct("timestamp", "received_at", "message_id", "pm25")).alias(
            "latest"
        )
        latest_df = (
            parse_valid_readings(df, "station_id", "pm25")
            .groupBy("station_id")
            .agg(latest)
        )
        status_df = latest_df.select(
            "station_id", "latest.message_id", "latest.timestamp", "latest.pm25"
        )
        return score(status_df).withColumn("health_category", aqi.health_category())

    def absorb(self, df: DataFrame, batch: int) -> None:
        # Don't skip replayed batches: the state store only advances when the batch is consumed.
        self.merge(df, batch)

    def merge(self, df: DataFrame, batch: int) -> None:
        self.table.upsert(df, ["station_id"], batch)

    def read(self) -> DataFrame:
        return self.table.read()


class StationSummary(TableJob):
    """Maintains the all-time station summary, rescoring imputed readings as the mean changes."""

    name = "live_station_summary"
    partition_key = None

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._ledger = MessageLedger(
            warehouse,
            f"{self.name}_messages",
            "station_id string, station_type string, pm25 double",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*self._ledger.columns, "received_at")

    def merge(self, df: DataFrame, batch: int) -> None:
        new_df, _ = self._ledger.admit(df, batch)
        updates = tallies.aggregate_readings(new_df, STATION_SUMMARY.keys)
        if self.table.exists():
            summary = STATION_SUMMARY.restate(self.table.read(), updates)
        else:
            summary = STATION_SUMMARY.restatable(updates)
        self.table.rewrite(summary, batch=batch)

    def read(self) -> DataFrame:
        return self.table.read().drop("tally")


class SilenceAlerts(TableJob):
    """Opens an alert when a station is silent for over ``quiet_hours``, and closes it on recovery.

    The table stores each station's activity sessions, partitioned by the next session's start
    date, with the latest session in the null partition. A batch can only affect that partition
    and those dated on or after its earliest message. The feed's newest message sets the current time.
    """

    name = "live_presence"

    def __init__(self, warehouse: Warehouse, max_gap_hours: int = 3) -> None:
        super().__init__(warehouse)
        self.quiet_hours = max_gap_hours

    def prepare(self, df: DataFrame) -> DataFrame:
        # Keep messages with a null station_id as their own group: they advance the current time.
        return df.select(
            "station_id", "received_at", clock.date_of("received_at").alias("date")
        )

    def merge(self, df: DataFrame, batch: int) -> None:
        batch_days = collect_distinct_days(df)
        recent_days = (
            day
            for day in self.table.days()
            if day and batch_days and day >= min(batch_days)
        )
        affected_days = {None, *batch_days, *recent_days}
        spans = runs.aggregate_time_slots(
            df, "station_id", "received_at", self.quiet_hours
        )
        station_window = Window.partitionBy("station_id").orderBy("chain")
        sessions = checkpoint(
            runs.sessionize_spans(
                self.table.with_stored(spans, affected_days),
                "station_id",
                self.quiet_hours,
            )
            .groupBy("station_id", "chain")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn("resumed_at", lead("first_at").over(station_window))
            .drop("chain")
        )
        now = sessions.agg(F.max("last_at")).scalar()
        is_silent = now - col("last_at") > expr(f"interval {self.quiet_hours} hours")
        output_df = sessions.withColumns(
            {"silent": is_silent, "date": clock.date_of("resumed_at")}
        )
        self.table.rewrite(output_df, affected_days, batch)

    def read(self) -> DataFrame:
        """Return one row per silence alert. ``resumed_at`` is null while the alert is open."""
        alerts = self.table.read().filter("silent and station_id is not null")
        return alerts.selectExpr("station_id", "last_at as last_heard", "resumed_at")
