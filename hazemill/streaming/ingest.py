"""Append-only streaming jobs: raw ingestion of extracts and messages, and message enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, current_date, expr
from pyspark.sql.streaming import DataStreamReader

from hazemill.errors import TableNotReady
from hazemill.functions import aqi
from hazemill.operators.enrich import score, station_means
from hazemill.operators.readings import parse_timestamps
from hazemill.plans import raw
from hazemill.schema import READING_COLUMNS
from hazemill.session import run_concurrently
from hazemill.sources import extracts
from hazemill.storage.ledger import MessageLedger
from hazemill.storage.tables import DAY_COLUMN
from hazemill.storage.warehouse import Warehouse
from hazemill.streaming.job import StreamJob


class ExtractIngest(StreamJob):
    """Appends each incoming CSV extract to the raw table exactly once and quarantines rejects."""

    name = "extract_ingest"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._rejects = warehouse.table("ingest_rejects", DAY_COLUMN)
        self._empty_files = warehouse.table("ingest_empty_files")

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        self._landing = landing_dir
        return extracts.scan_files(reader, landing_dir)

    def absorb(self, df: DataFrame, batch: int) -> None:
        table = raw.ensure_partitioned_raw_table(self.warehouse)
        if batch < table.last_batch(self.name):
            raise TableNotReady(
                f"{table.name} is ahead of its stream; was the checkpoint lost?"
            )
        with extracts.held(extracts.parse_batch(df, self._landing)) as parsed_df:
            accepted_df = extracts.select_accepted(
                parsed_df, "file_name"
            ).withColumnRenamed("file_name", "source_file")
            rejected_df = extracts.select_rejected(parsed_df).withColumn(
                DAY_COLUMN, current_date()
            )
            run_concurrently(
                df.sparkSession,
                lambda: raw.append_readings(table, accepted_df, batch, self.name),
                lambda: self._rejects.append(rejected_df, batch),
            )

    def caught_up(self, landing_dir: str) -> None:
        """Record zero-byte files as rejects, since they produce no rows in the stream."""
        raw.ensure_partitioned_raw_table(self.warehouse)
        empty_files = extracts.get_empty_file_rejects(self.warehouse.spark, landing_dir)
        self._empty_files.replace(extracts.select_rejected(empty_files))

    def read(self) -> DataFrame:
        """Return the raw rows ingested by this stream, each with its ``file_name``."""
        raw_df = raw.raw_table(self.warehouse).read()
        streamed_df = raw_df.filter("source_file is not null and delivered_at is null")
        return streamed_df.selectExpr("source_file as file_name", *READING_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return the rejected files and lines, each with its rejection reason."""
        return self._rejects.with_stored(self._empty_files.read())


class FeedIngest(StreamJob):
    """Appends each live message to the raw table exactly once."""

    name = "feed_ingest"

    def absorb(self, df: DataFrame, batch: int) -> None:
        raw.append_messages(self.warehouse, df)

    def read(self) -> DataFrame:
        return raw.ensure_partitioned_raw_table(self.warehouse).read()


class LiveEnrichment(StreamJob):
    """Scores and deduplicates live messages, imputing missing PM2.5 with the station's mean.

    The means are computed from historical data at job creation and reused for every batch.
    """

    name = "enriched_messages"

    def __init__(self, warehouse: Warehouse, history_df: DataFrame) -> None:
        super().__init__(warehouse)
        self._means = station_means(history_df, ["pm25"], unidentified=True)
        self._enriched = MessageLedger(
            warehouse,
            self.name,
            """station_id string, timestamp timestamp_ntz, pm25 double, was_filled boolean,
               aqi double, health_category string""",
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return parse_timestamps(
            df.select("message_id", "received_at", "station_id", "timestamp", "pm25")
        )

    def absorb(self, df: DataFrame, batch: int) -> None:
        imputed_df = self._means.attach(df).withColumns(
            {
                "was_filled": expr("pm25 is null and mean_pm25 is not null"),
                "pm25": coalesce("pm25", "mean_pm25"),
            }
        )
        scored_df = score(imputed_df).withColumn(
            "health_category", aqi.health_category()
        )
        self._enriched.admit(scored_df, batch)

    def read(self) -> DataFrame:
        return self._enriched.read()
