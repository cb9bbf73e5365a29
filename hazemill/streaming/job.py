"""Base classes for streaming jobs: file source, checkpointing and micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hazemill.errors import TableNotReady
from hazemill.schema import MESSAGES_SCHEMA
from hazemill.session import preferring
from hazemill.storage.tables import DAY_COLUMN, empty_dataframe
from hazemill.storage.warehouse import Warehouse

FILES_PER_BATCH = 1000
# By default, Spark launches a task per file in a batch just to look up its size, and commits
# 200 state partitions in every batch regardless of cluster size.
_PARALLELISM_SETTINGS = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    "spark.sql.shuffle.partitions",
)


class StreamJob(ABC):
    """A job that streams files from a landing directory into the warehouse.

    Spark's checkpoint records the files in each batch, and an interrupted batch is replayed on
    restart. :meth:`absorb` must therefore be idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Return the source stream. Defaults to reading the live feed from Parquet files."""
        return reader.schema(MESSAGES_SCHEMA).parquet(landing_dir)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return df

    @abstractmethod
    def absorb(self, df: DataFrame, batch: int) -> None:
        """Apply one micro-batch of prepared rows to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint. Without an ``interval``, process available data and stop."""
        # With the default maxFileAge, Spark skips files over a week older than the newest one.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        stream_df = self.source(
            self.warehouse.spark.readStream.options(**options), landing_dir
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.path("checkpoints", self.name))
            .foreachBatch(self.absorb)
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all files that have arrived since the last run, and return the job's output."""
        spark = self.warehouse.spark
        with preferring(
            spark,
            dict.fromkeys(_PARALLELISM_SETTINGS, spark.sparkContext.defaultParallelism),
        ):
            self.start(landing_dir, files_per_batch).awaitTermination()
        self.caught_up(landing_dir)
        return self.read()

    def caught_up(self, landing_dir: str) -> None:
        """Hook called after all available files are processed. No-op by default."""


class TableJob(StreamJob):
    """A job that merges each batch of the live feed into one stored table.

    The table is the job's state. A watermark would bound the state by dropping late messages;
    here late messages are included, and a batch rewrites only the affected partitions.
    """

    partition_key: str | None = DAY_COLUMN

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.table(self.name, self.partition_key)

    @abstractmethod
    def merge(self, df: DataFrame, batch: int) -> None:
        """Merge a new batch into the table and record its batch ID."""

    def absorb(self, df: DataFrame, batch: int) -> None:
        last_batch = self.table.last_batch()
        if batch < last_batch:
            raise TableNotReady(
                f"{self.name} is ahead of its stream; was the checkpoint lost?"
            )
        if batch > last_batch:
            self.merge(df, batch)

    def caught_up(self, landing_dir: str) -> None:
        """Create an empty table if no files have arrived yet."""
        if not self.table.exists():
            self.merge(
                self.prepare(empty_dataframe(self.warehouse.spark, MESSAGES_SCHEMA)),
                batch=-1,
            )
