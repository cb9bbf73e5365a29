"""An append-only table of deduplicated messages."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit
from pyspark.sql.types import StructType

from hazemill.functions import clock
from hazemill.storage.files import Location
from hazemill.storage.warehouse import Warehouse

_MINUTES_PER_DAY = 1440


def _to_daily_bitmasks(minutes: Iterable[int]) -> dict[int, int]:
    """Encode epoch minutes as one bitmask per day."""
    masks: dict[int, int] = defaultdict(int)
    for day, minute in (divmod(minute, _MINUTES_PER_DAY) for minute in minutes):
        masks[day] |= 1 << minute
    return masks


class MessageLedger:
    """Stores the first delivery of each message, turning at-least-once into exactly-once.

    The table is partitioned by batch ID, and a small daily index records the minutes in which each
    batch's messages first arrived. Duplicates are identical and so share that minute, which means a
    batch is deduplicated only against the few with overlapping minutes. Unlike a watermark, this is
    exact for arbitrarily late duplicates. Per-batch cost does not grow over the day or with history.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: str) -> None:
        self.spark = warehouse.spark
        self.folder = (warehouse.root / f"tables/{name}").make_folder()
        self._schema = StructType.fromDDL(f"message_id bigint, {columns}")
        self.columns = self._schema.names
        self._index = warehouse.root / f"journal/{name}"

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all stored messages, or only those from the given batches."""
        folders = (
            [self.folder.uri] if batch_ids is None else map(self._folder_of, batch_ids)
        )
        return (
            self.spark.read.schema(self._schema).parquet(*folders).select(*self.columns)
        )

    def admit(
        self, messages: DataFrame, batch_id: int, tracked_column: Column | None = None
    ) -> tuple[DataFrame, list]:
        """Store and return the messages not seen in any earlier batch. Requires ``received_at``.

        A replayed batch overwrites its own partition. Also returns the new messages' distinct values
        of ``tracked_column``, whose cardinality must be bounded by the calendar (dates, for example).
        """
        minute = floor(clock.epoch_seconds("received_at") / 60)
        incoming = messages.select(*self.columns, minute.alias("minute"))
        aggregates = collect_set("minute"), F.min("message_id"), F.max("message_id")
        minutes, min_id, max_id = incoming.agg(*aggregates).first()
        new_messages = incoming.distinct()
        if overlapping_batches := self._batches_in(minutes, before=batch_id):
            seen = self.read(overlapping_batches).filter(
                col("message_id").between(min_id, max_id)
            )
            new_messages = new_messages.join(
                seen.select("message_id"), "message_id", "left_anti"
            )
        observation = Observation()
        tracked = lit(0) if tracked_column is None else tracked_column
        observed = new_messages.observe(
            observation,
            collect_set("minute").alias("minutes"),
            collect_set(tracked).alias("touched"),
        )
        observed.drop("minute").write.parquet(
            self._folder_of(batch_id), mode="overwrite"
        )
        for day, mask in _to_daily_bitmasks(observation.get["minutes"]).items():
            index = self._index_of(day)
            index.write_json(index.read_json() | {str(batch_id): hex(mask)})
        return self.read([batch_id]), list(observation.get["touched"])

    def _folder_of(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _index_of(self, day: int) -> Location:
        return self._index / f"day{day}.json"

    def _batches_in(self, minutes: list[int], before: int) -> set[int]:
        return {
            int(batch_id)
            for day, query_mask in _to_daily_bitmasks(minutes).items()
            for batch_id, mask in self._index_of(day).read_json().items()
            if int(batch_id) < before and int(mask, 16) & query_mask
        }
