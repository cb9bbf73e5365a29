"""Parquet tables with atomic commits, so an interrupted job cannot lose data."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    from_json,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hazemill.errors import TableNotReady
from hazemill.functions.fields import quoted_name
from hazemill.storage.files import (
    Location,
    concurrent_writers,
    paired_concurrent_writers,
)
from hazemill.storage.scratch import checkpoint

Day = dt.date | None
DAY_COLUMN = "date"
SLOT_COLUMN = "stored_in"
# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A partition with more slots than this is compacted once an append writes only to other partitions.
_MAX_SLOTS = 16
# The slot for rows held back from a staged write. It is never committed.
_HELD_SLOT = -1


def collect_distinct_days(df: DataFrame) -> list[Day]:
    """Collect the distinct ``date`` values. The result stays small regardless of row count."""
    return [row[0] for row in df.select(DAY_COLUMN).distinct().collect()]


def rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by date so that each day gets a few well-sized files. Skewed days are split."""
    return df.hint("rebalance", DAY_COLUMN)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def partition_names(partitions: Collection) -> set[str]:
    """Convert partition values to partition names. Table methods accept either form."""
    return {NULL_PARTITION if value is None else str(value) for value in partitions}


@dataclass
class _Journal:
    """Table metadata: each partition's active ``slots`` and the version it last ``changed`` in.

    An unpartitioned table (no ``key``) has a single partition named by the empty string. In
    ``changed``, that name also marks a full table overwrite.
    """

    schema: dict | None = None
    key: str | None = None
    version: int = 0
    slots: dict[str, list[int]] = field(default_factory=dict)
    changed: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A Parquet table, optionally partitioned by a ``key`` column such as a date or hour.

    Parquet has no transactions, so each partition has numbered subfolders called slots. Data is
    written once, to an unused slot, and committed by replacing a small journal file. Commits are
    atomic for readers, and a crash needs no recovery step. Superseded rows stay on disk until
    their slot is reused. Concurrent writers are not supported.
    """

    def __init__(self, root: Location, name: str, key: str | None = None) -> None:
        self.spark = root.spark
        self.name = name
        self.key = key
        self.folder = root / f"tables/{name}"
        self._journal_file = root / f"journal/{name}.json"

    def _journal(self) -> _Journal:
        return _Journal(**self._journal_file.read_json())

    def exists(self) -> bool:
        return self._journal().schema is not None

    def stored_key(self) -> str | None:
        """Return the partition column of the stored data."""
        return self._journal().key

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return self._journal().version

    def last_batch(self, writer_id: str = "") -> int:
        """Return the last batch ID committed by the writer, or -1 if there is none."""
        return self._journal().batches.get(writer_id, -1)

    def changed_since(self, version: int) -> list[str] | None:
        """Return the partitions changed after ``version``, or None if the whole table changed."""
        names = [
            name for name, latest in self._journal().changed.items() if latest > version
        ]
        return None if "" in names else names

    def days(self) -> list[Day]:
        """Return the dates that have data in a date-partitioned table."""
        names = self._journal().slots
        return [
            None if name == NULL_PARTITION else dt.date.fromisoformat(name)
            for name in names
        ]

    def folders(self, partitions: Collection | None = None) -> list[str]:
        """Return the active data folders, which any Parquet reader can read."""
        return self._folders(self._journal(), partitions)

    def _folders(self, journal: _Journal, partitions: Collection | None) -> list[str]:
        return [
            f"{self.folder}/{f'{journal.key}={name}/' if journal.key else ''}{SLOT_COLUMN}={slot}"
            for name in sorted(
                journal.slots if partitions is None else partition_names(partitions)
            )
            for slot in journal.slots.get(name, ())
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        journal = self._journal()
        if journal.schema is None:
            raise TableNotReady(
                f"table {self.name} is missing or unfinished at {self.folder}"
            )
        schema = StructType.fromJson(journal.schema)
        if not (folders := self._folders(journal, partitions)):
            return empty_dataframe(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.uri)
            .parquet(*folders)
        )
        return df.selectExpr(*map(quoted_name, schema.names))

    def counts(self, *counts: Column) -> DataFrame:
        """Return the partition key and ``counts`` for each active folder of a partitioned table.

        With this grouping, plain counts scan no rows under ``parquet_aggregate_pushdown``.
        """
        journal = self._journal()
        if not (folders := self._folders(journal, None)):
            return self.read().groupBy(journal.key).agg(*counts)
        schema = StructType.fromJson(journal.schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.uri)
            .parquet(*folders)
        )
        return df.groupBy(journal.key, SLOT_COLUMN).agg(*counts).drop(SLOT_COLUMN)

    def with_stored(
        self, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Union ``df`` with the matching columns of the stored rows, if the table exists."""
        if not self.exists():
            return df
        return df.unionByName(
            self.read(partitions).select(*map(quoted_name, df.columns))
        )

    def create_if_absent(self, schema: StructType) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if self.exists():
            return False
        if self.folder.names():
            raise TableNotReady(
                f"{self.folder} holds files but no finished table; load it again"
            )
        self._commit(_Journal(schema.jsonValue(), self.key), {""})
        return True

    def replace(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the data, schema and partitioning. A failure leaves the old table intact.

        Set ``gathered`` to skip the shuffle when ``df`` is already clustered by partition key.
        """
        if gathered:
            self.rewrite(df.limit(0), kept=df)
        else:
            self.rewrite(df)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        batch: int | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the table or the given partitions with ``df``, which may read from the table.

        The data and its ``batch`` ID are committed atomically. Pass stored rows to retain as
        ``kept``: they are already clustered by partition key, so they are not shuffled again.
        """
        journal = self._journal()
        full_overwrite = partitions is None or journal.schema is None
        if full_overwrite and journal.key != self.key:
            journal.key, journal.slots = self.key, {}
        written = self._write(journal, df, kept) if full_overwrite or partitions else {}
        if full_overwrite:
            journal.schema, journal.slots, journal.changed = (
                df.schema.jsonValue(),
                {},
                {},
            )
        replaced = {""} if full_overwrite else partition_names(partitions)
        unchanged = {
            name: slots for name, slots in journal.slots.items() if name not in replaced
        }
        if conflicts := unchanged.keys() & written:
            raise ValueError(
                f"rows would replace {sorted(conflicts)} of {self.name} unasked"
            )
        journal.slots = unchanged | {name: [slot] for name, slot in written.items()}
        self._commit(journal, replaced | written.keys(), batch)

    def stage(
        self, df: DataFrame, held_column: str
    ) -> tuple[DataFrame, dict[str, list[int]]]:
        """Stage rows already clustered by partition, holding back those flagged by ``held_column``.

        Return the held-back rows and the slots of the staged rows, both from a single pass. The
        table is unchanged until those slots are passed to :meth:`rewrite_staged`.
        """
        partition_name = coalesce(col(self.key).cast("string"), lit(NULL_PARTITION))
        used = self._journal().slots
        free = {
            n: min(set(range(len(slots) + 1)) - set(slots)) for n, slots in used.items()
        }
        slot = when(col(held_column), _HELD_SLOT)
        for slot_id in set(free.values()) - {0}:
            slot = slot.when(
                partition_name.isin([n for n in free if free[n] == slot_id]), slot_id
            )
        output_df = df.withColumn(SLOT_COLUMN, slot.otherwise(0)).drop(held_column)
        observation = Observation()
        slots_metric = collect_set(struct(self.key, SLOT_COLUMN))
        slots_metric = slots_metric.cast("array<struct<value string, slot int>>").alias(
            "places"
        )
        writer = output_df.observe(observation, slots_metric).write.partitionBy(
            self.key, SLOT_COLUMN
        )
        with paired_concurrent_writers(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.folder.uri, "overwrite"
            )
        held_slots, staged_slots = {}, {}
        for value, slot_id in observation.get["places"]:
            (held_slots if slot_id == _HELD_SLOT else staged_slots)[
                value or NULL_PARTITION
            ] = [slot_id]
        schema = df.drop(held_column).schema
        if not (
            folders := self._folders(_Journal(key=self.key, slots=held_slots), None)
        ):
            return empty_dataframe(self.spark, schema), staged_slots
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        return reader.parquet(*folders).drop(SLOT_COLUMN), staged_slots

    def rewrite_staged(
        self,
        staged: dict[str, list[int]],
        df: DataFrame,
        partitions: Collection | None = None,
        batch: int | None = None,
    ) -> None:
        """Like :meth:`rewrite`, but with the retained rows already written by :meth:`stage`."""
        journal = self._journal()
        used = journal.slots | {
            n: journal.slots.get(n, []) + new for n, new in staged.items()
        }
        written = self._write(_Journal(key=self.key, slots=used), df)
        slots = staged | {
            name: [*staged.get(name, ()), slot] for name, slot in written.items()
        }
        if full_overwrite := partitions is None or journal.schema is None:
            journal.schema, journal.key = df.schema.jsonValue(), self.key
            journal.slots, journal.changed = {}, {}
        replaced = {""} if full_overwrite else partition_names(partitions)
        unchanged = {
            name: old for name, old in journal.slots.items() if name not in replaced
        }
        if conflicts := unchanged.keys() & slots:
            raise ValueError(
                f"rows would replace {sorted(conflicts)} of {self.name} unasked"
            )
        journal.slots = unchanged | slots
        self._commit(journal, replaced | slots.keys(), batch)

    def append(
        self, df: DataFrame, batch: int | None = None, writer_id: str = ""
    ) -> None:
        """Append rows, matching columns by name. Idempotent per writer and ``batch`` ID."""
        journal = self._journal()
        if batch is not None and batch <= journal.batches.get(writer_id, -1):
            return
        if journal.schema is None:
            journal.schema, journal.key = df.schema.toNullable().jsonValue(), self.key
        written = self._write(
            journal, df.to(StructType.fromJson(journal.schema).toNullable())
        )
        for name, slot in written.items():
            journal.slots.setdefault(name, []).append(slot)
        self._commit(journal, written, batch, writer_id)
        fragmented = {
            name for name, slots in journal.slots.items() if len(slots) > _MAX_SLOTS
        }
        if written and (to_compact := fragmented - written.keys()):
            self.rewrite(self.read(to_compact), to_compact)

    def upsert(self, df: DataFrame, keys: list[str], batch: int | None = None) -> None:
        """Upsert rows on ``keys`` by rewriting the whole table. Null keys never match."""
        if self.exists():
            df = checkpoint(df)
            df = df.unionByName(self.read().join(df, keys, "left_anti"))
        self.rewrite(df, batch=batch)

    def _write(
        self, journal: _Journal, df: DataFrame, kept: DataFrame | None = None
    ) -> dict[str, int]:
        """Write each partition to its first free slot, and return the slots by partition name."""
        free = {
            n: min(set(range(len(used) + 1)) - set(used))
            for n, used in journal.slots.items()
        }
        df = df.hint("rebalance", journal.key) if journal.key else df
        df = df if kept is None else df.unionByName(kept)
        if not journal.key:
            df.write.parquet(
                f"{self.folder}/{SLOT_COLUMN}={free.get('', 0)}", mode="overwrite"
            )
            return {"": free.get("", 0)}
        key, slot = col(journal.key), lit(0)
        if nonzero_slots := {
            name: slot_id for name, slot_id in free.items() if slot_id
        }:
            name = coalesce(key.cast("string"), lit(NULL_PARTITION))
            slot = coalesce(
                from_json(lit(json.dumps(nonzero_slots)), "map<string, int>")[name],
                slot,
            )
        observation = Observation()
        values = collect_set(key).cast("array<string>").alias("values")
        observed = df.observe(
            observation, values, F.max(key.isNull()).alias("has_null")
        )
        writer = observed.withColumn(SLOT_COLUMN, slot).write.partitionBy(
            journal.key, SLOT_COLUMN
        )
        # Dynamic overwrite moves partitions into place one by one; a new table can skip that cost.
        mode = "overwrite" if self.folder.exists() else "error"
        with concurrent_writers(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.folder.uri, mode
            )
        names = [
            *observation.get["values"],
            *([NULL_PARTITION] if observation.get["has_null"] else []),
        ]
        return {name: free.get(name, 0) for name in names}

    def _commit(
        self,
        journal: _Journal,
        changed_partitions: Collection[str],
        batch: int | None = None,
        writer_id: str = "",
    ) -> None:
        journal.version += 1
        journal.changed |= dict.fromkeys(changed_partitions, journal.version)
        if batch is not None:
            journal.batches[writer_id] = batch
        self._journal_file.write_json(asdict(journal))
