"""Distributed operations over a globally ordered DataFrame, executed in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from hazemill.storage.scratch import checkpoint

# Keys sampled per range. At this sample size, range sizes vary by about a sixth.
_KEYS_PER_RANGE = 32


def collect_as_literal(df: DataFrame) -> Column:
    """Collect a small array from a one-row, one-column DataFrame as a literal for other plans."""
    (field,) = df.schema
    return from_json(lit(df.select(to_json(df[0])).first()[0]), field.dataType)


def search_sorted_right(sorted_array: Column, key: Column) -> Column:
    """Count the elements of an ascending array that are <= ``key``, using binary search."""

    def advance(index: Column, power: Column) -> Column:
        next_index = index + F.pow(2, power).cast("int")
        return when(get(sorted_array, next_index - 1) <= key, next_index).otherwise(
            index
        )

    return aggregate(
        sequence(ceil(log2(size(sorted_array) + 1)), lit(0)), lit(0), advance
    )


@dataclass(frozen=True)
class Ranges:
    """Range partitioning on the struct column ``key``, with at most one range per shuffle partition.

    ``starts`` holds each range's lower bound. The boundaries affect only load balancing, never
    results.
    """

    starts: Column
    partitions: int

    @classmethod
    def of(cls, df: DataFrame) -> "Ranges":
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_df = (
            df.select("key")
            .orderBy(xxhash64("key"))
            .limit(_KEYS_PER_RANGE * partitions)
        )
        keys_df = sample_df.union(df.agg(F.min("key"))).selectExpr(
            "sort_array(collect_list(key)) keys"
        )
        bounds_sql = (
            f"filter(keys, (key, i) -> i % ceil(size(keys) / {partitions}) = 0)"
        )
        return cls(
            collect_as_literal(
                keys_df.selectExpr(f"array_distinct({bounds_sql}) starts")
            ),
            partitions,
        )

    @property
    def number(self) -> Column:
        """The 0-based index of the range containing the row's ``key``."""
        return search_sorted_right(self.starts, col("key")) - 1


def with_running_total(
    df: DataFrame, order_cols: list[Column], amount: Column
) -> tuple[DataFrame, int]:
    """Add ``before``, the exclusive running sum of integer ``amount``, and also return the total.

    Rows are shuffled once and returned in order. Only keys and amounts are checkpointed to compute
    the range offsets, so ``df`` is evaluated twice and must be deterministic.
    """
    sort_key = struct(
        *(column.alias(f"part_{i}") for i, column in enumerate(order_cols))
    )
    keyed_df = df.withColumns({"key": sort_key, "amount": amount.cast("long")})
    amounts_df = checkpoint(keyed_df.select("key", "amount"))
    ranges = Ranges.of(amounts_df)
    range_totals = dict(
        amounts_df.groupBy(ranges.number).agg(F.sum("amount")).collect()
    )
    offsets = [0]
    for range_id in range(ranges.partitions):
        offsets.append(offsets[-1] + range_totals.get(range_id, 0))
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("range")]
    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = keyed_df.withColumn("range", ranges.number).repartitionById(
        ranges.partitions, "range"
    )
    prefix_sum = offset + F.sum("amount").over(window) - col("amount")
    return (
        partitioned_df.withColumn("before", prefix_sum).drop("key", "amount", "range"),
        offsets[-1],
    )
