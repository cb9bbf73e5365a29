"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr

from hazemill.session import BROADCAST_BYTES, GROUP_ROWS
from hazemill.storage.scratch import checkpoint, checkpoint_and_count

# Each hot key is salted across this many buckets. Any key outside the top MAX_HOT_KEYS has
# less than a thousandth of the rows, and is joined without salting.
NUM_SALT_BUCKETS = 1024
MAX_HOT_KEYS = 1000
# Maximum Bloom filter size in 64-bit words. Exceeding its capacity only adds false positives.
FILTER_WORDS = 1 << 21


class Lookup:
    """A lookup table keyed by ``keys``, checkpointed once with its size estimated.

    A small table is broadcast to avoid a shuffle. Otherwise both sides of the join are shuffled
    and hot keys are salted. If ``match_nulls`` is true, join keys are compared with null-safe
    equality.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ) -> None:
        self.keys = list(keys)
        self.match_nulls = match_nulls
        self.table, self.size = checkpoint_and_count(
            table, expr("octet_length(to_json(struct(*)))")
        )

    def is_empty(self) -> bool:
        return self.size == 0

    def is_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.of(self.table.sparkSession)

    def attach(
        self, df: DataFrame, how: str = "left", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join the table's non-key columns to ``df``: left, inner, left_semi or left_anti.

        ``on`` names the join keys in ``df`` if they differ from the table's key columns.
        """
        on = list(on or self.keys)
        if self.is_broadcast():
            return self._join(df, on, broadcast(self.table), self.keys, how)
        hot_keys = broadcast(checkpoint(_find_hot_keys(df, on)))
        # Salting by input partition id also spreads exact duplicates, and assigns each row the
        # same salt when a task is retried.
        salted_df = self._join(df, on, hot_keys, on, "left").withColumn(
            "_salt", expr(f"if(_hot, spark_partition_id() % {NUM_SALT_BUCKETS}, 0)")
        )
        replicated_table = self._join(
            self.table, self.keys, hot_keys, on, "left"
        ).withColumn(
            "_salt", expr(f"explode(sequence(0, if(_hot, {NUM_SALT_BUCKETS - 1}, 0)))")
        )
        joined = self._join(
            salted_df, [*on, "_salt"], replicated_table, [*self.keys, "_salt"], how
        )
        return joined.drop("_hot", "_salt")

    def split(
        self,
        df: DataFrame,
        materialise: Callable[[DataFrame, str], tuple] | None = None,
    ) -> tuple:
        """Split ``df`` into materialised candidate matches and definite non-matches.

        A Bloom filter on the join keys separates them without a shuffle. This is useful when the
        table is too large to broadcast and few rows match it.

        Each output costs a scan of ``df``. Callers that write the rows anyway can split them in
        that pass: ``materialise`` receives all rows and the name of the candidate flag column, and
        returns both outputs.
        """
        num_words = min(self.size // 128 + 1, FILTER_WORDS)
        hash_sql = f"xxhash64({', '.join(self.keys)})"
        word_index = expr(f"pmod({hash_sql}, {num_words})")
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        bloom_filter = self.table.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bitmask_sql}) as _marks")
        )
        joined = df.join(
            broadcast(checkpoint(bloom_filter)), word_index == col("_word"), "left"
        )
        might_match = expr(f"(({bitmask_sql}) & ~_marks) <=> 0")
        if materialise:
            flagged = joined.withColumn("_candidate", might_match).drop(
                "_word", "_marks"
            )
            return materialise(flagged, "_candidate")
        candidates, unmatched = (
            joined.filter(condition).drop("_word", "_marks")
            for condition in (might_match, ~might_match)
        )
        return checkpoint(candidates), unmatched

    def _join(
        self,
        left: DataFrame,
        on: list[str],
        right: DataFrame,
        keys: list[str],
        how: str,
    ) -> DataFrame:
        key_aliases = {key: f"_other_{key}" for key in keys}
        equality_op = "<=>" if self.match_nulls else "="
        condition = " and ".join(
            f"{a} {equality_op} {b}" for a, b in zip(on, key_aliases.values())
        )
        joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
        return joined.drop(*key_aliases.values())


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = key_counts.filter(col("_rows") > GROUP_ROWS.of(df.sparkSession))
    return (
        hot_keys.orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(*keys, "true as _hot")
    )
