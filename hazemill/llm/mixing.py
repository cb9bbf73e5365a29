"""Temperature sampling: resample a corpus so that no single source dominates.

A source with fraction p of all tokens gets a weight proportional to ``p ** exponent``. Exponent 1
keeps the original distribution and 0 makes it uniform. Each source's documents are hashed into
blocks. Every epoch visits those blocks in a new order, until the source's token quota is reached.
Only block-level aggregates are sorted; the documents are then joined to the resulting schedule.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from hazemill.errors import DataError
from hazemill.llm.columns import (
    pack_columns,
    unpack_columns,
    text_or_empty,
    tokenize_words,
)
from hazemill.llm.ordering import with_running_total
from hazemill.operators.joins import Lookup
from hazemill.storage.scratch import checkpoint

# Sort the blocks of each source and epoch in 2^12 buckets (``lane``), so no task holds them all.
_LANE_BITS = 12
_BISECTIONS = 50


@dataclass(frozen=True)
class MixTarget:
    """Size and balance constraints for the data mix.

    ``budget`` is the output size as a multiple of the corpus token count. ``entropy`` is the minimum
    entropy of the source weights, relative to uniform weights; sources are reweighted only as much
    as needed to reach it, and 1 requests the most uniform mix possible. ``max_epochs`` caps the
    number of passes over any source, and takes precedence over ``entropy``.
    """

    budget: float = 1.0
    entropy: float = 1.0
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs or not 0 <= self.entropy <= 1:
            raise ValueError("need 0 < budget <= max_epochs and an entropy from 0 to 1")

    def exponent(self, tokens: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the exponent, given ``source_counts[i]`` sources of ``tokens[i]`` tokens each."""
        proportions = tokens / (tokens @ source_counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return proportions**exponent / (proportions**exponent @ source_counts)

        def meets_min_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ source_counts
            )
            return entropy >= self.entropy * math.log(source_counts.sum()) - 1e-15

        def within_max_epochs(exponent: float) -> bool:
            return (
                self.budget * (compute_weights(exponent) / proportions).max()
                <= self.max_epochs
            )

        return max(
            _bisect(meets_min_entropy, 0.0, 1.0), _bisect(within_max_epochs, 1.0, 0.0)
        )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value nearest ``target`` that satisfies a monotone predicate true at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(_BISECTIONS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def add_source_weights(totals_df: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``source_weight`` and token ``quota`` columns based on ``source_tokens``.

    Only distinct totals are collected to solve for the exponent: at most sqrt(2T) for T tokens.
    """
    size_histogram = totals_df.groupBy("source_tokens").count().collect() or [(1, 1)]
    tokens, source_counts = np.array(sorted(size_histogram), dtype=float).T
    if tokens[0] <= 0:
        raise DataError("every source needs at least one token")
    exponent = target.exponent(tokens, source_counts)
    weight = F.pow("source_tokens", exponent) / float(tokens**exponent @ source_counts)
    quota = floor(
        weight * float(target.budget * (tokens @ source_counts) * (1 + 1e-14))
    )
    return totals_df.withColumns(
        {"exponent": lit(exponent), "source_weight": weight, "quota": quota}
    )


def _expand_blocks_by_epoch(blocks_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per (block, epoch) that starts within its source's quota.

    ``spent`` is the source's cumulative token count before that block.
    """
    block_epochs_df = (
        blocks_df.filter("quota > 0")
        .withColumn(
            "epoch", expr("explode(sequence(0, int((quota - 1) div source_tokens)))")
        )
        .withColumn("turn", xxhash64(lit(seed), "pool", "epoch", "block"))
        .withColumn("lane", shiftright("turn", 64 - _LANE_BITS))
    )

    def sum_preceding_tokens(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("tokens").over(window) - col("tokens")

    lane_keys = ["pool", "epoch", "lane"]
    lane_totals_df = block_epochs_df.groupBy(*lane_keys).agg(
        F.sum("tokens").alias("tokens")
    )
    lane_offsets_df = lane_totals_df.select(
        *lane_keys, sum_preceding_tokens(["pool", "epoch"], "lane").alias("lane_start")
    )
    token_offset = expr("epoch * source_tokens + lane_start") + sum_preceding_tokens(
        lane_keys, "turn", "block"
    )
    return (
        block_epochs_df.join(lane_offsets_df, lane_keys)
        .withColumn("spent", token_offset)
        .filter("spent < quota")
    )


def _schedule_blocks(doc_blocks_df: DataFrame, seed: int) -> DataFrame:
    """Assign each (block, epoch) a global ``step`` and an inclusive document cutoff, ``last_draw``."""
    block_keys = ["pool", "block"]
    blocks_df = doc_blocks_df.groupBy(*block_keys, "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("tokens"), F.max("draw").alias("last_draw")
    )
    block_epochs_df = checkpoint(_expand_blocks_by_epoch(blocks_df, seed))
    exceeds_quota = expr("spent + tokens > quota")
    overflow_df = block_epochs_df.filter(exceeds_quota).select(
        *block_keys, "epoch", "spent", "turn"
    )
    truncated_df = (
        Lookup(overflow_df, block_keys)
        .attach(doc_blocks_df, "inner")
        .withColumn(
            "tokens",
            F.sum("n_tokens").over(Window.partitionBy(*block_keys).orderBy("draw")),
        )
        .filter(~exceeds_quota)
        .groupBy(*overflow_df.columns, "quota")
        .agg(F.max("tokens").alias("tokens"), F.max("draw").alias("last_draw"))
    )
    selected_df = checkpoint(
        block_epochs_df.filter(~exceeds_quota)
        .select(truncated_df.columns)
        .union(truncated_df)
    )
    order_cols = [expr("(spent + tokens / 2) / quota"), col("turn")]
    ordered_df, _ = with_running_total(selected_df, order_cols, lit(1))
    return ordered_df.select(
        *block_keys, "epoch", "last_draw", col("before").alias("step")
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget,
    source_col: str = "source",
    tokens: Column | None = None,
    block_tokens: int = 1 << 15,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus, emitting each document once per epoch that selects it (possibly none).

    Adds ``n_tokens``, ``source_weight``, ``exponent``, ``epoch``, ``step`` and ``draw``. Ordering by
    ``step`` (a contiguous, 0-based block index) and ``draw`` interleaves sources evenly, so any long
    run of rows has the target weights. No source exceeds its quota, and any shortfall is smaller than
    its next document. A source repeats documents only after all of them have been used.

    ``tokens`` defaults to the word count plus one end-of-text token; nulls and counts below 1 become 1.
    A null source forms its own group. Rows with the same ID and text are selected or dropped together.
    """
    if tokens is None:
        tokens = size(tokenize_words(text_or_empty())) + 1
    packed_df = pack_columns(
        docs,
        pool=struct(col(source_col).alias("source")),
        n_tokens=greatest(tokens.cast("long"), lit(1)),
        draw=xxhash64(lit(seed), "doc_id", text_or_empty()),
    )
    doc_sizes_df = checkpoint(
        packed_df.groupBy("pool", "draw").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    totals_df = doc_sizes_df.groupBy("pool").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    weights_lookup = Lookup(add_source_weights(totals_df, target), ["pool"])

    def assign_blocks(df: DataFrame) -> DataFrame:
        num_blocks = ceil(col("source_tokens") / block_tokens)
        return weights_lookup.attach(df, "inner").withColumn(
            "block", pmod("draw", num_blocks)
        )

    schedule_lookup = Lookup(
        _schedule_blocks(assign_blocks(doc_sizes_df), seed), ["pool", "block"]
    )
    mixed_df = schedule_lookup.attach(assign_blocks(packed_df), "inner").filter(
        "draw <= last_draw"
    )
    return unpack_columns(
        mixed_df, "n_tokens", "source_weight", "exponent", "epoch", "step", "draw"
    )
