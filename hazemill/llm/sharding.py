"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each dimension is quantised by rank, and the rows are sorted by the Hilbert index of their cell and
split into ranges of equal size. The curve preserves locality in every dimension, so each shard
covers a narrow range of each column. The rows are shuffled once, and no Python runs on executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    getbit,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from hazemill.llm.columns import (
    add_columns_sequentially,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from hazemill.llm.ordering import (
    collect_as_literal,
    search_sorted_right,
    with_running_total,
)

# The state table has d * 4^d entries for d dimensions, and more dimensions prune little anyway.
MAX_DIMENSIONS = 6


def _build_hilbert_state_table(num_dims: int) -> list[int]:
    """Build a table from ``orientation * 2^d + corner`` to ``next_orientation * 2^d + position``.

    ``position`` is the corner's index in traversal order. An orientation encodes the curve's entry
    corner and exit axis for a cube (Hamilton, "Compact Hilbert indices", 2006).
    """
    num_corners = 1 << num_dims

    def to_gray_code(number: int) -> int:
        return number ^ number >> 1

    def rotate_left(bits: int, shift: int) -> int:
        return (bits << shift | bits >> num_dims - shift) % num_corners

    table = [0] * (num_dims * num_corners * num_corners)
    for orientation in range(num_dims * num_corners):
        axis, entry = divmod(orientation, num_corners)
        for position in range(num_corners):
            odd_position = (position - 1) | 1
            axis_offset = (
                (odd_position ^ odd_position + 1).bit_length() - 1 if position else 0
            )
            next_entry = entry ^ rotate_left(
                to_gray_code(odd_position - 1) if position else 0, axis + 1
            )
            next_orientation = (
                axis + axis_offset + 1
            ) % num_dims * num_corners + next_entry
            corner = entry ^ rotate_left(to_gray_code(position), axis + 1)
            table[orientation * num_corners + corner] = (
                next_orientation * num_corners + position
            )
    return table


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates lie in ``range(2 ** bits)``."""
    if not 1 <= len(coords) <= MAX_DIMENSIONS or not 1 <= bits * len(coords) <= 62:
        raise ValueError(
            f"need 1 to {MAX_DIMENSIONS} dimensions and 1 to 62 bits in all"
        )
    num_corners = 1 << len(coords)
    state_table = from_json(
        lit(str(_build_hilbert_state_table(len(coords)))), "array<int>"
    )

    def make_state(orientation: Column, index: Column) -> Column:
        return struct(
            orientation.alias("orientation"), index.cast("long").alias("index")
        )

    def advance_state(state: Column, level: Column) -> Column:
        corner = sum(
            getbit(coord, level) * (1 << axis) for axis, coord in enumerate(coords)
        )
        transition = state_table[state.orientation * num_corners + corner]
        return make_state(
            shiftright(transition, len(coords)),
            state.index * num_corners + transition % num_corners,
        )

    levels = sequence(lit(bits - 1), lit(0))
    return aggregate(
        levels, make_state(lit(0), lit(0)), advance_state, lambda state: state.index
    )


def _compute_quantile_bins(
    df: DataFrame, columns: list[str], bits: int
) -> list[Column]:
    """Bin each column by the fraction of rows with a smaller value, in steps of ``2 ** -bits``."""

    def build_axis_key(axis: int) -> Column:
        fields = (
            when(lit(i == axis), col(name)).alias(name)
            for i, name in enumerate(columns)
        )
        return struct(lit(axis).alias("axis"), *fields)

    axis_keys = [build_axis_key(axis) for axis in range(len(columns))]
    value_counts = (
        df.select(explode(array(*axis_keys)).alias("value")).groupBy("value").count()
    )
    ranked, total = with_running_total(value_counts, [col("value")], col("count"))
    num_rows = max(total // len(columns), 1)
    boundaries = collect_as_literal(
        ranked.groupBy(
            "value.axis",
            expr(f"before % {num_rows} * {1 << bits} div {num_rows} as cell"),
        )
        .agg(F.min("value").alias("least"))
        .selectExpr("sort_array(collect_list(struct(least, cell))) as steps")
    )
    return [
        get(boundaries.cell, search_sorted_right(boundaries.least, key) - 1)
        for key in axis_keys
    ]


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a contiguous zero-based row number per shard.

    Shard row counts differ by at most one, regardless of skew; with fewer rows than shards, some
    shards are empty. Nulls sort first in each dimension. Rows within a cell are ordered by text
    hash and then by id, so identical texts and duplicate rows in that cell are adjacent.
    """
    if num_shards < 1:
        raise ValueError("need at least one shard")
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    curve_index = hilbert_index([col(f"{axis}_cell") for axis in axes], bits)
    packed = pack_columns(
        docs, id=col("doc_id"), content=xxhash64(text_or_empty()), **axes
    )
    cells = {
        f"{axis}_cell": cell
        for axis, cell in zip(axes, _compute_quantile_bins(packed, list(axes), bits))
    }
    sort_keys = [col("curve_index"), col("content"), col("id")]
    ranked, num_rows = with_running_total(
        add_columns_sequentially(packed, **cells, curve_index=curve_index),
        sort_keys,
        lit(1),
    )
    sharded = ranked.withColumn(
        "shard", expr(f"int(before * {num_shards} div {max(num_rows, 1)})")
    )
    slot = expr(f"before - (shard * {num_rows}L + {num_shards - 1}) div {num_shards}")
    return unpack_columns(
        sharded.withColumn("slot", slot), "curve_index", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot, and read it back.

    Each file covers a contiguous curve range, so its footer statistics enable data skipping.
    """
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    sorted_rows.write.parquet(path, partitionBy="shard", compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and ``min_`` and ``max_`` per dimension, ignoring nulls."""
    bounds = [
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in dimensions
        for agg in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *bounds)
