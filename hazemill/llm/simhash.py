"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

The 64 bits are split into a ring of ``d + 1`` segments. If two fingerprints differ in at most d
bits, there is a starting segment from which every chain of k consecutive segments differs in at
most ``k * d / (d + 1)`` bits, i.e. fewer than k (Qin and Xiao, 2018). The first segments of that
chain provide the bucket keys for candidate generation, and the rest are checked before the full
Hamming distance. The filter has no false negatives.

Fingerprints are deduplicated first, and each task emits only a spanning forest of the edges it
finds. Hot keys are processed in tiles of bounded size, which avoid repeating comparisons between
fingerprints already known to be in the same connected component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
    xxhash64,
)

from hazemill.llm import batches
from hazemill.llm.batches import to_bytes_and_offsets, split_words
from hazemill.llm.columns import pack_columns, unpack_columns, text_or_empty
from hazemill.operators.components import label_components
from hazemill.operators.joins import Lookup
from hazemill.storage.scratch import checkpoint, checkpoint_and_count

_SEED = 42
_BUCKET_KEYS = ["probe", "shared"]
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# Key chains are extended until a fingerprint collides with about this many unrelated ones per key.
_MAX_RANDOM_COLLISIONS = 256


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, doc_offsets = split_words(pc.ascii_lower(texts).cast(pa.string()))
    data, byte_offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(words, "", " ")
    )
    word_counts = np.diff(doc_offsets)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    doc_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word_idx = (
        np.arange(len(doc_idx))
        + (doc_offsets[:-1] - np.cumsum(shingle_counts) + shingle_counts)[doc_idx]
    )
    end_offsets = (
        byte_offsets[
            np.minimum(first_word_idx + shingle_words, doc_offsets[1:][doc_idx])
        ]
        - 1
    )
    spans = zip(byte_offsets[first_word_idx].data, end_offsets.data)
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(data[start:end], _SEED) for start, end in spans), "<u8", len(doc_idx)
    )
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit ``fingerprint`` with the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return batches.with_arrow_column(
        docs, "fingerprint", fingerprint_fn, "long", batches.sanitize_text()
    )


def _build_bitmask(bit_positions) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bit_positions)).view(np.int64))


@dataclass(frozen=True)
class SegmentRing:
    """Pigeonring segmentation of a fingerprint for a given ``max_distance``."""

    max_distance: int

    @property
    def size(self) -> int:
        return self.max_distance + 1

    def chain(self, start: int, length: int) -> np.ndarray:
        """Return the bit positions of ``length`` segments from ``start``, wrapping around."""
        segments = np.array_split(np.arange(64), self.size)
        return np.concatenate(
            [segments[(start + offset) % self.size] for offset in range(length)]
        )

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that any viable chain matches exactly under some mask.

        A viable chain differs in fewer than k bits over its first k segments, so if those are split
        into k parts, at least one part is identical.
        """
        keys = [(start, self.chain(start, 1)) for start in range(self.size)]
        for prefix_length in range(2, min(length, self.size) + 1):
            keys = [
                (start, np.concatenate([key_bits, part]))
                for start, key_bits in keys
                for part in np.array_split(
                    np.setdiff1d(self.chain(start, prefix_length), key_bits),
                    prefix_length,
                )
            ]
        return [(start, _build_bitmask(key_bits)) for start, key_bits in keys]

    def keys_for(self, num_fingerprints: int) -> list[tuple[int, int]]:
        """Return keys for the shortest chain (2-4 segments) selective enough for the input size."""
        required_bits = math.log2(max(num_fingerprints, 1) / _MAX_RANDOM_COLLISIONS)
        return self.keys(
            min(max(math.ceil(2 * required_bits * self.size / 64 - 1), 2), 4)
        )

    def spanning_links(
        self, groups: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare fingerprints within each group and yield edges to their union-find roots."""
        lengths = range(2, self.size)
        starts = range(self.size)
        chain_masks = {
            k: np.array([_build_bitmask(self.chain(start, k)) for start in starts])
            for k in lengths
        }
        for batch in groups:
            members = batch["members"].flatten().to_numpy()
            group_sizes = pc.list_value_length(batch["members"]).to_numpy()
            member_starts = np.repeat(batch["start"].to_numpy(), group_sizes)
            remaining_in_group = (
                np.repeat(np.cumsum(group_sizes), group_sizes)
                - np.arange(len(members))
                - 1
            )
            nodes, node_idx = np.unique(members, return_inverse=True)
            parent = np.arange(len(nodes))
            active = np.arange(len(members))
            for offset in range(1, group_sizes.max(initial=0)):
                left = active = active[remaining_in_group[active] >= offset]
                diff_bits = members[left] ^ members[left + offset]
                for chain_length, masks in chain_masks.items():
                    viable = (
                        _bit_count(diff_bits & masks[member_starts[left]])
                        < chain_length
                    )
                    left, diff_bits = left[viable], diff_bits[viable]
                left = left[_bit_count(diff_bits) <= self.max_distance]
                _union(parent, node_idx[left], node_idx[left + offset])
            roots = nodes[_find(parent, np.arange(len(nodes)))]
            yield pa.record_batch(
                {"a": nodes[roots != nodes], "b": roots[roots != nodes]}
            )


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != nodes).any():
        parent[nodes] = parent[parent[nodes]]
        nodes = parent[nodes]
    return nodes


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a, b = _find(parent, a), _find(parent, b)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(parent, b, a)


def _links(ring: SegmentRing, tiled: DataFrame) -> DataFrame:
    """Return edges that span the near-duplicate pairs within each bucket and ``tile``."""
    batches.limit_arrow_batch_size(tiled.sparkSession)
    # Groups are CPU-heavy for their size in bytes, so Spark must not coalesce these partitions.
    num_partitions = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (
        tiled.repartition(num_partitions, *_BUCKET_KEYS, "tile")
        .groupBy(*_BUCKET_KEYS, "tile", "start")
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    edges = groups.select("start", "members").mapInArrow(
        ring.spanning_links, "a long, b long"
    )
    return checkpoint(edges.distinct())


def _build_unmerged_tiles(hot_key_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles pairing fingerprints outside a bucket's largest ``component`` with all others.

    Those fingerprints are hashed into the first blocks, and the largest component into the
    remaining ones. A tile is a pair of blocks, at least one of which is outside that component.
    """
    bucket_stats = (
        hot_key_rows.groupBy(*_BUCKET_KEYS, "component")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            expr("max(struct(count, component)).component as main"),
            expr(f"ceil(max(count) / {tile_rows}) as main_blocks"),
            expr(f"ceil((sum(count) - max(count)) / {tile_rows}) as stray_blocks"),
        )
    )
    block_id_sql = """if(component = main, stray_blocks + pmod(xxhash64(fingerprint), main_blocks),
                pmod(xxhash64(fingerprint), stray_blocks))"""
    num_candidate_blocks_sql = "stray_blocks + if(component = main, 0, main_blocks)"
    return (
        Lookup(bucket_stats.filter("stray_blocks > 0"), _BUCKET_KEYS)
        .attach(hot_key_rows, "inner")
        .withColumn("own", expr(block_id_sql))
        .withColumn(
            "other",
            expr(
                f"explode(array_remove(sequence(0, {num_candidate_blocks_sql} - 1), own))"
            ),
        )
        .withColumn(
            "tile", expr("greatest(own, other) * stray_blocks + least(own, other)")
        )
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 4, tile_rows: int = 512
) -> DataFrame:
    """Add the connected ``component`` of each row. Rows must be unique by ``fingerprint``.

    A key with more than twice ``tile_rows`` members is a hot key, caused for example by a large
    cluster of near duplicates. A first pass compares its members only within sorted and randomly
    assigned tiles, which takes linear time and connects most of them. The remaining members are
    then compared with all others, so the result is still exact.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    ring = SegmentRing(max_distance)
    nodes, num_nodes = checkpoint_and_count(
        nodes.withColumn("node", col("fingerprint"))
    )
    keys_sql = ", ".join(
        f"struct({probe} as probe, {start} as start, fingerprint & {mask}L as shared)"
        for probe, (start, mask) in enumerate(ring.keys_for(num_nodes))
    )
    keyed = nodes.selectExpr("fingerprint", f"inline(array({keys_sql}))", "0L as tile")
    hot_keys = Lookup(
        keyed.groupBy(*_BUCKET_KEYS).count().filter(col("count") > 2 * tile_rows),
        _BUCKET_KEYS,
    )
    if hot_keys.is_empty():
        return label_components(nodes, _links(ring, keyed)).drop("node")
    hot_key_rows = checkpoint(
        hot_keys.attach(keyed, "inner").orderBy(*_BUCKET_KEYS, "fingerprint")
    )
    sorted_tile_sql = f"monotonically_increasing_id() div {tile_rows}"
    hashed_tile_sql = f"-1 - pmod(xxhash64(fingerprint, probe), count div {tile_rows})"
    tiled = hot_key_rows.withColumn(
        "tile", expr(f"explode(array({sorted_tile_sql}, {hashed_tile_sql}))")
    )
    edges = _links(
        ring, hot_keys.attach(keyed, "left_anti").unionByName(tiled.drop("count"))
    )
    labelled = label_components(
        hot_key_rows.withColumn("node", col("fingerprint")), edges
    )
    remaining_edges = _links(ring, _build_unmerged_tiles(labelled, tile_rows))
    return label_components(nodes, edges.union(remaining_edges)).drop("node")


def _with_group_representatives(
    rows: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add ``leader``, the minimum ``member`` in each row's connected component."""
    nodes = rows.groupBy("fingerprint").agg(
        F.min("member").alias("least"), count("*").alias("n")
    )
    labelled = link_fingerprints(nodes, max_distance, tile_rows)
    groups = labelled.groupBy("component").agg(
        F.min("least").alias("leader"), F.sum("n").alias("rows")
    )
    duplicate_nodes = Lookup(groups.filter("rows > 1"), ["component"]).attach(
        labelled, "inner"
    )
    with_representatives = Lookup(
        duplicate_nodes.select("fingerprint", "leader"), ["fingerprint"]
    ).attach(rows)
    return with_representatives.withColumn("leader", coalesce("leader", "member"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_rows: int = 512
) -> DataFrame:
    """Group near duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each row's
    ``component_id`` is the minimum id in its connected component, and is null only if all of those
    ids are null. Texts with no words are grouped like any others.
    """
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    members = checkpoint(fingerprinted.selectExpr("doc_id as member", "fingerprint"))
    with_representatives = _with_group_representatives(members, max_distance, tile_rows)
    return with_representatives.selectExpr(
        "member as doc_id", "fingerprint", "leader as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_rows: int = 512
) -> DataFrame:
    """Deduplicate each of the :func:`near_duplicate_groups` to the one row with the minimum id.

    Null ids sort last. Ties are broken by text hash, then arbitrarily. Texts are shuffled only if
    the list of rows to drop is too large to broadcast.
    """
    member_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("content"),
    )
    fingerprinted = with_fingerprints(
        docs.select(member_key.alias("member"), "text"), shingle_words
    )
    members = checkpoint(
        fingerprinted.groupBy("member", "fingerprint").agg(count("*").alias("copies"))
    )
    with_representatives = _with_group_representatives(members, max_distance, tile_rows)
    duplicates = with_representatives.filter("member != leader or copies > 1")
    duplicate_lookup = Lookup(
        duplicates.selectExpr("member", "member = leader as leads"), ["member"]
    )
    packed = pack_columns(docs, member=member_key)
    deduplicated = duplicate_lookup.attach(packed, "left_anti")
    repeated_representatives = Lookup(
        duplicate_lookup.table.filter("leads"), ["member"]
    )
    if not repeated_representatives.is_empty():
        repeated_rows = repeated_representatives.attach(packed, "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["member"])
        )
    return unpack_columns(deduplicated)
