"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its local edges. Edges are then remapped
to the merged nodes and self-loops are dropped. Roots are chosen by a hash that is reseeded on each
iteration, so even a long chain shrinks by a constant factor each time
(Bögeholz, Brand and Todor, 2020), and the iteration count is logarithmic in the graph's size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from hazemill.operators.joins import Lookup
from hazemill.session import GROUP_ROWS
from hazemill.storage.scratch import checkpoint_and_count


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within its batch of edges."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        ranks = np.concatenate([batch["rank_a"].to_numpy(), batch["rank_b"].to_numpy()])
        nodes, index = np.unique(
            np.column_stack([ranks, endpoints]), axis=0, return_inverse=True
        )
        a, b = index.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes[:, 1], "root": nodes[root, 1], "rank": nodes[root, 0]}
        )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a bigint ``node``, given edges between ``a`` and ``b``."""
    return _replace_with_roots(
        _find_component_roots(edges, seed=1),
        nodes.withColumn("component", col("node")),
        "component",
    )


def _find_component_roots(edges: DataFrame, seed: int) -> Lookup:
    """Find each node's component ``root`` by contracting the graph recursively."""
    ranked_edges = edges.selectExpr(
        "a",
        "b",
        *(f"xxhash64({endpoint}, {seed}) as rank_{endpoint}" for endpoint in "ab"),
    )
    local_roots = ranked_edges.mapInArrow(
        _merge_batches, "node long, root long, rank long"
    )
    roots = Lookup(
        local_roots.groupBy("node").agg(min_by("root", "rank").alias("root")), ["node"]
    )
    contracted_edges, num_edges = checkpoint_and_count(
        _replace_with_roots(
            roots, _replace_with_roots(roots, edges.select("a", "b"), "a"), "b"
        )
        .filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )
    if not num_edges:
        return roots
    # Use fewer partitions as the graph shrinks: a task merges more nodes when it has more edges.
    num_partitions = math.ceil(num_edges / GROUP_ROWS.of(edges.sparkSession))
    contracted_roots = _find_component_roots(
        contracted_edges.repartition(num_partitions).sortWithinPartitions("a"), seed + 1
    )
    final_roots = _replace_with_roots(
        contracted_roots, roots.table.toDF("node", "merged"), "merged"
    )
    return Lookup(final_roots.toDF("node", "root"), ["node"])


def _replace_with_roots(roots: Lookup, df: DataFrame, column: str) -> DataFrame:
    joined = roots.attach(df, on=[column])
    return joined.withColumn(column, coalesce("root", column)).drop("root")
