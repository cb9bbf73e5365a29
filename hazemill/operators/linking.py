"""Exact spatiotemporal clustering of events, without enumerating every linked pair.

Space is divided into grid cells small enough that any two points in a cell are within the radius.
Each (date, cell) is therefore a single node, regardless of its event count, with a bounded number
of neighbours. Two nodes get an edge as soon as a small sample of their points contains a pair
within the radius. If it does not but their bounding boxes are in range, both are subdivided and
checked again, until a pair is found or no subcells (patches) are in range.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from hazemill.functions.geo import AXES, to_cartesian, chord_km
from hazemill.functions.numeric import double_sql
from hazemill.operators.components import label_components
from hazemill.operators.joins import Lookup
from hazemill.storage.scratch import checkpoint, checkpoint_and_count

# Number of points sampled from a patch and checked before it is subdivided.
WITNESSES = 16

_CELL_KEYS = [f"cell_{axis}" for axis in AXES]
_NODE_KEYS = ["date", *_CELL_KEYS]


def link_events(events: DataFrame, radius_km: float) -> DataFrame:
    """Add ``component`` to events with a ``date``, ``latitude`` and ``longitude``.

    Two events are linked if they are within the radius and their dates are equal or consecutive.
    Events share a component if they are linked directly or transitively.
    """
    max_distance = chord_km(radius_km)
    cell_size = 0.999 * max_distance / math.sqrt(3)
    cell_exprs = (
        f"floor({axis} / {double_sql(cell_size)}) as cell_{axis}" for axis in AXES
    )
    gridded_events = checkpoint(
        events.withColumns(to_cartesian()).selectExpr("*", *cell_exprs)
    )
    node_ids = (
        gridded_events.select(*_NODE_KEYS)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    events_with_nodes = Lookup(node_ids, _NODE_KEYS).attach(gridded_events, "inner")
    points = events_with_nodes.select("node", *_NODE_KEYS, *AXES).distinct()
    labelled = label_components(
        events_with_nodes, _build_edges(points, cell_size, max_distance)
    )
    return labelled.select(*events.columns, "component")


def _build_edges(points: DataFrame, cell_size: float, max_distance: float) -> DataFrame:
    """Return node pairs (``a``, ``b``) that have points within ``max_distance`` of each other."""
    max_sq_distance = double_sql(max_distance**2)
    bbox_sq_distance = " + ".join(
        f"pow(greatest(one.min_{a} - two.max_{a}, two.min_{a} - one.max_{a}, 0), 2)"
        for a in AXES
    )
    point_sq_distance = " + ".join(f"(p.{a} - q.{a}) * (p.{a} - q.{a})" for a in AXES)
    is_linked = f"exists(one.witnesses, p -> exists(two.witnesses, q -> {point_sq_distance} <= {max_sq_distance}))"
    is_unresolved = expr("partial and not touches")
    candidate_pairs = _find_adjacent_nodes(_split_nodes_by_cell(points, cell_size))
    edges = None
    level = 0
    while True:
        checked_pairs = candidate_pairs.filter(
            f"{bbox_sq_distance} <= {max_sq_distance}"
        ).selectExpr(
            "one.node as a",
            "two.node as b",
            "one.patch as patch_a",
            "two.patch as patch_b",
            f"greatest(one.points, two.points) > {WITNESSES} as partial",
            f"{is_linked} as touches",
        )
        checked_pairs, num_unresolved = checkpoint_and_count(
            checked_pairs, is_unresolved.cast("int")
        )
        new_edges = checked_pairs.filter("touches").select("a", "b")
        edges = new_edges if edges is None else edges.union(new_edges)
        if not num_unresolved:
            return edges
        level += 1
        unresolved_pairs = checked_pairs.filter(is_unresolved).join(
            new_edges, ["a", "b"], "left_anti"
        )
        candidate_pairs = _subdivide_cell_pairs(
            unresolved_pairs, points, cell_size / 2**level
        )


def _subdivide_cell_pairs(
    unresolved_pairs: DataFrame, points: DataFrame, cell_size: float
) -> DataFrame:
    """Expand each pair of patches into pairs of their children (at most eight per patch)."""
    nodes = Lookup(
        unresolved_pairs.selectExpr("explode(array(a, b)) as node").distinct(), ["node"]
    )
    child_patches = checkpoint(
        _split_nodes_by_cell(nodes.attach(points, "left_semi"), cell_size)
    )
    left_children = unresolved_pairs.join(
        child_patches.alias("one"), expr("one.node = a and one.parent = patch_a")
    )
    return left_children.join(
        child_patches.alias("two"), expr("two.node = b and two.parent = patch_b")
    )


def _split_nodes_by_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Split nodes into patches of ``cell_size``, each with a count, bounding box and sample."""

    def cell_index_sql(size: float) -> str:
        return f"array({', '.join(f'floor({axis} / {double_sql(size)})' for axis in AXES)})"

    keys = ["node", "patch"]
    gridded_points = points.selectExpr(
        "*",
        f"{cell_index_sql(cell_size)} as patch",
        f"{cell_index_sql(2 * cell_size)} as parent",
    )
    bbox_exprs = (
        expr(f"{agg}({axis}) as {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    )
    bounding_boxes = gridded_points.groupBy(*keys, "parent", *_NODE_KEYS).agg(
        count("*").alias("points"), *bbox_exprs
    )
    sample_window = Window.partitionBy(*keys).orderBy(xxhash64(*AXES))
    samples = (
        gridded_points.withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= WITNESSES)
        .groupBy(*keys)
        .agg(collect_list(struct(*AXES)).alias("witnesses"))
    )
    return bounding_boxes.join(samples, keys)


def _find_adjacent_nodes(nodes: DataFrame) -> DataFrame:
    """Pair each node (``one``) with nearby nodes (``two``) on the same date or the next.

    The radius is under two cells, so the search spans exactly two four-cell blocks per axis.
    """
    nodes = checkpoint(nodes)
    block_keys = [f"block_{axis}" for axis in AXES]
    indexed_nodes = nodes.selectExpr(
        "struct(*) as two",
        "date as day",
        *(f"floor({c} / 4) as {b}" for c, b in zip(_CELL_KEYS, block_keys)),
    )
    probes = nodes.selectExpr(
        "struct(*) as one", "explode(array(date, date + 1)) as day"
    )
    for cell_key, block_key in zip(_CELL_KEYS, block_keys):
        nearby_blocks = (
            f"array(floor((one.{cell_key} - 2) / 4), floor((one.{cell_key} + 2) / 4))"
        )
        probes = probes.withColumn(block_key, expr(f"explode({nearby_blocks})"))
    return probes.join(indexed_nodes, ["day", *block_keys]).filter(
        "one.date < two.date or one.node < two.node"
    )
