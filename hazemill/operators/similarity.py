"""Approximate nearest neighbour search over vectors partitioned into cells.

K-means partitions the space into Voronoi cells. Each query vector first searches its own cell,
which gives an upper bound on the distance to its neighbours. It then searches the cells whose
boundary is within a fraction of that bound, the search factor (``thoroughness``). A factor of 1
is exact. In high dimensions a neighbour is rarely directly across a boundary, so a much smaller
factor finds nearly all of them. The factor is calibrated by running an exact search for a sample
of queries and raising it until recall on that sample meets the target.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pandas_udf,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from hazemill.operators.joins import Lookup
from hazemill.session import GROUP_ROWS
from hazemill.storage.scratch import checkpoint, checkpoint_and_count

log = logging.getLogger(__name__)

DEFAULT_SEARCH_FACTOR = 0.35
TARGET_RECALL = 0.95
RECALL_SAMPLE_SIZE = 1000
# Centroids are broadcast to every executor. Past this cap, cells grow and are searched in blocks.
MAX_CELLS = 65_536
MIN_CELL_SIZE = 256
# Maximum number of entries in a single distance matrix.
_MAX_MATRIX_ENTRIES = 2_000_000
# Approximate ratio of query vectors to indexed vectors in a block.
_VISITORS = 16


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int,
    thoroughness: float = DEFAULT_SEARCH_FACTOR,
    recall: float = TARGET_RECALL,
    probes: int = RECALL_SAMPLE_SIZE,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each (``id``, ``vector``) row.

    Returns ``id``, ``place`` (rank), ``other`` (neighbour id) and the exact Euclidean ``distance``.
    Neighbours are ranked by ascending distance, with ties broken by the smaller id. The search
    factor starts at ``thoroughness`` and rises until ``probes`` sampled queries reach ``recall``.
    """
    # In a large group of duplicates only the first few can be neighbours, and none needs a search.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    groups, distinct_count = checkpoint_and_count(
        vectors.withColumn("place", duplicate_rank)
        .where(col("place") <= count + 1)
        .groupBy("vector")
        .agg(sort_array(collect_list("id")).alias("ids"))
    )
    has_enough_duplicates = size("ids") > count
    points = groups.select(
        explode("ids").alias("id"), "vector", (~has_enough_duplicates).alias("searches")
    )
    neighbours = _search_cells(
        points,
        _fit_centroids(groups, distinct_count),
        count,
        thoroughness,
        recall,
        probes,
    )
    duplicate_lookup = Lookup(groups.where(has_enough_duplicates), ["vector"])
    if duplicate_lookup.is_empty():
        return neighbours
    duplicate_neighbours = duplicate_lookup.attach(vectors, "inner").selectExpr(
        "id", f"posexplode(slice(array_remove(ids, id), 1, {count})) as (place, other)"
    )
    return neighbours.union(
        duplicate_neighbours.selectExpr("id", "place + 1", "other", "0D")
    )


def _fit_centroids(vectors: DataFrame, num_vectors: int) -> np.ndarray:
    num_cells = min(
        num_vectors // MIN_CELL_SIZE, 4 * math.isqrt(num_vectors), MAX_CELLS
    )
    if num_cells < 2:
        return np.array([row.vector for row in vectors.select("vector").take(1)])
    features = vectors.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=num_cells, initMode="random", maxIter=5, seed=1).fit(features)
    return np.array(model.clusterCenters())


def _search_cells(
    points: DataFrame,
    centroids: np.ndarray,
    count: int,
    thoroughness: float,
    recall: float,
    probes: int,
) -> DataFrame:
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids)

    @pandas_udf("array<int>")
    def find_cells_udf(vector: pd.Series, radius: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _find_candidate_cells(
                    broadcast_centroids.value, np.stack(vector), radius.to_numpy()
                )
            )
        )

    clustered = checkpoint(
        points.withColumn("cell", find_cells_udf("vector", lit(0.0))[0])
    )
    rows_per_block = max(1, GROUP_ROWS.of(points.sparkSession) // _VISITORS)
    block_counts = clustered.groupBy("cell").agg(
        ceil(F.count("*") / rows_per_block).alias("blocks")
    )
    block_lookup = Lookup(block_counts, ["cell"])
    indexed = block_lookup.attach(clustered)
    local_top_k = checkpoint(
        _select_top_k(
            _generate_candidates(indexed.where("searches"), indexed, count), count
        )
    )
    kth_distances = local_top_k.where(col("place") == count).select("id", "distance")
    queries = clustered.where("searches").join(kth_distances, "id", "left")
    id_hashes = (
        clustered.where("searches").select(xxhash64("id").alias("draw")).orderBy("draw")
    )
    is_sampled = xxhash64("id") <= lit(
        id_hashes.limit(probes).agg(F.max("draw")).first()[0]
    )

    def get_search_cells(search_factor: float) -> Column:
        return find_cells_udf(
            "vector", coalesce(col("distance") * search_factor, lit(math.inf))
        )

    def search(query_filter: Column, search_factor: float) -> DataFrame:
        cross_cell_queries = (
            queries.where(query_filter)
            .withColumn("cells", get_search_cells(search_factor))
            .select("id", "vector", expr("explode(array_remove(cells, cell)) as cell"))
        )
        cross_cell_candidates = _generate_candidates(
            block_lookup.attach(cross_cell_queries, "inner"), indexed, count
        )
        return _select_top_k(
            local_top_k.where(query_filter).drop("place").union(cross_cell_candidates),
            count,
        )

    exact_neighbours = checkpoint(search(is_sampled, 1.0))
    neighbour_cells = clustered.selectExpr("id as other", "cell as other_cell")
    ground_truth = checkpoint(
        exact_neighbours.drop("distance")
        .join(neighbour_cells, "other")
        .join(queries.where(is_sampled), "id")
    )
    while thoroughness < 1:
        is_found = array_contains(
            get_search_cells(thoroughness), col("other_cell")
        ).cast("int")
        (sample_recall,) = (
            ground_truth.select(is_found.alias("found"))
            .selectExpr("nvl(avg(found), 1)")
            .first()
        )
        log.info(
            "a thoroughness of %.2f finds %.3f of the probes' neighbours",
            thoroughness,
            sample_recall,
        )
        if sample_recall >= recall:
            break
        thoroughness = min(1.0, thoroughness + 0.1)
    return exact_neighbours.union(search(~is_sampled, thoroughness))


def _chunk_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    chunk_size = max(1, _MAX_MATRIX_ENTRIES // num_cols)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _find_candidate_cells(
    centroids: np.ndarray, vectors: np.ndarray, radius: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each vector's own cell and the cells whose boundary with it is within ``radius``."""
    for chunk in _chunk_slices(len(vectors), len(centroids)):
        squared_dists = _squared_distances(vectors[chunk], centroids)
        centroid_dists = np.sqrt(
            _squared_distances(centroids[squared_dists.argmin(1)], centroids)
        )
        boundary_dists = (
            squared_dists - squared_dists.min(1, keepdims=True)
        ) / np.maximum(2 * centroid_dists, 1e-300)
        yield from map(np.flatnonzero, boundary_dists <= radius[chunk, None])


def _find_nearest_in_block(
    count: int, seekers: pd.DataFrame, residents: pd.DataFrame
) -> pd.DataFrame:
    """Find the ``count`` nearest vectors in the block ``residents`` per query in ``seekers``."""
    if seekers.empty or residents.empty:
        return pd.DataFrame()
    query_vectors = np.stack(seekers["vector"])
    indexed_vectors = np.stack(residents["vector"])
    count = min(count, len(indexed_vectors))
    top_k_indices = np.concatenate(
        [
            np.argpartition(
                _squared_distances(query_vectors[chunk], indexed_vectors), count - 1
            )[:, :count].copy()
            for chunk in _chunk_slices(len(query_vectors), len(indexed_vectors))
        ]
    )
    distances = [
        np.linalg.norm(query_vectors - indexed_vectors[indices], axis=1)
        for indices in top_k_indices.T
    ]
    return pd.DataFrame(
        {
            "id": np.tile(seekers["id"].to_numpy(), count),
            "other": residents["id"].to_numpy()[top_k_indices.T.ravel()],
            "distance": np.concatenate(distances),
        }
    )


def _generate_candidates(
    seekers: DataFrame, residents: DataFrame, count: int
) -> DataFrame:
    """Find candidates in each query's ``cell``. Both sides split large cells into ``blocks``."""
    hash_block = expr("pmod(xxhash64(id), blocks)")
    all_blocks = expr("explode(sequence(0L, blocks - 1))")
    group_keys = ["cell", "seeker_block", "resident_block"]
    left = seekers.select(
        "id",
        "vector",
        "cell",
        hash_block.alias(group_keys[1]),
        all_blocks.alias(group_keys[2]),
    )
    # Both sides derive from one DataFrame, so re-alias to avoid ambiguous columns in the cogroup.
    right = residents.selectExpr(
        "id as id", "vector as vector", "cell as cell", "blocks"
    ).select(
        "id",
        "vector",
        "cell",
        all_blocks.alias(group_keys[1]),
        hash_block.alias(group_keys[2]),
    )
    id_type = seekers.schema["id"].dataType.simpleString()
    return (
        left.groupBy(*group_keys)
        .cogroup(right.groupBy(*group_keys))
        .applyInPandas(
            partial(_find_nearest_in_block, count + 1),
            f"id {id_type}, other {id_type}, distance double",
        )
        .where("id != other")
    )


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    ranked = candidates.select("id", rank.alias("place"), "other", "distance")
    return ranked.where(col("place") <= count)
