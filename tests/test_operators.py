"""Test distributed operators against brute-force references on deliberately skewed, dense data."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from hazemill.functions.series import robust_trend
from hazemill.operators import linking
from hazemill.operators.components import label_components
from hazemill.operators.joins import Lookup
from hazemill.operators.nearby import add_nearest_neighbours
from hazemill.operators.percentiles import Distributions
from hazemill.operators.runs import find_constant_runs
from hazemill.operators.similarity import find_nearest_neighbours
from hazemill.session import GROUP_ROWS
from tests.networks import at


def create_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def pairwise_distances_km(coords: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(coords).T
    lon_term = (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.sin((lat - lat[:, None]) / 2) ** 2 + lon_term).clip(max=1)
        )
    )


def group_indices_by_label(labels) -> set[frozenset]:
    return {
        frozenset(indices)
        for indices in pd.Series(labels).groupby(labels).groups.values()
    }


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels
    return labels


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how, match_nulls):
    key_expr = (
        "case when id % 3 = 0 then 1 when id % 3 = 1 then null else id % 40 end as key"
    )
    skewed_df = spark.range(600, numPartitions=6).selectExpr("id", key_expr)
    lookup_df = create_df_from_columns(spark, key=[1, 2, 5, None], value=list("abcd"))
    actual = Lookup(lookup_df, ["key"], match_nulls).attach(skewed_df, how)
    join_condition = expr(f"key {'<=>' if match_nulls else '='} other")
    expected = skewed_df.join(
        lookup_df.withColumnRenamed("key", "other"), join_condition, how
    ).drop("other")
    assert actual.orderBy("id").collect() == expected.orderBy("id").collect()


def test_salted_lookup_distributes_duplicate_hot_key_rows_across_partitions(
    spark, as_if_huge
):
    duplicates = spark.range(800, numPartitions=16).selectExpr("id div 800 as key")
    joined = Lookup(
        create_df_from_columns(spark, key=[0], value=["a"]), ["key"]
    ).attach(duplicates)
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 300


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 150), st.sampled_from("aaaab"), min_size=1, max_size=40
        ),
        min_size=8,
        max_size=12,
    ),
    st.integers(1, 4),
)
def test_constant_runs_merged_across_days_match_full_history_scan(
    spark, histories, min_length
):
    rows, expected = [], []
    for key, history in enumerate(histories):
        rows += [
            {"key": key, "timestamp": at(h), "value": v} for h, v in history.items()
        ]
        runs = [
            (v, list(map(at, run)))
            for v, run in itertools.groupby(sorted(history), history.get)
        ]
        for (value, run), (_, next_run) in zip(runs, [*runs[1:], (None, [None])]):
            if len(run) >= min_length:
                expected.append((key, value, run[0], run[-1], len(run), next_run[0]))
    schema = "key long, timestamp timestamp_ntz, value string"
    actual = find_constant_runs(spark.createDataFrame(rows, schema), "key", min_length)
    assert actual.orderBy("key", "first_at").collect() == expected


def test_percentiles_are_exact_for_small_and_large_groups(spark, as_if_huge):
    rng = np.random.default_rng(1)
    groups = {
        "single": np.array([3.0]),
        "few": rng.normal(size=10),
        "distinct": 1000 + rng.normal(size=2000) * 1e-6,
        "tied": rng.integers(0, 3, 501).astype(float),
        "two halves": np.repeat([1.0, 9.0], 100),
        "constant": np.full(100, -2.5),
    }
    keys = [key for key, values in groups.items() for _ in values]
    df = create_df_from_columns(
        spark, key=keys, x=np.concatenate(list(groups.values()))
    )
    distributions = Distributions(
        df.selectExpr("*", "double(null) as y"), "key", ["x", "y"]
    )
    quantiles = {"least": 0, "p50": 0.5, "p98": 0.98, "most": 1}
    percentiles = distributions.percentiles(quantiles).collect()
    mad_rows = distributions.median_and_deviation().collect()
    assert len(percentiles) == len(mad_rows) == len(groups)
    for key, _, count, *actual in percentiles:
        assert count == len(groups[key])
        np.testing.assert_allclose(
            actual, np.quantile(groups[key], list(quantiles.values())), 1e-14
        )
    for key, _, median, mad in mad_rows:
        assert median == pytest.approx(np.median(groups[key]), rel=1e-14)
        assert mad == pytest.approx(np.median(np.abs(groups[key] - median)), rel=1e-12)


@pytest.mark.parametrize("length", [2, 11, 129, 402])
def test_robust_trend_matches_brute_force_theil_sen(spark, length):
    rng = np.random.default_rng(length)
    x = np.sort(rng.choice(3 * length, length, replace=False)) + 20_000
    y = np.round(rng.normal(size=length) + 0.01 * np.arange(length), 1)
    i, j = np.triu_indices(length, 1)
    actual = (
        create_df_from_columns(spark, x=[x], y=[y])
        .select(robust_trend("x", "y"))
        .first()[0]
    )
    assert actual.slope == pytest.approx(
        np.median((y[j] - y[i]) / (x[j] - x[i])), 1e-10
    )
    assert actual.kendall_s == np.sign(y[j] - y[i]).sum()


def test_spatial_nearest_neighbours_are_exact_across_densities(spark):
    rng = np.random.default_rng(2)
    coords = np.vstack(
        [
            *(
                [45, 7] + rng.normal(size=(150, 2)) * stddev
                for stddev in (1e-7, 1e-3, 0.5)
            ),
            np.tile([45.001, 7.0], (60, 1)),
            np.column_stack([rng.uniform(89.7, 90, 40), rng.uniform(-180, 180, 40)]),
            np.column_stack(
                [rng.normal(0, 0.1, 40), rng.normal(0, 0.1, 40) % 360 - 180]
            ),
        ]
    )
    points = create_df_from_columns(
        spark, id=np.arange(len(coords)), latitude=coords[:, 0], longitude=coords[:, 1]
    )
    actual = (
        add_nearest_neighbours(points, "id", 3, 25.0)
        .orderBy("id")
        .select("nearest.id")
        .collect()
    )
    distances = pairwise_distances_km(coords) + np.diag(np.full(len(coords), np.inf))
    expected = [
        [i for i in row.argsort(kind="stable")[:3] if row[i] <= 25] for row in distances
    ]
    assert [row[0] for row in actual] == expected


def test_labels_connected_components_of_chain_and_star_graphs(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    node_ids = np.random.default_rng(3).permutation(400)
    chain = node_ids[:250]
    star = node_ids[250:390]
    isolated = node_ids[390:]
    src = np.r_[chain[:-1], star[1:]]
    dst = np.r_[chain[1:], np.full(139, star[0])]
    edges = create_df_from_columns(spark, a=src, b=dst).orderBy("a")
    actual = (
        label_components(spark.range(400).toDF("node"), edges)
        .orderBy("node")
        .toPandas()
    )
    expected = {
        frozenset(chain),
        frozenset(star),
        *(frozenset([node]) for node in isolated),
    }
    assert group_indices_by_label(actual.component.to_numpy()) == expected


def test_link_events_merges_dense_clusters_connected_by_single_pair(spark, monkeypatch):
    monkeypatch.setattr(linking, "WITNESSES", 4)
    rng = np.random.default_rng(4)
    cluster = rng.uniform(0, 0.02, (120, 2))
    radius_deg = np.degrees(10 / 6371)
    # Three adjacent dense clusters. Exactly one pair of points within 10 km links the first two;
    # no pair links the second and third.
    coords = np.vstack(
        [
            -cluster,
            [[0, 0.001], [0, 0.001 + 0.9999 * radius_deg]],
            cluster + [0, 0.002 + radius_deg],
            cluster + [0.02, 0.022 + 2 * radius_deg],
            np.column_stack(
                [rng.uniform(60, 60.6, 200), rng.normal(0, 0.4, 200) % 360 - 180]
            ),
        ]
    )
    days = np.r_[np.zeros(362, dtype=int), rng.integers(0, 6, 200)]
    events = create_df_from_columns(
        spark,
        id=np.arange(len(coords)),
        date=[at(24 * int(day)).date() for day in days],
        latitude=coords[:, 0],
        longitude=coords[:, 1],
    )
    actual = (
        linking.link_events(events, 10.0).orderBy("id").toPandas().component.to_numpy()
    )
    expected = label_connected_components(
        (pairwise_distances_km(coords) <= 10) & (np.abs(days - days[:, None]) <= 1)
    )
    assert expected[0] == expected[200] != expected[300]
    assert group_indices_by_label(actual) == group_indices_by_label(expected)


def run_neighbour_search(
    spark, vectors: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbour IDs from the k-NN search and the exact pairwise distance matrix."""
    vectors_df = create_df_from_columns(
        spark, id=np.arange(len(vectors)), vector=list(vectors)
    )
    neighbours = (
        find_nearest_neighbours(vectors_df, 5, **options)
        .orderBy("id", "place")
        .toPandas()
    )
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    np.testing.assert_allclose(
        neighbours.distance, distances[neighbours.id, neighbours.other]
    )
    return neighbours.other.to_numpy().reshape(len(vectors), -1), distances


def test_exact_vector_search_handles_duplicates_and_split_cells(spark, configure):
    configure(GROUP_ROWS.key, 2000)
    distinct = np.random.default_rng(5).normal(size=(1100, 4))
    vectors = np.vstack(
        [distinct, np.tile(distinct[0], (500, 1)), distinct[1:3], [[50, 0, 0, 0]]]
    )
    neighbour_ids, distances = run_neighbour_search(spark, vectors, thoroughness=1.0)
    assert neighbour_ids.tolist() == distances.argsort(kind="stable")[:, :5].tolist()


def test_default_vector_search_has_high_recall(spark):
    neighbour_ids, distances = run_neighbour_search(
        spark, np.random.default_rng(6).normal(size=(4000, 24))
    )
    kth_distances = np.sort(distances)[:, [4]]
    assert (
        np.take_along_axis(distances, neighbour_ids, axis=1) <= kth_distances
    ).mean() >= 0.95


def test_vector_search_returns_all_neighbours_when_fewer_than_k(spark):
    neighbour_ids, _ = run_neighbour_search(spark, np.array([[0.0], [1.0], [3.0]]))
    assert neighbour_ids.tolist() == [[1, 2], [0, 2], [1, 0]]


def test_vector_search_expands_when_recall_is_below_target(spark):
    vectors = np.random.default_rng(7).normal(size=(4000, 24))
    recalls = []
    for target_recall in (0, 0.95):
        neighbour_ids, distances = run_neighbour_search(
            spark, vectors, thoroughness=0, recall=target_recall, probes=200
        )
        recalls.append(
            (
                np.take_along_axis(distances, neighbour_ids, 1)
                <= np.sort(distances)[:, [4]]
            ).mean()
        )
    assert recalls[0] < 0.7 and recalls[1] >= 0.93
