import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftright

from hazemill.llm import sharding
from tests.llm import corpora


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (6, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coords = [shiftright("id", axis * bits) % (1 << bits) for axis in range(dimensions)]
    grid_df = spark.range(1 << dimensions * bits).select(
        sharding.hilbert_index(coords, bits), *coords
    )
    curve = sorted(map(tuple, grid_df.collect()))
    assert [point[0] for point in curve] == list(range(1 << dimensions * bits))
    assert {
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) for a, b in pairwise(curve)
    } == {1}


def assert_balanced_and_contiguous(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = [Counter(row.shard for row in rows)[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (i, "t", rng.lognormvariate(0, 3), f"s{rng.randrange(1000):03}")
        for i in range(4001)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, size double, site string"
    )
    sharded_df = sharding.assign_shards(docs, ["size", "site"], 64)
    assert not corpora.uses_python_udf(sharded_df)
    written_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df.collect(), 64)
    assert sorted(map(tuple, written_df.select(docs.columns).collect())) == rows
    bounds_df = sharding.shard_bounds(written_df, ["size", "site"])
    assert bounds_df.filter("1.5 between min_size and max_size").count() <= 16
    assert bounds_df.filter("'s300' between min_site and max_site").count() <= 16
    for path in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_skewed_cell_is_split_evenly_regardless_of_partitioning(spark, configure):
    docs = corpora.make_documents(
        spark, ["same" if i % 2 else "x" * i for i in range(500)]
    )
    baseline = sorted(sharding.assign_shards(docs, ["n_chars", "source"], 7).collect())
    assert_balanced_and_contiguous(baseline, 7)
    configure("spark.sql.adaptive.enabled", "false")
    assert (
        sorted(
            sharding.assign_shards(
                docs.repartition(3), ["n_chars", "source"], 7
            ).collect()
        )
        == baseline
    )


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_handles_edge_cases_and_more_shards_than_rows(spark, shards):
    docs = corpora.make_edge_case_documents(spark)
    rows = sharding.assign_shards(docs, ["lang", "source", "n_chars"], shards).collect()
    assert len(rows) == docs.count()
    assert_balanced_and_contiguous(rows, shards)


def test_rejects_invalid_arguments(spark):
    docs = corpora.make_documents(spark, ["a"])
    for dimensions, num_shards, bits in (
        ([], 2, 8),
        (["lang"], 0, 8),
        (["lang", "source"], 2, 32),
    ):
        with pytest.raises(ValueError):
            sharding.assign_shards(docs, dimensions, num_shards, bits)
