import random

import numpy as np
import pytest
import xxhash

from hazemill.llm import simhash
from tests.llm import corpora


def reference_fingerprint(text, width=4):
    words = corpora.words(corpora.ascii_lower(text))
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    values = np.array([f % (1 << 64) for f in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (next_labels := np.where(adjacency, labels, len(values)).min(1)) != labels
    ).any():
        labels = next_labels
    return labels.tolist()


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
@pytest.mark.parametrize("length", [2, 3, 4])
def test_near_duplicates_share_blocking_key_and_pass_chain_filter(distance, length):
    ring = simhash.SegmentRing(distance)
    rng = random.Random(0)
    differences = np.array(
        [flip_random_bits(rng, 0, distance) for _ in range(5000)], np.uint64
    )
    matched = np.zeros(len(differences), bool)
    for start, mask in ring.keys(length):
        passes = differences & np.uint64(mask % (1 << 64)) == 0
        for chain_length in range(1, ring.size + 1):
            chain_mask = np.uint64(
                sum(1 << int(bit) for bit in ring.chain(start, chain_length))
            )
            passes &= (
                np.bitwise_count(differences & chain_mask)
                <= chain_length * distance / ring.size
            )
        matched |= passes
    assert matched.all()


def test_blocking_key_count_grows_with_corpus_size():
    assert [len(simhash.SegmentRing(4).keys_for(10**n)) for n in (0, 8, 10, 11)] == [
        10,
        10,
        30,
        120,
    ]


@pytest.mark.parametrize("tile_rows", [512, 12])
def test_components_match_brute_force_on_chains_clusters_and_near_misses(
    spark, tile_rows
):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(200)]
    values += [flip_random_bits(rng, value, rng.choice([4, 5])) for value in values]
    values += [flip_random_bits(rng, values[0], 5, range(30, 64)) for _ in range(250)]
    for _ in range(100):
        values.append(flip_random_bits(rng, values[-1], 4))
    signed_values = np.unique(np.array(values, np.uint64).view(np.int64)).tolist()
    nodes = spark.createDataFrame(
        list(enumerate(signed_values)), "doc_id long, fingerprint long"
    )
    min_id_by_component = {}
    rows = corpora.collect_sorted_by_id(simhash.link_fingerprints(nodes, 4, tile_rows))
    actual = [
        min_id_by_component.setdefault(row["component"], row["doc_id"]) for row in rows
    ]
    assert actual == reference_components(signed_values, 4)


def test_dense_cluster_cost_is_linear_in_size(spark, monkeypatch):
    original_links, row_counts = simhash._links, []
    monkeypatch.setattr(
        simhash,
        "_links",
        lambda r, t: row_counts.append(t.count()) or original_links(r, t),
    )
    nodes = spark.range(1 << 13).selectExpr("shiftleft(id, 20) as fingerprint")
    components_df = simhash.link_fingerprints(nodes, tile_rows=32)
    assert components_df.select("component").distinct().count() == 1
    first_pass_rows, second_pass_rows = row_counts
    assert (
        first_pass_rows <= 2 * len(simhash.SegmentRing(4).keys(2)) * nodes.count()
        and second_pass_rows == 0
    )


@pytest.mark.parametrize("huge", [False, True])
def test_groups_and_deduplicated_rows_match_brute_force(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    originals = [corpora.prose(seed, 400) for seed in range(12)]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *originals,
        *(text + " more" for text in originals),
    ]
    texts += [originals[0].upper()] * 60
    docs = corpora.make_documents(spark, texts)
    rows = corpora.collect_sorted_by_id(simhash.near_duplicate_groups(docs))
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_components(fingerprints, 4)
    assert [row["fingerprint"] % (1 << 64) for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == components
    assert len(set(components)) < len(set(fingerprints))
    deduplicated = corpora.collect_sorted_by_id(simhash.drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated] == sorted(set(components))


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (corpora.prose(seed) for seed in range(4))
    docs = corpora.make_documents(
        spark, [a, a, a, b, c, c, d, d.upper()], [1, 1, None, 1, None, None, 2, 2]
    )
    actual = [
        (row.doc_id, row.text.lower())
        for row in simhash.drop_near_duplicates(docs).collect()
    ]
    assert len(actual) == 4
    assert set(actual) == {
        (1, a.lower()),
        (1, b.lower()),
        (None, c.lower()),
        (2, d.lower()),
    }
