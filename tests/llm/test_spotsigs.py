import random
import re
import time
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from hazemill.llm import spotsigs
from hazemill.llm.spotsigs import SpotSigsConfig
from tests.llm import corpora


def slow_signatures(text, spots=SpotSigsConfig()):
    words = re.findall(r"(?:[^\W_]|̇)+", (text or "").lower())
    anchors = [i for i, word in enumerate(words) if word in spots.anchors]
    stop_words = {*spots.anchors, *spots.stop_words} if anchors else ()
    signatures = set()
    for i in anchors or range(len(words)):
        content = [word for word in words[i + 1 :] if word not in stop_words]
        signatures.add(
            (words[i], *content[spots.distance - 1 :: spots.distance][: spots.chain])
        )
    return signatures


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


def make_near_duplicate_texts():
    rng = random.Random(0)
    texts = list(corpora.EDGE_CASE_TEXTS)
    for seed in range(12):
        words = corpora.prose(seed, 30 + 20 * seed).split(" ")
        for _ in range(6):
            prefix = [
                word for word in words[: rng.randint(len(words) // 2, len(words))]
            ]
            texts.append(" ".join(word for word in prefix if rng.random() > 0.02))
    return texts + texts[-3:]


@pytest.mark.parametrize(
    "spots", [SpotSigsConfig(), SpotSigsConfig(chain=3, distance=2)]
)
def test_signature_overlap_matches_reference_implementation(spark, spots):
    texts = make_near_duplicate_texts()
    signatures_df = spotsigs.with_signatures(
        corpora.make_documents(spark, texts), spots
    )
    assert not corpora.uses_python_udf(signatures_df)
    actual = [
        set(row["signatures"]) for row in corpora.collect_sorted_by_id(signatures_df)
    ]
    expected = [slow_signatures(text, spots) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_pruned_near_duplicate_search_matches_brute_force(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(spotsigs, "_SETS_PER_PART", 2)
    texts = make_near_duplicate_texts()
    sets = list(map(slow_signatures, texts))
    signatures_df = spotsigs.with_signatures(corpora.make_documents(spark, texts))
    members_df, edges_df = spotsigs.find_near_duplicates(signatures_df, threshold)
    assert [row["set_id"] for row in corpora.collect_sorted_by_id(members_df)] == list(
        map(sets.index, sets)
    )
    pairs = combinations(sorted(set(map(sets.index, sets))), 2)
    expected = [
        (a, b, j) for a, b in pairs if (j := jaccard(sets[a], sets[b])) >= threshold
    ]
    assert sorted(map(tuple, edges_df.collect())) == expected
    assert bool(expected) == (threshold < 1)


def test_length_pruning_preserves_similarity_results(spark):
    sizes = [(a, b) for a in range(26) for b in range(26)]
    pairs_df = spark.createDataFrame(
        [(list(range(a)), list(range(b))) for a, b in sizes[::-1]], ["a", "b"]
    )
    left, right = col("a"), col("b")
    actual = pairs_df.select(
        spotsigs.likeness(left, right), spotsigs.is_similar(left, right, 0.8)
    ).collect()
    similarities = [jaccard(set(range(a)), set(range(b))) for a, b in sizes[::-1]]
    assert list(map(tuple, actual)) == [
        (similarity, similarity >= 0.8) for similarity in similarities
    ]


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    article = corpora.prose(0) + " last words"
    texts = [
        article,
        f"Home | News | Login\n{article.upper()}!\nContact | Imprint",
        corpora.prose(1),
        None,
    ]
    signatures_df = spotsigs.with_signatures(corpora.make_documents(spark, texts))
    fingerprints_df = signatures_df.withColumn(
        "print", spotsigs.fingerprint(col("signatures"))
    )
    original, with_boilerplate, other, empty = (
        row["print"] for row in corpora.collect_sorted_by_id(fingerprints_df)
    )
    assert original == with_boilerplate != other and empty == ""
    assert re.fullmatch("([0-9a-f]{16})+", original)


def test_many_anchors_before_one_very_long_word_take_linear_time(spark):
    docs = corpora.make_documents(spark, ["the " * 300_000 + "x" * 3_000_000])
    start_time = time.monotonic()
    assert len(spotsigs.with_signatures(docs).select("signatures").first()[0]) == 1
    assert time.monotonic() - start_time < 60


def test_search_handles_duplicate_ids_null_ids_and_empty_input(spark):
    signatures_df = spotsigs.with_signatures(
        corpora.make_documents(spark, ["a b", "a b", "a b", None], [1, 1, None, 2])
    )
    assert sorted(spotsigs.find_near_duplicates(signatures_df)[0].collect()) == [
        (1, 1),
        (2, 2),
    ]
    assert [
        df.count() for df in spotsigs.find_near_duplicates(signatures_df.limit(0))
    ] == [0, 0]
