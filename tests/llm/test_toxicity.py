import random
import time
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazemill.llm.toxicity import fit_toxicity, find_maximal_segments
from tests.llm import corpora

# Synthetic placeholders for real insults.
INSULTS = ["zorkface", "grumblik", "snärfle", "quaxhead"]


def reference_segments(scores, offset=0):
    """Brute-force the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b - 1, sum(scores[a:b]))
    return [
        *reference_segments(scores[:a], offset),
        best,
        *reference_segments(scores[b:], offset + b),
    ]


def actual_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    return [
        (positive_indices[s.first], positive_indices[s.last], s.high - s.low)
        for s in segments
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=18))
def test_segments_match_brute_force(scores):
    assert actual_segments(scores) == reference_segments(scores)


def test_scan_takes_linear_time_when_no_segments_merge():
    start_time = time.process_time()
    assert len(actual_segments([1, -2] * 100_000)) == 100_000
    assert time.process_time() - start_time < 10


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = corpora.prose(seed, 60 + seed % 200).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        corpora.prose(i, 60 + i % 200) if i % 6 else make_toxic_text(i)
        for i in range(400)
    ]
    near_duplicates = [f"{texts[0]} harmless{' .' * i}" for i in range(150)]
    ground_truth = [int(i % 6 == 0 or i >= 400) for i in range(550)]
    labels = corpora.make_labels(spark, "toxic", enumerate(ground_truth))
    return fit_toxicity(corpora.make_documents(spark, texts + near_duplicates), labels)


def test_classifies_held_out_documents(spark, model):
    texts = [
        corpora.prose(i, 20 + i % 500) if i % 2 else make_toxic_text(i)
        for i in range(1000, 1200)
    ]
    texts += [None, "", corpora.prose(0, 20_000)]
    rows = corpora.collect_sorted_by_id(
        model.score(corpora.make_documents(spark, texts))
    )
    assert [row["predicted"] for row in rows] == [1, 0] * 100 + [0, 0, 0]
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_locates_all_toxic_passages_in_long_text_by_code_point_offset(spark, model):
    passages = ["Zorkface, you “snärfle” and GRUMBLIK", "quaxheads zorkface!!!grumblik"]
    text = f"😀 é {corpora.prose(1, 5000)} {passages[0]} {corpora.prose(2, 5000)} {passages[1]}"
    row = corpora.collect_sorted_by_id(
        model.score(corpora.make_documents(spark, ["é first", text]).coalesce(1))
    )[1]
    assert [text[p["start"] : p["end"]] for p in row["passages"]] == passages
    assert row["predicted"] == 1


def test_same_word_has_higher_p_value_in_longer_text(spark, model):
    docs = corpora.make_documents(
        spark, ["zorkface" + " the" * length for length in (10, 10_000)]
    )
    short_p_value, long_p_value = (
        row["passages"][0]["p_value"]
        for row in corpora.collect_sorted_by_id(model.score(docs, 1.0))
    )
    assert short_p_value < long_p_value / 100


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    forms = set(model.lexicon.forms.to_pylist())
    assert set(INSULTS) <= forms and "harmless" not in forms


@pytest.mark.parametrize(
    ("given", "predicted"), [([(0, 0)], 0), ([(0, 1)], 1), ([(0, None)], 1)]
)
def test_handles_missing_and_single_class_labels(spark, given, predicted):
    docs = corpora.make_documents(spark, [make_toxic_text(0), None])
    rows = (
        fit_toxicity(docs, corpora.make_labels(spark, "toxic", given))
        .score(docs)
        .collect()
    )
    assert {row.predicted for row in rows} == {predicted}
    assert ({row.score for row in rows} == {0.5}) == (given[0][1] is None)
