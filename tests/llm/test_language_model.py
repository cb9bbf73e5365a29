import dataclasses
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from hazemill.llm.language_model import LanguageModelConfig, train_and_score
from hazemill.llm.log_bilinear import LogBilinear, Windows
from tests.llm import corpora

SMALL_SETTINGS = LanguageModelConfig(words=40, families=4, shard_tokens=20_000)
TRAIN_FILTER = "doc_id % 5 != 2"


def tokens(text):
    return [*corpora.words(corpora.ascii_lower(text)), None]


def make_markov_text(seed, length=200):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state = random.Random(seed), 0
    return " ".join(
        f"w{(state := (state + rng.choice([1, 7])) % 30)}" for _ in range(length)
    )


@pytest.fixture
def network():
    initial = LogBilinear.untrained(np.arange(1.0, 8.0), 4)
    return LogBilinear(
        initial.frequencies,
        np.random.default_rng(0).normal(0, 0.7, initial.state.shape),
    )


def test_probabilities_sum_to_one_in_every_context(network):
    prev2, prev1, target = np.indices((7, 7, 7)).reshape(3, -1)
    windows = Windows(target, np.column_stack([prev2, prev1]), None)
    probabilities = np.exp(network.log_probabilities(windows, network.log_totals()))
    assert probabilities.reshape(49, 7).sum(1) == pytest.approx(1)


def test_context_does_not_cross_document_boundaries():
    context_ids = Windows.of(np.array([3, 4, 0, 0, 5, 0]), None).before
    assert context_ids.tolist() == [[0, 0], [0, 3], [3, 4], [0, 0], [0, 0], [0, 5]]


def test_gradient_matches_finite_differences_of_contrastive_loss(network):
    rng = np.random.default_rng(1)
    units, context_ids, noise = (
        rng.integers(7, size=shape) for shape in (40, (40, 2), (2, 3))
    )

    def compute_loss():
        contexts, targets, positions = np.split(network.state[0], [7, 14])
        total = 0
        for i, unit in enumerate(units):
            predicted = np.append(
                (contexts[context_ids[i]].ravel() @ positions)[:-1], 1
            )
            odds = np.exp(targets @ predicted) / 3
            total += np.log1p(1 / odds[unit]) + np.log1p(odds[noise[i // 32]]).sum()
        return total

    step = rng.normal(0, 1e-7, network.state[0].shape)
    initial_loss = compute_loss()
    expected_delta = (network.gradient(units, context_ids, noise) * step).sum()
    network.state[0] += step
    assert compute_loss() - initial_loss == pytest.approx(expected_delta, rel=1e-3)


def test_counts_are_exact_regardless_of_head_tokens(spark):
    texts = [*corpora.EDGE_CASE_TEXTS, *map(corpora.prose, range(30))]
    counts = Counter(
        token for i, text in enumerate(texts) if i % 5 != 2 for token in tokens(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    scores = []
    for head_tokens in (0, 100, 10_000):
        config = dataclasses.replace(SMALL_SETTINGS, head_tokens=head_tokens)
        rows = corpora.collect_sorted_by_id(
            train_and_score(
                corpora.make_documents(spark, texts), expr(TRAIN_FILTER), config
            )[1]
        )
        for row, doc_tokens in zip(rows, map(tokens, texts), strict=True):
            assert row["n_tokens"] == len(doc_tokens)
            assert row["n_known"] == sum(token in counts for token in doc_tokens)
            assert row["train_tokens"] == counts.total()
            unigram_score = sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            )
            assert row["base_score"] == pytest.approx(unigram_score)
        scores.append([row["score"] for row in rows])
    assert scores[0] == pytest.approx(scores[1]) and scores[0] == pytest.approx(
        scores[2]
    )


def test_learns_word_order_from_training_rows_only(spark):
    texts = [make_markov_text(seed) for seed in range(1000)]
    model, scored_df = train_and_score(
        corpora.make_documents(spark, texts), expr(TRAIN_FILTER), SMALL_SETTINGS
    )
    rows = corpora.collect_sorted_by_id(scored_df)
    for row in rows[2::5]:
        assert row["base_score"] / 2 < row["score"] < 200 * math.log10(1 / 2)
    reversed_df = corpora.make_documents(spark, [" ".join(reversed(texts[2].split()))])
    assert model.score(reversed_df).first().score < rows[2]["base_score"]
    texts[2::5] = ["other words"] * 200
    repartitioned_df = corpora.make_documents(spark, texts).repartition(3)
    retrained_model, _ = train_and_score(
        repartitioned_df, expr(TRAIN_FILTER), SMALL_SETTINGS
    )
    assert retrained_model.network.state == pytest.approx(model.network.state, rel=1e-5)


def test_rare_and_unknown_tokens_share_class_probability_exactly(spark):
    config = LanguageModelConfig(words=2, families=1)
    model, _ = train_and_score(
        corpora.make_documents(spark, ["a a a b b c"]), lit(True), config
    )
    encoded = model.lexicon.encode(
        corpora.table(["a", "b", "c", "unseen"])["text"].chunk(0)
    )
    assert 10 ** encoded.field("share_log").to_numpy() == pytest.approx(
        [1, 3 / 6, 2 / 6, 1 / 6]
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    docs = corpora.make_documents(spark, [None, "a b"])
    rows = corpora.collect_sorted_by_id(
        train_and_score(docs, lit(None).cast("boolean"), SMALL_SETTINGS)[1]
    )
    assert [(row["n_known"], row["base_score"]) for row in rows] == [(0, 0), (0, 0)]
    assert [row["score"] for row in rows] == pytest.approx(
        [-math.log10(5), -3 * math.log10(5)]
    )
