from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazemill.llm.labels import sample_labelled_docs
from hazemill.llm.quality_model import (
    FactorisationMachine,
    FeatureExtractor,
    fit_classifier,
)
from tests.llm import corpora


@pytest.fixture
def machine():
    extractor = FeatureExtractor(word_buckets=16, metadata_buckets=1)
    parameters = np.random.default_rng(0).normal(0, 0.2, (4, extractor.size))
    return FactorisationMachine(extractor, 0.3, parameters)


def test_linear_time_score_matches_pairwise_sum(machine):
    rows = machine.features.of(pa.array([corpora.prose(0), "", "A b b"]))
    weights = machine.parameters[0]
    factors = machine.parameters[1:].T
    for row_index, probability in enumerate(machine.forward(rows)[0]):
        row = rows.take(np.array([row_index]))
        pairs = combinations(zip(row.index, row.value), 2)
        logit = weights[row.index] @ row.value + machine.bias
        logit += sum(factors[i] @ factors[j] * x * y for (i, x), (j, y) in pairs)
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradient_matches_finite_differences(machine):
    rows = machine.features.of(pa.array([corpora.prose(0), corpora.junk(0)]))
    labels = np.array([1, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - machine.forward(rows)[0])).mean()

    step = np.random.default_rng(1).normal(0, 1e-7, machine.parameters.shape)
    initial_loss = compute_loss()
    expected_delta = (machine.gradient(rows, labels) * step).sum()
    machine.parameters[:] += step
    assert compute_loss() - initial_loss == pytest.approx(expected_delta, rel=1e-3)


def test_classifies_held_out_documents_regardless_of_partitioning(spark):
    texts = [corpora.prose(i, 5 + i) if i % 5 else corpora.junk(i) for i in range(300)]
    docs = corpora.make_documents(
        spark, [*texts, corpora.prose(0, 30_000), " ".join([texts[0]] * 300)]
    )
    labels = corpora.make_labels(
        spark, "quality", ((i, int(i % 5 > 0)) for i in range(200))
    )
    model = fit_classifier(docs, labels, max_labelled=150)
    predictions = [
        row["predicted"] for row in corpora.collect_sorted_by_id(model.score(docs))
    ]
    assert predictions == [*(int(i % 5 > 0) for i in range(300)), 1, 0]
    retrained_model = fit_classifier(docs.repartition(7), labels, max_labelled=150)
    assert (retrained_model.parameters == model.parameters).all()


def test_learns_word_metadata_interaction(spark):
    texts = [("ham", "jam")[i % 2] for i in range(200)]
    docs = corpora.make_documents(
        spark, texts, sources=[("shop", None)[i // 2 % 2] for i in range(200)]
    )
    true_labels = [i % 2 ^ i // 2 % 2 for i in range(200)]
    labels = corpora.make_labels(spark, "quality", enumerate(true_labels[:120]))
    model = fit_classifier(
        docs, labels, features=FeatureExtractor(["source", "n_chars"])
    )
    assert [
        row["predicted"] for row in corpora.collect_sorted_by_id(model.score(docs))
    ] == true_labels


def test_handles_missing_and_single_class_labels(spark):
    docs = corpora.make_documents(spark, [None, "", corpora.prose(0)])

    def fit_and_score(label_pairs):
        model = fit_classifier(
            docs, corpora.make_labels(spark, "quality", label_pairs), steps=20
        )
        return [row.score for row in model.score(docs).collect()]

    assert fit_and_score([(0, None), (1, 0), (1, 1), (9, 1)]) == [0.5] * 3
    assert max(fit_and_score([(2, 0)])) < 0.5 < min(fit_and_score([(2, 1)]))


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs = corpora.make_documents(
        spark, ["a"] * 100, [i if i < 10 else 0 for i in range(100)]
    )
    labels = corpora.make_labels(spark, "quality", ((i, 1) for i in range(50)))
    assert [
        sample_labelled_docs(docs, labels, "quality", limit).count()
        for limit in (4, 20)
    ] == [4, 10]
