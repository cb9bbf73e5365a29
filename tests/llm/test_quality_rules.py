import random
import re
from collections import Counter

import pytest

from hazemill.llm.quality_rules import DecisionList, apply_rules, learn_rules
from hazemill.llm.text_statistics import COUNTS, RATIOS, with_statistics
from tests.llm import corpora


def slow_counts(text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return [
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abé#   \n\r", k=rng.randrange(120))) for _ in range(400)
    ]
    texts += [*corpora.EDGE_CASE_TEXTS, corpora.prose(0, 100_000), "ha " * 100_000]
    stats_df = with_statistics(corpora.make_documents(spark, texts))
    assert not corpora.uses_python_udf(stats_df)
    rows = corpora.collect_sorted_by_id(stats_df)
    assert [[row[name] for name in COUNTS] for row in rows] == list(
        map(slow_counts, texts)
    )
    assert all(row[name] == 0 for row in rows if not row["text"] for name in RATIOS)


def test_base_rule_boundary_values(spark):
    distinct = [f"w{i}" for i in range(50)]
    word_lists = [
        distinct[:49],
        distinct,
        ["x"] * 50 + distinct,
        ["x"] * 51 + distinct,
        [],
    ]
    stats_df = with_statistics(
        corpora.make_documents(spark, list(map(" ".join, word_lists)))
    )
    rows = corpora.collect_sorted_by_id(apply_rules(stats_df, DecisionList()))
    assert [row["base_failed"] for row in rows] == [True, False, False, True, True]
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_recovers_known_decision_list_despite_label_noise(spark):
    rng = random.Random(1)
    samples = [
        (i, 100, 0, rng.random(), rng.random(), rng.random()) for i in range(4000)
    ]
    true_labels = [not (x > 0.5 and y <= 0.2 or z <= 0.05) for *_, x, y, z in samples]
    schema = (
        "doc_id long, n_words long, n_repeat_words long, x double, y double, z double"
    )
    stats_df = spark.createDataFrame(
        [*samples, (4000, 100, 0, None, None, None)], schema
    )
    noisy_labels = [
        (i, int(true_labels[i] != (rng.random() < 0.02))) for i in range(3000)
    ]
    labels = corpora.make_labels(spark, "quality", [*noisy_labels, (4000, 0)])
    decision_list = learn_rules(stats_df, labels, features="xyz")
    assert [
        {c.feature for c in rule.conditions} for rule in decision_list.rules[:2]
    ] in (
        [{"x", "y"}, {"z"}],
        [{"z"}, {"x", "y"}],
    )
    predictions = [
        row["kept"]
        for row in corpora.collect_sorted_by_id(apply_rules(stats_df, decision_list))
    ]
    assert sum(a == b for a, b in zip(predictions[3000:], true_labels[3000:])) >= 970
    assert predictions[4000]
    assert learn_rules(stats_df.repartition(5), labels, features="xyz") == decision_list


def test_rules_reject_unlabelled_junk_and_keep_prose(spark):
    texts = [corpora.prose(i, 60 + i) if i % 5 else corpora.junk(i) for i in range(400)]
    stats_df = with_statistics(corpora.make_documents(spark, texts))
    labels = corpora.make_labels(
        spark, "quality", ((i, int(i % 5 > 0)) for i in range(250))
    )
    result_df = apply_rules(stats_df, learn_rules(stats_df, labels))
    assert not corpora.uses_python_udf(result_df)
    assert [row["kept"] for row in corpora.collect_sorted_by_id(result_df)] == [
        i % 5 > 0 for i in range(400)
    ]


@pytest.mark.parametrize(
    "given", [[], [(0, 0), (1, 0), (2, 0)], [(0, 0), (0, 1), (1, None), (None, 0)]]
)
def test_learns_no_rules_without_both_label_classes(spark, given):
    stats_df = with_statistics(
        corpora.make_documents(spark, list(map(corpora.junk, range(3))))
    )
    assert (
        learn_rules(stats_df, corpora.make_labels(spark, "quality", given))
        == DecisionList()
    )
