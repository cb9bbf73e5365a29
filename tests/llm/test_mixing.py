from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hazemill.llm.mixing import MixTarget, mix_sources
from tests.llm import corpora

TOKENS = np.array([100.0, 1000.0, 20_000.0])
SOURCES = np.array([2.0, 1.0, 1.0])
SOURCE_SIZES = {"big": 1500, "middle": 300, None: 120, "small": 80}


def weights(exponent):
    raw_weights = np.repeat(TOKENS, SOURCES.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return corpora.make_documents(
        spark, ["w " * (i % 19) for i in range(len(sources))], sources=sources
    )


def test_exponent_achieves_target_entropy():
    mix = weights(MixTarget(entropy=0.8, max_epochs=1000).exponent(TOKENS, SOURCES))
    assert -(mix * np.log(mix)).sum() == pytest.approx(0.8 * np.log(4))


def test_max_epochs_overrides_entropy_and_is_reached_exactly():
    mix = weights(MixTarget(budget=0.5, max_epochs=3).exponent(TOKENS, SOURCES))
    assert (0.5 * mix / weights(1)).max() == pytest.approx(3)


def test_no_reweighting_when_entropy_is_met_or_single_source():
    assert MixTarget(entropy=0.1).exponent(TOKENS, SOURCES) == 1
    assert MixTarget().exponent(np.array([5.0]), np.array([1.0])) == 1


def test_rejects_infeasible_target():
    with pytest.raises(ValueError):
        MixTarget(budget=3, max_epochs=2)


def test_sources_fill_quotas_and_are_evenly_interleaved(docs):
    target = MixTarget(budget=0.9, entropy=0.95)
    rows = mix_sources(docs, target, block_tokens=60).orderBy("step", "draw").collect()
    token_budget = 0.9 * sum(i % 19 + 1 for i in range(sum(SOURCE_SIZES.values())))
    assert sorted({row.step for row in rows}) == list(range(rows[-1].step + 1))
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert sum(
        {row.source: row.source_weight for row in rows}.values()
    ) == pytest.approx(1)
    for source, size in SOURCE_SIZES.items():
        source_rows = [row for row in rows if row.source == source]
        quota = source_rows[0].source_weight * token_budget
        assert quota - 20 < sum(row.n_tokens for row in source_rows) <= quota
        by_epoch = Counter(row.epoch for row in source_rows)
        assert [by_epoch[epoch] for epoch in range(max(by_epoch))] == [size] * max(
            by_epoch
        )
        first_half_tokens = sum(
            row.n_tokens for row in rows[: len(rows) // 2] if row.source == source
        )
        assert first_half_tokens == pytest.approx(quota / 2, rel=0.1)
    epoch0_ids, epoch1_ids = (
        [r.doc_id for r in rows if r.source == "small" and r.epoch == e] for e in (0, 1)
    )
    assert epoch0_ids != epoch1_ids and sorted(epoch0_ids) == sorted(epoch1_ids)


def test_mix_depends_on_seed_but_not_query_plan(docs, request):
    def collect_mix(df, seed):
        mixed_df = mix_sources(df, MixTarget(0.5), block_tokens=200, seed=seed)
        return sorted(mixed_df.select("doc_id", "epoch", "step").collect())

    baseline = collect_mix(docs, 0)
    assert collect_mix(docs, 1) != baseline
    request.getfixturevalue("as_if_huge")
    assert collect_mix(docs.repartition(5), 0) == baseline


def test_single_epoch_without_reweighting_returns_input_rows(spark):
    docs = corpora.make_edge_case_documents(spark)
    mixed_df = mix_sources(docs, MixTarget(entropy=0), tokens=col("n_chars"))
    assert Counter(mixed_df.select(docs.columns).collect()) == Counter(docs.collect())
