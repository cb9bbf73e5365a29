"""Contract tests for all operators: edge-case rows, empty input and arbitrary extra columns."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hazemill.llm import language_model, queries, sharding, simhash, spotsigs
from hazemill.llm.columns import pack_columns, unpack_columns
from hazemill.llm.licence_catalogue import known_licences
from hazemill.llm.licences import scan_licences
from hazemill.llm.mixing import MixTarget, mix_sources
from hazemill.llm.quality_model import FeatureExtractor, fit_classifier
from hazemill.llm.quality_rules import apply_rules, learn_rules
from hazemill.llm.text_statistics import with_statistics
from hazemill.llm.toxicity import fit_toxicity
from hazemill.storage.files import Location
from tests.llm import corpora


def make_sample_labels(docs, column):
    return corpora.make_labels(
        docs.sparkSession, column, [(0, 1), (1, 0), (10, 1), (11, 0), (None, 1)]
    )


def ruled(docs):
    stats_df = with_statistics(docs)
    return apply_rules(
        stats_df, learn_rules(stats_df, make_sample_labels(docs, "quality"))
    )


def classified(docs):
    extractor = FeatureExtractor(["lang", "n_chars"])
    return fit_classifier(
        docs, make_sample_labels(docs, "quality"), features=extractor, steps=5
    ).score(docs)


def modelled(docs):
    config = language_model.LanguageModelConfig(words=20, families=4)
    return language_model.train_and_score(docs, col("doc_id") > 2, config)[1]


# Each entry pairs an operator with one of its output columns that is never null.
COLUMN_ADDING_OPERATORS = {
    "mixing": (lambda docs: mix_sources(docs, MixTarget(entropy=0)), "epoch"),
    "encoding": (
        lambda docs: queries.with_tokens_and_digests(docs, queries.load_vocabulary()),
        "token_ids",
    ),
    "rules": (ruled, "n_words"),
    "simhash": (simhash.with_fingerprints, "fingerprint"),
    "classifier": (classified, "score"),
    "language_model": (modelled, "score"),
    "toxicity": (
        lambda docs: fit_toxicity(docs, make_sample_labels(docs, "toxic")).score(docs),
        "score",
    ),
    "spotsigs": (spotsigs.with_signatures, "signatures"),
    "sharding": (
        lambda docs: sharding.assign_shards(docs, ["lang", "n_chars"], 3),
        "slot",
    ),
}
REPORTING_OPERATORS = {
    "groups": (simhash.near_duplicate_groups, "fingerprint"),
    "licences": (
        lambda docs: scan_licences(docs, known_licences(docs.sparkSession)),
        "licences",
    ),
}


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS | REPORTING_OPERATORS)
def test_edge_case_rows_produce_output_and_preserve_columns(spark, name):
    operator, output_column = (COLUMN_ADDING_OPERATORS | REPORTING_OPERATORS)[name]
    docs = corpora.with_clashing_columns(corpora.make_edge_case_documents(spark))
    result = operator(docs.withColumn(output_column.upper(), lit("stale"))).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert [column.lower() for column in result.column_names].count(output_column) == 1
    assert all(
        value not in (None, "stale") for value in result[output_column].to_pylist()
    )
    for column in corpora.CLASHING_COLUMNS if name in COLUMN_ADDING_OPERATORS else ():
        assert set(result[column].to_pylist()) == {column}


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS | REPORTING_OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, output_column = (COLUMN_ADDING_OPERATORS | REPORTING_OPERATORS)[name]
    result_df = operator(corpora.make_documents(spark, []))
    assert output_column in result_df.columns and result_df.collect() == []


def test_models_round_trip_through_save_and_load(spark, tmp_path):
    docs = corpora.make_documents(
        spark,
        [corpora.prose(i) if i % 3 else corpora.junk(i) + " zork" for i in range(60)],
    )
    labels = corpora.make_labels(
        spark, "mark", ((i, int(i % 3 > 0)) for i in range(60))
    )
    model_dir = Location(spark, str(tmp_path))
    config = language_model.LanguageModelConfig(20, 4)
    models = [
        fit_classifier(docs, labels, "mark", FeatureExtractor(["lang"], 64), steps=20),
        fit_toxicity(docs, labels.selectExpr("doc_id", "1 - mark as toxic")),
        language_model.train_and_score(docs, lit(True), config)[0],
    ]
    for model in models:
        with pytest.raises(FileNotFoundError):
            type(model).load(model_dir)
        model.save(model_dir)
        before, after = (
            corpora.collect_sorted_by_id(m.score(docs))
            for m in (model, type(model).load(model_dir))
        )
        assert before == after and len({row["score"] for row in after}) > 1
    rules = learn_rules(with_statistics(docs), labels, "mark")
    rules.save(model_dir)
    assert rules.rules and type(rules).load(model_dir) == rules


def test_pack_columns_supports_nesting_and_duplicate_names(spark):
    df = spark.sql("select 1 as a, 2 as a, 3 as b")
    inner_df = unpack_columns(
        pack_columns(pack_columns(df, b=col("b") + 1), b=col("b") * 2), "b"
    )
    assert unpack_columns(inner_df).collect() == [(1, 2, 3)]
    assert unpack_columns(inner_df, "b").collect() == [(1, 2, 8)]
