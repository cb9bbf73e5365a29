import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from hazemill.llm import queries
from tests.llm import corpora

GOOD = range(200)
JUNK = range(200, 260)
SHORT = range(260, 270)
COPIES = range(270, 300)


def write_corpus(output_dir, documents, labels_by_id):
    pq.write_table(documents, output_dir / "documents.parquet")
    values = pa.array(labels_by_id.values(), pa.int32())
    labels = {
        "doc_id": pa.array(labels_by_id, pa.int64()),
        "quality": values,
        "toxic": values,
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def texts():
    good = [corpora.prose(i, 80 + i) for i in GOOD]
    short = [corpora.prose(i, 40) for i in SHORT]
    return [
        *good,
        *map(corpora.junk, JUNK),
        *short,
        *(good[i % 3] + " " * (i % 2) for i in COPIES),
    ]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, texts):
    sources = ["hot" if i % 5 < 3 else f"site{i % 5}" for i in range(len(texts))]
    labels_by_id = {i: int(i not in JUNK) for i in range(0, len(texts), 2)}
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        corpora.table(texts, None, sources),
        labels_by_id,
    )


def test_stage_outputs_are_correct_and_match_end_to_end_run(
    spark, corpus_dir, texts, tmp_path
):
    docs = queries.read_documents(spark, corpus_dir)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpora.SCHEMA.names
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(corpora.collect_sorted_by_id(docs))
    classified_ids, rule_filtered_ids, deduplicated_ids, mixed_ids, encoded_ids = (
        [row["doc_id"] for row in rows] for rows in results
    )
    assert classified_ids == [*GOOD, *SHORT, *COPIES]
    assert rule_filtered_ids == [*GOOD, *COPIES]
    assert deduplicated_ids == list(GOOD)
    assert set(mixed_ids) < set(GOOD) and np.mean([i % 5 < 3 for i in mixed_ids]) < 0.5
    assert encoded_ids == mixed_ids
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for row in results[-1]:
        text = texts[row["doc_id"]]
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"]) == (token_ids, len(token_ids))
        assert (
            row["ids_sha256"] == hashlib.sha256(np.array(token_ids, "<u4")).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (
        corpora.collect_sorted_by_id(corpus_pipeline.run(spark, corpus_dir))
        == results[-1]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_clashing_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    docs = corpora.with_clashing_columns(corpora.make_edge_case_documents(spark))
    docs = docs.withColumns(
        dict.fromkeys(["score", "kept", "fingerprint", "epoch"], lit("mine"))
    )
    result_df = stage(spark, docs, corpus_dir)
    if name == "bpe_encoding":
        assert result_df.filter("n_tokens = size(token_ids)").count() == docs.count()
    else:
        assert result_df.columns == docs.columns
        assert set() < set(result_df.collect()) <= set(docs.collect())
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    input_dir = write_corpus(tmp_path, corpora.table([]), {})
    for query in (
        corpus_pipeline.run,
        queries.hilbert_shards,
        queries.language_model_scores,
    ):
        assert query(spark, input_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 1, 3),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_models_are_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, fold, folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    label_data = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(label_data["doc_id"], label_data[label]))
    rows = corpora.collect_sorted_by_id(query(spark, sample_dir))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    eval_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean([row["predicted"] == true_labels[row["doc_id"]] for row in eval_rows])
        >= 0.95
    )
    flipped_labels = {
        doc_id: value ^ is_held_out(doc_id) for doc_id, value in true_labels.items()
    }
    input_dir = write_corpus(
        tmp_path, pq.read_table(f"{sample_dir}/documents.parquet"), flipped_labels
    )
    rerun_scores = [
        row["score"] for row in corpora.collect_sorted_by_id(query(spark, input_dir))
    ]
    assert rerun_scores == pytest.approx([row["score"] for row in rows])
