"""Operator queries with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``labels.parquet`` (doc_id, quality, toxic). Each model holds out one fold of the ids from training
and flags those rows in its output, so that they can be used for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from hazemill.llm import (
    bpe,
    language_model,
    quality_model,
    quality_rules,
    sharding,
    simhash,
)
from hazemill.llm.columns import text_or_empty
from hazemill.llm.licence_catalogue import known_licences
from hazemill.llm.licences import scan_licences
from hazemill.llm.mixing import MixTarget, mix_sources
from hazemill.llm.text_statistics import COUNTS, with_statistics
from hazemill.llm.toxicity import fit_toxicity
from hazemill.storage.scratch import checkpoint, create_scratch_folder

MIX_TARGET = MixTarget(budget=0.8, entropy=0.98, max_epochs=2.0)
TOKENIZER_FILE = "byte_bpe_50k.json"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``num_folds`` is ``fold``. False if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _ids_sha256() -> Column:
    """Compute the SHA-256 of ``token_ids`` as little-endian int32s, without a Python worker."""
    byte_swap_sql = """shiftleft(id, 24) | shiftleft(id & 65280, 8)
                 | (shiftright(id, 8) & 65280) | shiftrightunsigned(id, 24)"""
    hex_ids_sql = f"transform(token_ids, id -> lpad(hex(({byte_swap_sql}) & 4294967295L), 8, '0'))"
    return expr(f"sha2(unhex(array_join({hex_ids_sql}, '')), 256)")


def with_tokens_and_digests(docs: DataFrame, tokenizer: bpe.Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and SHA-256 digests of the token ids and decoded text."""
    summary_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
        "ids_sha256": _ids_sha256(),
    }
    return bpe.round_trip(docs, tokenizer).withColumns(summary_columns).drop("decoded")


def fill_missing_n_chars(docs: DataFrame) -> DataFrame:
    """Fill nulls in ``n_chars``, the classifier's only metadata feature, with the text length."""
    return docs.withColumn("n_chars", coalesce("n_chars", length(text_or_empty())))


def fit_quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality_model.FactorisationMachine:
    """Fit the quality classifier, holding out fold 1 of 3."""
    docs = fill_missing_n_chars(read_documents(spark, data_dir))
    train_labels = read_labels(spark, data_dir).filter(~in_fold(1, 3))
    return quality_model.fit_classifier(
        docs, train_labels, features=quality_model.FeatureExtractor(["n_chars"])
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 80% of the token count with near-uniform sources, one row per document occurrence."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs, MIX_TARGET).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    tokenized = with_tokens_and_digests(docs, load_vocabulary())
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and its results for the base rule and learned decision list."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    doc_stats = checkpoint(with_statistics(docs).drop("text"))
    rules = quality_rules.learn_rules(doc_stats, read_labels(spark, data_dir))
    rule_results = quality_rules.apply_rules(doc_stats, rules)
    return rule_results.select("doc_id", *COUNTS, "base_failed", "kept", "rule")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = fill_missing_n_chars(read_documents(spark, data_dir))
    scored = fit_quality_classifier(spark, data_dir).score(docs)
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licences each document matches or contains, and their strictest terms."""
    return scan_licences(read_documents(spark, data_dir), known_licences(spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained with fold 2 of 7 held out."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    _, scores = language_model.train_and_score(docs, ~col("held_out"))
    return scores


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passage count and total length."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~in_fold(0, 5)))
    return model.score(docs).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        "predicted",
        size("passages").alias("n_passages"),
        expr(
            "aggregate(passages, 0L, (total, p) -> total + p.end - p.start) as passage_chars"
        ),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of equal row counts and return a manifest of written rows."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", *SHARD_DIMENSIONS)
    sharded = sharding.assign_shards(docs, SHARD_DIMENSIONS, SHARDS)
    return sharding.write_shards(
        sharded, f"{create_scratch_folder(spark, 'shards')}/documents"
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
