"""Corpus pipeline: quality filtering, near-deduplication, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Both
filters are trained on the original labelled documents in ``sf_dir``, because a later stage's input
has few negative examples left. The first four stages preserve their input columns, regardless of
column names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazemill.llm import queries
from hazemill.llm.columns import pack_columns, unpack_columns
from hazemill.llm.labels import prefilter_labelled_docs
from hazemill.llm.mixing import mix_sources
from hazemill.llm.quality_rules import apply_rules, learn_rules
from hazemill.llm.simhash import drop_near_duplicates
from hazemill.llm.text_statistics import with_statistics
from hazemill.storage.scratch import materialise_as_parquet


def _pack_with_columns(docs: DataFrame, *columns: str) -> DataFrame:
    return pack_columns(docs, **{name: col(name) for name in columns})


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.5. Null text is scored as an empty string."""
    packed_df = queries.fill_missing_n_chars(
        _pack_with_columns(docs, "text", "n_chars")
    )
    return unpack_columns(
        queries.fit_quality_classifier(spark, sf_dir)
        .score(packed_df)
        .filter("predicted = 1")
    )


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the base rule and the learned rules. Null or empty text is dropped."""
    labels = queries.read_labels(spark, sf_dir)
    training_df = prefilter_labelled_docs(
        labels, queries.read_documents(spark, sf_dir).select("doc_id", "text")
    )
    rules = learn_rules(with_statistics(training_df), labels)
    return unpack_columns(
        apply_rules(with_statistics(_pack_with_columns(docs, "text")), rules).filter(
            "kept"
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, repeating or dropping rows. Null is a separate source."""
    return unpack_columns(
        mix_sources(
            _pack_with_columns(docs, "doc_id", "text", "source"), queries.MIX_TARGET
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and digests. Null text has no tokens."""
    return queries.with_tokens_and_digests(docs, queries.load_vocabulary()).drop("text")


STAGES = [
    ("quality_classifier", keep_by_classifier),
    ("quality_rules", keep_by_rules),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materialising each output as Parquet in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
