"""Helpers for joining documents to their training labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from hazemill.operators.joins import Lookup


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id`` and ``label`` per document whose 0/1 labels in ``label_col`` agree."""
    labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    return (
        labels_df.filter("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def prefilter_labelled_docs(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop unlabelled documents only if the ids can be broadcast, to avoid shuffling the text."""
    id_lookup = Lookup(labels.select("doc_id"), ["doc_id"])
    return id_lookup.attach(docs, "left_semi") if id_lookup.is_broadcast() else docs


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash and add their ``label``.

    The limit allows the labels to be broadcast, so only the sampled text is shuffled. Rows are
    deduplicated by id, keeping the one that sorts first.
    """
    sampled_labels = (
        get_valid_labels(labels, label_col)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.drop("label")
        .select("doc_id", struct("*").alias("row"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .select("row.*", "label")
    )
