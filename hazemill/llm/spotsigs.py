"""SpotSigs: document signatures that are robust to boilerplate such as menus and lists.

Common words such as articles are frequent in prose and rare in boilerplate. Each such **anchor**
and the chain of content words after it form a signature, and document similarity is the Jaccard
index of the signature sets (Theobald, Siddharth and Paepcke, 2008). That index is bounded by the
ratio of the set lengths, so sets are partitioned by length and only those in the same or adjacent
partitions are compared. No Python runs on executors.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hazemill.llm.columns import add_columns_sequentially, pack_columns, unpack_columns
from hazemill.operators.joins import Lookup
from hazemill.storage.scratch import checkpoint

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem ein eine einen ist sind war hat
    le la les un une des est sont était ont
    el los las una es son fue
""".split()
# Other common words in those languages. They never start a chain and are skipped within chains.
STOP_WORDS = """
    and or but not of to in on at by for from with as that this it he she we they you
    und oder nicht von zu im auf mit für als sich auch
    et ou pas de du à au en dans par pour sur avec que qui ce il se
    y o no del al con por para su
""".split()
# Joins on a signature are salted into up to this many parts, based on how many sets share it.
_MAX_PARTS = 1024
_SETS_PER_PART = 1000


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: take ``chain`` content words, every ``distance``-th after an anchor."""

    chain: int = 2
    distance: int = 1
    anchors: tuple[str, ...] = tuple(ANCHORS)
    stop_words: tuple[str, ...] = tuple(STOP_WORDS)


def with_signatures(
    docs: DataFrame,
    spots: SpotSigsConfig = SpotSigsConfig(),
    text: str = "text",
    into: str = "signatures",
) -> DataFrame:
    """Add the sorted, distinct 64-bit hashes of each text's signatures.

    Words are lowercased sequences of letters, marks and digits. Chains may be truncated at the end
    of the text. If a text has no anchors, every word acts as one, so that different lists remain
    distinguishable. Null texts and texts with no words have no signatures.
    """
    tokenized = add_columns_sequentially(
        pack_columns(docs, body=lower(coalesce(text, lit("")))),
        words=regexp_extract_all("body", lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0),
        spotted=exists("words", lambda word: word.isin(*spots.anchors)),
    )
    stop_words = sorted(set(spots.stop_words) - set(spots.anchors))

    def remove_words(column: str, excluded) -> Column:
        return F.filter(column, lambda word: ~(col("spotted") & word.isin(*excluded)))

    def hash_signature(position: Column, anchor_idx: Column) -> Column:
        chain_start = when(col("spotted"), position - anchor_idx).otherwise(
            position + 1
        )
        chain_indices = (
            chain_start + step * spots.distance - 1
            for step in range(1, spots.chain + 1)
        )
        return xxhash64(
            col("words")[position], *(get("content", i) for i in chain_indices)
        )

    def get_anchor_position(word: Column, position: Column) -> Column:
        return when(~col("spotted") | word.isin(*spots.anchors), position).otherwise(-1)

    hashed = add_columns_sequentially(
        tokenized,
        words=remove_words("words", stop_words),
        # Hash words up front, because any number of chains may share one very long word.
        content=transform(
            remove_words("words", spots.anchors), lambda word: xxhash64(word)
        ),
        hashes=transform(
            array_remove(transform("words", get_anchor_position), -1), hash_signature
        ),
    )
    return unpack_columns(
        add_columns_sequentially(
            hashed, **{into: sort_array(array_distinct("hashes"))}
        ),
        into,
    )


def fingerprint(signatures: Column) -> Column:
    """Encode a signature set as a string, with 16 lowercase hex digits per signature."""
    hex_strings = transform(
        signatures, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return lower(array_join(hex_strings, ""))


def length_partition(signatures: Column, threshold: float) -> Column:
    """Return a length bucket that differs by at most 1 for sets that can match at ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(log(greatest(size(signatures), lit(1))) / (1e-9 - math.log(threshold)))


def likeness(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two signature sets. Two empty sets have similarity 1."""

    def compute_jaccard(overlap: Column) -> Column:
        return coalesce(
            try_divide(overlap, size(left) + size(right) - overlap), lit(1.0)
        )

    return transform(array(size(array_intersect(left, right))), compute_jaccard)[0]


def is_similar(left: Column, right: Column, threshold: float) -> Column:
    """Test whether Jaccard similarity is at least ``threshold``, short-circuiting on set length."""
    partition_gap = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    lengths = size(left), size(right)
    is_pruned = (partition_gap > 1) | (
        try_divide(least(*lengths), greatest(*lengths)) < threshold
    )
    return when(is_pruned, False).otherwise(likeness(left, right) >= threshold)


def _select_prefix_signatures(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Select each set's rarest signatures as a prefix, such that similar sets' prefixes overlap."""
    entries = signature_sets.select("set_id", explode("signatures").alias("signature"))
    shared_signatures = (
        entries.groupBy("signature").agg(count("*").alias("sets")).filter("sets > 1")
    )
    sorted_by_frequency = (
        Lookup(shared_signatures, ["signature"])
        .attach(entries)
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("sets", "signature"))).alias("ordered"))
    )
    length = size("ordered")
    prefix = F.slice(
        "ordered", 1, (length - ceil(length * threshold - 1e-9) + 1).cast("int")
    )
    prefix_entries = sorted_by_frequency.select(
        "set_id",
        length.alias("length"),
        length_partition(col("ordered"), threshold).alias("partition"),
        posexplode(prefix).alias("passed", "entry"),
    )
    num_salts = least(ceil(col("entry.sets") / _SETS_PER_PART), lit(_MAX_PARTS))
    return prefix_entries.filter("entry.sets > 1").select(
        "*", "entry.signature", num_salts.alias("parts")
    )


def find_near_duplicates(
    doc_signatures: DataFrame, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Group identical signature sets, returning the members and all edges between similar groups.

    Members have ``doc_id`` and ``set_id``, the minimum id with the same ``signatures``. Edges have
    ``left_id`` < ``right_id`` and ``likeness``, their exact Jaccard similarity, which is at least
    ``threshold``. Rows with a null id are dropped; for duplicate ids, the set sorting first is used.
    """
    min_signatures = F.min("signatures").alias("signatures")
    unique_docs = (
        doc_signatures.filter("doc_id is not null")
        .groupBy("doc_id")
        .agg(min_signatures)
    )
    docs = checkpoint(
        unique_docs.withColumn("digest", sha2(fingerprint(col("signatures")), 256))
    )
    signature_sets = checkpoint(
        docs.groupBy("digest").agg(F.min("doc_id").alias("set_id"), min_signatures)
    )
    members = Lookup(signature_sets.drop("signatures"), ["digest"]).attach(
        docs.drop("signatures")
    )
    prefix_index = checkpoint(_select_prefix_signatures(signature_sets, threshold))
    shorter = prefix_index.withColumn(
        "partition", expr("explode(array(partition, partition + 1))")
    )
    shorter = shorter.withColumn("part", pmod(xxhash64("set_id"), "parts")).alias("a")
    longer = prefix_index.withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    ).alias("b")
    # Positional filter: signatures before the first shared one cannot add to the overlap.
    max_overlap_sql = "least(a.length - a.passed, b.length - b.passed)"
    candidate_pairs = (
        shorter.join(longer, ["signature", "partition", "part"])
        .filter("(a.length, a.set_id) < (b.length, b.set_id)")
        .filter(
            expr(f"{max_overlap_sql} / (a.length + b.length - {max_overlap_sql})")
            >= threshold
        )
        .selectExpr(
            "least(a.set_id, b.set_id) left_id", "greatest(a.set_id, b.set_id) right_id"
        )
        .distinct()
    )
    set_lookup = Lookup(signature_sets.drop("digest"), ["set_id"])
    with_left = set_lookup.attach(candidate_pairs, on=["left_id"]).withColumnRenamed(
        "signatures", "left_set"
    )
    with_both = set_lookup.attach(with_left, on=["right_id"])
    scored_pairs = add_columns_sequentially(
        with_both, likeness=likeness(col("left_set"), col("signatures"))
    )
    edges = scored_pairs.filter(col("likeness") >= threshold).select(
        "left_id", "right_id", "likeness"
    )
    return members.select("doc_id", "set_id"), edges
