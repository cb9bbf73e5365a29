"""Licence detection by exact match on the digest of canonicalised text.

Copies of a licence can differ in case, punctuation, layout, list numbering, spelling and copyright
holder, all of which the SPDX matching guidelines ignore. After canonicalisation, copies have the
same digest, so detection is a hash join. Only an entire text, paragraph or line can match, so a
modified or negated licence is never mistaken for the original. The texts are not shuffled, and no
Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_prepend,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hazemill.llm.columns import add_columns_sequentially, text_or_empty
from hazemill.llm.licence_catalogue import TERMS
from hazemill.operators.joins import Lookup

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# Matches the prefix before a line's first word: indentation, bullets and comment markers.
_LINE_PREFIX_PATTERN = r"^[^\p{L}\p{N}\n(©]*+"
# Require a copyright symbol, year, placeholder or name, to avoid matching a wrapped line of licence
# text that happens to begin with "copyright".
_COPYRIGHT_PATTERN = (
    r"(?:(?i:copyright)\h*(?:\([cC]\)|[©\d<\[{])|©|\([cC]\)\h*\d{4}"
    r"|Copyright\h+(?!Holder|Owner|Notice|Licen|Act|Law|Treaty)\p{Lu}\p{Ll})"
)
# The copyright holder extends to the end of the line or the start of a licensing statement.
_HOLDER_PATTERN = (
    r".*?(?=$|(?i:\b(?:all rights|licen[cs]ed|released|distributed|this \w+ is)\b))"
)
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h+\p{L})"
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def _canonicalise_lines(text: Column) -> Column:
    """Strip copyright notices and list numbers, then reduce to lowercase letters, digits and newlines."""
    cleaned = regexp_replace(
        text,
        f"(?md){_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}{_HOLDER_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    cleaned = replace(lower(cleaned), lit("&"), lit("and"))
    cleaned = regexp_replace(cleaned, r"\+(?<=\d\+)", "orlater")
    return regexp_replace(cleaned, r"[^a-z\n\p{L}\p{N}]+", "")


def _normalise_spelling(text: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(
            text, lit(variant.replace(" ", "")), lit(canonical.replace(" ", ""))
        )
    return replace(text, lit("copyright\nowner"), lit("copyright\nholder"))


def _digest(lines: Column) -> Column:
    """Hash canonicalised lines, ignoring newlines.

    "All rights reserved" is stripped as part of the copyright notice unless it is the entire input.
    """
    joined = replace(lines, lit("\n"))
    stripped = replace(joined, lit(_ALL_RIGHTS_RESERVED))
    return sha2(
        when(btrim(lines, lit("\n")) == _ALL_RIGHTS_RESERVED, joined).otherwise(
            stripped
        ),
        256,
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the canonicalised text."""
    return transform(array(_normalise_spelling(_canonicalise_lines(text))), _digest)[0]


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and matching catalogue licences for each input row.

    ``catalogue`` has columns ``licence``, ``terms`` and ``text``. In the result, ``digest`` is the
    hash of the full text, and ``is_licence`` is true if that digest is in the catalogue. ``licences``
    is sorted and also includes matches on an entire paragraph or line. ``terms`` is the
    highest-precedence of their :data:`~hazemill.llm.licence_catalogue.TERMS`, or null. Null or empty
    text matches nothing, and text shared by several licences matches all of them.
    """
    licence_digests_df = (
        add_columns_sequentially(catalogue, part=canonical_digest(text_or_empty()))
        .filter(col("licence").isNotNull() & (col("part") != sha2(lit(""), 256)))
        .select("part", "licence", "terms")
        .distinct()
    )
    canonical_df = add_columns_sequentially(
        docs.select("doc_id", "text"),
        lines=_normalise_spelling(_canonicalise_lines(text_or_empty())),
        digest=_digest(col("lines")),
    )
    segments = array_union(split("lines", "\n"), split("lines", "\n\n+"))
    segment_digests = transform(
        array_except(segments, array("lines", lit(""))), _digest
    )
    doc_digests_df = canonical_df.select(
        "doc_id",
        "digest",
        posexplode(array_prepend(segment_digests, col("digest"))).alias(
            "place", "part"
        ),
    )
    lookup_df = licence_digests_df.groupBy("part").agg(
        collect_list(struct("licence", "terms")).alias("found")
    )
    matches_df = (
        Lookup(lookup_df, ["part"])
        .attach(doc_digests_df)
        .filter("place = 0 or found is not null")
        .groupBy("doc_id", "digest")
        .agg(
            expr("count_if(place = 0) as copies"),
            expr("any(place = 0 and found is not null) as is_licence"),
            expr("flatten(collect_set(found)) as found"),
        )
    )
    ranked_terms = array_intersect(lit(list(reversed(TERMS))), col("found.terms"))
    return matches_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id",
        "digest",
        "is_licence",
        sort_array(array_distinct("found.licence")).alias("licences"),
        coalesce(get(ranked_terms, 0), array_max("found.terms")).alias("terms"),
    )
