"""Counts and ratios that describe how a text is built, in one pass of built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
)

from hazemill.llm.columns import (
    WORD_PATTERN,
    add_columns_sequentially,
    pack_columns,
    unpack_columns,
    text_or_empty,
    tokenize_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

# Sorting a text's 3-word windows puts equal ones side by side, without hashing or a shuffle. The
# last two windows end in nulls, and so equal no other.
_SORTED_TRIGRAMS_SQL = """
    sort_array(arrays_zip(
        words, slice(words, 2, n_words), slice(words, 3, n_words),
        sequence(1, greatest(n_words, 1))))
"""
_REPEAT_INDICES_SQL = """
    filter(sequence(1, size(windows)), i ->
        get(windows, i).`2` = windows[i - 1].`2` is true
        and windows[i].`1` = windows[i - 1].`1` and windows[i].words = windows[i - 1].words)
"""
_REPEAT_STARTS_SQL = (
    "flatten(transform(repeats, i -> array(windows[i - 1].`3`, windows[i].`3`)))"
)
_COVERED_WORDS_SQL = """
    aggregate(
        transform(starts, (start, i) -> least(3, start - get(starts, i - 1))),
        0L, (total, fresh) -> total + fresh)
"""


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`COUNTS` and :data:`RATIOS` of each text. All are 0 for one without words.

    Words are the runs between ASCII white space, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words``
    counts the words inside any 3-word window that occurs twice or more, the first time included.
    """
    parsed = add_columns_sequentially(
        pack_columns(docs, body=text_or_empty()),
        # What is left of ordinary prose is short, so the rare characters are counted in that.
        marks=regexp_replace("body", "[a-z ]+", ""),
        lines=F.filter(split("body", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        words=tokenize_words(col("body")),
    )

    def marks_like(pattern: str) -> Column:
        return regexp_count("marks", lit(pattern))

    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_distinct_words": size(array_distinct("words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_symbols": marks_like(SYMBOL_PATTERN),
        "n_capitals": marks_like(r"\p{Lu}"),
        "n_digits": marks_like(r"\p{N}"),
        "n_punctuation": marks_like(r"\p{P}"),
    }
    measured = add_columns_sequentially(
        parsed.withColumns(counts),
        windows=expr(_SORTED_TRIGRAMS_SQL),
        repeats=expr(_REPEAT_INDICES_SQL),
        starts=sort_array(array_distinct(expr(_REPEAT_STARTS_SQL))),
        n_repeat_words=expr(_COVERED_WORDS_SQL),
    ).withColumns({name: col(name).cast("long") for name in COUNTS})
    ratios = {
        name: expr(f"{part} / greatest({whole}, 1)")
        for name, (part, whole) in RATIOS.items()
    }
    return unpack_columns(measured.withColumns(ratios), *COUNTS, *RATIOS)
