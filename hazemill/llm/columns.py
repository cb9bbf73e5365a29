"""Column helpers that prevent name collisions between input and intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
)

from hazemill.functions.planning import with_pushdown_barrier

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PACKED_PREFIX = "own:"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def tokenize_words(text: Column) -> Column:
    """Return the matches of :data:`WORD_PATTERN`, using a faster single-character split."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def own(name: str) -> str:
    """Return the prefixed name that :func:`pack_columns` gives an input column."""
    return _PACKED_PREFIX + name


def pack_columns(rows: DataFrame, **intermediate_cols: Column) -> DataFrame:
    """Add ``intermediate_cols`` and prefix the input columns to avoid name collisions."""
    return rows.select("*", *intermediate_cols.values()).toDF(
        *map(own, rows.columns), *intermediate_cols
    )


def unpack_columns(packed_df: DataFrame, *output_cols: str) -> DataFrame:
    """Undo :func:`pack_columns` and append ``output_cols``, replacing inputs of the same name."""
    names = packed_df.columns
    replaced = {own(name.lower()) for name in output_cols}
    indices = [
        i
        for i, n in enumerate(names)
        if n.startswith(_PACKED_PREFIX) and n.lower() not in replaced
    ]
    indices += map(names.index, output_cols)
    # Select by position, since names may contain dots or backticks, or be duplicated.
    positional_df = packed_df.toDF(*(f"c{i}" for i in range(len(names))))
    return positional_df.select(
        *(col(f"c{i}").alias(names[i].removeprefix(_PACKED_PREFIX)) for i in indices)
    )


def add_columns_sequentially(rows: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns in order, evaluating each only once per row.

    Otherwise Catalyst may inline an array expression into a lambda that runs for each element of
    another array, making the cost quadratic in the text length.
    """
    for name, value in values.items():
        rows = rows.withColumn(name, with_pushdown_barrier(value))
    return rows
