"""Helpers for running NumPy code on Arrow batches of text inside Spark tasks."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hazemill.functions.planning import with_pushdown_barrier
from hazemill.llm.columns import text_or_empty

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

OTHER, SPACE, LETTER, NUMBER = range(4)
# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MB, unless the user has configured a size.

    Intermediate arrays can be tens of times the batch size. Texts over the limit are not split.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def sanitize_text() -> Column:
    """Return ``text`` safe for Python: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def with_arrow_column(
    df: DataFrame,
    name: str,
    function: Callable[..., pa.Array],
    return_type: str,
    *input_cols: Column
) -> DataFrame:
    """Add a column by applying ``function`` once to each Arrow batch of ``input_cols``."""
    limit_arrow_batch_size(df.sparkSession)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    return df.withColumn(
        name, with_pushdown_barrier(arrow_udf(process_batch, return_type)(*input_cols))
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into one list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into one binary string per row."""
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: text i has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Tokens":
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each token."""
        token_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64)[
            self.codes
        ]

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum token values per text, given one value for each distinct token."""
        return np.bincount(self.owners, token_values[self.codes], len(self.sizes))


class Characters:
    """The concatenated code points of a batch of texts, with their character classes."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, _ = to_bytes_and_offsets(texts)
        self.offsets = sizes_to_offsets(pc.utf8_length(texts))
        self.points = np.frombuffer(
            self.data.decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        distinct_points = np.flatnonzero(np.bincount(self.points))
        chars = pa.array(map(chr, distinct_points), pa.string())
        class_lookup = np.full(distinct_points.max(initial=0) + 1, OTHER, np.uint8)
        class_lookup[distinct_points[np.asarray(pc.utf8_is_alpha(chars))]] = LETTER
        class_lookup[distinct_points[np.asarray(pc.utf8_is_numeric(chars))]] = NUMBER
        class_lookup[np.intersect1d(distinct_points, _WHITE_SPACE)] = SPACE
        self.kinds = class_lookup[self.points]

    def cut(self, offsets: np.ndarray) -> pa.Array:
        """Return the substrings between consecutive code point ``offsets``."""
        byte_offsets = np.flatnonzero(
            np.frombuffer(self.data + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
