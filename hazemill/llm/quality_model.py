"""Document quality classifier: a factorisation machine over word, structural and metadata features.

Each feature has a weight and a latent vector, and each pair of features in a document adds the dot
product of their vectors to its score (Rendle, 2010). The pairwise term is half the difference between
the squared sum and the sum of squares, so it takes linear time in the number of features. The model
is fitted on a bounded sample of labelled documents; scoring is a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from hazemill.llm import batches
from hazemill.llm.batches import (
    Tokens,
    to_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
    split_words,
)
from hazemill.llm.labels import sample_labelled_docs
from hazemill.storage.files import Location

# Byte classes whose proportions are used as features. All other bytes form one extra class.
_BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#*$%&|<>=+_~^@/\\[]{}`",
    b" \t\v\f\r",
    b"\n",
)
_NUM_STATISTICS = len(_BYTE_KINDS) + 1 + 4
# Knots per statistic. Interpolating between the two nearest lets the model learn non-linear effects.
_LEVELS = 6
# L2 norm of a text's word features, which sets their combined weight relative to one statistic.
_WORDS_NORM = 0.5


def _count_distinct_pairs(
    row_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row ID, 32-bit key) pairs and their counts."""
    pairs, counts = np.unique(
        row_ids << 32 | keys.astype(np.uint32), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _compute_structural_features(
    texts: pa.Array, words: Tokens, hashes: np.ndarray
) -> np.ndarray:
    """Compute byte-class, repetition and length statistics for each text, scaled to [0, 1]."""
    data, offsets = to_bytes_and_offsets(texts)
    num_classes = len(_BYTE_KINDS) + 1
    row_ids = words.owners
    num_rows = len(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_KINDS, 1):
        byte_to_class[list(members)] = class_id
    flat_indices = np.repeat(np.arange(num_rows) * num_classes, np.diff(offsets))
    flat_indices += np.frombuffer(data.translate(byte_to_class.tobytes()), np.uint8)
    class_counts = np.bincount(flat_indices, minlength=num_rows * num_classes).reshape(
        num_rows, num_classes
    )

    def count_duplicates(key_row_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        pair_row_ids, _, pair_counts = _count_distinct_pairs(key_row_ids, keys)
        return np.bincount(pair_row_ids, pair_counts - 1, num_rows)

    bigram_starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    duplicate_counts = [
        count_duplicates(row_ids, hashes),
        count_duplicates(
            row_ids[bigram_starts],
            hashes[bigram_starts] * 31 + hashes[bigram_starts + 1],
        ),
        np.bincount(
            row_ids[bigram_starts],
            hashes[bigram_starts] == hashes[bigram_starts + 1],
            num_rows,
        ),
    ]
    return np.column_stack(
        [
            np.sqrt(class_counts / np.diff(offsets).clip(1)[:, None]),
            *(counts / words.sizes.clip(1) for counts in duplicate_counts),
            np.minimum(np.log10(words.sizes + 1) / 5, 1),
        ]
    )


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix in which row i has features ``index[offsets[i]:offsets[i + 1]]``. No row is empty."""

    offsets: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def take(self, row_ids: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.offsets)[row_ids]
        offsets = sizes_to_offsets(sizes)
        positions = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_ids] - offsets[:-1], sizes
        )
        return SparseRows(offsets, self.index[positions], self.value[positions])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-feature ``terms`` within each row, along the last axis."""
        return np.add.reduceat(terms, self.offsets[:-1], axis=-1, dtype=np.float64)


@dataclass(frozen=True)
class FeatureExtractor:
    """Extract sparse features from a document's text and the columns listed in ``metadata``."""

    metadata: Sequence[str] = ()
    word_buckets: int = 1 << 15
    metadata_buckets: int = 1 << 10

    @property
    def size(self) -> int:
        return self.word_buckets + self.metadata_buckets + _NUM_STATISTICS * _LEVELS

    def inputs(self, docs: DataFrame) -> list[Column]:
        """Return the text and a hash bucket per metadata column. Numbers are binned on a log2 scale."""

        def to_categorical(name: str) -> Column:
            if isinstance(docs.select(name).schema[0].dataType, NumericType):
                return signum(name) * F.round(log2(F.abs(col(name).cast("double")) + 1))
            return col(name)

        hashes = (xxhash64(lit(name), to_categorical(name)) for name in self.metadata)
        return [
            batches.sanitize_text(),
            *(pmod(h, lit(self.metadata_buckets)) for h in hashes),
        ]

    def of(self, texts: pa.Array, *metadata: pa.Array) -> SparseRows:
        words = Tokens.of(*split_words(texts))
        hashes, num_rows = words.hashes(), len(texts)
        word_row_ids, word_indices, word_counts = _count_distinct_pairs(
            words.owners, hashes % self.word_buckets
        )
        scaled_stats = _compute_structural_features(texts, words, hashes) * (
            _LEVELS - 1
        )
        lower_knot = np.minimum(scaled_stats.astype(int), _LEVELS - 2)
        knot_indices = (
            self.word_buckets
            + self.metadata_buckets
            + np.arange(_NUM_STATISTICS) * _LEVELS
            + lower_knot
        )
        metadata_indices = [
            self.word_buckets + buckets.to_numpy() for buckets in metadata
        ]
        index = np.column_stack([knot_indices, knot_indices + 1, *metadata_indices])
        value = np.column_stack(
            [
                lower_knot + 1 - scaled_stats,
                scaled_stats - lower_knot,
                np.ones((num_rows, len(metadata_indices))),
            ]
        )
        row_ids = np.concatenate(
            [word_row_ids, np.repeat(np.arange(num_rows), index.shape[1])]
        )
        word_values = _WORDS_NORM * np.sqrt(word_counts / words.sizes[word_row_ids])
        order = np.argsort(row_ids, kind="stable")
        return SparseRows(
            sizes_to_offsets(np.bincount(row_ids)),
            np.append(word_indices, index)[order].astype(np.int32),
            np.append(word_values, value)[order].astype(np.float32),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary classifier with linear weights in ``parameters[0]`` and latent factors in the other rows."""

    features: FeatureExtractor
    bias: float
    parameters: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return P(label = 1), the parameters scaled by feature value, and their per-row sums."""
        terms = self.parameters.take(rows.index, axis=1) * rows.value
        sums = rows.sums(terms)
        interactions = ((sums[1:] ** 2).sum(0) - rows.sums((terms[1:] ** 2).sum(0))) / 2
        return (1 + np.tanh((self.bias + sums[0] + interactions) / 2)) / 2, terms, sums

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss."""
        probabilities, terms, sums = self.forward(rows)
        sizes = np.diff(rows.offsets)
        partials = np.repeat(sums, sizes, axis=1) - terms
        partials[0] = 1
        partials *= (
            np.repeat((probabilities - labels) / len(labels), sizes) * rows.value
        )
        return np.stack(
            [
                np.bincount(rows.index, partial, self.features.size)
                for partial in partials
            ]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5).

        Null or empty text is scored on structure and metadata alone. Null metadata is its own category.
        """

        def predict_proba(*inputs: pa.Array) -> pa.Array:
            return pa.array(self.forward(self.features.of(*inputs))[0])

        scored_df = batches.with_arrow_column(
            docs, "score", predict_proba, "double", *self.features.inputs(docs)
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def save(self, folder: Location) -> None:
        (folder / "machine.json").write_json(
            asdict(self) | {"parameters": self.parameters.tolist()}
        )

    @classmethod
    def load(cls, folder: Location) -> "FactorisationMachine":
        saved = (folder / "machine.json").require_json()
        return cls(
            FeatureExtractor(**saved["features"]),
            saved["bias"],
            np.float32(saved["parameters"]),
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: FeatureExtractor = FeatureExtractor(),
    max_labelled: int = 10_000,
    rank: int = 6,
    steps: int = 400,
    batch_size: int = 64,
    learning_rate: float = 0.1,
    l2_penalty: float = 1e-3,
) -> FactorisationMachine:
    """Collect features for at most ``max_labelled`` documents to the driver and fit with AdaGrad.

    Training is deterministic. Null and conflicting labels are ignored, and documents are deduplicated
    by ID. With no labels, every score is 0.5; with only one class, every document is predicted to be
    in that class.
    """

    def extract_features(*inputs: pa.Array) -> pa.Array:
        rows = features.of(*inputs)
        arrays = [
            to_list_array(rows.offsets, rows.index),
            to_list_array(rows.offsets, rows.value),
        ]
        return pa.StructArray.from_arrays(arrays, ["index", "value"])

    input_cols = {
        f"input_{i}": column for i, column in enumerate(features.inputs(docs))
    }
    inputs_df = docs.select(
        "doc_id", *(column.alias(name) for name, column in input_cols.items())
    )
    sample_df = sample_labelled_docs(inputs_df, labels, label_col, max_labelled)
    return_type = "index array<int>, value array<float>"
    features_df = batches.with_arrow_column(
        sample_df, "row", extract_features, return_type, *map(col, input_cols)
    )
    table = features_df.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")
    targets = table["label"].to_numpy()
    bias = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    parameters = np.zeros((1 + rank, features.size), np.float32)
    model = FactorisationMachine(features, bias, parameters)
    if not len(targets):
        return model
    index = table["index"].combine_chunks()
    value = table["value"].combine_chunks()
    rows = SparseRows(
        index.offsets.to_numpy(), index.values.to_numpy(), value.values.to_numpy()
    )
    rng = np.random.default_rng(0)
    parameters[1:] = rng.normal(0, 0.02, parameters[1:].shape)
    squared_grad_sum = np.full_like(parameters, 1e-4)
    for _ in range(steps):
        batch = rng.integers(len(targets), size=batch_size)
        gradient = (
            model.gradient(rows.take(batch), targets[batch]) + l2_penalty * parameters
        )
        squared_grad_sum += gradient**2
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model
