"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds ratio between toxic and clean documents under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008), and uninformative words incur a small penalty. A linear scan
finds all maximal segments (Ruzzo and Tompa, 1999). In clean text, segment scores have an
exponential tail, so the maximum over n words follows a Gumbel distribution (Karlin and Altschul,
1990). This gives each segment a length-adjusted p-value, and the p-values are combined into a
document score.

Training uses a bounded sample of labelled documents. Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    transform,
    when,
)

from hazemill.llm import batches
from hazemill.llm.batches import LETTER, Characters, Tokens
from hazemill.llm.columns import add_columns_sequentially, pack_columns, unpack_columns
from hazemill.llm.labels import sample_labelled_docs
from hazemill.storage.files import Location
from hazemill.storage.scratch import checkpoint, materialise_as_parquet

_STEM_LENGTH = 4
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)


class Segment(NamedTuple):
    """An inclusive range of positions, with the cumulative score before and after it.

    ``lower`` is the index of the nearest preceding segment with a smaller ``low``, or -1 if none.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(lows: list[float], highs: list[float]) -> list[Segment]:
    """Find all maximal segments, given the cumulative sums before and after each positive score."""
    segments: list[Segment] = []
    for position, (low, high) in enumerate(zip(lows, highs)):
        first, lower_idx = position, len(segments) - 1
        while lower_idx >= 0 and (
            segments[lower_idx].low >= low or segments[lower_idx].high < high
        ):
            previous = segments[lower_idx]
            if previous.low < low:
                first, low = previous.first, previous.low
                del segments[lower_idx:]
            lower_idx = previous.lower
        segments.append(Segment(first, position, low, high, lower_idx))
    return segments


class _Words:
    """The alphanumeric tokens in a batch of texts, with their character offsets.

    ``forms`` holds the distinct lowercased words followed by their stems. Stems allow a word that
    was not seen in training to be scored from words with the same prefix.
    """

    def __init__(self, texts: pa.Array) -> None:
        characters = Characters(texts)
        is_alnum = characters.kinds >= LETTER
        is_boundary = np.diff(is_alnum, prepend=False, append=False)
        is_boundary[characters.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = is_alnum[boundaries[:-1]]
        self.text_starts = characters.offsets
        self.starts = boundaries[:-1][is_word]
        self.ends = boundaries[1:][is_word]
        offsets = np.searchsorted(self.starts, characters.offsets)
        self.tokens = Tokens.of(characters.cut(boundaries).filter(is_word), offsets)
        lowercased = pc.utf8_lower(self.tokens.distinct)
        prefixes = pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH)
        stems = pc.binary_join_element_wise(prefixes, "-", "")
        encoded = pa.concat_arrays([lowercased, stems]).dictionary_encode()
        self.forms = encoded.dictionary
        self.form_of = encoded.indices.to_numpy().reshape(2, -1)


def _count_forms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word form in toxic and clean texts, deduplicating words within a text."""
    for batch in rows:
        words = _Words(batch["text"])
        pairs = np.sort(words.tokens.owners << 32 | words.tokens.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        bins = (
            2 * words.form_of[:, pairs & 0xFFFFFFFF]
            + batch["label"].to_numpy()[pairs >> 32]
        )
        clean, toxic = (
            np.bincount(bins.ravel(), minlength=2 * len(words.forms)).reshape(-1, 2).T
        )
        yield pa.record_batch({"form": words.forms, "toxic": toxic, "clean": clean})


def _near_duplicate_key(texts: pa.Array) -> pa.Array:
    """Combine each text's min and max trigram hashes into a key most near-duplicates share."""
    tokens = _Words(texts).tokens
    hashes = tokens.hashes().view(np.int64)
    keys = []
    for start, end in pairwise(tokens.offsets):
        padded = np.concatenate([[0], hashes[start:end], [0, 0]])
        trigram_hashes = padded[:-2] * 961 + padded[1:-1] * 31 + padded[2:]
        keys.append(trigram_hashes.min() ^ trigram_hashes.max() >> 1)
    return pa.array(keys, pa.int64())


@dataclass(frozen=True)
class Lexicon:
    """Word forms that indicate toxicity, and the penalty applied to all other words.

    ``log_odds`` has three rows: leaving out one clean text containing the form, leaving out one
    toxic text containing it, and using all texts. The first two give leave-one-out scores for
    training texts.
    """

    forms: pa.Array
    log_odds: np.ndarray
    word_cost: float

    def scan(self, texts: pa.Array, train_labels: pa.Array | None = None) -> pa.Array:
        words = _Words(texts)
        tokens = words.tokens
        form_idx = (
            pc.index_in(words.forms, self.forms).fill_null(len(self.forms)).to_numpy()
        )
        word_scores = np.pad(self.log_odds, ((0, 0), (0, 1)))[
            :, form_idx[words.form_of]
        ].max(axis=1)
        row = 2 if train_labels is None else train_labels.to_numpy()[tokens.owners]
        scores = word_scores[row, tokens.codes]
        matches = np.flatnonzero(scores)
        segments = [
            (
                self._segments(words, text_idx, matches[start:end], scores)
                if start < end
                else []
            )
            for text_idx, (start, end) in enumerate(
                pairwise(np.searchsorted(matches, tokens.offsets))
            )
        ]
        fields = [tokens.sizes, pa.array(segments, pa.list_(_SEGMENT_TYPE))]
        return pa.StructArray.from_arrays(fields, ["n_words", "segments"])

    def _segments(
        self, words: _Words, text_idx: int, positions: np.ndarray, scores: np.ndarray
    ) -> list:
        unmatched_counts = positions - positions[0] - np.arange(len(positions))
        highs = np.cumsum(scores[positions]) - self.word_cost * unmatched_counts
        segments = find_maximal_segments(
            (highs - scores[positions]).tolist(), highs.tolist()
        )
        starts, ends = (
            offsets[positions] - words.text_starts[text_idx]
            for offsets in (words.starts, words.ends)
        )
        return [(starts[s.first], ends[s.last], s.high - s.low) for s in segments]


def _learn_lexicon(
    sample: DataFrame, prior: float, word_cost: float, max_forms: int
) -> Lexicon:
    batch_counts = sample.mapInArrow(
        _count_forms, "form string, toxic long, clean long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = checkpoint(batch_counts.groupBy("form").agg(*sum_exprs))
    n_toxic, n_clean = ((total or 0) + 1 for total in counts.agg(*sum_exprs).first())

    def log_odds(held_out_toxic: int, held_out_clean: int) -> Column:
        """Return the log-odds ratio if at least two standard errors above ln(2), otherwise 0."""
        prior_scale = prior / (n_toxic + n_clean)
        toxic = greatest(col("toxic") - held_out_toxic, lit(0)) + prior_scale * n_toxic
        clean = greatest(col("clean") - held_out_clean, lit(0)) + prior_scale * n_clean
        ratio = log(
            (toxic / (n_toxic + prior - toxic)) / (clean / (n_clean + prior - clean))
        )
        return when(
            ratio - 2 * sqrt(1 / toxic + 1 / clean) >= np.log(2), ratio
        ).otherwise(0.0)

    variants = array(log_odds(0, 1), log_odds(1, 0), log_odds(0, 0))
    scored = counts.select("form", variants.alias("log_odds")).filter("log_odds[0] > 0")
    top_rows = scored.orderBy(desc("log_odds"), "form").limit(max_forms).collect()
    forms = pa.array([row.form for row in top_rows], pa.string())
    return Lexicon(
        forms, np.array([row.log_odds for row in top_rows]).reshape(-1, 3).T, word_cost
    )


@dataclass(frozen=True)
class Gumbel:
    """Null distribution of the maximum segment score in clean text.

    In n words, ``n * rate * exp(-decay * (s - level))`` segments are expected to score at least s.
    """

    level: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_scans: DataFrame) -> "Gumbel":
        """Fit an exponential tail to the segment scores above the mean.

        One pseudo-observation with an excess of 1 shrinks the decay towards its theoretical value
        of 1.
        """
        scores = clean_scans.select(explode("segments.log_odds").alias("score"))
        level = round(scores.agg(avg("score")).first()[0] or 0.0, 6)
        tail = scores.filter(col("score") > level)
        n_tail, excess = tail.agg(count("*"), F.sum(col("score") - level)).first()
        n_words = clean_scans.agg(F.sum("n_words")).first()[0] or 0
        return cls(
            level,
            (n_tail + 1) / (n_words + 1),
            round((n_tail + 1) / ((excess or 0) + 1), 6),
        )

    def surprise(self, log_odds: Column) -> Column:
        """Return the negative log p-value of a segment score for a text of ``n_words`` words."""
        log_expected = log(col("n_words") * self.rate) - self.decay * (
            log_odds - self.level
        )
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)

    @property
    def evidence(self) -> Column:
        """The sum of the segments' negative log p-values (Fisher's method), scaled by log1p."""
        return log1p(
            aggregate(
                "segments", lit(0.0), lambda acc, s: acc + self.surprise(s.log_odds)
            )
        )


def _fit_logistic(scanned: DataFrame, evidence: Column) -> tuple[float, float]:
    """Fit a logistic calibration on binned evidence and return its intercept and slope."""
    bins = (
        scanned.groupBy(F.round(evidence, 2)).agg(count("*"), F.sum("label")).collect()
    )
    bin_values, n_docs, n_toxic = np.array(sorted(bins), float).reshape(-1, 3).T
    design = np.stack([np.ones_like(bin_values), bin_values])
    coefs = np.zeros(2)
    ridge = 0.1 * np.eye(2)
    for _ in range(50):
        probs = (1 + np.tanh(coefs @ design / 2)) / 2
        hessian = design * (n_docs * probs * (1 - probs)) @ design.T + ridge
        gradient = design @ (n_docs * probs - n_toxic) + ridge @ coefs
        coefs -= np.linalg.solve(hessian, gradient).clip(-2, 2)
    return float(coefs[0]), float(coefs[1])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: Gumbel
    intercept: float
    slope: float

    def score(self, docs: DataFrame, significance: float = 0.05) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``passages``.

        ``passages`` lists, in order, all segments with a ``p_value`` of at most ``significance``.
        ``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets. Score ties
        are broken in favour of the shortest segment. Null or empty text has no passages and gets
        the score of a clean text.
        """
        packed = pack_columns(docs, body=batches.sanitize_text())
        scanned = batches.with_arrow_column(
            packed, "scan", self.lexicon.scan, _SCAN_SCHEMA, col("body")
        )
        with_p_values = transform(
            "segments",
            lambda s: s.withField("p_value", exp(-self.chance.surprise(s.log_odds))),
        )
        scored = add_columns_sequentially(
            scanned.select("*", "scan.*"),
            passages=F.filter(
                with_p_values, lambda passage: passage.p_value <= significance
            ),
            score=1 / (1 + exp(-self.intercept - self.slope * self.chance.evidence)),
        )
        predictions = scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
        return unpack_columns(predictions, "score", "predicted", "passages")

    def save(self, folder: Location) -> None:
        lexicon = self.lexicon
        (folder / "toxicity.json").write_json(
            {
                "lexicon": [
                    lexicon.forms.to_pylist(),
                    lexicon.log_odds.tolist(),
                    lexicon.word_cost,
                ],
                "chance": vars(self.chance),
                "line": [self.intercept, self.slope],
            }
        )

    @classmethod
    def load(cls, folder: Location) -> "ToxicityModel":
        saved = (folder / "toxicity.json").require_json()
        forms, log_odds, word_cost = saved["lexicon"]
        lexicon = Lexicon(pa.array(forms, pa.string()), np.array(log_odds), word_cost)
        return cls(lexicon, Gumbel(**saved["chance"]), *saved["line"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_labelled: int = 50_000,
    prior: float = 2.0,
    word_cost: float = 0.1,
    max_forms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` documents, keeping the top ``max_forms`` word forms.

    ``prior`` is the pseudo-count for each form, split between the classes in proportion to their
    size. Exact duplicates and most near-duplicates are removed so that their neutral words are not
    learned as toxic. Null and conflicting labels are ignored. With no labels, every score is 0.5;
    with only one class, every document is predicted as that class.
    """
    texts = docs.select("doc_id", batches.sanitize_text().alias("text"))
    labelled = sample_labelled_docs(texts, labels, label_col, max_labelled)
    keyed = materialise_as_parquet(
        batches.with_arrow_column(
            labelled, "kin", _near_duplicate_key, "long", col("text")
        ),
        "labelled",
    )
    deduplicated = keyed.groupBy("kin", "label").agg(F.min("doc_id").alias("doc_id"))
    sample = keyed.join(broadcast(checkpoint(deduplicated.select("doc_id"))), "doc_id")
    lexicon = _learn_lexicon(sample, prior, word_cost, max_forms)
    scans = batches.with_arrow_column(
        sample, "scan", lexicon.scan, _SCAN_SCHEMA, col("text"), col("label")
    )
    scanned = checkpoint(scans.select("label", "scan.*"))
    null_distribution = Gumbel.fit(scanned.filter("label = 0"))
    return ToxicityModel(
        lexicon, null_distribution, *_fit_logistic(scanned, null_distribution.evidence)
    )
