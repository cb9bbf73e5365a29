"""Text scoring with a log-bilinear language model trained on the corpus itself.

The model maps the two preceding tokens to a context vector and scores each candidate **unit** by
its dot product with that vector (Mnih and Hinton, 2007). Each of the most frequent tokens has its
own unit. The rest are hashed by suffix into buckets (**families**) and share their bucket's
probability using add-one smoothed exact counts, with one count reserved for unseen tokens.

Training uses noise-contrastive estimation, which needs no normalisation (Mnih and Teh, 2012). Tasks
train on shards covering the full training set, and their parameters are averaged. Scores are
normalised exactly, using a table of per-context normalisers computed by matrix multiplication.

Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end-of-sequence (EOS) token.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    xxhash64,
)

from hazemill.llm import batches
from hazemill.llm.batches import (
    Tokens,
    to_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
    to_binary_array,
    split_words,
)
from hazemill.llm.columns import own, pack_columns, unpack_columns
from hazemill.llm.log_bilinear import LogBilinear, Windows
from hazemill.session import run_concurrently
from hazemill.storage.files import Location
from hazemill.storage.scratch import materialise_as_parquet
from hazemill.storage.tables import Table

# Marks the end of a text. Words are never empty, so it cannot collide with one.
EOS_TOKEN = ""
_SUFFIX_LENGTH = 3
_HEAD_TOKEN_BYTES = 64
# The shard count grows by this factor each training round. Early rounds give later ones a shared
# initialisation, which parameter averaging requires.
_ROUND_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training configuration.

    The top ``words`` tokens each get a unit, and the rest share ``families`` suffix buckets. Each
    task trains on about ``shard_tokens`` tokens, or more if needed to stay within ``max_shards``.
    A corpus smaller than one shard is trained for up to ``max_passes`` epochs. Counts for up to
    ``head_tokens`` frequent tokens are sent to every task and the rest are looked up by a join;
    this split does not affect the results.
    """

    words: int = 1536
    families: int = 512
    dimensions: int = 16
    shard_tokens: int = 1_000_000
    max_shards: int = 30_000
    max_passes: int = 4
    head_tokens: int = 1 << 17

    def __post_init__(self) -> None:
        if min(self.words, self.families) < 1 or self.words + self.families > 1 << 14:
            raise ValueError(
                "need 2 to 16384 units, since the table of totals has their square"
            )


def _tokenize(texts: pa.Array) -> Tokens:
    words = Tokens.of(*split_words(pc.ascii_lower(texts).cast(pa.string())))
    return Tokens(
        pa.concat_arrays([words.distinct, pa.array([EOS_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_batch_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        tokens = _tokenize(batch["text"])
        train_codes = tokens.codes[np.asarray(batch["trains"])[tokens.owners]]
        train_counts, total_counts = (
            np.bincount(codes, minlength=len(tokens.distinct))
            for codes in (train_codes, tokens.codes)
        )
        yield pa.record_batch(
            {"token": tokens.distinct, "trained": train_counts, "seen": total_counts}
        )


def count_tokens(docs: DataFrame, is_train: Column) -> DataFrame:
    """Count each ``token`` in the training rows (``trained``) and in all rows (``seen``)."""
    batches.limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(
        batches.sanitize_text().alias("text"), is_train.eqNullSafe(True).alias("trains")
    )
    partial_counts = texts_df.mapInArrow(
        _count_batch_tokens, "token string, trained long, seen long"
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("trained", "seen"))
    return materialise_as_parquet(
        partial_counts.groupBy("token").agg(*agg_exprs), "token-counts"
    )


@dataclass(frozen=True)
class Lexicon:
    """A size-bounded subset of the token counts, used by tasks to encode texts as units.

    ``head`` starts with the ``words`` tokens that have their own unit, EOS first. Suffix buckets
    take the remaining unit ids. ``unit_counts`` and ``unit_types`` hold each unit's total and
    distinct training token counts.
    """

    head: pa.Array
    head_counts: np.ndarray
    words: int
    unit_counts: np.ndarray
    unit_types: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, config: LanguageModelConfig) -> "Lexicon":
        bucket = crc32(right("token", lit(_SUFFIX_LENGTH))) % config.families
        candidates_df = counts.withColumn("level", floor(4 * log2("seen"))).filter(
            octet_length("token") <= _HEAD_TOKEN_BYTES
        )
        is_word = col("token") != EOS_TOKEN
        ranked_df = candidates_df.filter(~is_word | (col("trained") > 0)).orderBy(
            is_word, desc("trained"), "token"
        )
        buckets_df = counts.groupBy(bucket).agg(
            F.sum("trained"), count_if(col("trained") > 0)
        )
        words, bucket_counts, histogram = run_concurrently(
            counts.sparkSession,
            ranked_df.limit(config.words).select("token", "trained", bucket).collect,
            buckets_df.collect,
            candidates_df.groupBy("level").count().collect,
        )
        words = words or [(EOS_TOKEN, 0, 0)]
        unit_stats = np.zeros((len(words) + config.families, 2), np.int64)
        for bucket_id, train_count, distinct_count in bucket_counts:
            unit_stats[len(words) + bucket_id] = train_count, distinct_count
        for unit_id, (_, train_count, bucket_id) in enumerate(words):
            unit_stats[unit_id] = train_count, train_count > 0
            unit_stats[len(words) + bucket_id] -= unit_stats[unit_id]
        histogram.sort(reverse=True)
        fits_in_head = np.cumsum([size for _, size in histogram]) <= config.head_tokens
        frequent_df = candidates_df.filter(
            col("level").isin([level for level, _ in histogram[: fits_in_head.sum()]])
        )
        frequent_counts = frequent_df.select("token", "trained").toArrow()
        head = pa.array(
            [word[0] for word in words] + frequent_counts["token"].to_pylist()
        )
        return cls(
            head,
            np.append(unit_stats[: len(words), 0], frequent_counts["trained"]),
            len(words),
            *unit_stats.T,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's unit ids, count statistics from the head, and tail tokens."""
        tokens = _tokenize(texts)
        head_idx = (
            pc.index_in(tokens.distinct, self.head).fill_null(len(self.head)).to_numpy()
        )
        counts = np.append(self.head_counts, 0)[head_idx]
        suffixes = pc.utf8_slice_codeunits(
            tokens.distinct, -_SUFFIX_LENGTH
        ).dictionary_encode()
        checksums = np.array(
            [zlib.crc32(suffix.encode()) for suffix in np.asarray(suffixes.dictionary)]
        )
        bucket_ids = checksums[suffixes.indices.to_numpy()] % (
            len(self.unit_counts) - self.words
        )
        unit_ids = np.where(head_idx < self.words, head_idx, self.words + bucket_ids)
        in_unit_probs = (counts + 1) / (self.unit_counts + self.unit_types + 1)[
            unit_ids
        ]
        in_tail = (head_idx == len(self.head))[tokens.codes]
        fields = {
            "units": to_binary_array(
                tokens.offsets, unit_ids.astype("<u2")[tokens.codes]
            ),
            "known": tokens.sums(counts > 0).astype(np.int64),
            "count_log": tokens.sums(np.log10(counts + 1)),
            "share_log": tokens.sums(
                np.where(head_idx < self.words, 0, np.log10(in_unit_probs))
            ),
            "tail": to_list_array(
                sizes_to_offsets(in_tail)[tokens.offsets],
                tokens.distinct.take(tokens.codes[in_tail]),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _encode_documents(docs: DataFrame, lexicon: Lexicon, is_train: Column) -> DataFrame:
    """Encode documents as unit ids and materialise them for reuse in training and scoring."""
    packed_df = pack_columns(
        docs, doc_id=col("doc_id"), trains=is_train, text=batches.sanitize_text()
    )
    return_type = "units binary, known long, count_log double, share_log double, tail array<string>"
    encoded_df = batches.with_arrow_column(
        packed_df, "coded", lexicon.encode, return_type, col("text")
    )
    indexed_df = encoded_df.select(
        "*", "coded.*", monotonically_increasing_id().alias("serial")
    )
    return materialise_as_parquet(
        indexed_df.drop("coded", "text", own("text")), "units"
    )


def _build_context_windows(units: pa.Array) -> Windows:
    data, offsets = to_bytes_and_offsets(units)
    return Windows.of(np.frombuffer(data, "<u2"), offsets // 2)


def _train_shard(
    rows: Iterator[pa.RecordBatch], start: LogBilinear, passes: int
) -> Iterator[pa.RecordBatch]:
    network = None
    for batch in rows:
        network = network or start.copy()
        rng = np.random.default_rng(batch["draw"][0].as_py() % (1 << 32))
        for _ in range(passes):
            network.learn(_build_context_windows(batch["units"]), rng)
    if network:
        yield pa.record_batch(
            {"place": np.arange(network.state.size), "value": network.state.ravel()}
        )


def _train(
    encoded_df: DataFrame, lexicon: Lexicon, config: LanguageModelConfig
) -> LogBilinear:
    """Hash-partition the training texts into shards and train on each shard exactly once."""
    network = LogBilinear.untrained(lexicon.unit_counts + 1, config.dimensions)
    num_tokens = int(lexicon.unit_counts.sum())
    num_shards = min(math.ceil(num_tokens / config.shard_tokens), config.max_shards)
    passes = min(max(config.shard_tokens // max(num_tokens, 1), 1), config.max_passes)
    train_df = encoded_df.filter("trains").select(
        "units", xxhash64("doc_id", "units").alias("draw")
    )
    completed_shards, round_size = 0, 1
    while completed_shards < num_shards:
        round_size = min(round_size, num_shards - completed_shards)
        partition_id = (pmod("draw", lit(num_shards)) - completed_shards).cast("int")
        train_partition = partial(_train_shard, start=network, passes=passes)
        params_df = (
            train_df.filter(partition_id.between(0, round_size - 1))
            .repartitionById(round_size, partition_id)
            .sortWithinPartitions("draw")
            .mapInArrow(train_partition, "place long, value float")
        )
        mean_params = (
            params_df.groupBy("place").agg(avg("value").alias("value")).toArrow()
        )
        network.state.ravel()[mean_params["place"].to_numpy()] = mean_params[
            "value"
        ].to_numpy()
        completed_shards = completed_shards + round_size
        round_size = round_size * _ROUND_GROWTH_FACTOR
    return network


@dataclass(frozen=True)
class LanguageModel:
    settings: LanguageModelConfig
    counts: DataFrame
    lexicon: Lexicon
    network: LogBilinear

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with its log10 probability scores.

        ``score`` is the model score. ``base_score`` is an add-one smoothed unigram baseline: the
        sum of ``log10((c + 1) / (N + V + 1))``, where c is a token's training count, N is
        ``train_tokens`` and V is the number of distinct training tokens. ``n_known`` is how many of
        the ``n_tokens`` have c > 0. Null or empty text is scored as a single EOS token.
        """
        return self._scores(_encode_documents(docs, self.lexicon, lit(False)))

    def save(self, model_dir: Location) -> None:
        Table(model_dir, "token_counts").replace(self.counts)
        payload = {
            "settings": vars(self.settings),
            "state": self.network.state.tolist(),
        }
        (model_dir / "network.json").write_json(payload)

    @classmethod
    def load(cls, model_dir: Location) -> "LanguageModel":
        payload = (model_dir / "network.json").require_json()
        config = LanguageModelConfig(**payload["settings"])
        counts = Table(model_dir, "token_counts").read()
        lexicon = Lexicon.of(counts, config)
        network = LogBilinear(lexicon.unit_counts + 1, np.float32(payload["state"]))
        return cls(config, counts, lexicon, network)

    def _scores(self, encoded_df: DataFrame) -> DataFrame:
        network = self.network
        log_normalisers = self.network.log_totals()

        def score_units(units: pa.Array) -> pa.Array:
            windows = _build_context_windows(units)
            log_probs = network.log_probabilities(windows, log_normalisers)
            return pa.array(
                np.add.reduceat(log_probs, windows.offsets[:-1], dtype=float)
                / math.log(10)
            )

        # The corpus's hot keys are in the head and never reach this join. If new texts introduce
        # another, adaptive query execution can split the skewed partitions for this join type.
        tail_stats_df = (
            encoded_df.select("serial", explode("tail").alias("token"))
            .join(self.counts.filter("trained > 0"), "token")
            .groupBy("serial")
            .agg(
                expr("count(*) as tail_known"),
                expr("sum(log10(trained + 1)) as tail_log"),
            )
        )
        scored_df = batches.with_arrow_column(
            encoded_df, "unit_log", score_units, "double", col("units")
        )
        doc_stats_df = scored_df.withColumn(
            "n_tokens", expr("octet_length(units) div 2")
        )
        train_tokens = int(self.lexicon.unit_counts.sum())
        vocab_size = int(self.lexicon.unit_types.sum())
        score_cols = {
            "n_known": expr("known + zeroifnull(tail_known)"),
            "train_tokens": lit(train_tokens).cast("long"),
            "base_score": expr("count_log + zeroifnull(tail_log)")
            - col("n_tokens") * math.log10(train_tokens + vocab_size + 1),
            "score": expr("unit_log + share_log + zeroifnull(tail_log)"),
        }
        return unpack_columns(
            doc_stats_df.join(tail_stats_df, "serial", "left").withColumns(score_cols),
            "n_tokens",
            *score_cols,
        )


def train_and_score(
    docs: DataFrame,
    is_train: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on all rows where ``is_train`` is true, then score every row.

    Rows are not deduplicated. The model is independent of partitioning and of non-training rows.
    If there are no training rows, all units are equally likely.
    """
    counts = count_tokens(docs, is_train)
    lexicon = Lexicon.of(counts, config)
    encoded_df = _encode_documents(docs, lexicon, is_train)
    model = LanguageModel(config, counts, lexicon, _train(encoded_df, lexicon, config))
    return model, model._scores(encoded_df)
