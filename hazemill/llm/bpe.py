"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
**compatible**: encoding the pair's bytes yields the same pair (Berglund and van der Merwe, 2023).
The encoder takes the longest match at each position, tries shorter ones while the pair is
incompatible, and backtracks when none remain. Failed positions are never revisited, so runtime is
linear in the text length. The ids match those produced by applying the merges in order.

Encoding and decoding each take a single pass over the rows, with no shuffle.
"""

import json
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazemill.llm import batches
from hazemill.llm.batches import (
    SPACE,
    Characters,
    Tokens,
    to_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
)

# Contraction suffixes that form a separate pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Printable bytes that map to themselves in a vocabulary file. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Per-task limits for the token pair and pre-token caches.
_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_KEY_BYTES = 64


class _BoundedCache(dict):
    """A memoisation cache that stores only short keys and is cleared when full."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= _CACHE_MAX_KEY_BYTES:
            self[key] = value
        return value


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a Hugging Face ``tokenizers`` JSON file.

    The file is read on the driver and its lookup tables are serialised with the tasks. Tokenizers
    that need unsupported features, such as a normaliser or dropout, are rejected.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_tokenizer_config(config)
        unprintable_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        unicode_to_byte = {256 + i: byte for i, byte in enumerate(unprintable_bytes)}

        def token_to_bytes(token_text: str) -> bytes:
            return token_text.translate(unicode_to_byte).encode("latin-1")

        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [
            (token_to_bytes(left), token_to_bytes(right)) for left, right in pairs
        ]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.ids = {
            token_to_bytes(t): token_id
            for t, token_id in model["vocab"].items()
            if t not in self.added
        }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _find_pretoken_boundaries(chars: Characters) -> np.ndarray:
    r"""Return a mask of the code points that start a pre-token, plus the end position.

    Merges never cross these boundaries. Pre-tokens are the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`` in each text.
    """
    classes = chars.kinds
    code_points = np.append(chars.points, 0)
    is_text_boundary = np.zeros(len(code_points), bool)
    is_text_boundary[chars.offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    last_space = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
    )
    is_start[last_space] = True
    is_start[last_space + 1] = code_points[last_space] != ord(" ")
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


class Encoder:
    """Encodes batches of texts as lists of token ids.

    Tokens are identified internally by rank: the byte value, or 256 plus the merge index.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens_by_rank = [bytes([byte]) for byte in range(256)]
        ranks = {token_bytes: rank for rank, token_bytes in enumerate(tokens_by_rank)}
        self.parts: list[tuple[int, int] | None] = [None] * 256
        self.merged: dict[tuple[int, int], int] = {}
        known_tokens = set(ranks)
        for left, right in vocabulary.merges:
            if left not in known_tokens or right not in known_tokens:
                raise ValueError("a merge uses a token that no earlier merge makes")
            known_tokens.add(left + right)
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, which an earlier merge always pre-empts.
            if None not in pair and self._is_compatible(pair):
                ranks[left + right] = self.merged[pair] = len(tokens_by_rank)
                self.parts.append(pair)
                tokens_by_rank.append(left + right)
        self.ids = [vocabulary.ids[token_bytes] for token_bytes in tokens_by_rank]
        self.sizes = [len(token_bytes) for token_bytes in tokens_by_rank]
        self.longest_prefix = [
            next(
                (
                    ranks[s[:end]]
                    for end in range(len(s) - 1, 0, -1)
                    if s[:end] in ranks
                ),
                None,
            )
            for s in tokens_by_rank
        ]
        # Index reversed tokens, so scanning a reversed pre-token reports matches by start position.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_bytes, rank in ranks.items():
            self.automaton.add_word(token_bytes[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.added = {
            token.encode(): token_id for token, token_id in vocabulary.added.items()
        }
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.compatible = _BoundedCache(self._is_compatible)
        self.encoded = _BoundedCache(self._encode_piece)

    def _is_compatible(self, pair: tuple[int, int]) -> bool:
        """Undo both tokens' merges, latest first, checking that no earlier merge spans the pair."""
        left, right = pair
        rank_limit = len(self.parts)
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            # When the same merge applies twice, the leftmost occurrence takes priority.
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                rank_limit = right + 1
                right = self.parts[right][0]
        return False

    def _encode_piece(self, pretoken: bytes) -> bytes:
        """Encode a pre-token as packed 32-bit ids. Positions are indexed from its end."""
        if pretoken in self.added:
            return array("i", [self.added[pretoken]]).tobytes()
        longest_match: list[int | None] = [None] * len(pretoken)
        for pos, token in self.automaton.iter(pretoken[::-1].decode("latin-1")):
            if longest_match[pos] is None:
                longest_match[pos] = token
        sizes, compatible = self.sizes, self.compatible
        tokens = []
        dead_ends = bytearray(len(pretoken))
        pos = len(pretoken) - 1
        token = longest_match[pos]
        while pos >= 0:
            next_pos = pos - sizes[token]
            if not dead_ends[next_pos] and (
                not tokens or compatible[tokens[-1], token]
            ):
                tokens.append(token)
                pos, token = next_pos, longest_match[next_pos]
            elif sizes[token] > 1:
                token = self.longest_prefix[token]
            else:
                dead_ends[pos] = True
                token = tokens.pop()
                pos += sizes[token]
        return array("i", [self.ids[token] for token in tokens]).tobytes()

    def __call__(self, texts: pa.Array) -> pa.Array:
        split_texts = [self.added_pattern.split(text) for text in texts.to_pylist()]
        segments = Characters(
            pa.array([part for parts in split_texts for part in parts], pa.string())
        )
        is_start = _find_pretoken_boundaries(segments)
        for added_idx in np.flatnonzero(
            [i % 2 for parts in split_texts for i in range(len(parts))]
        ):
            is_start[
                segments.offsets[added_idx] + 1 : segments.offsets[added_idx + 1]
            ] = False
        boundaries = np.flatnonzero(is_start)
        text_starts = segments.offsets[
            sizes_to_offsets([len(parts) for parts in split_texts])
        ]
        pretokens = Tokens.of(
            segments.cut(boundaries).cast(pa.binary()),
            np.searchsorted(boundaries, text_starts),
        )
        encoded = [
            self.encoded[pretoken]
            for pretoken in pretokens.distinct.to_numpy(zero_copy_only=False)
        ]
        ids, offsets = to_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(pretokens.codes)
        )
        return to_list_array(
            offsets[pretokens.offsets] // 4, np.frombuffer(ids, np.int32)
        )


class Decoder:
    """Decodes batches of token id lists to text. Token i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in vocabulary.ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in vocabulary.added.items()
        }
        self.unknown = max(id_to_bytes) + 1
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(self.unknown + 1)
        ]
        self.data = b"".join(tokens)
        self.offsets = sizes_to_offsets([len(token_bytes) for token_bytes in tokens])

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        token_lookup = pa.Array.from_buffers(
            pa.large_binary(), self.unknown + 1, buffers
        )
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        is_known = (ids >= 0) & (ids < self.unknown)
        data, offsets = to_bytes_and_offsets(
            token_lookup.take(np.where(is_known, ids, self.unknown))
        )
        text_offsets = offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        ]
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.string())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column, without truncating, padding or inserting special tokens.

    Null or empty text yields an empty list. An added token in the text, such as ``<|endoftext|>``,
    maps to its own id. Invalid UTF-8 is replaced with U+FFFD.
    """
    text = batches.sanitize_text()
    return batches.with_arrow_column(
        docs, "token_ids", Encoder(vocabulary), "array<int>", text
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    A null list yields an empty string, null and unknown ids are skipped, and incomplete UTF-8
    sequences are replaced with U+FFFD.
    """
    ids = col("token_ids")
    return batches.with_arrow_column(df, "decoded", Decoder(vocabulary), "string", ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, equivalent to :func:`encode` followed by :func:`decode`.

    This needs one Python worker per task, whereas separate calls would keep two in memory.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    return_type = "struct<ids: array<int>, decoded: string>"
    result_df = batches.with_arrow_column(
        docs, "token_ids", encode_and_decode, return_type, batches.sanitize_text()
    )
    return result_df.withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.decoded")}
    )
