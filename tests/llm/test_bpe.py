import hashlib
import json
import os
import random
import struct
import time
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from hazemill.llm import bpe, queries
from tests.llm import corpora

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
FRAGMENTS = [
    *"'sStdm \n\t 　\x1c1½é.-a",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
    "😀",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_PATH))


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_token_ids_match_tokenizers_library(encoder, library, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected_ids(
        library, texts
    )


def test_unicode_tokenization_matches_tokenizers_library(encoder, library):
    code_points = [p for p in range(0, 0x32400, 7) if not 0xD800 <= p < 0xE000]
    texts = [
        "".join(f"a{chr(p)}'s {chr(p)}1" for p in code_points[i::50]) for i in range(50)
    ]
    assert encoder(pa.array(texts)).to_pylist() == expected_ids(library, texts)


@pytest.mark.parametrize("unit", ["a", "-", " ", "ab", "0", "=-"])
def test_long_pretoken_encodes_correctly_within_time_limit(encoder, library, unit):
    text = unit * 100_001
    start_time = time.process_time()
    assert encoder(pa.array([text])).to_pylist() == expected_ids(library, [text])
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize("seed", range(8))
def test_random_merge_lists_with_overlapping_and_unreachable_tokens(tmp_path, seed):
    rng = random.Random(seed)
    config = json.loads(TOKENIZER_PATH.read_text())
    vocab = {token: idx for token, idx in config["model"]["vocab"].items() if idx < 256}
    tokens, merges = list("abc"), []
    while len(merges) < 40:
        pair = rng.choices(tokens, k=2)
        if (token := "".join(pair)) not in vocab and len(token) < 7:
            vocab[token] = len(vocab)
            tokens.append(token)
            merges.append(pair)
    config["model"] |= {"vocab": vocab, "merges": merges}
    (path := tmp_path / "small.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    texts = ["".join(rng.choices("aabc", k=rng.randrange(40))) for _ in range(500)]
    actual = bpe.Encoder(bpe.Vocabulary(path))(pa.array(texts)).to_pylist()
    assert actual == expected_ids(Tokenizer.from_file(str(path)), texts)


def test_decoding_arbitrary_ids_matches_tokenizers_library(vocabulary, library):
    rng = random.Random(0)
    candidate_ids = [*range(94, 256), 50256, 60000, *rng.sample(range(50256), 100)]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(3000)]
    actual = bpe.Decoder(vocabulary)(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist()
    assert actual == library.decode_batch(id_lists, skip_special_tokens=False)


def test_null_lists_and_null_or_negative_ids_decode_to_empty_string(vocabulary):
    id_lists = pa.array([None, [], [None, -1, 64]], pa.list_(pa.int32()))
    assert bpe.Decoder(vocabulary)(id_lists).to_pylist() == ["", "", "a"]


def test_edge_case_rows_round_trip_on_spark(spark, vocabulary, library):
    rows = bpe.decode(
        bpe.encode(corpora.make_edge_case_documents(spark), vocabulary), vocabulary
    ).collect()
    assert [row.token_ids for row in rows] == expected_ids(
        library, [row.text for row in rows]
    )
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # This synthetic text deliberately contains 0xFF, which is invalid in UTF-8.
    docs = spark.range(1).select(expr("string(x'61FF62') as text"))
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().decoded == "a�b"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(TOKENIZER_PATH.with_name("word_bpe_49k.json"))


def test_tokens_and_digests_use_one_python_worker_per_task(
    spark, vocabulary, library, capsys
):
    tokenized_df = queries.with_tokens_and_digests(
        corpora.make_edge_case_documents(spark), vocabulary
    )
    tokenized_df.explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    rows = tokenized_df.collect()
    for row, ids in zip(rows, expected_ids(library, [row.text for row in rows])):
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        )


def test_ids_digest_hashes_all_four_bytes_of_each_id(spark):
    ids = [0, 255, 256, 65535, 65536, 0x01020380, 0x7FFFFFFF]
    df = spark.createDataFrame([(ids,)], "token_ids array<int>")
    expected = hashlib.sha256(struct.pack("<7I", *ids)).hexdigest()
    assert df.select(queries._ids_sha256()).first() == (expected,)
