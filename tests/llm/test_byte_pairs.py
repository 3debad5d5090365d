"""Encoding against the tokenizer library, and decoding as an exact round trip, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from jobsift.llm import byte_pairs
from jobsift.llm.token_counts import load_encoding

FILES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]


@pytest.fixture(params=FILES)
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def made_up_texts(tokens: list[bytes]) -> list[str]:
    rng = random.Random(2)
    letters = lambda: chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xA0, 0x600), rng.randrange(0x4E00, 0x5000), rng.randrange(0x1F600, 0x1F640)]))
    texts = ["", " ", "\n\n  x", "don't  stop", "<|endoftext|>", "a" * 5000, "ab" * 999, "🙂" * 50, "中文没有空格" * 300, "\x00\x7f"]
    texts += [b"".join(rng.choices(tokens, k=rng.randrange(1, 8))).decode("utf-8", "ignore") for _ in range(3000)]
    texts += ["".join(rng.choice("ab ") for _ in range(rng.randrange(60))) for _ in range(1000)]
    return texts + ["".join(letters() for _ in range(rng.randrange(40))) for _ in range(1000)]


@pytest.mark.parametrize("most", [1 << 17, 50])
def test_ids_equal_the_library_and_decode_to_the_text(path, monkeypatch, most):
    monkeypatch.setattr(byte_pairs, "MOST_STATES", most)  # a small table is emptied and filled again and again
    monkeypatch.setattr(byte_pairs, "MOST_WORDS", most)
    codec, library = byte_pairs.Codec(byte_pairs.load_ranks(path)), load_encoding(path)
    for text in made_up_texts(list(library._mergeable_ranks)):
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text) and "".join(codec.decode(ids)) == text


def test_tokens_leave_before_the_word_ends(path):
    transducer = byte_pairs.Transducer(byte_pairs.Merges(byte_pairs.load_ranks(path)))
    state, written = 0, 0
    for n, byte in enumerate(b"abcdefgh" * 500, 1):
        state, ids = transducer._move(state, byte)
        written += len(ids)
        assert n < 40 or written > 0
    assert max(len(ids) for cuts in transducer._states for _, _, ids in cuts) < 20


def test_decoding_holds_back_unfinished_characters(path, monkeypatch):
    monkeypatch.setattr(byte_pairs, "DECODED_AT_ONCE", 1)
    codec = byte_pairs.load_codec(path)
    ids = [codec._transducer.merges.ranks[bytes((b,))] for b in "é中🙂".encode()]
    assert list(codec.decode(ids)) == ["", "é", "", "", "中", "", "", "", "🙂", ""]
    assert "".join(codec.decode(ids[:-1])) == "é中�"


def test_columns_with_odd_rows(spark, path):
    rows = [(1, "x y", "t"), (1, "x y", "t"), (None, None, None), (2, "", "t"), (3, "long " * 50000, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = byte_pairs.encode_documents(docs, path).withColumn("back", byte_pairs.decode(F.col("tokens"), path))
    encode = load_encoding(path).encode_ordinary
    assert sorted(((r.doc_id, r.text, r.tokens, r.back) for r in got.collect()), key=str) == \
        sorted(((i, t, encode(t or ""), t or "") for i, t, _ in rows), key=str)
    assert byte_pairs.encode_documents(docs.limit(0), path).count() == 0
    assert spark.range(1).select(byte_pairs.decode(F.lit(None).cast("array<int>"), path)).first()[0] is None
