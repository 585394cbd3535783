"""Streamed byte-level BPE against the tokenizers library, on texts made up here."""

import os
import random

import numpy as np
import pytest

from rarewatch.llm import byte_bpe


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_path):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_path)


ODD = ["", "a", " ", "don't you're '''s '' 'll", "\n\n \t x  ", "a  <|endoftext|>  b<|endoftext|><|endoftext|>",
       "\U0001F600" * 3000, "-" * 20000, "a" * 20001, " " * 5000 + "x", "中文字" * 3000,
       "letters of later Unicode versions: ab՘c 1Ꟛ2", "a\x1c\x1d\x85　b", "\x00\x01"]


def ids_of(bpe, text):
    return np.frombuffer(b"".join(bpe.encode(text)), "<u4").tolist()


def test_ids_and_texts_equal_the_library(tokenizer_path, library):
    bpe, rng = byte_bpe.load_bpe(tokenizer_path), random.Random(5)
    signs = ["'", "s", "re", " ", "  ", "\n", "1", "é", "　", "<|endoftext|>", "ing", "A"]
    tokens = [t.decode("utf-8", "ignore").strip() for t in bpe.ids]
    texts = ODD + ["".join(rng.choices(signs, k=100)) for _ in range(100)]
    texts += ["".join(c for c in "".join(rng.choices(tokens, k=1000)) if c.isalpha()) for _ in range(20)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert ids_of(bpe, text) == ids, text[:50]
        assert "".join(bpe.decode(np.array(ids, "<u4").tobytes(), block=12)) == library.decode(
            ids, skip_special_tokens=False)


def test_ids_that_are_no_text_decode_like_the_library(tokenizer_path, library):
    bpe, rng = byte_bpe.load_bpe(tokenizer_path), np.random.default_rng(2)
    for _ in range(50):
        ids = rng.integers(0, 256, 40, dtype=np.uint32)
        assert "".join(bpe.decode(ids.tobytes(), block=8)) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_blocks_split_like_whole_texts():
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choices(["'", "r", "e", "s", " ", "\n", "1", "!", "ab", "ñ"], k=80))
        whole = [p for part in byte_bpe.pieces(text) for p in part]
        assert [p for part in byte_bpe.pieces(text, block=7) for p in part] == whole


def test_lookahead_is_the_longest_chain_of_merges():
    # "yxab" is y x ab, but with a "c" behind it yxa bc: all four bytes change.
    merges = [(b"b", b"c"), (b"a", b"b"), (b"x", b"a"), (b"y", b"xa")]
    assert byte_bpe.sufficient_lookahead(merges) == 4
    assert byte_bpe.sufficient_lookahead([]) == 0
    with pytest.raises(ValueError):
        byte_bpe.ByteBPE._check_order([(b"ab", b"c"), (b"a", b"b")])


def test_columns_and_odd_rows(spark, tokenizer_path):
    rows = [(i, t, "kept") for i, t in enumerate([None, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    for df in (docs, docs.limit(0)):
        out = byte_bpe.decode_ids(byte_bpe.encode_texts(df, tokenizer_path), tokenizer_path)
        assert out.columns == ["doc_id", "text", "token_ids", "decoded"]
        assert byte_bpe.encode_texts(df, tokenizer_path, decoded="decoded").collect() == out.collect()
        assert all(r["decoded"] == (r["text"] or "") for r in out.collect())
