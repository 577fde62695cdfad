"""Byte-level BPE with reused chunks, against the tokenizers library on whole texts."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import bpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

# Made-up texts, some of them deliberately odd.
PIECES = ["the ", "house", "'s", "'", "re", " ", "  ", "\n", "\t", "é", "ñ", "日本語", " ", "\u0085", "\x1c", " ", "!", "...", " 12", "3",
          "<|endoftext|>", "<|endof", "text|>", "\U0001f600", "é", "A", " cat sat on the mat and", "\r\n", "\0", "x" * 40]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokens():
    return bpe.Tokens(VOCABULARY, bpe.ADDED)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.text(max_size=4), max_size=60))
def test_parts_encode_as_the_whole_text(tokens, pieces):
    text = "".join(pieces)
    ids = [i for part in bpe.parts(text.encode(), np.uint32(3 << 20)) for i in tokens.encoding.encode_ordinary(part.decode())]
    assert ids == tokens.encoding.encode_ordinary(text)


def test_equals_the_library_and_decodes_to_the_text(spark, library):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 3000))) for _ in range(60)]
    texts += [None, "", " ", "<|endoftext|>", "a <|endoftext|> b", "word " * 60_000, "日" * 5000, texts[3], texts[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = docs.select("doc_id", bpe.encode(F.col("text"), VOCABULARY).alias("ids"))
    found = {r.doc_id: r for r in ids.select("*", bpe.decode(F.col("ids"), VOCABULARY).alias("text")).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        whole = library.encode(text or "", add_special_tokens=False).ids
        assert found[n].ids == whole
        assert found[n].text == library.decode(whole, skip_special_tokens=False) == (text or "")


def test_decodes_any_ids(spark):
    rows = spark.createDataFrame([([],), (None,), ([-1, 10 ** 9],), ([50256],), ([94],)], "ids array<int>")
    assert [r[0] for r in rows.select(bpe.decode(F.col("ids"), VOCABULARY)).collect()] == ["", None, "", "<|endoftext|>", "�"]


def test_shared_passages_are_encoded_once(tokens):
    draw = random.Random(2)
    passage = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(3000))
    tokens.encode(passage)
    before = tokens.reused
    tokens.encode("Something else in front. " + passage)
    assert tokens.reused - before > 0.9 * len(passage)
