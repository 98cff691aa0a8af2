"""BPE ids against the tokenizers library, and round trips."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statpanel.llm.bpe import VOCABULARY, ByteBpe, decode_tokens, encode_texts, vocabulary_json


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(vocabulary_json())


def ids(bpe, text):
    import numpy as np

    return np.frombuffer(bpe.encode([text])[0], np.int32).tolist()


ODD_TEXTS = [
    "",
    " ",
    "a",
    "  leading and   inner \n\n lines\t\t x \r\n",
    "it's we'll they'VE I'd",
    "<|endoftext|>",
    "a<|endoftext|><|endoftext|> b <|endoftext",
    "!" * 3000 + "aaaa" * 500 + " " * 999,
    "naïve 東京 😀😀   x\u0085y\x1cz \x00 é",
    "12345 ½ ٣٤ x²",
]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts(bpe, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids(bpe, text) == expected
    assert bpe.decode(expected) == library.decode(expected, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn"])))
def test_any_text(bpe, library, text):
    assert ids(bpe, text) == library.encode(text, add_special_tokens=False).ids


def test_cut_tokens_decode_like_the_library(bpe, library):
    rng = random.Random(1)
    for _ in range(300):
        some = [rng.randrange(50257) for _ in range(rng.randint(0, 9))]
        assert bpe.decode(some) == library.decode(some, skip_special_tokens=False)


def test_documents(spark, library, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(None, None), (0, "")], "doc_id long, text string"))
    vocabulary = vocabulary_json()
    rows = decode_tokens(encode_texts(docs, vocabulary, carry=("text",)), vocabulary).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
