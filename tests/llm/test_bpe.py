"""BPE codec against the tokenizers library and as a round trip."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from agora.llm import bpe

# Made up for the test: blanks of all kinds, marks that combine, special tokens, runs.
PIECES = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "é", "1", "23", ".", "!!",
          "'s", "'S", "ß", "İ", "Σ", "漢字", "😀", "​", "<|endoftext|>", "<|", "\r\n", "000000000", "aaaa", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_library(library):
    encoder, decoder = bpe.coder(bpe.Encoder), bpe.coder(bpe.Decoder)
    r = random.Random(3)
    for _ in range(5000):
        text = "".join(r.choice(PIECES) for _ in range(r.randint(0, 14)))
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert decoder.decode(ids) == text


def test_full_cache_changes_nothing(library):
    encoder = bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), cache_size=2)
    text = "one two three, four five. six " * 3
    assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_tables(spark, library):
    rows = [(1, "Hello  world\n"), (2, None), (3, ""), (3, ""), (None, "x " * 30_000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, ids int")
    out = bpe.decode(bpe.encode(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == sorted((i or 0, t or "") for i, t in rows)
    hello = next(r for r in out if r.doc_id == 1)
    assert hello.ids == ",".join(map(str, library.encode("Hello  world\n", add_special_tokens=False).ids))
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_invalid_bytes_decode_to_a_replacement():
    decoder = bpe.coder(bpe.Decoder)
    accent = bpe.coder(bpe.Encoder).encode("漢")
    assert "�" in decoder.decode(accent[:1]) or len(accent) == 1
    assert decoder.decode(np.array([], np.uint32)) == ""
