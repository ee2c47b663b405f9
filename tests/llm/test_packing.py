"""Token ids of the packed pieces against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from agora.llm import packing

# Made up for the test: letters that change in number or kind when lower-cased, loose marks, odd blanks.
PIECES = ["a", "B", "the", "Hello", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "é", "É", "é", "́", "İ",
          "İ", "ß", "ẞ", "Σ", "ς", "ǅ", "ﬁ", "ª", "1", "23", "½", ".", ",", "!", "?", ";", ":", "...", "'s", "'S", "'ll", "’", "-",
          "漢字", "한", "ก็", "हि", "😀", "​", "‍", "<|endoftext|>", "<|startoftext|>", "</w>", "\x00", "_", "ñ", "Å"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_equal_the_library(library):
    tokens = packing.word_tokens()
    r = random.Random(4)
    for _ in range(60_000):
        text = "".join(r.choice(PIECES) for _ in range(r.randint(0, 8)))
        got = np.frombuffer(tokens.encode(text), np.uint32).tolist()
        assert got == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_hold_the_ids_of_the_library(spark, library):
    texts = [None, "", "İ. One two", "word " * 5000, "x", "x"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], np.uint32) for t in texts]
    pieces = packing.pack(docs).collect()
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        assert p.doc_tokens == len(ids[p.doc_id])
    assert sum(p.length for p in pieces) == sum(map(len, ids))
    assert packing.pack(docs.limit(0)).count() == 0
