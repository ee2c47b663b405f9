"""Reversed search against scoring every pair of document and item."""

import math
import re
from collections import Counter

import pytest

from agora.llm import reversed_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Made up for the test: ties, repeated terms, marks inside words, letters beyond ASCII, nothing to find.
TEXTS = ["The cat sat on the mat.", "the CAT", "the cat", "ÀÉ É é x-y_z", None, "", " .,! ", "cat " * 500,
         "one two three " * 50, "mat,cat;Cat", "漢字 cat", "a b c d e f g h i"]
ITEMS = [(1, "the cat"), (2, "cat cat mat"), (3, None), (4, ""), (5, "é É"), (6, "nothing here"), (7, "X Y z one"),
         (7, "two"), (1, "the cat"), (None, "mat")]


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    docs = [(i, split(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    holding = Counter(w for _, t in docs for w in set(t))
    out = []
    for item in {i for i, _ in items}:
        words = [w for text in {t for i, t in items if i == item} for w in split(text)]
        found = []
        for doc_id, own in docs:
            count, m = Counter(own), 25 + 75 * len(own) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (1000000000 * count[w] // (1000 * count[w] + 8 * m)) for w in words if count[w])
            if score:
                found.append((-score, doc_id))
        out += [(item or 0, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [1, 1000])
def test_equals_brute_force(spark, block_terms):
    rows = list(enumerate(TEXTS * 3))
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id bigint, text string, score int").repartition(5)
    items = spark.createDataFrame([(i, t, 7) for i, t in ITEMS], "item_id bigint, text string, rank int")
    out = reversed_search.search(docs, items, k=4, block_terms=block_terms).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id, r.score) for r in out) == brute_force(rows, ITEMS, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert reversed_search.search(docs.limit(0), items).count() == 0
    assert reversed_search.search(docs, items.limit(0)).count() == 0
    assert reversed_search.search(docs, items).count() == 1


def test_equals_brute_force_on_a_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 10)
    assert sorted(tuple(r) for r in reversed_search.search(docs, items).collect()) == sorted(want)
