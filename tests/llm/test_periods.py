"""Periodic runs against trying every period at every word."""

import hashlib
import random

import numpy as np
import pytest

from agora.llm import periods


def brute_force(words, min_length=12):
    """All runs of a short text, as (start, length, period)."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_length, 2 * q):
                found.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(r):
    """Words with periodic stretches, nested and overlapping ones too."""
    words = []
    for _ in range(r.randint(0, 6)):
        unit = [r.choice("abcd") for _ in range(r.choice([1, 2, 3, 5, 8, 13, 40]))]
        words += (unit * r.randint(1, 20))[:r.randint(1, 150)]
    return words


def test_transform_is_exact():
    r = np.random.default_rng(1)
    rows = r.integers(0, int(periods._P), (3, 64)).astype(np.uint64)
    assert (periods.inverse(periods.transform(rows)) == rows).all()
    blocks, windows = r.integers(0, 9, (2, 8)).astype(np.uint64), r.integers(0, 9, (2, 23)).astype(np.uint64)
    want = [[sum((int(b[i]) - int(w[x + i])) ** 2 for i in range(8)) for x in range(16)]
            for b, w in zip(blocks, windows, strict=True)]
    assert periods.squared_differences(blocks, windows).tolist() == want


def test_equals_brute_force(spark):
    r = random.Random(5)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [" ".join(made_up(r)) for _ in range(400)]
    texts += [None, "", " \t\n", "a", "a " * 700, "x y " * 300 + "z", " ".join(fibonacci[-1]), "é 漢 " * 12, "a\tb\n" * 6]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "b " * 12, 7), (None, "b " * 12, 7)],
                                 "doc_id bigint, text string, runs int").repartition(4)
    out = periods.collapse(docs).collect()
    assert len(out) == len(texts) + 2
    for row in out:
        words = [w.decode() for w in ("b " * 12 if row.doc_id is None else texts[row.doc_id] or "").encode().split()]
        runs = brute_force(words)
        assert [tuple(x) for x in row.runs] == runs, row.doc_id
        assert row.text == collapsed(words, runs)
    assert periods.collapse(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit", [1, 7, 3001])
def test_long_texts(unit):
    """A text far longer than the others, periodic from its second word on."""
    words = np.concatenate([[-1], np.tile(np.arange(unit), 20_000 // unit + 1)[:20_000]])
    codes = np.concatenate([[5000], words + 1, [5001]])
    assert periods.find_runs(codes, len(words)).tolist() == [[2, 20_000, unit]]


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 8), (2, None)], "doc_id bigint, text string")
    one, two = sorted(periods.run_digests(periods.collapse(docs)).collect())
    assert one[1:6] == (1, 1, 16, 2, 8000) and two[1:6] == (0, None, None, None, None)
    assert one.runs_sha256 == hashlib.sha256(b"1,16,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b").hexdigest()
    assert two.runs_sha256 == two.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
