"""Recurring lines against a plain version that holds all lines in memory."""

import re
from collections import defaultdict

import numpy as np

from agora.llm import templates


def plain(rows, min_docs=3, depth=3):
    """Line numbers to drop, by document id."""
    lines = []
    for doc_id, text in rows:
        for line_no, line in enumerate((text or "").split("\n")):
            words = tuple("" if re.search("[0-9]", w) else w for w in re.split("[ \t\v\f\r]+", line) if w)
            if words:
                lines.append((doc_id, line_no, words))
    met = defaultdict(lambda: defaultdict(set))
    for _, _, words in lines:
        for place, word in enumerate(words):
            met[len(words), words[:depth]][place].add(word)

    def opened(words):
        places = {p for p, seen in met[len(words), words[:depth]].items() if len(seen) >= min_docs}
        if places and 3 * len(places) <= len(words):
            return len(words), words[:depth], tuple("" if p in places else w for p, w in enumerate(words))
        return None

    drops = defaultdict(set)
    for template in (lambda words: words, opened):
        found = defaultdict(set)
        for doc_id, line_no, words in lines:
            if template(words) is not None:
                found[template(words)].add((doc_id, line_no))
        for places in found.values():
            if len({doc_id for doc_id, _ in places}) >= min_docs:
                for doc_id, line_no in places - {min(places)}:
                    drops[doc_id].add(line_no)
    return drops


def test_dropped_lines_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    words = ["page", "of", "home", "Home", "ref7", "12", "é", "", "next\tpage", "a\r", "the"]

    def line():
        if rng.random() < 0.2:
            return f"Written for all our readers by {rng.choice(list('abcdefgh'))} in the year {rng.integers(1990, 2030)}"
        return " ".join(rng.choice(words, rng.integers(0, 6)))

    rows = [(i, "\n".join(line() for _ in range(rng.integers(1, 12)))) for i in range(120)]
    # A repeated row, a null text, an empty one and a very long one.
    rows += [rows[5], (200, None), (201, ""), (202, "\n".join(f"{line()} {w}" for w in "abcdefghij" * 3000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, n_lines string")
    got = templates.drop_recurring_lines(docs).collect()
    drops = plain(rows)
    assert sum(map(len, drops.values())) > 100
    expected = [(i, t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in drops[i]),
                 0 if t is None else len(t.split("\n")), len(drops[i])) for i, t in rows]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert templates.drop_recurring_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
