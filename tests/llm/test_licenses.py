"""Licence templates against regular expressions, and whole licences with changed places."""

import itertools
import random
import re

import pytest

from agora.llm import license_texts, licenses


def scanned(text, templates=None):
    scanner = licenses.Scanner(license_texts.TEMPLATES if templates is None else templates, licenses.PHRASES)
    return scanner.scan(licenses.terms(text.encode()))


def filled(template):
    """A plain text that the template accepts: optional wording left out, names filled in."""
    text = re.sub(r"\{\*[0-9]+\}", "Some Name", template)
    while re.search(r"[\[{]", text):
        text = re.sub(r"\[[^\[\]{}]*\]", "", text)
        text = re.sub(r"\{([^\[\]{}|]*)[^\[\]{}]*\}", r"\1", text)
    return text


@pytest.mark.parametrize("label", license_texts.TEMPLATES)
def test_every_template_accepts_its_own_wording(label):
    for template in license_texts.TEMPLATES[label]:
        text = filled(template)
        n = len(licenses.terms(text.encode()))
        assert (label, 3, 3 + n) in scanned(f"One two, three: {text} The end.")[1]
        changed = licenses.terms(text.encode())
        changed[n // 3] = b"othrwise"  # mandatory wording with a slip
        assert (label, 0, n) not in scanned(b" ".join(changed).decode())[1]


def test_automata_equal_regular_expressions():
    template, pattern = "a [b {c|d [e]}] {*2} f [{g|h}]", r"a( b (c|d( e)?))?( \w)?( \w)? f( (g|h))?"
    automaton = licenses.Automaton(template)
    r = random.Random(2)
    texts = [*itertools.product("abf", repeat=4), *([r.choice("abcdefgh") for _ in range(r.randint(1, 9))] for _ in range(20_000))]
    for words in texts:
        text = " ".join(words)
        ends = [n for n in range(1, len(words) + 1) if re.fullmatch(pattern, " ".join(words[:n]))]
        assert automaton.match([w.encode() for w in words], 0) == max(ends, default=0), text


@pytest.mark.parametrize("template", ["[a]", "a [b", "{*3} a", ""])
def test_templates_that_cannot_work(template):
    with pytest.raises(ValueError):
        licenses.Scanner({"x": [template]}, {})


def test_notices(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.", None, "", " -- ",
             "mit license MIT-LICENSE " * 9000, "the gnu general public licence", "É mit license"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "MIT license", 7)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    out = licenses.summary(licenses.scan(docs)).collect()
    found = {r.doc_id: tuple(r)[1:] for r in out}
    assert len(out) == len(rows) and found[None] == (2, 1, 0, 0, "mit", "mit", 1.0)
    assert found[0] == (12, 1, 6, 6, "gpl", "gpl,gpl-3.0", 9 / 12)
    assert found[1] == (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0", 1.0)
    assert found[2] == (13, 2, 3, 8, "apache,mit", "apache,apache-2.0,mit", 1.0)
    assert found[3] == found[4] == found[5] == (0, 0, None, None, "", "", 0.0)
    assert found[6] == (36_000, 18_000, 0, 35_998, "mit", "mit", 1.0)
    assert found[7] == (5, 0, None, None, "", "", 0.0) and found[8][2:4] == (1, 1)
    assert licenses.scan(docs.limit(0)).count() == 0
