"""Licence scans with template markup compiled into token automata.

A licence comes in many copies that differ only where it may: a name is filled in, a clause
is optional. Templates mark these places (see ``license_texts``). Each template becomes an
automaton over words: its states are the words of the template, and a state leads to every
word that may come next. A stretch of a text is a licence if the automaton accepts it, that
is if all mandatory wording stands there exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.license_texts import TEMPLATES
from agora.llm.words import map_columns, terms

# Names of licences that count wherever they stand, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_MARKUP = re.compile(r"\{\*[0-9]+\}|[\[\]{}|]|[^\[\]{}|]+")


@dataclass
class Part:
    """A piece of a template: states that can begin it and end it, and whether it can be left out."""

    first: list[int] = field(default_factory=list)
    last: list[int] = field(default_factory=list)
    empty: bool = True


class Automaton:
    """States of a template: the word of each (None: any word) and the states that may follow it."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.follow: list[list[int]] = []
        pieces = _MARKUP.findall(template)
        whole = self._choice(pieces[::-1])
        if whole.empty:
            raise ValueError("a template needs mandatory wording")
        self.first, self.last = whole.first, frozenset(whole.last)

    def _state(self, word: bytes | None) -> Part:
        self.words.append(word)
        self.follow.append([])
        state = [len(self.words) - 1]
        return Part(state, state, False)

    def _joined(self, a: Part, b: Part) -> Part:
        for state in a.last:
            self.follow[state] = self.follow[state] + b.first
        return Part(a.first + b.first if a.empty else a.first, a.last + b.last if b.empty else b.last,
                    a.empty and b.empty)

    def _choice(self, pieces: list[str]) -> Part:
        """Read wordings separated by bars, up to a closing bracket or the end."""
        options = [Part()]
        while pieces and pieces[-1] not in ("]", "}"):
            piece = pieces.pop()
            if piece == "|":
                options.append(Part())
                continue
            if piece in ("[", "{"):
                part = self._choice(pieces)
                if not pieces or pieces.pop() != {"[": "]", "{": "}"}[piece]:
                    raise ValueError("a bracket of the template is not closed")
                part = Part(part.first, part.last, part.empty or piece == "[")
            elif piece.startswith("{*"):
                part = Part()
                for _ in range(int(piece[2:-1])):
                    part = self._joined(self._state(None), part)
                    part.empty = True
            else:
                part = Part()
                for word in terms(piece.encode()):
                    part = self._joined(part, self._state(word))
            options[-1] = self._joined(options[-1], part)
        return Part([s for o in options for s in o.first], [s for o in options for s in o.last],
                    any(o.empty for o in options))

    def match(self, words: list[bytes], begin: int) -> int:
        """End of the longest accepted stretch that begins at a word, or 0 if there is none."""
        active, end = self.first, 0
        for i in range(begin, len(words)):
            taken = [s for s in active if self.words[s] is None or self.words[s] == words[i]]
            if not taken:
                break
            if not self.last.isdisjoint(taken):
                end = i + 1
            active = {n for s in taken for n in self.follow[s]}
        return end


class Scanner:
    """Automata of all templates and the listed phrases, by the word they begin with."""

    def __init__(self, templates: dict[str, list[str]], phrases: dict[str, str]):
        self.automata: dict[bytes, list[tuple[str, Automaton]]] = {}
        for label, wordings in templates.items():
            for automaton in map(Automaton, wordings):
                begins = {automaton.words[s] for s in automaton.first}
                if None in begins:
                    raise ValueError(f"the template of {label} begins with words of any kind")
                for word in begins:
                    self.automata.setdefault(word, []).append((label, automaton))
        self.phrases: dict[bytes, list[tuple[str, list[bytes]]]] = {}
        for phrase, label in phrases.items():
            words = terms(phrase.encode())
            self.phrases.setdefault(words[0], []).append((label, words))
        self.begins = self.automata.keys() | self.phrases.keys()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
        """(label, start, end) of all phrases and of the licences, which don't overlap others of their label."""
        names, licenses = [], []
        done: dict[str, int] = {}
        begins = self.begins
        for i in [i for i, word in enumerate(words) if word in begins]:
            for label, phrase in self.phrases.get(words[i], ()):
                if words[i:i + len(phrase)] == phrase:
                    names.append((label, i, i + len(phrase)))
            ends: dict[str, int] = {}
            for label, automaton in self.automata.get(words[i], ()):
                if i >= done.get(label, 0):
                    ends[label] = max(ends.get(label, 0), automaton.match(words, i))
            for label, end in ends.items():
                if end:
                    licenses.append((label, i, end))
                    done[label] = end
        return names, licenses


def _covered(spans: list[tuple[str, int, int]]) -> int:
    """Number of words in any of the spans."""
    total = reached = 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         templates: dict[str, list[str]] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """Licences of every document: ``doc_id``, ``n_words``, ``names``, ``licenses`` and ``score``.

    ``names`` are places of the listed phrases, ``licenses`` the stretches that a template
    accepts: ``label``, ``start`` and ``end`` in words from 0, by start. Where a template
    accepts several stretches from one word the longest counts. ``score`` is the share of
    the text's words that are licence wording, which tells a licence file from a text that
    mentions one. Words are runs of letters and digits; case does not matter for A-Z.

    Null and empty texts have no words, no licences and score 0. Repeated rows and null ids
    are kept as they are, other columns are left out.
    """
    known = TEMPLATES if templates is None else templates
    named = PHRASES if phrases is None else phrases
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def build():
        scanner = Scanner(known, named)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [terms(t or b"") for t in batch[1].cast(pa.binary()).to_pylist()]
            names, licenses = zip(*map(scanner.scan, texts), strict=True)
            scores = [_covered(a + b) / max(1, len(t)) for a, b, t in zip(names, licenses, texts, strict=True)]

            def spans(found):
                return pa.array([[dict(zip(("label", "start", "end"), s, strict=True)) for s in f] for f in found],
                                pa.list_(span))

            return pa.record_batch([batch[0], pa.array([len(t) for t in texts], pa.int64()), spans(names),
                                    spans(licenses), pa.array(scores, pa.float64())],
                                   ["doc_id", "n_words", "names", "licenses", "score"])
        return step

    spans = "array<struct<label:string,start:bigint,end:bigint>>"
    return map_columns(docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")), build,
                       f"doc_id bigint, n_words bigint, names {spans}, licenses {spans}, score double")


def summary(found: DataFrame) -> DataFrame:
    """One line a document from the result of ``scan``: places of names, and all labels as sorted lists."""
    def labels(spans):
        return F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"])))

    return found.select(
        "doc_id", "n_words", F.size("names").cast("bigint").alias("n_base"),
        F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
        F.array_join(labels(F.col("names")), ",").alias("base_labels"),
        F.array_join(labels(F.concat("names", "licenses")), ",").alias("labels"), "score")
