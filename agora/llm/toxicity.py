"""Toxicity scores that see through disguised spelling.

Writers hide insults behind digits and signs ("1d!0t"), spaced letters ("i d i o t") and
drawn-out ones ("idiooot"). Such words are read as the output of a noisy channel: every
character may stand for several letters or for none, a space between single letters for a
word's end or for nothing, and a Viterbi search finds the reading that a character
language model of the corpus likes best. The restored words are
then scored by how much more often they, or their beginnings, occur in toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import map_columns

# Letters that the language model knows; everything else ends a word.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâäãåæçèéêëìíîïñòóôöõœùúûüß"
# Letters that digits and signs stand for. Separators stand for nothing.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a",
            "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou", "(": "c"}
SEPARATORS = frozenset(".-_'~")
_ENDS = " .,;:!?\"'()[]{}<>#*$%&|-_=+~"
_DISGUISED = re.compile(r"[^\W\d_][.\-_~][^\W\d_]|[0-9@$!|+€*(]|(.)\1\1")
_SPACED = re.compile(r"""(?<!\S)["'(\[]*\S(?: \S){2,}[.,;:!?"')\]]*(?!\S)""")

_SIZE = len(LETTERS) + 1
_CODES = np.zeros(0x180, np.int64)
for _i, _c in enumerate(LETTERS):
    _CODES[ord(_c)] = _i + 1


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three letters follow each other in all texts.

    Each task sends one small table; the driver receives at most one row for each three
    letters of the fixed alphabet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SIZE ** 3, np.int64)
        for batch in batches:
            for text in batch[0]:
                points = np.frombuffer((" " + (text.as_py() or "").lower() + " ").encode("utf-32-le"), np.uint32)
                c = _CODES[np.where(points < len(_CODES), points, 0)]
                counts += np.bincount((c[:-2] * _SIZE + c[1:-1]) * _SIZE + c[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["code", "n"])

    counts = np.zeros(_SIZE ** 3)
    rows = (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "code bigint, n bigint")
            .groupBy("code").agg(F.sum("n").alias("n")).collect())
    for code, n in rows:
        counts[code] = n
    return counts.reshape(_SIZE, _SIZE, _SIZE)


class Restorer:
    """Viterbi decoder of disguised words under a character language model."""

    def __init__(self, counts: np.ndarray, bonus: float = 2.5):
        """``bonus`` offsets the cost of a letter, so that short readings are not preferred."""
        pairs = counts.sum(axis=0) + 0.1
        second = pairs / pairs.sum(axis=1, keepdims=True)
        third = (counts + 20 * second[None]) / (counts.sum(axis=2, keepdims=True) + 20)
        self.cost = (bonus + np.log(third)).astype(np.float32)
        self.bonus = bonus

    def restore(self, word: str) -> str:
        """The likeliest reading of a word, or of several words whose letters are spaced out."""
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for char, run in groupby(word):
            n = len([*run])
            if char in SEPARATORS:
                continue
            letters = READINGS.get(char, char)
            options = ["", " "] if char == " " else [c * k for c in letters for k in ((n,) if n < 3 else (1, 2))]
            following: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (value, text) in paths.items():
                for option in options:
                    # All readings have the same letters, so a word's end earns no bonus.
                    x, y, total = a, b, value - self.bonus * (option == " ")
                    for c in option:
                        z = int(_CODES[ord(c)]) if ord(c) < len(_CODES) else 0
                        total += self.cost[x, y, z]
                        x, y = y, z
                    if (x, y) not in following or following[x, y][0] < total:
                        following[x, y] = (total, (text, option))
            paths = following
        _, (_, text) = max(paths.items(), key=lambda p: p[1][0] + self.cost[*p[0], 0])
        parts = []
        while text:
            text, option = text
            parts.append(option)
        return "".join(reversed(parts))


def features(word: str) -> list[str]:
    """A word and its beginnings of four to six letters, which inflected forms share."""
    return [word + "$", *{word[:n] for n in (4, 5, 6) if len(word) >= n}]


class WordScores(dict):
    """Toxicity of each lower-case word as written or restored; zero for most."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], cache_size: int = 500_000):
        super().__init__()
        self.restorer, self.weights, self.cache_size = restorer, weights, cache_size

    def readings(self, word: str) -> set[str]:
        bare = word.strip(_ENDS)
        found = {bare}
        if _DISGUISED.search(word):
            found |= {self.restorer.restore(word.rstrip(".,;:!?")).strip(_ENDS),
                      self.restorer.restore(bare)}
        return found - {""}

    def __missing__(self, word: str) -> float:
        if len(self) >= self.cache_size:
            self.clear()
        get = self.weights.get
        self[word] = value = max([get(f, 0.0) for w in self.readings(word) for f in features(w)], default=0.0)
        return value

    def words(self, text: str) -> set[str]:
        """Distinct words of a text, with spaced-out letters also joined: all of them, and as the words they make up."""
        text = text.lower()
        found = {*text.split()}
        for run in _SPACED.findall(text):
            found.add(run.replace(" ", ""))
            for letters in {run.rstrip(".,;:!? "), run.strip(_ENDS)}:
                found.update(self.restorer.restore(letters).split())
        return found

    def evidence(self, text: str) -> list[float]:
        """The three highest word scores of a text, and their sum."""
        top = sorted(filter(None, map(self.__getitem__, self.words(text))), reverse=True)[:3]
        return [*top, *[0.0] * (3 - len(top)), sum(top)]


def word_weights(toxic: Iterable[set[str]], clean: Iterable[set[str]], least: int = 3) -> dict[str, float]:
    """Log odds of word features in toxic against clean documents, where clearly positive."""
    bad, good, n_bad, n_good = Counter(), Counter(), 0, 0
    for words in toxic:
        n_bad += 1
        bad.update({f for w in words for f in features(w)})
    bad = {f: n for f, n in bad.items() if n >= least}
    for words in clean:
        n_good += 1
        good.update({f for w in words for f in features(w)} & bad.keys())
    weights = {}
    for f, n in bad.items():
        # Two standard errors less, so that rare features need clear evidence.
        odds = np.log((n + 0.5) / (n_bad + 1)) - np.log((good[f] + 0.5) / (n_good + 1))
        value = odds - 2 * np.sqrt(1 / (n + 0.5) + 1 / (good[f] + 1.5) * (good[f] > 0))
        if value > 0.3:
            weights[f] = float(value)
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method; the last is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        beta += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - penalty @ beta), -5, 5)
    return beta


class Model:
    """Word scores and the logistic regression over a document's strongest words."""

    def __init__(self, scores: WordScores, beta: np.ndarray):
        self.scores, self.beta = scores, beta

    def score(self, text: str) -> float:
        z = float(np.dot(self.scores.evidence(text), self.beta[:-1]) + self.beta[-1])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_per_class: int = 3000) -> Model:
    """Fit a model. The language model counts all texts of ``docs``.

    The classifier is fitted on the driver from at most ``max_per_class`` labelled
    documents of each class, chosen by a hash of their id. Null labels are ignored. Half
    of the sample gives the word scores on which the other half fits the regression;
    the final word scores use all of it. Without documents of both classes every text
    scores near zero.
    """
    restorer = Restorer(letter_counts(docs, text_col))
    reader = WordScores(restorer, {})

    def sample(value: int) -> list[tuple[int, set[str]]]:
        chosen = (labels.where(F.col(label_col) == value).select(id_col).distinct()
                  .orderBy(F.xxhash64(id_col), id_col).limit(max_per_class))
        rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col, "left_semi")

        def build():
            def step(batch: pa.RecordBatch) -> pa.RecordBatch:
                words = [" ".join({r for w in reader.words(t.as_py() or "") for r in reader.readings(w)})
                         for t in batch[1]]
                return pa.record_batch([batch[0], pa.array(words, pa.string())], ["id", "words"])
            return step

        found = map_columns(rows.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")), build,
                            "id bigint, words string")
        return sorted((r.id, r.words) for r in found.toLocalIterator())

    toxic, clean = ([words for _, words in sample(v)] for v in (1, 0))
    if not toxic or not clean:
        return Model(WordScores(restorer, {}), np.array([0.0] * 4 + [-5.0]))
    half = WordScores(restorer, word_weights(map(set, map(str.split, toxic[::2])), map(set, map(str.split, clean[::2]))))
    x = np.array([half.evidence(w) for w in toxic[1::2] + clean[1::2]] or [[0.0] * 4])
    y = np.array([1.0] * len(toxic[1::2]) + [0.0] * len(clean[1::2]) or [0.0])
    weights = word_weights(map(set, map(str.split, toxic)), map(set, map(str.split, clean)))
    return Model(WordScores(restorer, weights), fit_logistic(x, y))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text; null and empty texts score like a text without insults."""
    scores, beta = model.scores, model.beta
    restorer, weights = scores.restorer, scores.weights

    def build():
        fresh = Model(WordScores(restorer, weights), beta)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch([batch[0], pa.array([fresh.score(t.as_py() or "") for t in batch[1]],
                                                       pa.float64())], ["doc_id", "score"])
        return step

    return map_columns(docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")), build,
                       "doc_id bigint, score double")


def reject(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    restorer, weights, beta = model.scores.restorer, model.scores.weights, model.beta

    def build():
        fresh = Model(WordScores(restorer, weights), beta)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.filter(pa.array([fresh.score(t.as_py() or "") < threshold for t in batch[text_col]]))
        return step

    return map_columns(docs, build, docs.schema)
