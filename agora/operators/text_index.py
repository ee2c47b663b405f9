"""Substring search through an index of three-letter pieces.

A text can only hold a word if it holds every piece of three letters of that word. So each
word is looked up by its rarest piece, and only the texts found there are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators.iterate import shuffle_partitions
from agora.operators.pairs import meet_in_blocks

BLOCK_LETTERS = 4_000_000  # letters of all texts that a task searches
BLOCK_SEARCHES = 400_000  # searches that it answers
FOUND_ROWS = 1_000_000  # finds that it holds at a time
KNOWN_WORDS = 2048  # words whose texts it keeps for later searches
# Stands twice behind every text, so that its last letters begin a piece as well.
_END = "\u0000"


def pieces(text: Column | str) -> Column:
    """All different stretches of three letters in a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))."), F.lit(1)))


def _padded_pieces(text: str) -> Column:
    return pieces(F.concat(text, F.lit(2 * _END)))


def piece_index(texts: DataFrame) -> DataFrame:
    """``(id, pieces)`` of every text: (id, text)."""
    return texts.where("text IS NOT NULL").select("id", _padded_pieces("text").alias("pieces"))


class _Texts:
    """Texts of one block with the places of their pieces."""

    def __init__(self, texts: pa.Table):
        self.text = texts["text"].combine_chunks()
        pieces = texts["pieces"].combine_chunks()
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), pc.list_value_length(pieces).to_numpy())
        codes = pieces.flatten().dictionary_encode()
        self.number = {piece: i for i, piece in enumerate(codes.dictionary.to_pylist())}
        places = codes.indices.to_numpy()
        self.owner = owner[np.argsort(places, kind="stable")]
        self.bounds = np.append(0, np.cumsum(np.bincount(places, minlength=len(self.number))))
        self.holding = lru_cache(KNOWN_WORDS)(self._holding)

    def _holding(self, word: str) -> np.ndarray:
        """Ascending numbers of the texts that hold a word. One of one or two letters is sought in all texts."""
        if len(word) < 3:
            return np.flatnonzero(pc.match_substring(self.text, word)).astype(np.int32)
        numbers = [self.number.get(word[i:i + 3]) for i in range(len(word) - 2)]
        if None in numbers:
            return self.owner[:0]
        rarest = min(numbers, key=lambda i: self.bounds[i + 1] - self.bounds[i])
        held = self.owner[self.bounds[rarest]:self.bounds[rarest + 1]]
        if len(word) == 3:
            return held
        return held[pc.match_substring(self.text.take(pa.array(held)), word).to_numpy(zero_copy_only=False)]


def _search(texts: pa.Table, searches: pa.Table) -> Iterator[pa.RecordBatch]:
    """``(seq, id)`` of all finds in one block, some ``FOUND_ROWS`` at a time."""
    if not texts.num_rows or not searches.num_rows:
        return
    block, ids = _Texts(texts), texts["id"].to_numpy()
    mark = np.zeros(len(ids), bool)
    seqs, found, n = [], [], 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch([np.repeat(np.array(seqs, np.int64), [len(f) for f in found]), ids[np.concatenate(found)]],
                               ["seq", "id"])

    for seq, words in zip(searches["seq"].to_pylist(), searches["words"].to_pylist(), strict=True):
        hits = None
        for word in sorted(set(words), key=len, reverse=True):
            own = block.holding(word)
            if hits is None:
                hits = own
            else:
                mark[own] = True
                hits = hits[mark[hits]]
                mark[own] = False
            if not len(hits):
                break
        if hits is not None and len(hits):
            seqs.append(seq)
            found.append(hits)
            n += len(hits)
        if n >= FOUND_ROWS:
            yield batch()
            seqs, found, n = [], [], 0
    if n:
        yield batch()


def contains_all(texts: DataFrame, searches: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """``(seq, id)`` of the texts that hold every word of a search, anywhere and in the same case.

    texts: (id, text), one row an id; searches: (seq, words), one row a seq. Searches without
    words find nothing. ``index`` is a stored ``piece_index`` of the texts; without one it is
    made for this run.

    Texts are dealt to blocks and searches go to all of them, as there are far more finds than
    either: no find travels.
    """
    held = texts.where("text IS NOT NULL")
    held = held.join(index, "id") if index is not None else held.select("id", "text", _padded_pieces("text").alias("pieces"))
    letters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    text_blocks = max(shuffle_partitions(texts.sparkSession), -(-letters // BLOCK_LETTERS))
    search_blocks = max(1, -(-searches.count() // BLOCK_SEARCHES))

    def dealt(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = (held.withColumn("_t", dealt("id", text_blocks)).withColumn("_s", every(search_blocks))
            .select((F.col("_t") * search_blocks + F.col("_s")).alias("block"), "id", "text", "pieces"))
    right = (searches.withColumn("_s", dealt("seq", search_blocks)).withColumn("_t", every(text_blocks))
             .select((F.col("_t") * search_blocks + F.col("_s")).alias("block"), "seq", "words"))
    return meet_in_blocks(left, right, text_blocks * search_blocks, _search, "seq bigint, id bigint")
