"""Byte-level BPE encoding by longest matches with backtracking, and table decoding.

A greedy run takes the longest vocabulary entry at each position. Two neighbouring
tokens are part of the real encoding only if replaying the merges of their joint text
would not join pieces across their border. Where a token does not fit its predecessor a
shorter one is tried, and where none fits the predecessor is taken back. The encoding of
every prefix is unique, so a position that failed once is never tried again and the time
is linear in the text.
"""

from __future__ import annotations

import json
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import map_columns

# How the vocabulary cuts text before merging: contractions, letters, digits, other
# marks (each with at most one space before), then blanks.
PRETOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two visible characters always begins a new pretoken.
_CUT = re.compile(r" (?=\S)(?<=\S )")
_MARKS = frozenset(".,;:!?")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, all other bytes in order for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Encoder(dict):
    """Encoder for one byte-level BPE vocabulary file.

    As a dictionary it maps a piece of text that follows a space to the bytes of its
    32-bit ids, or to None if the piece has white space at an end, so that cutting there
    was wrong. At most ``cache_size`` pieces are remembered.
    """

    def __init__(self, path: str, cache_size: int = 400_000):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        self.cache_size = cache_size
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._to_chars = dict(enumerate(byte_characters()))
        self.pair_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocab[left], vocab[right]
            self.pair_rank[a, b] = rank
            self.parts.setdefault(vocab[left + right], (a, b, rank))
        self.matcher = ahocorasick.Automaton()
        self.length = {}
        for token, i in vocab.items():
            if token not in self.special:
                self.matcher.add_word(token, i)
                self.length[i] = len(token)
        self.matcher.make_automaton()
        self.shorter = {vocab[t]: next((vocab[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in vocab), None)
                        for t in vocab}
        self._ends, self._begins = ({i: self._growth(i, side) for i in self.length} for side in (1, 0))
        self._fits: dict[tuple[int, int], bool] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joint text is merged.

        Follows the last piece of ``left`` and the first piece of ``right`` as they grow,
        in order of merge rank. Equal ranks apply from left to right.
        """
        known = self._fits.get((left, right))
        if known is None:
            known = True
            ends, begins = self._ends[left], self._begins[right]
            i = j = 0
            while True:
                joined = self.pair_rank.get((ends[i][0], begins[j][0]))
                if joined is not None and joined < ends[i][1] and joined <= begins[j][1]:
                    known = False
                    break
                if ends[i][1] == begins[j][1] == _NEVER:
                    break
                if ends[i][1] <= begins[j][1]:
                    i += 1
                else:
                    j += 1
            if len(self._fits) >= self.cache_size:
                self._fits.clear()
            self._fits[left, right] = known
        return known

    def _growth(self, token: int, side: int) -> list[tuple[int, float]]:
        """Pieces at one end of a token, smallest first, with the rank that absorbs each."""
        steps = [(token, _NEVER)]
        while token in self.parts:
            a, b, rank = self.parts[token]
            token = b if side else a
            steps.append((token, rank))
        return steps[::-1]

    def encode_pretoken(self, text: str) -> list[int]:
        """Ids of one pretoken."""
        chars = text.encode().decode("latin-1").translate(self._to_chars)
        n = len(chars)
        ids: list[int] = []
        dead = set()
        at = 0
        longest = self.matcher.iter_long(chars)
        token = next(longest)[1] if n else None
        while at < n:
            while token is not None and (at + self.length[token] in dead or (ids and not self.fits(ids[-1], token))):
                token = self.shorter[token]
                longest = None
            if token is None:  # nothing fits here: take the last token back and try a shorter one
                dead.add(at)
                last = ids.pop()
                at -= self.length[last]
                token = self.shorter[last]
                longest = None
                continue
            ids.append(token)
            at += self.length[token]
            if at < n:
                if longest is None:
                    longest = self.matcher.iter_long(chars, at)
                token = next(longest)[1]
        return ids

    def _encode_piece(self, text: str) -> bytes:
        ids: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for pretoken in PRETOKENS.findall(part):
                    ids += self.encode_pretoken(pretoken)
        return np.array(ids, np.uint32).tobytes()

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) >= self.cache_size:
            self.clear()
        if piece.isalpha():
            ids = np.array(self.encode_pretoken(" " + piece), np.uint32).tobytes()
        elif piece[:-1].isalpha() and piece[-1] in _MARKS:
            ids = np.array(self.encode_pretoken(" " + piece[:-1]) + self.encode_pretoken(piece[-1]),
                           np.uint32).tobytes()
        elif not piece or piece[0].isspace() or piece[-1].isspace():
            ids = None
        else:
            ids = self._encode_piece(" " + piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        first, *rest = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise TypeError
            ids = self._encode_piece(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:  # a piece was None: several blanks in a row, or blanks at the end
            first, *rest = _CUT.split(text)
            ids = b"".join([self._encode_piece(first), *(self._encode_piece(" " + p) for p in rest)])
        return np.frombuffer(ids, np.uint32)


class Decoder:
    """Decoder for one byte-level BPE vocabulary file: a buffer of all entries and their offsets."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        vocab = data["model"]["vocab"]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        entries = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in (vocab | special).items():
            entries[i] = token.encode() if token in special else bytes(to_byte[c] for c in token)
        self.text_table = _offset_table(entries)
        self.number_table = _offset_table([b"%d," % i for i in range(len(entries))])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""
        return _expand(self.text_table, ids).decode("utf-8", "replace")

    def decimal(self, ids: np.ndarray) -> str:
        """The ids as decimal numbers joined by commas."""
        return _expand(self.number_table, ids)[:-1].decode()


_NEVER = float("inf")


def _offset_table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All entries in one buffer, and where each begins (with the end as a last offset)."""
    return (np.frombuffer(b"".join(entries), np.uint8),
            np.concatenate([[0], np.cumsum([len(e) for e in entries])]).astype(np.int64))


def _expand(table: tuple[np.ndarray, np.ndarray], ids: np.ndarray, step: int = 1 << 18) -> bytes:
    """Join the table entries of ``ids``, a bounded number of them at a time."""
    buffer, offsets = table
    out = []
    for k in range(0, len(ids), step):
        part = ids[k:k + step]
        begin = offsets[part]
        length = offsets[part + 1] - begin
        ends = np.cumsum(length)
        out.append(buffer[np.repeat(begin - ends + length, length) + np.arange(ends[-1])].tobytes())
    return b"".join(out)


_made: dict[tuple[type, str], Encoder | Decoder] = {}


def coder(kind: type, name: str = "byte_bpe_50k.json", folder: str | None = None):
    """The encoder or decoder of a vocabulary file, made once per Python process.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if (kind, path) not in _made:
        _made[kind, path] = kind(path)
    return _made[kind, path]


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           vocabulary: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Token ids of every text: (id, ``ids`` as the bytes of unsigned 32-bit integers).

    Null and empty texts have no ids. Rows keep their number; other columns are not read.
    """
    def build():
        encoder = coder(Encoder, vocabulary, folder)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [encoder.encode(t.as_py() or "").tobytes() for t in batch[1]]
            return pa.record_batch([batch[0], pa.array(ids, pa.binary())], ["doc_id", "ids"])
        return step

    return map_columns(docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")), build,
                       "doc_id bigint, ids binary")


def decode(encoded: DataFrame, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """``encoded`` rows (``doc_id``, ``ids``) with the ids as decimal numbers and the decoded text.

    Null ids give null texts.
    """
    def build():
        decoder = coder(Decoder, vocabulary, folder)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [None if x.as_py() is None else np.frombuffer(x.as_py(), np.uint32) for x in batch[1]]
            return pa.record_batch([
                batch[0], pa.array([None if i is None else len(i) for i in ids], pa.int64()),
                pa.array([None if i is None else decoder.decimal(i) for i in ids], pa.string()),
                pa.array([None if i is None else decoder.decode(i) for i in ids], pa.string())],
                ["doc_id", "n_tokens", "ids", "text"])
        return step

    return map_columns(encoded.select("doc_id", "ids"), build,
                       "doc_id bigint, n_tokens bigint, ids string, text string")
