"""Sum-of-squares packing of token sequences into windows of a fixed size.

Each document is placed when it arrives. Of all fill levels that still have room, it
goes to the window whose move to its new level keeps the sum of squared level counts
smallest. That spreads the open windows over the levels, so that a later document of
any length finds a gap it closes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")

# A piece of a document: id, start in the document, its ids, tokens of the document.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Online packer of one stream of documents.

    ``counts[level]`` is the number of open windows filled up to ``level``. Closed windows
    are returned at once; at most ``max_open`` stay open, else their pieces are joined and
    cut anew into full windows.
    """

    def __init__(self, size: int = 2048, max_open: int = 2048):
        self.size, self.max_open = size, max_open
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}
        self.n_open = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that are now full."""
        total = len(ids)
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            yield [(doc_id, start, ids[start:start + self.size], total)]
        if whole < total:
            yield from self._place((doc_id, whole, ids[whole:], total))

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        length = len(piece[2])
        room = self.size - length
        # Change of the sum of squares when a window moves from level to level + length.
        # A closed window no longer counts, a new one leaves no level behind.
        before, after = self.counts[:room + 1], self.counts[length:]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        change[0] = 2 * after[0] + 1
        if room and before[room]:
            change[room] = 1 - 2 * before[room]
        level = room - int(np.argmin(change[::-1]))  # of equal choices the fullest window
        window = self.windows[level].pop() if level else []
        if level:
            self.counts[level] -= 1
        else:
            self.n_open += 1
        window.append(piece)
        if level == room:
            self.n_open -= 1
            yield window
        else:
            self.counts[level + length] += 1
            self.windows.setdefault(level + length, []).append(window)
            if self.n_open > self.max_open:
                yield from self._join()

    def _join(self) -> Iterator[list[Piece]]:
        """Cut the pieces of all open windows into full ones; what is left stays open."""
        pieces = [p for level in sorted(self.windows, reverse=True) for w in self.windows[level] for p in w]
        self.counts[:] = 0
        self.windows.clear()
        self.n_open = 0
        window, fill = [], 0
        for doc_id, start, ids, total in pieces:
            while len(ids):
                head = ids[:self.size - fill]
                window.append((doc_id, start, head, total))
                start, ids, fill = start + len(head), ids[len(head):], fill + len(head)
                if fill == self.size:
                    yield window
                    window, fill = [], 0
        if fill:
            self.counts[fill], self.windows[fill], self.n_open = 1, [window], 1

    def finish(self) -> Iterator[list[Piece]]:
        """Close all windows. The last one is cut at powers of two, which need no padding."""
        yield from self._join()
        tail = [p for windows in self.windows.values() for w in windows for p in w]
        left = sum(len(p[2]) for p in tail)
        while left:
            take = 1 << (left.bit_length() - 1)
            left -= take
            window = []
            while take:
                doc_id, start, ids, total = tail[0]
                head = ids[:take]
                window.append((doc_id, start, head, total))
                take -= len(head)
                tail[0] = (doc_id, start + len(head), ids[len(head):], total)
                if not len(tail[0][2]):
                    tail.pop(0)
            yield window


class WordTokens(dict):
    """Token ids of blank-separated words, for lower-case tokenizers that drop white space.

    Such a tokenizer never joins characters across a blank or between letters and marks,
    so a text's ids are those of its words in order. At most ``cache_size`` words are
    remembered.
    """

    def __init__(self, path: str, cache_size: int = 700_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cache_size = cache_size

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.cache_size:
            self.clear()
        if word[-1:] in _MARKS and word[:-1].isalpha() and word[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word.isalpha():
            if not word.islower():
                ids = self[word.lower()]
            else:  # nothing to normalise or to split
                ids = np.array([t.id for t in self.model.tokenize(word)], np.uint32).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_MARKS = frozenset(".,;:!?")
_tokens: dict[str, WordTokens] = {}


def word_tokens(name: str = "word_bpe_49k.json", folder: str | None = None) -> WordTokens:
    """The word cache of a tokenizer file, made once per Python process.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if path not in _tokens:
        _tokens[path] = WordTokens(path)
    return _tokens[path]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048,
         tokenizer: str = "word_bpe_49k.json", folder: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenise every document, append ``end_id`` and pack all tokens into sequences.

    Returns one row for each piece of a document: id, ``start`` and ``length`` in its ids,
    CRC-32 of the piece's ids, the document's tokens, and the ``sequence_id`` and
    ``offset`` where it lies. Every task packs the documents of its partition, so nothing
    is shuffled; open windows hold the only state. Null and empty texts are one end
    token. Repeated rows are packed as often as they occur, null ids stay null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer, folder)
        packer = Packer(size)
        first = TaskContext.get().partitionId() << 40
        end = np.array([end_id], np.uint32).tobytes()
        rows: list[tuple] = []
        n_windows = 0

        def store(windows: Iterator[list[Piece]]) -> None:
            nonlocal n_windows
            for window in windows:
                offset = 0
                for doc_id, start, ids, total in window:
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids), total, first + n_windows, offset))
                    offset += len(ids)
                n_windows += 1

        def taken() -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECES.split(", ")]
            batch = pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                store(packer.add(doc_id, np.frombuffer(tokens.encode(text.as_py() or "") + end, np.uint32)))
                if len(rows) >= 10_000:
                    yield taken()
        store(packer.finish())
        if rows:
            yield taken()

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(run, PIECES)
