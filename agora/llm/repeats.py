"""Substring dedup by suffixes sorted in parts.

A passage is repeated if a window of ``length`` words occurs earlier in the corpus. A
suffix tree of all texts would show it: suffixes that share a window lie below one
internal node at least ``length`` words deep. No tree is stored; sorted suffixes give
these nodes, one part of the corpus at a time:

1. Every window contains an anchor, its ``PREFIX``-word sequence with the smallest hash.
   Equal windows have equal anchors, so only anchors that occur twice need a look.
2. Around these anchors texts are cut into segments. Segments go to groups by a prefix
   of variable length: the anchor, or all words of a window where an anchor is very
   common. Equal segments are merged before they are sent, so neither a common phrase nor
   a passage copied to a third of all documents fills one task.
3. Each task sorts the suffixes of its groups, a bounded number at a time. Neighbours
   that agree on ``length`` words share a deep node, whose first leaf is the earliest
   occurrence. Only these first occurrences are sent back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import map_columns
from agora.operators.iterate import cut_lineage, shuffle_partitions

PREFIX = 6
COMMON = 20_000
SUFFIXES = 1_000_000

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of an odd number and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, 2 * _powers.shape[1])), np.uint64)
        steps[0], steps[1] = _BASE, pow(_BASE, -1, 1 << 64)
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Words:
    """Words of several texts: byte range, text number and hash of each, in order."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join([*texts, b""])
        raw = np.frombuffer(self.data, np.uint8)
        blank = _BLANK[raw]
        change = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        if len(raw) and not blank[0]:
            change = np.concatenate([[0], change])
        self.start, self.end = change[::2], change[1::2]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, "right")
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        power = _powers_to(len(raw) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * power[0, :len(raw)],
                                                                  dtype=np.uint64)])
        self.hash = _mixed((total[self.end] - total[self.start]) * power[1][self.start])

    def runs(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words that begin at each word."""
        out = np.zeros(max(0, len(self.hash) - n + 1), np.uint64)
        for k in range(n):
            out = out * np.uint64(_BASE) + self.hash[k:k + len(out)]
        return _mixed(out)


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window of ``length`` words of one text, its anchor's position and hash."""
    hashes = words.runs(PREFIX)
    n = max(0, len(words.hash) - length + 1)
    value, at = hashes, np.arange(len(hashes))
    span, width = 1, length - PREFIX + 1
    while span < width:  # smallest of 1, 2, 4, ... hashes; of equal ones the leftmost
        step = min(span, width - span)
        later = value[step:] < value[:-step]
        value, at = np.where(later, value[step:], value[:-step]), np.where(later, at[step:], at[:-step])
        span += step
    inside = np.flatnonzero(words.text[:n] == words.text[length - 1:length - 1 + n])
    return inside, at[inside], value[inside]


def _texts(column: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in column.to_pylist()]


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """(``doc_id``, ``anchor``) for every distinct anchor position of ``docs`` (``doc_id``, ``text``)."""
    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(_texts(batch[1]))
            _, at, value = anchors(words, length)
            at, index = np.unique(at, return_index=True)
            return pa.record_batch([batch[0].take(pa.array(words.text[at])), pa.array(value[index].view(np.int64))],
                                   ["doc_id", "anchor"])
        return step

    return map_columns(docs, build, "doc_id bigint, anchor bigint")


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def segments(marked: DataFrame, length: int, common: int = COMMON) -> DataFrame:
    """Texts around repeated anchors: (``prefix``, ``doc_id``, ``start``, ``words``).

    ``marked`` has ``doc_id``, ``text``, and the repeated ``anchors`` with their ``counts``.
    Of equal segments a task keeps the earliest.
    """
    schema = "prefix bigint, doc_id bigint, start bigint, words binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, bytes], tuple[int, int]] = {}

        def taken() -> pa.RecordBatch:
            keys, places = [*zip(*found, strict=True)], [*zip(*found.values(), strict=True)]
            found.clear()
            return pa.record_batch([pa.array(keys[0], pa.int64()), pa.array(places[0], pa.int64()),
                                    pa.array(places[1], pa.int64()), pa.array(keys[1], pa.binary())],
                                   ["prefix", "doc_id", "start", "words"])

        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                batch = batch.filter(batch["anchors"].is_valid())
                if not batch.num_rows:
                    continue
                words = Words(_texts(batch["text"]))
                inside, at, value = anchors(words, length)
                repeated = _flat(batch["anchors"]).view(np.uint64)
                often = repeated[_flat(batch["counts"]) > common]
                keep = np.isin(value, repeated)
                inside, at, value = inside[keep], at[keep], value[keep]
                heavy = np.isin(value, often)
                prefix = np.where(heavy, words.runs(length)[inside], value).view(np.int64)
                # Neighbouring windows with one anchor make one segment.
                new = np.flatnonzero(np.concatenate([[True], heavy[1:] | (at[1:] != at[:-1])])[:len(at)])
                last = np.concatenate([new[1:], [len(at)]]) - 1 if len(new) else new
                ids = batch["doc_id"].to_numpy()
                text = words.text[inside[new]]
                rows = (prefix[new], ids[text], inside[new] - words.first[text], words.start[inside[new]],
                        words.end[inside[last] + length - 1])
                for p, doc, start, a, b in zip(*(r.tolist() for r in rows), strict=True):
                    key, place = (p, b" ".join(words.data[a:b].split())), (doc, start)
                    if key not in found or place < found[key]:
                        found[key] = place
                if len(found) > 100_000:
                    yield taken()
        if found:
            yield taken()

    return marked.mapInArrow(run, schema)


def first_windows(docs: np.ndarray, starts: np.ndarray, texts: list[bytes], length: int) -> list[np.ndarray]:
    """Earliest occurrence of every window of some segments, as runs (document, from, to).

    Sorts the suffixes by their first ``length`` words. Neighbours that agree on all of
    them lie below one deep node of the suffix tree; of its leaves the first is returned.
    """
    split = [t.split(b" ") for t in texts]
    sizes = np.array([len(s) for s in split])
    codes = pa.array([w for s in split for w in s], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.uint64)
    begins = np.cumsum(sizes) - sizes
    count = sizes - length + 1
    segment = np.repeat(np.arange(len(texts)), count)
    shift = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    suffix = begins[segment] + shift
    doc, start = docs[segment], starts[segment] + shift
    keys = []
    for k in range(0, length, 2):  # two words to a key
        high = codes[suffix + k] << np.uint64(32)
        keys.append(high | codes[suffix + k + 1] if k + 1 < length else high)
    order = np.lexsort([start, doc, *keys[::-1]])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        ranked = key[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    first = np.sort(order[new])
    breaks = np.flatnonzero((segment[first][1:] != segment[first][:-1]) | (np.diff(first) != 1)) + 1
    lows = np.concatenate([[0], breaks])
    highs = np.concatenate([breaks, [len(first)]]) - 1
    return [doc[first[lows]], start[first[lows]], start[first[highs]] + 1]


def first_runs(parts: DataFrame, length: int, suffixes: int = SUFFIXES) -> DataFrame:
    """(``doc_id``, ``low``, ``high``): windows that occur for the first time, from all segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def solved(rows: pa.Table) -> pa.RecordBatch:
            out = first_windows(rows["doc_id"].to_numpy(), rows["start"].to_numpy(), rows["words"].to_pylist(), length)
            return pa.record_batch([pa.array(c, pa.int64()) for c in out], ["doc_id", "low", "high"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size * 8 > suffixes:  # about eight suffixes in a segment
                rows = pa.Table.from_batches(held)
                prefix = rows["prefix"].to_numpy()
                done = int(np.searchsorted(prefix, prefix[-1]))  # the last group may go on
                if done:
                    yield solved(rows.slice(0, done))
                held = rows.slice(done).combine_chunks().to_batches()
                size = rows.num_rows - done
        if size:
            yield solved(pa.Table.from_batches(held))

    n = shuffle_partitions(parts.sparkSession)
    return (parts.repartition(n, "prefix").sortWithinPartitions("prefix")
            .mapInArrow(run, "doc_id bigint, low bigint, high bigint"))


def remove(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """Every document without the words of passages that occur earlier.

    A window of ``length`` words counts as repeated if the same words begin earlier: in a
    document with a smaller id, or further up in the same one. All words it covers go.
    Returns ``doc_id``, ``text`` (the words that stay, joined by spaces), ``n_words`` and
    ``n_removed``. Null and empty texts have no words. Ids must be unique and not null.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = anchor_rows(docs, length)
    # Stored counts leave both sides of the join freshly shuffled, which lets Spark split
    # the documents of a very common anchor over several tasks.
    repeated = cut_lineage(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    anchors_of = (rows.join(repeated, "anchor").groupBy(F.col("doc_id").alias("_id"))
                  .agg(F.collect_list("anchor").alias("anchors"), F.collect_list("n").alias("counts")))
    # Both joins shuffle the texts the same way, so Spark does it once.
    marked = docs.join(anchors_of, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    firsts = (first_runs(segments(marked, length), length).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs")))
    resolved = marked.join(firsts, F.col("doc_id") == F.col("_id"), "left").drop("_id")

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(_texts(batch["text"]))
            total = np.diff(words.first)
            inside, _, value = anchors(words, length)
            again = np.zeros(len(words.hash) + 1, np.int64)
            again[inside[np.isin(value, _flat(batch["anchors"]).view(np.uint64))]] = 1
            owner = np.repeat(np.arange(batch.num_rows), pc_lengths(batch["lows"]))
            change = np.zeros(len(again) + 1, np.int64)
            np.add.at(change, words.first[owner] + _flat(batch["lows"]), 1)
            np.add.at(change, words.first[owner] + _flat(batch["highs"]), -1)
            again[np.cumsum(change)[:len(again)] > 0] = 0
            # A repeated window covers its own words.
            begin = np.flatnonzero(again)
            cover = np.zeros(len(words.hash) + length + 1, np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + length, -1)
            gone = np.cumsum(cover)[:len(words.hash)] > 0
            removed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (total > 0)
            every = words.data.split()
            texts = []
            for i in range(batch.num_rows):
                a, b = words.first[i], words.first[i + 1]
                own = every[a:b]
                if removed[i]:
                    own = [own[j] for j in np.flatnonzero(~gone[a:b]).tolist()]
                texts.append(b" ".join(own).decode())
            return pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), pa.array(total, pa.int64()),
                                    pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])
        return step

    return map_columns(resolved, build, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def pc_lengths(column: pa.ListArray) -> np.ndarray:
    """Number of items of each list; none for null."""
    return column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
