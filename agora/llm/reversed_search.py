"""Ranked lexical search in reverse: the documents stream past an index of the searches.

The inverted index holds the items, which are few, and is broadcast; the documents, which
are many, are never indexed. Each document's term counts run through the index and add
up to a score for every item it shares a term with. A task keeps the best ``k`` documents
of each item in a heap, and the heaps of all tasks are merged.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.words import terms
from agora.operators.iterate import cut_lineage

BLOCK_TERMS = 1_000_000  # terms of all items of one index, which bounds what is broadcast
CELLS = 4_000_000  # scores that a task computes at a time
_N_DOCS, _N_TERMS = -1, -2


class ItemIndex:
    """Inverted index over the terms of some items: for each term, the items that hold it and how often."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]]):
        self.ids = [item_id for item_id, _ in items]
        postings: dict[bytes, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for number, (_, words) in enumerate(items):
            for word in words:
                postings[word][number] += 1
        self.terms = {word: i for i, word in enumerate(postings)}
        self.length = np.array([len(p) for p in postings.values()], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.item = np.fromiter(chain.from_iterable(postings.values()), np.int64)
        self.times = np.fromiter(chain.from_iterable(p.values() for p in postings.values()), np.int64)
        self.rows = max(1, min(500, CELLS // max(1, len(self.item), len(self.ids))))

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """For bounded slices of (id, text): ids, terms per document, and (document, term, count) of indexed terms."""
        for whole in batches:
            for k in range(0, whole.num_rows, self.rows):
                batch = whole.slice(k, self.rows)
                words = [terms(t or b"") for t in batch[1].cast(pa.binary()).to_pylist()]
                sizes = np.array([len(w) for w in words], np.int64)
                found = np.fromiter(map(self.terms.get, chain.from_iterable(words), repeat(-1)), np.int64, sizes.sum())
                cell = np.repeat(np.arange(len(words)), sizes) * len(self.terms) + found
                cell, count = np.unique(cell[found >= 0], return_counts=True)
                doc, term = np.divmod(cell, max(1, len(self.terms)))
                yield batch[0].to_numpy(), sizes, doc, term, count

    def scores(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """Sum of the values of the terms that a document and an item share, as documents by items."""
        length = self.length[term]
        owner = np.repeat(np.arange(len(term)), length)
        at = np.arange(len(owner)) + np.repeat(self.begin[term] - (np.cumsum(length) - length), length)
        out = np.zeros(n_docs * len(self.ids), np.int64)
        np.add.at(out, doc[owner] * len(self.ids) + self.item[at], value[owner] * self.times[at])
        return out.reshape(n_docs, len(self.ids))


class Heaps:
    """The best ``k`` documents of every item: highest score first, then smallest id."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self.least = np.zeros(n_items, np.int64)
        self.last = np.full(n_items, np.iinfo(np.int64).min)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        better = (scores > self.least) | ((scores == self.least) & (ids[:, None] < self.last))
        rows, items = np.nonzero(better)
        for item, score, doc in zip(items.tolist(), scores[rows, items].tolist(), ids[rows].tolist(), strict=True):
            heap = self.heaps[item]
            if len(heap) < self.k:
                heapq.heappush(heap, (score, -doc))
            else:
                heapq.heappushpop(heap, (score, -doc))
            if len(heap) == self.k:
                self.least[item], self.last[item] = heap[0][0], -heap[0][1]


def item_blocks(items: DataFrame, id_col: str, text_col: str, size: int = BLOCK_TERMS) -> Iterator[ItemIndex]:
    """Indexes of at most ``size`` terms each (a longer item has one of its own), read one after the other."""
    texts = (items.groupBy(F.col(id_col).cast("bigint").alias("id"))
             .agg(F.array_join(F.array_sort(F.collect_set(F.col(text_col).cast("string"))), " ").alias("text")))
    held: list[tuple[int | None, list[bytes]]] = []
    n = 0
    for item_id, text in texts.toLocalIterator():
        words = terms(text.encode())
        if held and n + len(words) > size:
            yield ItemIndex(held)
            held, n = [], 0
        held.append((item_id, words))
        n += len(words)
    if held:
        yield ItemIndex(held)


def term_statistics(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each indexed term the documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        n_docs = n_terms = 0
        holding = np.zeros(len(known.terms), np.int64)
        for _, sizes, _, term, _ in known.batches(batches):
            n_docs += int((sizes > 0).sum())
            n_terms += int(sizes.sum())
            holding += np.bincount(term, minlength=len(holding))
        met = np.flatnonzero(holding)
        yield pa.record_batch([pa.array([_N_DOCS, _N_TERMS, *met.tolist()], pa.int64()),
                               pa.array([n_docs, n_terms, *holding[met].tolist()], pa.int64())], ["term", "n"])

    # The rows are bounded by the terms of one index.
    totals = dict(docs.mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    holding = np.array([totals.get(i, 0) for i in range(len(index.value.terms))], np.int64)
    return totals.get(_N_DOCS, 0), totals.get(_N_TERMS, 0), holding


def best(rows: DataFrame, k: int, *key: str) -> DataFrame:
    """The ``k`` best rows of each key, ranked."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(docs: DataFrame, index, k: int) -> DataFrame:
    """Rank all documents for the items of one broadcast index."""
    n_docs, n_terms, holding = term_statistics(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        heaps = Heaps(len(known.ids), k)
        for ids, sizes, doc, term, count in known.batches(batches):
            length = 25 + 75 * sizes * n_docs // max(1, n_terms)
            value = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
            heaps.add(ids, known.scores(doc, term, value, len(ids)))
        rows = [(known.ids[i], -doc, score) for i, heap in enumerate(heaps.heaps) for score, doc in heap]
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                  ["item_id", "doc_id", "score"])

    found = (docs.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")
             .withColumn("part", F.spark_partition_id() % 1000))
    # Merged in two steps, so that no task sees the heaps of all others for one item.
    return best(best(found, k, "item_id", "part"), k, "item_id").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", query_col: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A shared term counts more the fewer documents hold it and the more often it stands in a
    short document; terms that an item repeats count as often. All arithmetic but the
    logarithm in a term's weight is on whole numbers, so results are the same everywhere.
    Equal scores go by document id. Items are indexed in blocks of ``block_terms`` terms,
    and every block reads all documents.

    Null and empty texts have no terms: such documents are never found, such items find
    nothing. Documents without an id are left out. A document row that occurs twice is
    found twice; an item row counts once, and an item with several texts has the terms of
    all of them. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .where("doc_id IS NOT NULL"))
    results = [spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")]
    for block in item_blocks(items, item_col, query_col, block_terms):
        index = spark.sparkContext.broadcast(block)
        results.append(cut_lineage(search_block(docs, index, k)))
        index.unpersist()
    return reduce(DataFrame.unionAll, results)
