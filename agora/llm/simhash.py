"""SimHash near-dedup: fingerprints linked through BK-trees.

A BK-tree keeps each fingerprint below a parent, keyed by their Hamming distance. A
search within a radius follows only edges whose distance differs from the query's by at
most the radius. One tree over a whole corpus would be unbounded and, at 64 bits, barely
selective, so fingerprints are dealt to shards first: of six blocks of bits, four changed
bits leave two blocks untouched, and fingerprints that agree in any two blocks share a
shard. Each shard has a small tree of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.components import components
from agora.llm.words import map_columns
from agora.operators.iterate import cut_lineage

BITS = 64


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash: a bit is set if over half of the shingles' hashes have it set.

    ASCII letters count as lower case. Shingles are ``shingle`` consecutive words joined
    by spaces, repeats included; a shorter text is one shingle and a blank one is zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
        starts[:n].tolist(), ends[-n:].tolist(), strict=True)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for k in range(0, n, 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(``doc_id``, ``bits``) with the fingerprint of every text as a signed 64-bit number."""
    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            bits = np.array([fingerprint(t.as_py() or "", shingle) for t in batch[1]], np.uint64)
            return pa.record_batch([batch[0], pa.array(bits.view(np.int64))], ["doc_id", "bits"])
        return step

    return map_columns(docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")), build,
                       "doc_id bigint, bits bigint")


class Tree:
    """BK-tree over fingerprints."""

    def __init__(self) -> None:
        self.bits: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, bits: int, radius: int) -> list[int]:
        """Insert a fingerprint; returns the positions of earlier ones within ``radius``."""
        found = []
        if self.bits:
            todo = [0]
            while todo:
                node = todo.pop()
                distance = (self.bits[node] ^ bits).bit_count()
                if distance <= radius:
                    found.append(node)
                for edge, child in self.children[node].items():
                    if abs(edge - distance) <= radius:
                        todo.append(child)
            node = 0
            while True:
                distance = (self.bits[node] ^ bits).bit_count()
                if distance not in self.children[node]:
                    self.children[node][distance] = len(self.bits)
                    break
                node = self.children[node][distance]
        self.bits.append(bits)
        self.children.append({})
        return found


def shard_links(bits: np.ndarray, nodes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one shard within ``radius``: each node to its group's first."""
    root = list(range(len(bits)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tree = Tree()
    for i, value in enumerate(bits.view(np.uint64).tolist()):
        for j in tree.add(value, radius):
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    return [(int(nodes[i]), int(nodes[top(i)])) for i in range(len(bits)) if top(i) != i]


def link(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) between ids of distinct fingerprints (``node``, ``bits``) within ``radius``.

    Not all pairs are returned, but enough to connect every two that are within the radius.
    """
    blocks = radius + 2
    edges = np.linspace(0, BITS, blocks + 1).astype(int).tolist()
    masks = [sum(((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in pair)
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shards = (prints.select("node", "bits", F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("pair", "key"))
        .groupBy("pair", "key").agg(F.collect_list(F.struct("node", "bits")).alias("members"))
        .where(F.size("members") > 1)
        .select(F.col("members.node").alias("nodes"), F.col("members.bits").alias("bits")))

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            nodes, bits = (c.values.to_numpy() for c in (batch[0], batch[1]))
            offsets = batch[0].offsets.to_numpy()
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                found += shard_links(bits[a:b], nodes[a:b], radius)
            a, b = zip(*found, strict=True) if found else ((), ())
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        return step

    return map_columns(shards, build, "a bigint, b bigint").distinct()


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
           radius: int = 4) -> DataFrame:
    """Near-duplicate group of every document: (``doc_id``, ``fingerprint``, ``component_id``).

    Documents link if their fingerprints differ in at most ``radius`` bits; a group is all
    that is reachable over links and is named by its smallest id. Null, empty and blank
    texts have fingerprint zero and link like any other. Equal fingerprints are joined
    before the search, so exact copies cost one row. Repeated rows stay.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"))
    roots = components(link(distinct, radius))
    named = (distinct.join(roots, "node", "left")
             .select("bits", F.coalesce("root", "node").alias("component_id")))
    return (prints.join(named, "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         radius: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id."""
    later = (groups(docs, id_col, text_col, shingle, radius).where("doc_id <> component_id")
             .select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(later, docs[id_col] == later["_id"], "left_anti")
