"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

Vectors are dealt to shards of bounded size by the part of the space they lie in. Each
shard gets a neighbour graph: rough first lists from random cuts of the space, then rounds
in which a Spark join brings every vector the neighbours of its neighbours and it keeps the
best. A query goes to the shards whose parts fit it best. It walks their graphs from its
best entry points, always to the best vertex not yet visited, and the answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.iterate import cut_lineage

SHARD = 32_000
MAX_CELLS = 1024  # parts of the space; with more vectors a part has several shards
CELL_SAMPLE = 16  # vectors for each part that the parts are found from
GRAPH = "shard string, node bigint, near array<bigint>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _lists(rows: np.ndarray, fill: int = -1) -> pa.Array:
    """Rows of ids as lists without the fill value."""
    keep = rows != fill
    offsets = np.concatenate([[0], np.cumsum(keep.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows[keep].astype(np.int64)))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best distinct ids of every row, -1 where there are fewer."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    scores = np.where(np.concatenate([np.zeros((len(ids), 1), bool), ids[:, 1:] == ids[:, :-1]], 1) | (ids < 0),
                      -np.inf, scores)
    top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.where(np.take_along_axis(scores, top, 1) > -np.inf, np.take_along_axis(ids, top, 1), -1)


def find_centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``cells`` parts of the space, moved a few times to the mean of the sample vectors nearest to them."""
    centres = sample[:cells].astype(np.float32)
    for _ in range(rounds):
        near = np.argmax(sample @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for c in np.unique(near):
            centres[c] = sample[near == c].mean(axis=0)
    return centres


def with_cells(df: DataFrame, centres: dict[int, np.ndarray], count: int = 1, by_product: bool = False) -> DataFrame:
    """Rows with a ``vector``, once for each of the ``count`` cells of the vector's ``width`` that are nearest to it.

    ``by_product`` takes the cells with the largest inner product instead. Widths without
    centres have one cell.
    """
    sent = df.sparkSession.sparkContext.broadcast(centres)

    def run(batches):
        for batch in batches:
            vectors, cells = batch["vector"], [[0]] * batch.num_rows
            widths = vectors.value_lengths().to_numpy()
            for width in np.unique(widths):
                own = sent.value.get(int(width))
                if own is not None:
                    rows = np.flatnonzero(widths == width)
                    fit = _matrix(pa.chunked_array([vectors.take(pa.array(rows))])) @ own.T
                    fit = fit if by_product else fit - (own ** 2).sum(axis=1) / 2
                    for row, best in zip(rows, np.argsort(-fit, axis=1, kind="stable")[:, :count].tolist(), strict=True):
                        cells[row] = best
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    schema = ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
    return (df.mapInArrow(run, f"{schema}, cells array<int>")
            .select(*df.columns, F.size("vector").alias("width"), F.explode("cells").alias("cell")))


def deal(nodes: DataFrame, queries: DataFrame, shard_size: int, probes: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` and ``queries`` by ``shard``: every node in one, every query in those of its ``probes`` best cells.

    Only vectors of equal width share a shard. The driver gets ``CELL_SAMPLE`` vectors for
    each cell, and one row for each width.
    """
    counts = {r.w: r["count"] for r in nodes.groupBy(F.size("vector").alias("w")).count().collect()}
    cells = {w: min(MAX_CELLS, -(-n // shard_size)) for w, n in counts.items() if n > shard_size}
    centres = {}
    for width, n in cells.items():
        sample = (nodes.where(F.size("vector") == width).orderBy(F.xxhash64("node"), "node").limit(n * CELL_SAMPLE)
                  .select("vector").toArrow())
        centres[width] = find_centres(_matrix(sample["vector"]), n)
    placed = cut_lineage(with_cells(nodes, centres))
    key = ["width", "cell"]
    # At most one row for each cell.
    parts = cut_lineage(placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / shard_size).cast("int").alias("parts")))
    shard = F.concat_ws(".", *key, "part").alias("shard")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    asked = with_cells(queries, centres, probes, by_product=True).join(F.broadcast(parts), key)
    return (placed.join(F.broadcast(parts), key).withColumn("part", part).select(shard, *nodes.columns),
            asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(shard, *queries.columns))


def first_lists(vectors: np.ndarray, k: int, cuts: int = 8, chunk: int = 64) -> np.ndarray:
    """Rough neighbour lists (positions): the best within chunks of vectors on the same side of random planes."""
    n, width = vectors.shape
    rng = np.random.default_rng(7)
    best = np.full((n, k), -1)
    for _ in range(cuts):
        sides = vectors @ rng.standard_normal((width, 12)).astype(vectors.dtype) > 0
        order = np.lexsort([rng.random(n), *sides.T])
        order = np.concatenate([order, order[:-n % chunk]]) if n > chunk else order
        groups = order.reshape(-1, min(n, chunk))
        block = vectors[groups]
        scores = block @ block.transpose(0, 2, 1)
        scores[:, np.arange(groups.shape[1]), np.arange(groups.shape[1])] = -np.inf
        top = np.argsort(-scores, axis=2)[:, :, :k]
        found = np.full((n, k), -1)
        found[groups.ravel(), :top.shape[2]] = np.take_along_axis(groups[:, None, :], top, 2).reshape(
            groups.size, -1)
        both = np.concatenate([best, found], 1)
        both = np.where(both == np.arange(n)[:, None], -1, both)
        best = _best(both, np.einsum("nd,nkd->nk", vectors, vectors[both]), k)
    return best


def improved(nodes: np.ndarray, vectors: np.ndarray, owner: np.ndarray, counts: np.ndarray,
             offered: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the nodes ``offered`` to each owner. All arguments use node ids."""
    pair = np.unique(np.stack([np.repeat(owner, counts), offered]), axis=1)
    pair = np.searchsorted(nodes, pair[:, pair[0] != pair[1]])
    scores = np.concatenate([np.einsum("nd,nd->n", vectors[a], vectors[b]) for a, b in (
        pair[:, i:i + 200_000] for i in range(0, pair.shape[1], 200_000))] or [np.zeros(0)])
    order = np.lexsort([-scores, pair[0]])
    a, b = pair[:, order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    keep = place < k
    who = np.unique(a)
    out = np.full((len(who), k), -1)
    out[np.searchsorted(who, a[keep]), place[keep]] = nodes[b[keep]]
    return nodes[who], out


def adjacency(graph: DataFrame, k: int) -> DataFrame:
    """Neighbours in both directions; of the nodes that list a popular one, ``k`` chosen by hash."""
    out = graph.select("shard", "node", F.explode("near").alias("to"))
    order = Window.partitionBy("shard", "node").orderBy(F.xxhash64("to", "node"))
    back = (out.select("shard", F.col("to").alias("node"), F.col("node").alias("to"))
            .withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).drop("r"))
    return out.union(back).groupBy("shard", "node").agg(F.collect_set("to").alias("near"))


def build_graph(vectors: DataFrame, k: int = 20, rounds: int = 3, pieces: int = 4) -> DataFrame:
    """NN-descent graph of ``vectors`` (``shard``, ``node``, ``vector``): every node with about ``k`` to 2 ``k`` others."""
    def start(rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_numpy()
        found = first_lists(_matrix(rows["vector"]), k)
        return pa.table([rows["shard"], rows["node"], _lists(np.where(found < 0, -1, nodes[found]))],
                        ["shard", "node", "near"])

    def descend(rows: pa.Table, offers: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        near = offers["near"].combine_chunks()
        who, found = improved(rows["node"].to_numpy(), _matrix(rows["vector"]), offers["node"].to_numpy(),
                              near.value_lengths().to_numpy(), near.flatten().to_numpy(), k)
        shard = pa.array([rows["shard"][0].as_py()] * len(who), pa.string())
        return pa.table([shard, pa.array(who), _lists(found)], ["shard", "node", "near"])

    graph = cut_lineage(vectors.groupBy("shard").applyInArrow(start, GRAPH))
    everywhere = vectors.withColumn("piece", F.explode(F.array(*map(F.lit, range(pieces)))))
    for _ in range(rounds):
        links = cut_lineage(adjacency(graph, k // 2))
        beyond = links.select("shard", F.col("node").alias("to"), F.col("near").alias("next"))
        offers = (links.select("shard", "node", F.explode("near").alias("to")).join(beyond, ["shard", "to"])
                  .select("shard", "node", F.array_append("next", F.col("to")).alias("near"))
                  .withColumn("piece", F.pmod(F.xxhash64("node"), F.lit(pieces)).cast("int")))
        graph = cut_lineage(everywhere.groupBy("shard", "piece").cogroup(offers.groupBy("shard", "piece"))
                            .applyInArrow(descend, GRAPH))
    return cut_lineage(adjacency(graph, k))


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int,
         step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search of many queries at once: positions and scores of the best ``beam`` vectors.

    ``links`` lists each vector's neighbours, filled with -1, and ``entries`` each query's
    first vertices. Every turn visits the best ``step`` unvisited vertices of each query
    until its whole beam is visited.
    """
    n, m = len(vectors), len(queries)
    seen = np.zeros((m, n + 1), bool)
    seen[:, n] = True
    row = np.arange(m)[:, None]
    ids = np.full((m, beam), n)
    scores = np.full((m, beam), -np.inf, np.float32)
    done = np.ones((m, beam), bool)
    fresh = entries
    while True:
        fresh = np.where(fresh < 0, n, fresh)
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = n
        fresh[seen[row, fresh]] = n
        seen[row, fresh] = True
        value = np.einsum("qd,qkd->qk", queries, vectors[np.minimum(fresh, n - 1)])
        value[fresh == n] = -np.inf
        ids, scores = np.concatenate([ids, fresh], 1), np.concatenate([scores, value], 1)
        done = np.concatenate([done, fresh == n], 1)
        top = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        ids, scores, done = (np.take_along_axis(x, top, 1) for x in (ids, scores, done))
        if done.all():
            return ids, scores
        chosen = np.argsort(done, axis=1, kind="stable")[:, :step]  # unvisited first, best first
        open_ = ~np.take_along_axis(done, chosen, 1)
        np.put_along_axis(done, chosen, True, 1)
        at = np.take_along_axis(ids, chosen, 1)
        fresh = np.where(open_[:, :, None], links[np.minimum(at, n - 1)], -1).reshape(m, -1)


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 256,
           entry_share: int = 8, block: int = 1024) -> DataFrame:
    """(``query_id``, ``node``, ``score``): the ``k`` best nodes of each shard for the queries that go there.

    ``queries`` has ``shard``, ``query_id``, ``own`` (the node that holds the query's vector)
    and ``vector``. One vector in ``entry_share`` of a shard is a possible entry point; each
    query starts at the nearest of them and at its own node. A shard is sent out once for
    every ``block`` of its queries.
    """
    # One row for each shard.
    blocks = F.broadcast(queries.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")))
    stored = (vectors.join(graph, ["shard", "node"], "left").join(blocks, "shard")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    asked = (queries.join(blocks, "shard")
             .withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int")).drop("blocks"))

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        nodes, data = rows["node"].to_numpy(), _matrix(rows["vector"])
        near = rows["near"].combine_chunks()
        counts = near.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        links = np.full((len(nodes), max(1, counts.max())), -1)
        links[np.arange(links.shape[1]) < counts[:, None]] = np.searchsorted(nodes, near.flatten().to_numpy())
        entry = np.random.default_rng(11).permutation(len(nodes))[:max(64, len(nodes) // entry_share)]
        out = []
        for i in range(0, asked.num_rows, 128):
            part = asked.slice(i, 128)
            wanted = _matrix(part["vector"])
            first = entry[np.argsort(-(wanted @ data[entry].T), axis=1)[:, :32]]
            own = part["own"].to_numpy()
            at = np.minimum(np.searchsorted(nodes, own), len(nodes) - 1)
            found, score = walk(data, links, wanted, np.column_stack([first, np.where(nodes[at] == own, at, -1)]), beam)
            # The walk compares in single precision; the best are scored again in double.
            found, ok = found[:, :k + 8], score[:, :k + 8] > -np.inf
            q, j = np.nonzero(ok)
            exact = np.einsum("nd,nd->n", wanted[q].astype(float), data[found[q, j]].astype(float))
            out.append(pa.table([part["query_id"].to_numpy()[q], nodes[found[q, j]], exact],
                                ["query_id", "node", "score"]))
        return pa.concat_tables(out) if out else pa.table(
            [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())],
            ["query_id", "node", "score"])

    return (stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
            .applyInArrow(answer, "query_id bigint, node bigint, score double"))


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 20, shard_size: int = SHARD, probes: int = 8) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (``query_id``, ``rank``, ``vec_id``, ``score``).

    ``queries`` are rows of ``vectors``. The query's own row is no answer, nor are vectors of
    another width; ties go to the smaller id. Vectors that are null, zero, or hold null or
    non-finite values take no part. Equal vectors are one node of the graph, of which at
    most ``k + 1`` ids can ever be answers. A query searches the ``probes`` parts of the space
    that fit it best, of about ``shard_size`` vectors each.
    """
    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<float>")
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(good & F.exists(v, lambda x: x != 0))
                .select(F.col(id_col).cast("bigint").alias("vec_id"), v.alias("vector")).distinct())

    same = Window.partitionBy("vector").orderBy("vec_id")
    copies = cut_lineage(clean(vectors).withColumn("r", F.row_number().over(same))
                         .where(F.col("r") <= k + 1).withColumn("node", F.first("vec_id").over(same)))
    nodes = copies.where("r = 1").select("node", "vector")
    asked = (clean(queries).withColumnRenamed("vec_id", "query_id")
             .join(nodes.select("vector", F.col("node").alias("own")), "vector").select("query_id", "own", "vector"))
    placed, asked = map(cut_lineage, deal(nodes, asked, shard_size, probes))
    found = search(build_graph(placed), placed, asked, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.join(copies.select("node", "vec_id"), "node").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
