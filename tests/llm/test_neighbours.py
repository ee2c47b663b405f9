"""Nearest neighbours in many small shards against all pairs."""

import numpy as np

from agora.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string"  # the last name clashes with a result


def brute(vectors, query, k):
    own = np.array(vectors[query], float)
    scores = {i: float(own @ np.array(v, float)) for i, v in vectors.items() if i != query and len(v) == len(own)}
    return sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]


def search(spark, vectors, queries, **options):
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    found = {}
    for r in neighbours.nearest(df, df.where(df.vec_id.isin(queries)), **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_recall_when_queries_see_few_of_many_shards(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 16))
    points = centres[rng.integers(0, 40, 4000)] + 0.4 * rng.standard_normal((4000, 16))
    vectors = {i: [float(x) for x in p.astype(np.float32)] for i, p in enumerate(points)}
    queries = list(range(0, 4000, 40))
    found = search(spark, vectors, queries, k=10, shard_size=200, probes=5)
    hits = sum(len({i for i, _ in brute(vectors, q, 10)} & {i for i, _ in found[q]}) for q in queries)
    assert hits >= 0.9 * 10 * len(queries)


def test_every_width_is_searched(spark):
    rng = np.random.default_rng(8)
    vectors = {i: [float(x) for x in rng.integers(-4, 5, 3 + i % 3)] for i in range(90)}
    vectors = {i: v if any(v) else [1.0] * len(v) for i, v in vectors.items()} | {200: [1.0] * 9}
    found = search(spark, vectors, [0, 1, 2, 31, 200], k=5)
    assert found == {q: brute(vectors, q, 5) for q in (0, 1, 2, 31)}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(empty, empty).collect() == []
