"""Nearest vectors by inner product over robust-pruned graphs.

Vectors are divided into shards of bounded size.  In each shard every vector
searches the graph greedily for neighbours and keeps a diverse few: one that
lies closer to an edge already kept than to the vector itself is dropped, with
some slack.  A query walks each shard's graph with a beam and the best of all
shards are ranked.  Inner products become distances by one more component that
gives all vectors of a shard the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from basalt.session import checkpoint_dir

SHARD_ROWS = 16_384
QUERY_ROWS = 50_000
DEGREE, BUILD_BEAM, SEARCH_BEAM, SLACK = 32, 48, 96, 1.2
#: Vectors searched together, and beam entries that each expands at a time.
BLOCK, WIDTH = 1024, 4


def _distances(points: np.ndarray, norms: np.ndarray, queries: np.ndarray, which: np.ndarray) -> np.ndarray:
    return norms[which] - 2 * np.matmul(points[which], queries[:, :, None])[:, :, 0]


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The nearest points found for each query, nearest first, as positions (-1 where there are fewer)."""
    n, rows = len(points), np.arange(len(queries))[:, None]
    norms = np.einsum("nd,nd->n", points, points)
    starts = np.unique(np.linspace(0, n - 1, min(n, beam)).astype(np.int64))
    ids = np.full((len(queries), beam), -1, np.int64)
    ids[:, : len(starts)] = starts
    near = np.full(ids.shape, np.inf, np.float32)
    near[:, : len(starts)] = norms[starts] - 2 * queries @ points[starts].T
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[:, starts] = seen[:, n] = True
    done = ids < 0
    while True:
        order = np.argsort(np.where(done, np.inf, near), axis=1)[:, :WIDTH]
        open_ = ~done[rows, order]
        if not open_.any():
            break
        done[rows, order] = True
        fresh = np.where(open_[:, :, None], graph[ids[rows, order]], n).reshape(len(queries), -1)
        fresh.sort(axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = n
        fresh[seen[rows, fresh]] = n
        seen[rows, fresh] = True
        found = np.where(fresh < n, _distances(points, norms, queries, np.minimum(fresh, n - 1)), np.inf)
        ids = np.concatenate([ids, np.where(fresh < n, fresh, -1)], axis=1)
        near = np.concatenate([near, found.astype(np.float32)], axis=1)
        done = np.concatenate([done, fresh == n], axis=1)
        best = np.argpartition(near, beam, axis=1)[:, :beam]
        ids, near, done = ids[rows, best], near[rows, best], done[rows, best]
    order = np.argsort(near, axis=1)
    return ids[rows, order]


def _prune(points: np.ndarray, owners: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each owner out of its pool (``len(points)`` means none)."""
    n, rows = len(points), np.arange(len(owners))
    pool = np.sort(np.where(pool == owners[:, None], n, pool), axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = n
    vectors = points[np.minimum(pool, n - 1)]
    own = np.where(pool < n, ((vectors - points[owners][:, None]) ** 2).sum(axis=2), np.inf)
    kept = np.full((len(owners), DEGREE), n, np.int64)
    left = own.copy()
    norms = np.einsum("bcd,bcd->bc", vectors, vectors)
    for i in range(DEGREE):
        pick = left.argmin(axis=1)
        valid = np.isfinite(left[rows, pick])
        if not valid.any():
            break
        kept[valid, i] = pool[rows, pick][valid]
        chosen = vectors[rows, pick]
        between = norms + norms[rows, pick][:, None] - 2 * np.matmul(vectors, chosen[:, :, None])[:, :, 0]
        left[SLACK ** 2 * between <= own] = np.inf
        left[rows, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 1) -> np.ndarray:
    """Neighbours of every point: positions, padded with ``len(points)``."""
    n = len(points)
    graph = np.random.default_rng(seed).integers(0, n, (n, DEGREE))
    for _ in range(2):
        out = np.concatenate([_prune(points, own := np.arange(i, min(i + BLOCK, n)), np.concatenate(
            [np.where((found := beam_search(points, graph, points[own], BUILD_BEAM)) < 0, n, found), graph[own]], axis=1))
            for i in range(0, n, BLOCK)])
        # offer every edge to its other end, at most DEGREE to each point in this pass
        source, target = np.repeat(np.arange(n), DEGREE), out.ravel()
        source, target = source[target < n], target[target < n]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((n, DEGREE), n, np.int64)
        back[target[place < DEGREE], place[place < DEGREE]] = source[place < DEGREE]
        graph = np.concatenate([_prune(points, np.arange(i, min(i + BLOCK, n)),
                                       np.concatenate([out[i: i + BLOCK], back[i: i + BLOCK]], axis=1))
                                for i in range(0, n, BLOCK)])
    return graph


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("node", ignore_index=True)
    graph = build_graph(_lengthened(np.stack(rows["vector"].to_numpy()).astype(np.float64)))
    return rows.assign(edges=[x[x < len(rows)].astype(np.int32) for x in graph])


def _search_shard(index: pd.DataFrame, queries: pd.DataFrame, count: int) -> Iterator[pd.DataFrame]:
    if not len(index) or not len(queries):
        return pd.DataFrame({"query": [], "node": [], "score": []})
    index = index.sort_values("node", ignore_index=True)
    vectors = np.stack(index["vector"].to_numpy()).astype(np.float64)
    graph = np.full((len(index), DEGREE), len(index), np.int64)
    for i, edges in enumerate(index["edges"]):
        graph[i, : len(edges)] = edges
    points, nodes, out = _lengthened(vectors), index["node"].to_numpy(), []
    asked, names = np.stack(queries["vector"].to_numpy()).astype(np.float64), queries["query"].to_numpy()
    for i in range(0, len(asked), BLOCK):
        block = asked[i: i + BLOCK]
        found = beam_search(points, graph, np.column_stack([block, np.zeros(len(block))]).astype(np.float32),
                            max(SEARCH_BEAM, 2 * count))[:, : 2 * count]
        scores = np.einsum("qcd,qd->qc", vectors[found], block)
        owner = np.repeat(names[i: i + BLOCK], found.shape[1]).reshape(found.shape)
        real = found >= 0
        out.append(pd.DataFrame({"query": owner[real], "node": nodes[found[real]], "score": scores[real]}))
    return pd.concat(out)


def nearest_by_inner_product(vectors: DataFrame, queries: str, *, key: str = "vec_id", vector: str = "embedding",
                             count: int = 20) -> DataFrame:
    """The ``count`` nearest other rows of each row that meets the condition ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller id.  Vectors that are NULL, empty,
    all zero or hold a NULL or non-finite component take no part, and only
    vectors of the same size are compared.  Equal vectors are one node of the
    graph and all found with it.
    """
    checkpoint_dir(vectors.sparkSession)
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.where(F.col(vector).isNotNull()).where(sound & F.exists(vector, lambda x: x != 0))
            .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.expr(queries).alias("asked")))
    # a list of nearest ids needs no more copies of one vector than this
    copies = (rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
              .where(F.col("copy") <= count + 1))
    nodes = copies.groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids")).checkpoint()
    asked = (rows.where("asked").select("id", "vector").join(nodes.select("vector", "node"), "vector")
             .select("id", F.col("node").alias("query"), "vector").checkpoint())
    shards = max(1, -(-nodes.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    placed = nodes.select("node", "vector", F.size("vector").alias("width"),
                          F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema.fields)
    index = placed.groupBy("width", "shard").applyInPandas(_index_shard, f"{schema}, edges array<int>").checkpoint()
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = (asked.select("query", "vector").dropDuplicates(["query"])
            .select("query", "vector", F.size("vector").alias("width"), F.pmod(F.hash("query"), F.lit(blocks)).alias("block"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")))
    keys = ["width", "shard", "block"]
    found = index.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(
        lambda left, right: _search_shard(left, right, count), "query long, node long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "other")
    near = (found.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("other"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count + 1).drop("rank"))
    final = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return (asked.select("id", "query").join(near, "query").where("id <> other")
            .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= count)
            .select(F.col("id").alias("query_id"), "rank", F.col("other").alias("vec_id"), "score"))
