"""Nearest neighbours by largest inner product, over robust-pruned directed graphs.

The vectors are dealt into shards.  Each shard is one graph in which every node
keeps a few edges: greedy searches propose neighbours, and a neighbour is
dropped if a kept one is much closer to it than the node is.  Every query walks
the graph of every shard with a beam, and the shards' answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.plans.strategy import materialize

NEIGHBOURS = 20
# Vectors of a shard and queries of a block, on average.
SHARD_ROWS = 32_768
BLOCK_ROWS = 4096
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 192
RELAXATION = 1.2


def walk(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int
         ) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that greedy walks reach, and their squared distances.

    ``graph`` holds the edges of each node, filled up with -1.
    """
    n = len(queries)
    rows = np.arange(n)
    norms = np.einsum("ij,ij->i", points, points)
    nodes, far = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    done = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, [start, -1]] = True
    nodes[:, 0], far[:, 0] = start, norms[start] - 2 * queries @ points[start]
    while True:
        open_far = np.where(done, np.inf, far)
        best = open_far.argmin(1)
        live = np.flatnonzero(np.isfinite(open_far[rows, best]))
        if not len(live):
            return nodes, far + np.einsum("ij,ij->i", queries, queries)[:, None]
        done[live, best[live]] = True
        edges = graph[nodes[live, best[live]]]
        new = ~seen[live[:, None], edges]
        seen[live[:, None], edges] = True
        reach = norms[edges] - 2 * np.matmul(points[edges], queries[live][:, :, None])[:, :, 0]
        reach[~new] = np.inf
        all_far = np.concatenate([far[live], reach], 1)
        keep = np.argpartition(all_far, beam - 1, 1)[:, :beam]
        far[live] = np.take_along_axis(all_far, keep, 1)
        nodes[live] = np.take_along_axis(np.concatenate([nodes[live], edges], 1), keep, 1)
        done[live] = np.take_along_axis(
            np.concatenate([done[live], np.zeros(edges.shape, bool)], 1), keep, 1)


def prune(points: np.ndarray, of: np.ndarray, nodes: np.ndarray, far: np.ndarray, degree: int,
          relaxation: float) -> np.ndarray:
    """Diverse edges for each node in ``of`` among candidates at squared distances ``far``."""
    rows = np.arange(len(of))
    far = np.where((nodes < 0) | (nodes == of[:, None]), np.inf, far)
    vectors = points[nodes]
    norms = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = norms[:, :, None] + norms[:, None] - 2 * np.matmul(vectors, vectors.swapaxes(1, 2))
    edges, left = np.full((len(of), degree), -1), far.copy()
    for i in range(degree):
        best = left.argmin(1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        edges[some, i] = nodes[rows, best][some]
        left[relaxation**2 * between[rows, best] <= far] = np.inf
        left[rows, best] = np.inf
    return edges


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM,
                relaxation: float = RELAXATION) -> tuple[np.ndarray, int]:
    """(edges, start): insert the points in random order, in batches that grow with the graph."""
    n = len(points)
    graph = np.full((n, degree), -1)
    start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(5).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    at = 1
    while at < n:
        batch = order[at:at + min(max(at // 8, 1), 512)]
        at += len(batch)
        nodes, far = walk(points, graph, start, points[batch], beam)
        graph[batch] = prune(points, batch, nodes, far, degree, relaxation)
        to, source = graph[batch].ravel(), np.repeat(batch, degree)
        order_by = np.argsort(to[to >= 0], kind="stable")
        to, source = to[to >= 0][order_by], source[to >= 0][order_by]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        width = min(int(counts.max(initial=0)), 2 * degree)
        place = np.arange(len(to)) - np.repeat(first, counts)
        back = np.full((len(nodes), width), -1)
        fits = place < width
        back[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        merged = np.concatenate([graph[nodes], back], 1)
        merged = np.take_along_axis(merged, np.argsort(merged < 0, 1, kind="stable"), 1)
        full = (merged >= 0).sum(1) > degree
        graph[nodes[~full]] = merged[~full, :degree]
        for part in np.array_split(np.flatnonzero(full), max(full.sum() // 512, 1)):
            if len(part):
                far = ((points[merged[part]] - points[nodes[part]][:, None]) ** 2).sum(2)
                graph[nodes[part]] = prune(points, nodes[part], merged[part], far, degree,
                                           relaxation)
    return graph, start


def _index(longest: float):
    """Build a shard's graph; a further coordinate makes nearest mean largest inner product."""
    def index(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        points = np.concatenate([vectors, rest[:, None]], 1) / longest
        graph, start = build_graph(points.astype(np.float32))
        ids = rows["ids"].map(len).cumsum().to_numpy()
        return pd.DataFrame({
            "shard": rows["shard"].iloc[:1], "start": start, "n": len(rows),
            "vectors": vectors.tobytes(), "rest": rest.tobytes(),
            "graph": graph.astype(np.int32).tobytes(), "ends": ids.astype(np.int64).tobytes(),
            "ids": np.concatenate(rows["ids"].to_numpy()).astype(np.int64).tobytes()})
    return index


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "block": rows["block"].iloc[:1], "query_ids": rows["query_id"].to_numpy(np.int64).tobytes(),
        "queries": np.stack(rows["vector"].to_numpy()).astype(np.float64).tobytes()})


def _search(k: int, beam: int, longest: float):
    """Walk one shard with one block of queries; score what is found in double precision."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"]).reshape(row["n"], -1)
                points = np.concatenate([vectors, np.frombuffer(row["rest"])[:, None]], 1) / longest
                points = points.astype(np.float32)
                graph = np.frombuffer(row["graph"], np.int32).reshape(row["n"], -1)
                ids, ends = (np.frombuffer(row[c], np.int64) for c in ("ids", "ends"))
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
                wide = np.concatenate([queries / longest, np.zeros((len(queries), 1))], 1)
                for at in range(0, len(queries), 256):
                    nodes, _ = walk(points, graph, row["start"],
                                    wide[at:at + 256].astype(np.float32), beam)
                    out = []
                    for query, vector, found in zip(query_ids[at:at + 256], queries[at:at + 256],
                                                    nodes, strict=True):
                        found = found[found >= 0]
                        scores = (vectors[found] * vector).sum(1)
                        # The last place may be shared; its smallest ids are found below.
                        last = np.partition(-scores, min(k, len(scores) - 1))[min(k, len(scores) - 1)]
                        best = np.flatnonzero(-scores <= last)
                        near = [ids[ends[i - 1] if i else 0:ends[i]] for i in found[best]]
                        scores = np.repeat(scores[best], [len(x) for x in near])
                        near = np.concatenate(near)
                        other = near != query
                        first = np.lexsort((near[other], -scores[other]))[:k]
                        out.append((np.full(len(first), query), near[other][first],
                                    scores[other][first]))
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in
                                           zip(*out, strict=True)], ["query_id", "vec_id", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS,
                       beam: int = SEARCH_BEAM, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that meets ``is_query`` its ``k`` nearest others.

    Nearness is the inner product of the original vectors in double precision,
    largest first, ties to the smaller vec_id.  The search is approximate: a
    wider ``beam`` finds more.  Equal vectors are one node that lists its
    smallest ids, so any number of copies costs no more than a few.  Vectors
    that are null, zero, or hold null or non-finite values take no part; all
    others must have one length.  Other columns are ignored.
    """
    wide = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), wide.alias("vector")).where(
        sound & F.exists("vector", lambda x: x != 0))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = materialize(rows.withColumn("copy", F.row_number().over(copies))
                        .where(F.col("copy") <= k + 1)
                        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = nodes.agg(F.count("*"), F.max(norm)).first()
    shards = max(1, round(n / shard_rows))
    longest = longest or 1.0
    index = materialize(
        nodes.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
        .repartitionById(shards, F.col("shard")).groupBy("shard").applyInPandas(
            _index(longest), "shard int, start int, n int, vectors binary, rest binary, "
                             "graph binary, ends binary, ids binary"))
    queries = rows.where(is_query)
    blocks = max(1, round(queries.count() / BLOCK_ROWS))
    packed = (queries.select(F.col("vec_id").alias("query_id"), "vector",
                             F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
              .groupBy("block").applyInPandas(
                  _pack, "block int, query_ids binary, queries binary"))
    pairs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(
        packed, "block")
    found = pairs.repartitionById(
        shards * blocks, F.col("shard") * blocks + F.col("block")).mapInArrow(
        _search(k, beam, longest), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
