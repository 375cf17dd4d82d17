"""Approximate nearest neighbours by inner product, with one robust-pruned directed graph for each shard of vectors.

A graph is built in batches: a greedy search from fixed entry points proposes neighbours for each vector, and relaxed
distance pruning keeps those that no kept neighbour already covers, so that edges lead in different directions. A
query walks every shard's graph with a beam of candidates, and the best of all shards are merged. Vectors get one more
component that makes all of a shard equally long, which turns the largest inner product into the smallest distance.
Equal vectors are one point of the graph, since pruning would leave no edges to most of them; a search that finds the
point gives all their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.llm.common import saved
from toxsurv.llm.vectors import vector_matrix

SHARD_ROWS = 4096
DEGREE = 24
BUILD_BEAM = 48
QUERY_BEAM = 128
RELAX = 1.2
ENTRIES = 16
_BATCH = 256


def level_lengths(vectors: np.ndarray) -> np.ndarray:
    """Add the component that makes all rows as long as the longest."""
    squares = (vectors ** 2).sum(1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])


def beam_search(points: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int,
                step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` nearest points found (numbers, -1 for none) and their squared distances.

    ``graph`` holds the neighbours of each point, -1 where it has fewer. Each turn expands the ``step`` nearest
    candidates that are not yet expanded; the search ends when a query's whole beam is expanded.
    """
    count, total = len(queries), len(points)
    every = np.arange(count)[:, None]
    norms = (points ** 2).sum(1)
    seen = np.zeros((count, total + 1), dtype=bool)
    seen[:, total] = True  # stands for "no neighbour"
    found = np.full((count, beam), -1)
    distance = np.full((count, beam), np.inf, np.float32)
    expanded = np.ones((count, beam), dtype=bool)
    fresh = np.broadcast_to(entries, (count, len(entries)))
    while True:
        new = np.where(fresh < 0, total, fresh)
        ordered = np.sort(new, axis=1)
        ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = total  # a point reached twice in one turn
        new = np.where(seen[every, ordered], total, ordered)
        seen[every, new] = True
        valid = new < total
        safe = np.where(valid, new, 0)
        gap = norms[safe] - 2 * np.einsum("qnd,qd->qn", points[safe], queries, optimize=True)
        gap[~valid] = np.inf
        found = np.hstack([found, np.where(valid, new, -1)])
        distance = np.hstack([distance, gap])
        expanded = np.hstack([expanded, ~valid])
        best = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        found, distance, expanded = found[every, best], distance[every, best], expanded[every, best]
        nearest = np.argsort(expanded, axis=1, kind="stable")[:, :step]  # the nearest that wait come first
        waits = ~expanded[every, nearest]
        if not waits.any():
            return found, distance + (queries ** 2).sum(1)[:, None]
        expanded[every, nearest] = True
        fresh = np.where(waits[:, :, None], graph[found[every, nearest]], -1).reshape(count, -1)


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point in ``own`` out of its ``candidates`` (-1 for none).

    The nearest candidate is kept, and those lying much nearer to it than to the point are dropped; then the next.
    """
    rows = np.arange(len(own))
    safe = np.maximum(candidates, 0)
    near = points[safe]
    distance = ((near - points[own][:, None, :]) ** 2).sum(2)
    open_ = np.where((candidates < 0) | (candidates == own[:, None]), np.inf, distance)
    kept = np.full((len(own), degree), -1)
    for k in range(degree):
        best = open_.argmin(1)
        ok = np.isfinite(open_[rows, best])
        if not ok.any():
            break
        kept[ok, k] = candidates[rows, best][ok]
        from_best = ((near - near[rows, best][:, None, :]) ** 2).sum(2)
        open_[RELAX ** 2 * from_best <= distance] = np.inf
        open_[rows, best] = np.inf
        open_[candidates == kept[:, k][:, None]] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each point and the entry points of a search."""
    total = len(points)
    random = np.random.default_rng(total)
    degree = min(degree, max(1, total - 1))
    centre = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    entries = np.unique(np.append(random.choice(total, min(ENTRIES, total), replace=False), centre))
    graph = random.integers(0, total, (total, degree))
    graph[:, degree // 2:] = -1
    order = random.permutation(total)
    for start in range(0, total, _BATCH):
        own = order[start:start + _BATCH]
        found, _ = beam_search(points, graph, entries, points[own], min(beam, total))
        graph[own] = robust_prune(points, own, np.hstack([found, graph[own]]), degree)
        # Edges back: each new neighbour also considers the points that chose it.
        target, source = graph[own].ravel(), np.repeat(own, degree)
        source, target = source[target >= 0], target[target >= 0]
        sort = np.argsort(target, kind="stable")
        source, target = source[sort], target[sort]
        nodes, first, sizes = np.unique(target, return_index=True, return_counts=True)
        for at in range(0, len(nodes), _BATCH):
            part = slice(at, at + _BATCH)
            width = int(sizes[part].max())
            place = first[part][:, None] + np.arange(width)[None, :]
            back = np.where(np.arange(width)[None, :] < sizes[part][:, None], source[np.minimum(place, len(source) - 1)], -1)
            graph[nodes[part]] = robust_prune(points, nodes[part], np.hstack([graph[nodes[part]], back]), degree)
    return graph, entries


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix, rows = vector_matrix(batch.column("vector"))
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id").take(pa.array(rows, pa.int64())), "query": batch.column("query").take(pa.array(rows, pa.int64())),
            "vector": pa.array([v.tobytes() for v in matrix], pa.binary())})


def equal_rows(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers with equal rows side by side, and where each run of equal rows starts."""
    _, first, group = np.unique(points, axis=0, return_index=True, return_inverse=True)
    leader = first[group.ravel()]
    order = np.argsort(leader, kind="stable")
    return order, np.flatnonzero(np.diff(leader[order], prepend=-1))


def _index(group: pa.Table) -> pa.Table:
    """One row that holds a shard: its ids and vectors, where each run of equal vectors starts, graph and entry points."""
    group = group.sort_by("id")
    vectors = np.frombuffer(b"".join(group.column("vector").to_pylist()), np.float64).reshape(group.num_rows, -1)
    points = level_lengths(vectors).astype(np.float32)
    order, starts = equal_rows(points)
    graph, entries = build_graph(points[order[starts]])
    return pa.table({"shard": group.column("shard").slice(0, 1).cast(pa.int32()),
                     "ids": pa.array([group.column("id").to_numpy().astype(np.int64)[order].tobytes()], pa.binary()),
                     "vectors": pa.array([vectors[order].tobytes()], pa.binary()),
                     "starts": pa.array([starts.astype(np.int32).tobytes()], pa.binary()),
                     "graph": pa.array([graph.astype(np.int32).tobytes()], pa.binary()),
                     "entries": pa.array([entries.astype(np.int32).tobytes()], pa.binary())})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries packed into rows of at most 1,024."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            yield pa.RecordBatch.from_pydict({
                "query_ids": pa.array([part.column("id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                "queries": pa.array([b"".join(part.column("vector").to_pylist())], pa.binary())})


def _best(vectors: np.ndarray, ids: np.ndarray, asked: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``rows`` (-1 for none) of each query's ``count`` largest inner products, and these products."""
    score = (vectors[np.maximum(rows, 0)] * asked[:, None, :]).sum(2)
    score[rows < 0] = -np.inf
    best = np.lexsort((ids[np.maximum(rows, 0)], -score), axis=1)[:, :count]
    return best, np.take_along_axis(score, best, 1)


def _search(count: int, beam: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
                queries = np.frombuffer(row["queries"], np.float64).reshape(len(query_ids), -1)
                starts = np.frombuffer(row["starts"], np.int32)
                sizes = np.diff(starts, append=len(ids))
                turn = np.arange(min(sizes.max(), count + 1))
                points = level_lengths(vectors).astype(np.float32)[starts]
                graph = np.frombuffer(row["graph"], np.int32).reshape(len(points), -1)
                entries = np.frombuffer(row["entries"], np.int32)
                for start in range(0, len(queries), _BATCH):
                    asked, own = queries[start:start + _BATCH], query_ids[start:start + _BATCH]
                    target = np.hstack([asked, np.zeros((len(asked), 1))])
                    length = np.linalg.norm(target, axis=1, keepdims=True)
                    found, _ = beam_search(points, graph, entries, (target / length).astype(np.float32) * np.float32(
                        np.sqrt((points[0] ** 2).sum())), min(beam, len(points)))
                    # One more than asked for, as the query itself may be among them.
                    best, _ = _best(vectors, ids, asked, np.where(found < 0, -1, starts[found]), count + 1)
                    found = np.take_along_axis(found, best, 1)[:, :, None]
                    rows = np.where((found >= 0) & (turn < sizes[found]), starts[found] + turn, -1).reshape(len(asked), -1)
                    rows[ids[rows] == own[:, None]] = -1
                    best, score = _best(vectors, ids, asked, rows, count)
                    found = np.take_along_axis(rows, best, 1)
                    good = np.isfinite(score)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": pa.array(np.broadcast_to(own[:, None], good.shape)[good]), "id": pa.array(ids[found[good]]),
                        "score": pa.array(score[good])})
    return run


def nearest_by_inner_product(embeddings: DataFrame, is_query, count: int = 20, beam: int = QUERY_BEAM,
                             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest vectors found for each query row: (query_id, rank, id, score), nearest first.

    ``is_query`` is a condition on ``embeddings``; a query never finds its own id. ``score`` is the inner product in
    double precision, and ties go to the smaller id. Vectors that are null, all zero or hold a null or non-finite
    component take no part, nor do rows without an id; of repeated ids one row counts. Other columns are not read.
    """
    rows = embeddings.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"), F.col(vector_col).alias("vector"))
    usable = saved(rows.mapInArrow(_usable, "id long, query boolean, vector binary").dropDuplicates(["id"]))
    shards = max(1, -(-usable.count() // SHARD_ROWS))
    index = saved(usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).select("shard", "id", "vector")
                  .groupBy("shard").applyInArrow(_index, "shard int, ids binary, vectors binary, starts binary, graph binary, entries binary"))
    asked = usable.where("query").coalesce(max(1, shards // 4)).mapInArrow(_blocks, "query_ids binary, queries binary")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = asked.join(index, "shard").mapInArrow(_search(count, beam), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
