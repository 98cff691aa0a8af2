"""Approximate nearest neighbours through robust-pruned directed graphs.

Vectors are dealt over shards of bounded size, and each shard gets a graph. A
new vector's neighbours are proposed by a greedy search of the graph so far. Of
the proposals the nearest is kept, and those that are clearly nearer to it than
to the new vector are dropped, and so on; this leaves edges in all directions. A
query walks every shard's graph with a beam of the best vectors met, and the
shards' results are merged.

Equal vectors are indexed once, so a vector that fills much of the table does
not crowd a graph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.session import checkpoint_root

SHARD_VECTORS = 4096
QUERIES_AT_ONCE = 512
DEGREE = 32
BEAM = 64
RELAXATION = 1.2  # a proposal goes when an edge's end is this much nearer to it than the new vector is
SALTS = 64
NONE = -1


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` vectors met on the way to each query, nearest first, and their squared distances."""
    n, rows = len(queries), np.arange(len(queries))
    ids = np.full((n, beam), NONE)
    far = np.full((n, beam), np.inf, dtype=np.float32)
    open_ = np.zeros((n, beam), dtype=bool)
    met = np.zeros((n, len(vectors)), dtype=bool)
    ids[:, 0], open_[:, 0], met[:, entry] = entry, True, True
    far[:, 0] = ((queries - vectors[entry]) ** 2).sum(axis=1)
    while len(rows):
        place = open_[rows].argmax(axis=1)  # beams are sorted: the first open one is the nearest
        open_[rows, place] = False
        near = graph[ids[rows, place]]
        new = (near != NONE) & ~met[rows[:, None], near]
        r, c = np.nonzero(new)
        met[rows[r], near[r, c]] = True
        distance = np.full(near.shape, np.inf, dtype=np.float32)
        distance[r, c] = ((vectors[near[r, c]] - queries[rows[r]]) ** 2).sum(axis=1)
        all_far = np.concatenate([far[rows], distance], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[rows] = np.take_along_axis(all_far, order, axis=1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], np.where(new, near, NONE)], axis=1), order, axis=1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], new], axis=1), order, axis=1)
        rows = rows[open_[rows].any(axis=1)]
    return ids, far


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` diverse edges for each node from its proposed neighbours."""
    there = (proposed != NONE) & (proposed != nodes[:, None])
    points = vectors[proposed]
    far = np.where(there, ((points - vectors[nodes][:, None]) ** 2).sum(axis=2), np.inf)
    order = np.argsort(far, axis=1, kind="stable")
    far, proposed = np.take_along_axis(far, order, axis=1), np.take_along_axis(proposed, order, axis=1)
    points = np.take_along_axis(points, order[:, :, None], axis=1)
    norm = (points**2).sum(axis=2)
    between = norm[:, :, None] + norm[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    alive, edges, rows = np.isfinite(far), np.full((len(nodes), degree), NONE), np.arange(len(nodes))
    for k in range(degree):
        best = alive.argmax(axis=1)
        found = alive[rows, best]
        if not found.any():
            break
        edges[found, k] = proposed[rows, best][found]
        alive &= RELAXATION**2 * between[rows, best] > far
        alive[rows, best] = False
    return edges


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of each vector, padded with -1, and the vector at which searches start."""
    n = len(vectors)
    graph = np.full((n, degree), NONE)
    entry = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    done = 1
    while done < n:
        new = order[done : done + min(done, 256)]  # never more than are there already
        near, _ = beam_search(vectors, graph, entry, vectors[new], beam)
        # Vectors inserted together do not meet in the search, so they propose each other as well.
        own = ((vectors[new] ** 2).sum(axis=1)[None, :] - 2 * vectors[new] @ vectors[new].T).argsort(axis=1)[:, : degree // 2]
        graph[new] = robust_prune(vectors, new, np.concatenate([near, new[own]], axis=1), degree)
        start, end = np.repeat(new, degree), graph[new].ravel()
        start, end = start[end != NONE], end[end != NONE]
        _link_back(vectors, graph, end, start)
        done += len(new)
    return graph, entry


def _link_back(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, new: np.ndarray) -> None:
    """Add the edges nodes -> new, pruning where a node would get too many."""
    degree = graph.shape[1]
    lacking = ~(graph[nodes] == new[:, None]).any(axis=1)
    nodes, new = nodes[lacking], new[lacking]
    order = np.argsort(nodes, kind="stable")
    nodes, new = nodes[order], new[order]
    touched, first, counts = np.unique(nodes, return_index=True, return_counts=True)
    place = np.arange(len(nodes)) - np.repeat(first, counts)
    free = (graph[touched] != NONE).sum(axis=1)
    fits = free + counts <= degree
    direct = np.repeat(fits, counts)
    graph[nodes[direct], (np.repeat(free, counts) + place)[direct]] = new[direct]
    wide = np.full((len(touched), int(counts.max(initial=0))), NONE)
    wide[np.repeat(np.arange(len(touched)), counts), place] = new
    full = np.flatnonzero(~fits)
    for k in range(0, len(full), 256):
        part = full[k : k + 256]
        part_width = int(counts[part].max())
        proposed = np.concatenate([graph[touched[part]], wide[part, :part_width]], axis=1)
        graph[touched[part]] = robust_prune(vectors, touched[part], proposed, degree)


def _small(*groups: np.ndarray) -> list[np.ndarray]:
    """The vectors as 32-bit numbers of at most 1, so that squares of very large or small ones stay in range."""
    unit = max(np.abs(g).max(initial=0.0) for g in groups) or 1.0
    return [(g / unit).astype(np.float32) for g in groups]


def _index(table: pa.Table) -> pa.Table:
    values = table.column("vector").combine_chunks()
    vectors = values.flatten().to_numpy().reshape(len(values), -1)
    graph, entry = build_graph(*_small(vectors))
    return pa.table(
        {
            "size": table.column("size")[:1],
            "shard": table.column("shard")[:1],
            "entry": [entry],
            "members": [vectors.tobytes()],
            "edges": [graph.astype(np.int32).tobytes()],
            "ids": [table.column("ids").to_pylist()],
        }
    )


def _search(k: int, beam: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row]
                size = value("size").as_py()
                vectors = np.frombuffer(value("members").as_buffer(), np.float64).reshape(-1, size)
                graph = np.frombuffer(value("edges").as_buffer(), np.int32).reshape(len(vectors), -1)
                asked = value("asked").values
                query_ids = asked.field("id").to_numpy()
                queries = asked.field("vector").flatten().to_numpy().reshape(-1, size)
                members = value("ids").values
                offsets, ids = members.offsets.to_numpy(), members.flatten().to_numpy()
                offsets = offsets - offsets[0]
                members32, queries32 = _small(vectors, queries)
                near, _ = beam_search(members32, graph, value("entry").as_py(), queries32, max(beam, k + 1))
                out = []
                for q, (query, found) in enumerate(zip(queries, near, strict=True)):
                    found = found[found != NONE]
                    score = np.sqrt(((vectors[found] - query) ** 2).sum(axis=1))
                    counts = offsets[found + 1] - offsets[found]
                    each = np.concatenate([ids[offsets[f] : offsets[f + 1]] for f in found])
                    score = np.repeat(score, counts)
                    other = each != query_ids[q]
                    each, score = each[other], score[other]
                    best = np.lexsort((each, score))[:k]
                    out.append((np.full(len(best), query_ids[q]), each[best], score[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "id", "score"]
                )

    return rows


def usable_vector(vector: Column) -> Column:
    """True for vectors that are not null, empty or zero and whose components are all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", beam: int = BEAM
) -> DataFrame:
    """The ``k`` rows of ``table`` found nearest to each row of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the distance in
    double precision; ties go to the smaller id. A row never finds its own id.
    Null ids, vectors that are null, empty, zero or not finite, and rows of
    another length than the query's take no part, and a query with fewer than
    ``k`` candidates finds all of them. Of equal vectors the smallest ``k + 1``
    ids are kept, which no result can exceed.
    """
    checkpoint_root(table.sparkSession)

    def usable(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable_vector(F.col("vector"))).withColumn("size", F.size("vector"))

    # Equal vectors first meet in a part of their rows, so that none gathers in one task.
    rows = usable(table).withColumn("vector", F.transform("vector", lambda x: x + 0.0)).distinct()
    rows = rows.withColumn("same", F.xxhash64("vector")).withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    for parts in (["same", "vector", "salt"], ["same", "vector"]):
        place = F.row_number().over(Window.partitionBy(*parts).orderBy("id"))
        rows = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = rows.groupBy("same", "size", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    shards = F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards")
    sizes = distinct.groupBy("size").agg(shards)
    placed = distinct.join(F.broadcast(sizes), "size").withColumn("shard", F.pmod("same", "shards").cast("int"))
    index = placed.select("size", "shard", "vector", "ids").groupBy("size", "shard").applyInArrow(
        _index, "size int, shard int, entry long, members binary, edges binary, ids array<array<long>>"
    )
    index = index.checkpoint()

    asked = usable(queries).distinct()
    blocks = asked.agg(F.ceil(F.count("*") / QUERIES_AT_ONCE)).first()[0]
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks)))
    packed = asked.groupBy("size", block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
    everywhere = packed.join(F.broadcast(sizes), "size").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    found = index.join(everywhere, ["size", "shard"]).select("size", "entry", "members", "edges", "ids", "asked")
    found = found.mapInArrow(_search(k, beam), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")
