"""Exact k-means over blocks of vectors whose clusters keep heaps of bounds.

For each vector the gap between its nearest and second nearest centroid tells how
far centroids can move before its cluster can change. Each cluster of a block
keeps its vectors in a heap by gap, offset by how far centroids had moved when the
vector was last measured. A round adds the latest drift and pops only vectors
whose gap has expired; they are compared with all centroids again, and those that
change cluster update the block's sums. The driver sees one row of sums per
cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.vectors import as_matrix, inner_products, norms, whole_vectors
from statpanel.session import checkpoint_root

BLOCK_ROWS = 1 << 13
CHECKPOINT_EVERY = 5
STATE = "ids binary, missing binary, vectors binary, cluster binary, members binary, gaps binary, sums array<long>"


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to each centroid."""
    return norms(vectors)[:, None] + norms(centroids) - 2 * inner_products(vectors, centroids)


class _Block:
    """Some vectors with their clusters, heaps and sums; the state between two rounds."""

    def __init__(self, vectors: np.ndarray, cluster: np.ndarray, heaps: list[list], sums: np.ndarray):
        self.vectors, self.cluster, self.heaps, self.sums = vectors, cluster, heaps, sums

    @classmethod
    def new(cls, vectors: np.ndarray, k: int) -> _Block:
        """All vectors start in the first heap with an expired gap, counted nowhere."""
        heaps = [[(-np.inf, n) for n in range(len(vectors))]] + [[] for _ in range(k - 1)]
        return cls(vectors, np.full(len(vectors), -1, np.int32), heaps, np.zeros((k, vectors.shape[1] + 1), np.int64))

    def measure(self, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Assign vectors to their nearest centroids, measuring only those whose gap has expired.

        ``drift`` is how far each cluster's gaps have shrunk since the start.
        """
        popped = []
        for heap, moved in zip(self.heaps, drift.tolist(), strict=True):
            while heap and heap[0][0] <= moved:
                popped.append(heappop(heap)[1])
        if not popped:
            return
        found = np.array(popped)
        squares = _distances(self.vectors[found], centroids)
        nearest = squares.argmin(axis=1).astype(np.int32)
        two = np.sqrt(np.sort(squares, axis=1)[:, :2].astype(np.float64))
        gap = two[:, 1] - two[:, 0] if squares.shape[1] > 1 else np.full(len(found), np.inf)
        offset = drift[nearest]
        # A little less than the gap, so that rounding never keeps a vector too long.
        keys = offset + gap - 1e-9 * (1 + two[:, -1] + offset)
        for heap, key, member in zip(nearest.tolist(), keys.tolist(), popped, strict=True):
            heappush(self.heaps[heap], (key, member))
        changed = nearest != self.cluster[found]
        counted = np.column_stack([self.vectors[found], np.ones(len(found), np.int64)])[changed]
        before = self.cluster[found][changed]
        np.subtract.at(self.sums, before[before >= 0], counted[before >= 0])
        np.add.at(self.sums, nearest[changed], counted)
        self.cluster[found] = nearest


def _load(row: dict, k: int) -> _Block:
    cluster = np.frombuffer(row["cluster"], np.int32).copy()
    vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(cluster), -1).astype(np.int64)
    members, gaps = np.frombuffer(row["members"], np.int32), np.frombuffer(row["gaps"], np.float64)
    # Vectors lie in the order of their heaps, one cluster after the other.
    heaps, at = [], 0
    for size in np.bincount(np.maximum(cluster, 0), minlength=k).tolist():
        heaps.append(list(zip(gaps[at : at + size].tolist(), members[at : at + size].tolist(), strict=True)))
        at += size
    return _Block(vectors, cluster, heaps, np.array(row["sums"], np.int64).reshape(k, -1))


def _state(ids: bytes, missing: bytes, block: _Block) -> dict:
    entries = [entry for heap in block.heaps for entry in heap]
    return {
        "ids": ids,
        "missing": missing,
        "vectors": block.vectors.astype(np.int32).tobytes(),
        "cluster": block.cluster.tobytes(),
        "members": np.array([member for _, member in entries], np.int32).tobytes(),
        "gaps": np.array([gap for gap, _ in entries], np.float64).tobytes(),
        "sums": block.sums.ravel().tolist(),
    }


def _table(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    binary = [(name, pa.binary()) for name in ("ids", "missing", "vectors", "cluster", "members", "gaps")]
    yield from pa.Table.from_pylist(rows, pa.schema([*binary, ("sums", pa.list_(pa.int64()))])).to_batches()


def cluster_vectors(table: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """The nearest of ``k`` centroids for each vector, after ``rounds`` rounds of exact integer k-means.

    ``table`` has vec_id and embedding; vectors need ``width`` components, all
    present and finite, and become floor(scale * component). Centroids start as
    the vectors whose ``seed:vec_id`` has the smallest SHA-256. Each round assigns
    every vector to its nearest centroid (ties: the smaller number) and moves
    centroids to the floor of their vectors' mean; a centroid without vectors
    stays. Returns vec_id, cluster, distance (squared), cluster_inertia, inertia
    and centroid_sha256, the digest of the final centroid's components.

    Other vectors are left out (see :func:`whole_vectors`). Repeated rows count
    each time. With fewer than ``k`` vectors there are as many centroids.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = whole_vectors(table, scale, ("vec_id",), width)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = [row.vector for row in whole.orderBy(lot.asc_nulls_last(), "vector").limit(k).select("vector").collect()]
    centroids = np.array(start, np.int64).reshape(len(start), width)
    k = max(1, len(start))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ids = part["vec_id"].fill_null(0).to_numpy().astype(np.int64)
                missing = part["vec_id"].is_null().to_numpy(zero_copy_only=False)
                yield from _table([_state(ids.tobytes(), missing.tobytes(), _Block.new(as_matrix(part["vector"], width), k))])

    def next_state(state: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = _load(row, k)
                    block.measure(centroids, drift)
                    yield from _table([_state(row["ids"], row["missing"], block)])

        return state.mapInArrow(measure, STATE)

    # Spread by id, as a small table would otherwise be one task.
    state = whole.repartition(tasks, "vec_id").mapInArrow(pack, STATE)
    drift, kept = np.zeros(k), None
    for number in range(1, rounds + 1):
        state = next_state(state, centroids, drift)
        state = state.checkpoint() if number % CHECKPOINT_EVERY == 0 else state.persist()
        sums = state.select(F.posexplode("sums").alias("place", "part")).groupBy("place")
        totals = {row.place: int(row.total) for row in sums.agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()}
        if kept is not None:
            kept.unpersist()
        kept = state
        moved = centroids.copy()
        for c in range(len(centroids)):
            *parts, count = [totals.get(c * (width + 1) + i, 0) for i in range(width + 1)]
            if count:
                moved[c] = [part // count for part in parts]
        steps = np.sqrt(norms(moved - centroids).astype(np.float64))
        # A gap shrinks by the cluster's own step and the largest step of any other.
        drift = drift + [step + max(np.delete(steps, c), default=0.0) for c, step in enumerate(steps)] if len(steps) else drift
        centroids = moved
    return _assigned(next_state(state, centroids, drift).checkpoint(), centroids, k)


def _assigned(state: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    """One row per vector from the last round's blocks."""

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _load(row, k)
                away = block.vectors - centroids[block.cluster]
                ids = pa.array(np.frombuffer(row["ids"], np.int64), mask=np.frombuffer(row["missing"], bool))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(block.cluster), pa.array(norms(away))], names=["vec_id", "cluster", "distance"]
                )

    rows = state.mapInArrow(distances, "vec_id long, cluster int, distance long")
    per_cluster = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    totals = {row.cluster: int(row.total) for row in per_cluster}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = F.array(*[F.lit(totals.get(c, 0)).cast("long") for c in range(k)])
    return rows.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(inertia, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(totals.values())).cast("long").alias("inertia"),
        F.get(F.array(*[F.lit(d) for d in digests or [None]]), F.col("cluster")).alias("centroid_sha256"),
    )
