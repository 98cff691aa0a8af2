"""Hard negatives: rows of another label that score a little lower than an anchor's positives.

Anchors and rows meet in blocks of bounded size, each a matrix product, first to
find the positives and then the rows that can fall into their score windows. A
block passes on no more than the few best of each, so an anchor's candidates
grow with the number of blocks, not with the rows. Their scores are sorted by
the shuffle: partitioned by anchor and sorted by (anchor, descending score, id),
they are read as a stream in which a positive opens a window and the negatives
after it are emitted, without ever holding the rows of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.llm.vectors import as_matrix, inner_products, whole_vectors
from statpanel.session import checkpoint_root

BLOCK_ROWS = 1 << 14
ANCHORS_AT_ONCE = 128
LOWEST = np.iinfo(np.int64).min
PAIRS = "anchor_id long, other_id long, score long"
RESULTS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``n`` highest allowed scores of each row; of equal ones the first columns."""
    if scores.shape[1] > n:
        scores = np.where(allowed, scores, LOWEST)
        allowed = allowed & (scores >= np.partition(scores, -n, axis=1)[:, -n, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[first], column[first]


def _percent(score, n: int):
    """floor(n * score / 100), without leaving 64 bits."""
    return n * (score // 100) + n * (score % 100) // 100


def _meet(anchors: DataFrame, rows: DataFrame, choose: Callable) -> DataFrame:
    """Candidate pairs from every block of anchors with every block of rows: anchor_id, other_id, score.

    ``choose`` gets some anchors, their scores with all rows of a block, and
    whether labels are equal; it returns the places (row, column) to keep.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    high = max(1, -(-anchors.count() // BLOCK_ROWS))
    wide = max(4 * tasks, -(-rows.count() // BLOCK_ROWS))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        # Anchors are rows too, so both sides get columns of their own.
        columns = [F.col(c).alias(c) for c in table.columns]
        return table.select(*columns, block.alias(own)).withColumn(other, each).repartition(tasks, "high", "wide")

    def pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), dtype=np.int64)]
        if len(left) and len(right):
            right = right.sort_by("vec_id")
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (left, right))
            ids, labels, matrix = right["vec_id"].to_numpy(), right["label"].to_numpy(), as_matrix(right["vector"], width)
            for k in range(0, len(left), ANCHORS_AT_ONCE):
                some = left.slice(k, ANCHORS_AT_ONCE)
                own = some["vec_id"].to_numpy()
                scores = inner_products(as_matrix(some["vector"], width), matrix)
                same = some["label"].to_numpy()[:, None] == labels
                row, column = choose(some, scores, same, own[:, None] == ids)
                found.append(np.stack([own[row], ids[column], scores[row, column]]))
        return pa.table(dict(zip(("anchor_id", "other_id", "score"), np.concatenate(found, axis=1), strict=True)))

    left = dealt(anchors, "high", high, "wide", wide).groupBy("high", "wide")
    right = dealt(rows, "wide", wide, "high", high).groupBy("high", "wide")
    return left.cogroup(right).applyInArrow(pairs, PAIRS)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The best rows of another label in a score window below each positive of each anchor.

    ``table`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    its columns. A score is the inner product of floor(scale * component). An
    anchor's positives are the ``positives`` best other rows of its label. Each
    gets its ``negatives`` best rows that score from ``window[0]`` to ``window[1]``
    percent of it. Equal scores are ordered by vec_id. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Rows without an id or a label and those that :func:`whole_vectors` leaves out
    take no part. Of rows that share an id only the smallest does, by label and
    then vector. A shorter vector counts as if it ended in zeros.
    """
    checkpoint_root(table.sparkSession)
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = table.where("vec_id is not null and label is not null").select(
        "vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    whole = whole_vectors(known, scale, ("vec_id", "label", "is_anchor"))
    least = F.min(F.struct("label", "vector", "is_anchor")).alias("row")
    rows = whole.groupBy("vec_id").agg(least).select("vec_id", "row.*").checkpoint()
    anchors = rows.where("is_anchor")
    low, high = window

    def same_label(some: pa.Table, scores: np.ndarray, same: np.ndarray, itself: np.ndarray):
        return _best(scores, same & ~itself, positives)

    def in_a_window(some: pa.Table, scores: np.ndarray, same: np.ndarray, itself: np.ndarray):
        places = []
        for score in as_matrix(some["scores"], positives).T[:, :, None]:
            inside = (scores >= -_percent(-score, low)) & (scores <= _percent(score, high))
            row, column = _best(scores, inside & ~same, negatives)
            places.append(row * scores.shape[1] + column)
        return np.divmod(np.unique(np.concatenate(places)), scores.shape[1])

    best_first = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "other_id")
    ranked = _meet(anchors, rows, same_label).withColumn("place", F.row_number().over(best_first))
    chosen = ranked.where(F.col("place") <= positives).drop("place").checkpoint()
    known_scores = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores"))
    others = _meet(anchors.join(known_scores, "vec_id"), rows, in_a_window)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, opened = None, []
        for batch in batches:
            out = []
            for anchor, other, score, negative in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != current:
                    current, opened = anchor, []
                if not negative:
                    opened.append([other, score, 0])
                    continue
                for one in opened:
                    positive, most, rank = one
                    if rank < negatives and -_percent(-most, low) <= score <= _percent(most, high):
                        one[2] += 1
                        out.append((anchor, positive, one[2], other, most, score))
            columns = zip(*out, strict=True) if out else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in RESULTS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    # Positives come before negatives of the same score, so that their windows are open by then.
    scored = chosen.withColumn("negative", F.lit(False)).union(others.withColumn("negative", F.lit(True)))
    order = ("anchor_id", F.col("score").desc(), "negative", "other_id")
    return scored.repartition(tasks, "anchor_id").sortWithinPartitions(*order).mapInArrow(stream, RESULTS)
