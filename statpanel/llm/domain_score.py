"""How much a text resembles a target domain: cross-entropy difference.

Two word-pair models of the same form, one of the target texts and one of all
texts, share one vocabulary. A text's score is the mean over its words of the
target model's loss minus the background model's loss; the lower it is, the more
the text looks like the target.

No text is scored by models that have seen it: a hash of the text puts it and its
copies into one of two halves, and each half is scored by the counts of the other.

The loss of a word w after v is -log((n(v w) + PRIOR p(w)) / (n(v) + PRIOR)) with
p(w) = (n(w) + 1) / (words + distinct words + 1); a text's first word has p(w).

Texts are dealt into slices by a hash. A slice sends its items, which are words and
pairs, to buckets by their value. A bucket adds up the counts of all slices and sends
back to each how often the other half has its items, in the order in which the slice
sent them. So an item is shuffled once per slice, however often its texts have it,
and the way back takes counts alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statpanel.llm.steps import finished
from statpanel.llm.words import Words, coefficients, find_words, mix, word_hashes

COMMON = 1 << 22  # bytes of text whose items are counted and looked up in common, as one slice
BUCKET_SLICES = 4  # slices' worth of items in a bucket
PRIOR = 20.0  # weight of the single-word model against counted pairs
TOTALS = ("target_0", "background_0", "target_1", "background_1", "distinct")  # words by half and model, and distinct ones
BLOCKS = "slice long, bucket long, size long, counts binary"


def _items(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words (even) and then of all pairs within texts (odd), and the places of the pairs' second words."""
    hashes, text = word_hashes(words), words.text_of_word()
    second = np.flatnonzero(text[1:] == text[:-1]) + 1
    before, after = coefficients(2, seed=2)
    pairs = mix(hashes[second - 1] * before + hashes[second] * after)
    return np.concatenate([hashes & ~np.uint64(1), pairs | np.uint64(1)]), second


def _pack(numbers: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, compressed byte by byte, as most of their high bytes are zero."""
    return pa.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, rows: int, size: int) -> np.ndarray:
    """The ``rows`` rows of ``size`` numbers that were packed."""
    planes = np.frombuffer(pa.decompress(packed, rows * size * 8, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(rows, size)


def _unpack_all(blocks: pa.Table, rows: int) -> np.ndarray:
    """The rows of several blocks, one block after the other."""
    packed = zip(blocks.column("counts").to_pylist(), blocks.column("size").to_pylist(), strict=True)
    return np.concatenate([np.zeros((rows, 0), dtype=np.int64), *[_unpack(counts, rows, size) for counts, size in packed]], axis=1)


def _count_slice(buckets: int):
    """A slice's items by bucket, in ascending order, with their counts outside and inside the target."""

    def blocks(key: tuple[pa.Scalar, ...], texts: pa.Table, target: pa.Table) -> pa.Table:
        words = find_words(texts.column("text").combine_chunks(), lower=True)
        items, second = _items(words)
        items, place = np.unique(items, return_inverse=True)
        known = pc.is_in(texts.column("id"), value_set=target.column("id").combine_chunks(), skip_nulls=True)
        inside = pc.or_(texts.column("in_target"), known).to_numpy()[words.text_of_word()]
        kinds = np.concatenate([inside, inside[second]])
        counts = np.bincount(place * 2 + kinds, minlength=2 * len(items)).reshape(-1, 2).T
        bucket, starts = np.unique((items >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
        sizes = np.diff(starts, append=len(items))
        # Steps between ascending keys are smaller numbers than the keys.
        packed = [
            _pack(np.stack([np.diff(items[a : a + n].view(np.int64), prepend=0), *counts[:, a : a + n]]))
            for a, n in zip(starts, sizes, strict=True)
        ]
        number = np.full(len(bucket), key[0].as_py())
        return pa.table([number, bucket.astype(np.int64), sizes, pa.array(packed, pa.binary())], ["slice", "bucket", "size", "counts"])

    return blocks


def _count_bucket(blocks: pa.Table) -> pa.Table:
    """How often the other half has each slice's items, inside the target and in all; the first row has the words in all."""
    number, sizes = blocks.column("slice").to_numpy(), blocks.column("size").to_numpy()
    steps, outside, inside = _unpack_all(blocks, 3)
    ends = np.cumsum(sizes)
    parts = [slice(end - size, end) for end, size in zip(ends, sizes, strict=True)]
    items, place = np.unique(np.concatenate([np.cumsum(steps[part]) for part in parts]), return_inverse=True)
    place = place * 2 + np.repeat(number & 1, sizes)
    counts = np.stack([np.bincount(place, n, 2 * len(items)) for n in (inside, inside + outside)]).astype(np.int64)
    other = counts[:, place ^ 1]
    words = items & 1 == 0
    totals = [*counts.reshape(2, -1, 2)[:, words].sum(axis=1).T.ravel(), words.sum()]
    first = np.arange(len(number)) == 0
    packed = pa.array([_pack(other[:, part]) for part in parts], pa.binary())
    return pa.table(
        [number, blocks.column("bucket"), sizes, packed, *[first * total for total in totals]],
        ["slice", "bucket", "size", "counts", *TOTALS],
    )


def _score_slice(sizes: np.ndarray):
    """Number of words and mean losses of a slice's texts, by the counts that its items have in the other half."""

    def scores(texts: pa.Table, blocks: pa.Table) -> pa.Table:
        words = find_words(texts.column("text").combine_chunks(), lower=True)
        text, n_words = words.text_of_word(), np.diff(words.offsets)
        items, second = _items(words)
        _, place = np.unique(items, return_inverse=True)
        counts = _unpack_all(blocks.sort_by("bucket"), 2)[:, place]
        losses = []
        for found, size in zip(counts, sizes[texts.column("slice")[0].as_py() & 1], strict=True):
            single, pairs = np.split(found, [len(text)])
            p = (single + 1) / size
            p[second] = (pairs + PRIOR * p[second]) / (single[second - 1] + PRIOR)
            sums = np.bincount(text, -np.log(p), len(n_words))
            losses.append(pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0))
        return pa.table([texts.column("id"), n_words, *losses], ["id", "n_words", "target_loss", "background_loss"])

    return scores


def score_domain(docs: DataFrame, in_target: Column | DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``target_loss``, ``background_loss`` and ``score``.

    ``in_target`` is true for the texts of the target domain; null counts as
    false. It may also be a table with their ids in ``id_column``, which saves a
    join with the texts; rows with equal ids are then worked on together, so they
    should be few. Losses are means per word in nats; ``score`` is their difference.
    A text without words has null losses and score. Equal texts get equal scores. A
    target without texts is allowed, and an empty table gives an empty result.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    size = finished(docs.select(F.sum(F.octet_length(text_column)))).first()[0] or 0
    slices = size // (2 * COMMON) + 1  # in each half
    by_id = isinstance(in_target, DataFrame)
    place = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(slices)) * 2
    number = place(id_column) if by_id else place(id_column, text_column)
    half = F.xxhash64(text_column).bitwiseAND(1)
    texts = [(number + half).alias("slice"), F.col(id_column).alias("id"), F.col(text_column).alias("text")]

    inside = F.lit(False) if by_id else F.coalesce(in_target, F.lit(False))
    ids = (in_target if by_id else docs.where("false")).select(F.col(id_column).cast(kind).alias(id_column))
    ids = ids.select(F.explode(F.array(place(id_column), place(id_column) + 1)).alias("slice"), F.col(id_column).alias("id"))
    counted = docs.select(*texts, inside.alias("in_target")).groupBy("slice").cogroup(ids.groupBy("slice")).applyInArrow(
        _count_slice(2 * slices // BUCKET_SLICES + 1), BLOCKS
    )
    found = finished(counted.groupBy("bucket").applyInArrow(_count_bucket, ", ".join([BLOCKS, *[f"{c} long" for c in TOTALS]])))
    *totals, distinct = found.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in TOTALS]).first()
    # The half that a text lies in is scored by the counts of the other one.
    sizes = np.array(totals, dtype=float).reshape(2, 2)[::-1] + distinct + 1

    blocks = found.drop(*TOTALS).groupBy("slice")
    scored = docs.select(*texts).groupBy("slice").cogroup(blocks).applyInArrow(
        _score_slice(sizes), f"id {kind}, n_words long, target_loss double, background_loss double"
    )
    score = (F.col("target_loss") - F.col("background_loss")).alias("score")
    return scored.select(F.col("id").alias(id_column), "n_words", "target_loss", "background_loss", score)
