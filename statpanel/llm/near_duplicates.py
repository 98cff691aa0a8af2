"""Groups of near-duplicate texts: an exact Jaccard join through parity sketches.

A text is the set of its distinct five-word shingles. Two texts link when the
sets' Jaccard similarity is at least 3/4, and groups are what links connect.

The sketch of a set deals its shingle hashes over many parts and keeps the XOR
of each part. Two sets' sketches differ in at most as many parts as the sets
differ in shingles, and at similarity 3/4 that is at most a seventh of both
sizes together, so most parts must agree (pigeonhole). How many parts there are
depends on the size band; a set near the upper end of its band is sketched for
the next one too, so any two sets of similar size meet in one band.

1. Parts are counted over all texts. A text with more parts that nobody shares
   than it may differ in has no partner and is done; in most corpora that is
   nearly every text.
2. The others are compared on their rarest parts only. Each first meets the
   most typical text that has the part, which joins a group of copies by one
   link per member, however large the group is.
3. What is still apart and shares a rare part is compared too, if sizes,
   unshared parts and a bit sketch allow a similarity of 3/4 at all. Groups that
   such a pair links are merged as wholes.

Every candidate pair is verified on the full shingle sets. Sets are compared as
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.llm.keys import join_wide, row_key, split_wide
from statpanel.llm.steps import finished
from statpanel.llm.words import Words, coefficients, find_words, list_column, mix, text_slices, word_hashes
from statpanel.operators.graph import link_components

SHINGLE_WORDS = 5
SKETCH_LONGS = 8
PARTS_BEFORE = 8
# log2 of the number of parts for sets of 4**band shingles and more. Sets of less
# than 64 get a part per shingle; from there on there are twice as many parts as
# the band's smallest set has shingles, which leaves each set clearly more filled
# parts than a partner may differ in.
PART_BITS = np.array([20, 20, 20, *range(7, 64, 2)], dtype=np.uint64)


def shingle_sets(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and the texts' offsets in them.

    A text of fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    hashes, text = word_hashes(words), words.text_of_word()
    mixed = np.zeros(len(hashes), dtype=np.uint64)
    for k, factor in enumerate(coefficients(width, seed=1)[: len(hashes)]):
        same = text[k:] == text[: len(text) - k]
        mixed[: len(text) - k] += np.where(same, hashes[k:] * factor, np.uint64(0))
    left = words.offsets[1:][text] - np.arange(len(text))
    keep = (left >= width) | (np.arange(len(text)) == words.offsets[:-1][text])
    mixed, text = mix(mixed[keep]), text[keep]
    order = np.lexsort((mixed, text))
    mixed, text = mixed[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (mixed[1:] != mixed[:-1]) | (text[1:] != text[:-1])
    mixed, text = mixed[new], text[new]
    return mixed, np.searchsorted(text, np.arange(len(words.offsets)))


def sketch_parts(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filled parts of each set's sketch: set index, size band and a key of part number and XOR."""
    sizes = np.diff(offsets)
    own = (np.log2(np.maximum(sizes, 1)).astype(np.int64)) // 2
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    for up in (0, 1):
        band = own + up
        used = (sizes > 0) if not up else (sizes * 4 // 3 >= 4 ** (own + 1)) & (sizes > 0)
        at = used[text]
        part = hashes[at] >> (np.uint64(64) - PART_BITS[band[text[at]]])
        owner, values = text[at], hashes[at]
        if not len(owner):
            continue
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        key = mix(np.bitwise_xor.reduceat(values, first) + mix(part[first] * np.uint64(64) + band[owner[first]].astype(np.uint64)))
        found.append((owner[first], band[owner[first]], key >> np.uint64(12)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _parts_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch, "text"):
            hashes, offsets = shingle_sets(find_words(piece.column("text"), lower=True))
            owner, band, key = sketch_parts(hashes, offsets)
            # A part that several of these texts share is one row already here.
            _, first, holders = np.unique(key, return_index=True, return_counts=True)
            order = np.lexsort((first, owner[first]))
            first, sizes = first[order], np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(piece.column("row").to_numpy()[owner[first]]),
                    pa.array(sizes[owner[first]] * 64 + band[first]),
                    pa.array(key[first].astype(np.int64)),
                    pa.array(holders[order].astype(np.int32)),
                ],
                ["row", "size_band", "part", "holders"],
            )


def _bit_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """512 parity bits per set: each shingle flips one."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bits = np.bincount(text * 512 + (hashes & np.uint64(511)).astype(np.int64), minlength=512 * (len(offsets) - 1)) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _set_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An id for each text's shingle set, the same for equal sets."""
    for batch in batches:
        for piece in text_slices(batch, "text"):
            hashes, offsets = shingle_sets(find_words(piece.column("text"), lower=True))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
            sizes = np.diff(offsets)
            ids = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(ids.astype(np.int64)), pa.array(sizes)], ["row", "set_id", "size"]
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch, "text"):
            hashes, offsets = shingle_sets(find_words(piece.column("text"), lower=True))
            owner, band, key = sketch_parts(hashes, offsets)
            order = np.argsort(owner, kind="stable")
            n = piece.num_rows
            tagged = (key[order].astype(np.int64) << 6) | band[order]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("set_id"),
                    pa.array(np.diff(offsets)),
                    list_column(hashes.astype(np.int64), offsets),
                    list_column(tagged, np.searchsorted(owner[order], np.arange(n + 1))),
                    list_column(_bit_sketches(hashes, offsets), np.arange(n + 1) * SKETCH_LONGS),
                ],
                ["set_id", "size", "shingles", "parts", "bits"],
            )


def _without_partner(texts: DataFrame) -> DataFrame:
    """Rows (row, size) of texts with too many parts of their own to have a near duplicate."""
    # Nearly all parts occur once, so there is nothing to gain from aggregating them before the shuffle.
    parts = texts.mapInArrow(_parts_of_texts, "row long, size_band long, part long, holders int")
    alone = parts.withColumn("holders", F.sum("holders").over(Window.partitionBy("part"))).where("holders = 1")
    size = F.shiftright("size_band", 6)
    # Seen from the upper of two bands, the set is smaller than the band; from the lower one, it is near its end.
    start = F.pow(F.lit(4), F.col("size_band") % 64)
    bands = F.when((size < start) | (F.floor(size * 4 / 3) >= 4 * start), 2).otherwise(1)
    per_band = alone.groupBy("row", "size_band").agg(F.count("*").alias("own_parts"))
    per_band = per_band.where(F.col("own_parts") > F.floor(size / 3)).select("row", size.alias("size"), "size_band")
    # A set sketched for two bands is done when neither has a partner for it.
    per_text = per_band.groupBy("row", "size").agg(F.count("*").alias("done"), F.max(bands).alias("bands"))
    return per_text.where("done >= bands").select("row", "size")


def _similar(size_a: Column, size_b: Column, common: Column) -> Column:
    return 100 * common >= 75 * (size_a + size_b - common)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose sets ``a`` and ``b`` have a similarity of 3/4 or more."""
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    needed = join_wide(sets.select("set_id", "shingles"), ends, "set_id", "left_semi")
    left, right = needed.toDF("a", "in_a"), needed.toDF("b", "in_b")
    common = F.size(F.array_intersect("in_a", "in_b"))
    both = pairs.join(left, "a").join(right, "b")
    return both.where(_similar(F.size("in_a"), F.size("in_b"), common)).select(*pairs.columns)


def _rare_parts(sets: DataFrame) -> DataFrame:
    """For each set, its rarest shared parts: as many as it may differ in, and one more."""
    parts = sets.select("set_id", "size", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.count("*").alias("holders")).where("holders > 1")
    of_band = Window.partitionBy("set_id", "band")
    found = (
        parts.join(shared, "part", "left")
        .withColumn("band", F.col("part").bitwiseAND(63))
        .withColumn("own", F.count("*").over(of_band) - F.count("holders").over(of_band))
        .where("holders is not null")
        .withColumn("place", F.row_number().over(of_band.orderBy("holders", "part")))
    )
    return found.where(F.col("own") + F.col("place") <= F.floor(F.col("size") / 3) + 1).select(
        "part", "set_id", "size", "own"
    )


def _may_link(size_a: str, size_b: str, own_a: str, own_b: str) -> Column:
    sizes = F.col(size_a) + F.col(size_b)
    near = 4 * F.least(size_a, size_b) >= 3 * F.greatest(size_a, size_b)
    return near & (7 * F.greatest(own_a, own_b) <= sizes)


def _pairs_apart(rare: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b, component_a, component_b) that share a rare part, lie in two groups and may be similar.

    Two similar texts share many parts. Each row of a part carries the few parts
    that come before it in its text, and a pair is left out where these have one
    in common: it was met there. So nearly every pair is made once.
    """
    placed = rare.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    main = placed.groupBy("part").agg(
        F.min(F.struct("own", "set_id", "component")).alias("t"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    apart = placed.join(main.where("low < high").select("part", F.col("t.component").alias("main")), "part")
    before = Window.partitionBy("set_id").orderBy("part").rowsBetween(-PARTS_BEFORE, -1)
    apart = apart.withColumn("before", F.collect_list("part").over(before)).join(sketches, "set_id")
    columns = ["set_id", "size", "own", "component", "main", "before", "bits"]
    one = apart.where("component != main").select("part", *[F.col(c).alias(f"{c}_a") for c in columns])
    two = apart.select("part", *[F.col(c).alias(f"{c}_b") for c in columns])
    differing = sum(
        (F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(SKETCH_LONGS)), F.lit(0)
    )
    once = (F.col("component_b") == F.col("main_b")) | (F.col("set_id_a") < F.col("set_id_b"))
    pairs = one.join(two, "part").where(
        (F.col("component_a") != F.col("component_b"))
        & once
        & _may_link("size_a", "size_b", "own_a", "own_b")
        & (7 * differing <= F.col("size_a") + F.col("size_b"))
        & ~F.arrays_overlap("before_a", "before_b")
    )
    return pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "component_a", "component_b").distinct()


def _members(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For rows (id, row, text): those without a partner as (row, size), the others as (row, size, component)."""
    alone = finished(_without_partner(texts))
    rows = texts.select("id", "row")
    left = rows.join(alone, "row", "left_anti")
    texts = texts.select("row", "text")
    sets = join_wide(texts, left.select("row").distinct(), "row", "left_semi").mapInArrow(
        _set_ids, "row long, set_id long, size long"
    )
    sets = sets.distinct().checkpoint()
    # Of equal sets only one text is read again.
    one = sets.where("size > 0").groupBy("set_id").agg(F.min("row").alias("row"))
    copy = F.row_number().over(Window.partitionBy("row").orderBy(F.lit(0)))
    distinct = join_wide(texts, one, "row").withColumn("copy", copy).where("copy = 1").mapInArrow(
        _sets, "set_id long, size long, shingles array<long>, parts array<long>, bits array<long>"
    )
    distinct = finished(distinct)
    rare = finished(_rare_parts(distinct))

    typical = rare.groupBy("part").agg(F.min(F.struct("own", "set_id", "size")).alias("t"))
    stars = rare.join(typical.select("part", "t.own", "t.set_id", "t.size").toDF("part", "own_b", "b", "size_b"), "part")
    stars = stars.where((F.col("set_id") != F.col("b")) & _may_link("size", "size_b", "own", "own_b"))
    links = _verified(stars.select(F.col("set_id").alias("a"), "b").distinct().checkpoint(), distinct)
    groups = link_components(links, "a", "b").withColumnRenamed("node", "set_id")

    rest = _verified(finished(_pairs_apart(rare, groups, distinct.select("set_id", "bits"))), distinct)
    between = rest.select("component_a", "component_b").distinct().checkpoint()
    if not between.isEmpty():
        # Only whole groups are linked here, so the links within them are not followed again.
        merged = link_components(between, "component_a", "component_b").toDF("component", "merged")
        places = groups.join(merged, "component", "left").select("set_id", F.coalesce("merged", "component").alias("component"))
        alone_before = merged.join(groups, merged["component"] == groups["set_id"], "left_anti")
        groups = places.union(alone_before.select("component", "merged"))

    member = sets.join(groups, "set_id", "left")
    return alone, member.select("row", "size", F.coalesce("component", "set_id").alias("component")).checkpoint()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's group of texts linked by a
    Jaccard similarity of 3/4 or more; a text on its own has its own id. Null
    and empty texts have no shingles and link with nothing. Equal texts are
    always in one group. Repeated rows give repeated result rows. An empty
    table gives an empty result.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text")
    )
    alone, member = _members(texts)
    rows = texts.select("id", "row")
    known = rows.join(alone.withColumn("component", F.lit(None).cast("long")).unionByName(member), "row", "left")
    linked = F.col("component").isNotNull() & (F.col("size") > 0)
    smallest = rows.join(member.where("size > 0"), "row").groupBy("component").agg(F.min("id").alias("first_id"))
    return known.join(smallest, "component", "left").select(
        F.col("id").alias(id_column),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(linked, F.col("first_id")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays, too; rows with null or empty texts all stay,
    except that repeated ones are kept once.
    """
    keyed = docs.withColumn("_row", row_key(id_column, text_column))
    _, member = _members(keyed.select(F.col(id_column).alias("id"), F.col("_row").alias("row"), F.col(text_column).alias("text")))
    rows = keyed.select(F.col(id_column).alias("id"), F.col("_row").alias("row"))
    grouped = rows.join(member, "row")
    first = grouped.where("size > 0").groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "row"))["row"].alias("first"))
    # Only texts that may have a partner are looked at: repeated rows are among them.
    found = grouped.join(first, "component", "left").select(
        F.col("row").alias("_row"), F.coalesce(F.col("row") == F.col("first"), F.lit(True)).alias("_stays")
    )
    found = found.distinct().checkpoint()
    some, others = split_wide(keyed, found, "_row")
    copy = F.row_number().over(Window.partitionBy("_row").orderBy(F.lit(0)))
    some = some.join(found, "_row", "left").withColumn("_copy", copy)
    some = some.where("_stays is null or (_stays and _copy = 1)")
    return some.select(*docs.columns).unionByName(others.select(*docs.columns))
