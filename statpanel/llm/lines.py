"""Lines that stand in several documents, kept only in the first of them.

Every line is shuffled as a hash with its document and line number, never as
text: hashes are dealt to tasks by equal ranges, sorted by document and line,
and streamed, so that a task remembers one first document at a time. A line
that fills much of the corpus is first cut into shards by document; what is not
first within its shard is settled there, and only the first of each shard meet.
The result is a bitmap of kept lines per document, from which texts are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.llm.keys import row_key, split_wide

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = 64


def line_key(line: Column) -> Column:
    """The part of a line that is compared: without white space at its ends, A-Z in lower case."""
    stripped = F.btrim(line, F.lit(SPACES))
    # lower() is fast, but changes other letters too, so it serves lines of ASCII alone.
    ascii_only = F.octet_length(stripped) == F.length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _with_first(lines: DataFrame, spread: Column, groups: Sequence[str]) -> DataFrame:
    """Add ``first``, the smallest document of each group; ``spread`` is a hash whose range picks the task."""
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.withColumn("task", F.shiftright(F.shiftrightunsigned(spread, 32) * F.lit(tasks), 32).cast("int"))
    order = Window.partitionBy("task", *groups).orderBy(F.col("doc_id").asc_nulls_last(), "line")
    streamed = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.repartitionById(tasks, F.col("task")).withColumn("first", F.first("doc_id").over(streamed)).drop("task")


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Which lines to keep, for documents (doc_id, text) that lose any: row, doc_id, keep, n_dropped.

    A line whose key has at least ``min_chars`` characters stays only in the
    smallest ``doc_id`` that holds it, as often as it stands there. ``keep``
    lists blocks of 64 lines with a bit for each kept line; blocks that keep all
    their lines are left out. ``row`` identifies the text beside its document.

    Rows that share a ``doc_id`` are one document; those without one are
    together one that comes last. A null text is an empty line.
    """
    found = docs.select("doc_id", row_key("doc_id", "text").alias("row"), F.posexplode(_lines(F.col("text"))).alias("line", "text"))
    keyed = found.withColumn("text", line_key(F.col("text"))).where(F.length("text") >= min_chars)
    lines = keyed.select("doc_id", "row", "line", F.xxhash64("text").alias("key"), F.hash("text").alias("more"))
    shards = lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    lines = lines.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(int(shards))))
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("first"))
    in_shard = _with_first(lines, F.xxhash64("key", "shard"), ("key", "more", "shard")).withColumn("later", elsewhere)
    firsts = _with_first(in_shard.where("not later").drop("first"), F.col("key"), ("key", "more"))
    places = in_shard.where("later").select("doc_id", "row", "line").union(firsts.where(elsewhere).select("doc_id", "row", "line"))
    bit = F.expr(f"shiftleft(1L, line % {BLOCK})")
    blocks = places.groupBy("row", "doc_id", F.floor(F.col("line") / BLOCK).cast("int").alias("block")).agg(F.bit_or(bit).alias("gone"))
    return blocks.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct("block", F.bitwise_not("gone").alias("kept")))).alias("keep"),
        F.sum(F.bit_count("gone")).alias("n_dropped"),
    )


def keep_lines(text: Column, keep: Column) -> Column:
    """``text`` with only the lines that the bitmap ``keep`` has a bit for."""
    bits = F.sequence(F.lit(0), F.lit(BLOCK - 1))
    gone = F.flatten(
        F.transform(
            keep,
            lambda b: F.transform(F.filter(bits, lambda i: F.getbit(b["kept"], i) == 0), lambda i: i + b["block"] * BLOCK),
        )
    )
    lines = _lines(text)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, carry: Sequence[str] = ()) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as doc_id, ``carry``, kept, n_lines, n_dropped.

    ``kept`` is the text after :func:`keep_bitmaps`; a null text becomes an
    empty one of one line. Texts that lose no line are not shuffled.
    """
    bitmaps = keep_bitmaps(docs, min_chars)
    rows = docs.select(row_key("doc_id", "text").alias("row"), F.struct("doc_id", "text", *carry).alias("doc"))
    probable, whole = split_wide(rows, bitmaps, "row")
    same = (F.col("row") == F.col("cut.row")) & F.col("doc.doc_id").eqNullSafe(F.col("cut.doc_id"))
    cut = probable.join(bitmaps.select(F.struct("*").alias("cut")), same, "left")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1

    def results(kept: Column, n_dropped: Column) -> list[Column]:
        own = [F.col("doc")[c].alias(c) for c in ("doc_id", *carry)]
        return [*own, kept.alias("kept"), n_lines.cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped")]

    kept = F.when(F.col("cut").isNull(), text).otherwise(keep_lines(text, F.col("cut.keep")))
    changed = cut.select(*results(kept, F.coalesce("cut.n_dropped", F.lit(0))))
    return changed.union(whole.select(*results(text, F.lit(0))))
