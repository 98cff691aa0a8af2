"""Row keys, and joins on them that shuffle few rows of a wide table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 18


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's identifying columns; equal rows share it."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns])


def split_wide(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` probably occurs in ``keys``, and those whose key surely does not.

    The test is a bitmap of 2**18 words of 64 bits whatever the number of keys,
    so it can always be broadcast; once it is full it rules nothing out.
    """
    place, bit = F.pmod(F.col(key), F.lit(BITMAP_WORDS)), F.shiftrightunsigned(F.col(key), 58).cast("int")
    bitmap = keys.select(place.alias("_place"), bit.alias("_bit")).groupBy("_place").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")
    )
    marked = rows.withColumn("_place", place).join(F.broadcast(bitmap), "_place", "left")
    probable = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.where(probable).select(*rows.columns), marked.where(~probable).select(*rows.columns)


def join_wide(rows: DataFrame, details: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows``, which hold long texts, with ``details`` by a long ``key``.

    Like ``rows.join(details, key, how)`` for an inner, left_semi or left join,
    but rows that surely have no match are not shuffled.
    """
    probable, other = split_wide(rows, details, key)
    joined = probable.join(details, key, how)
    return joined.unionByName(other, allowMissingColumns=True) if how == "left" else joined
