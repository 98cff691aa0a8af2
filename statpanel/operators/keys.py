"""Keyed-table operators: slicing, grouping, subtotals, ordinals and ordering.

A keyed table has leading key columns (year, municipality, ...) and measure
columns. These operators keep the null rules of the statistics exports:
grouping drops rows with a null key and a group of nulls sums to 0; a
not-equal filter keeps null labels; sorting puts nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by the composite key, nulls last (Spark's default puts them first)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def sorted_periods(df: DataFrame, period: str = "year") -> DataFrame:
    """The distinct non-null periods present, ascending."""
    return df.select(period).where(F.col(period).isNotNull()).distinct().orderBy(period)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of one key (null included once when present)."""
    return df.select(key).distinct()


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash over ``columns`` in which a null differs from every value and keeps its place."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def distinct_rows(df: DataFrame, near: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``near`` and ``columns`` of the distinct rows of ``df``, equal in all its columns (nulls equal).

    Rows are compared by the returned columns and a hash of the whole row, so long
    text is neither shuffled nor kept in memory. They are brought together by
    ``near`` and sorted there: hardly any row repeats, so a table of the rows seen so
    far would only fill memory. Later groupings by ``near`` and more need no shuffle.
    """
    wanted = list(dict.fromkeys((*near, *columns)))
    rows = df.select(row_hash(df.columns).alias("__row"), *wanted).repartition(*near)
    copy = F.row_number().over(Window.partitionBy("__row", *wanted).orderBy("__row"))
    return rows.withColumn("__copy", copy).where(F.col("__copy") == 1).select(*wanted)


def cross_section(df: DataFrame, key: str, value) -> DataFrame:
    """Fix ``key`` to ``value`` and drop the key; an absent value gives an empty result."""
    return df.where(F.col(key) == F.lit(value)).drop(key)


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` differs from ``value``; rows where it is null are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def group_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum measures per key: rows with a null key are dropped, a group of nulls sums to 0."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


def rollup_key_prefix(df: DataFrame, keys: Sequence[str], keep: int, measures: Sequence[str]) -> DataFrame:
    """Sum every measure to the first ``keep`` keys, dropping the finer keys.

    A row with a null finer key is dropped too, as it would be when grouping
    by all keys first and rolling up afterwards.
    """
    return group_sum(df.where(_all_not_null(keys[keep:])), keys[:keep], measures)


def _all_not_null(columns: Sequence[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return condition


def append_subtotals(
    detail: DataFrame,
    group_keys: Sequence[str],
    label_key: str,
    label: str,
    measure: str,
) -> DataFrame:
    """Detail rows plus one subtotal row per group, labelled ``label`` in ``label_key``.

    The subtotal carries only ``measure`` (other measures are null); detail rows
    with a null ``label_key`` count toward it, groups with a null key get none.
    """
    subtotals = group_sum(detail, group_keys, [measure]).withColumn(label_key, F.lit(label))
    return detail.unionByName(subtotals, allowMissingColumns=True)


def first_appearance_ordinal(
    df: DataFrame, entity: str, category: str, period: str = "year"
) -> DataFrame:
    """Per entity, number its categories from 0 by the first period they occur, then by category
    (nulls last), and count them: entity, category, ordinal, categories."""
    firsts = df.groupBy(entity, category).agg(F.min(period).alias("__first"))
    order = Window.partitionBy(entity).orderBy(F.col("__first"), F.col(category).asc_nulls_last())
    return firsts.select(
        entity,
        category,
        (F.row_number().over(order) - 1).cast("int").alias("ordinal"),
        F.count("*").over(Window.partitionBy(entity)).alias("categories"),
    )
