"""Joins that align yearly, per-municipality tables into one panel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_full_outer(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join with one set of key columns.

    Null keys match each other (null-safe equality) and keys repeated on both
    sides multiply, as in an outer merge. Measures of the side without a
    match are null. Spark plans ``<=>`` as an ordinary hash-partitioned
    equi-join, so this stays a single shuffle per side.
    """
    lk = left.select(*[F.col(c).alias(f"__l_{c}") if c in keys else F.col(c) for c in left.columns])
    rk = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"measure columns on both sides: {sorted(clash)}; rename them first")
    cond = reduce(lambda a, b: a & b, [F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = lk.join(rk, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys]
    measures = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *measures)


def align_panels(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Align several tables on the union of their keys, as a chain of :func:`join_full_outer` does.

    The tables are stacked and grouped once, so there is one shuffle however many
    they are. Each group then gives every combination of its tables' rows, as
    repeated keys multiply; a table without a row for a key gives nulls.
    """
    measures = [[c for c in t.columns if c not in keys] for t in tables]
    names = [c for own in measures for c in own]
    if len(names) != len(set(names)):
        raise ValueError("measure names must differ between tables")
    rows = [t.select(*keys, F.struct(*own).alias(f"__t{k}")) for k, (t, own) in enumerate(zip(tables, measures))]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    parts = [f"__t{k}" for k in range(len(tables))]
    aligned = stacked.groupBy(*keys).agg(*[F.collect_list(p).alias(p) for p in parts])
    for p in parts:
        aligned = aligned.withColumn(p, F.explode_outer(p))
    return aligned.select(*keys, *[f"{p}.*" for p in parts])


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Attach dimension attributes to facts by code; facts with unknown codes drop out.

    Every lookup row yields its own output row, so a repeated lookup row
    repeats the fact. The lookup is joined without a broadcast hint: adaptive
    execution broadcasts it once its measured size is under the threshold
    and falls back to a shuffled join otherwise.
    """
    return facts.join(lookup, key, "inner")


def join_semi_entities(df: DataFrame, column: str, wanted: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is one of ``wanted``; repeated requests add no rows."""
    return df.where(F.col(column).isin(*dict.fromkeys(wanted)))
