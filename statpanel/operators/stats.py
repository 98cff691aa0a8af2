"""Statistics as distributed aggregations.

Least squares is fitted from the normal equations: one aggregation pass
sums the cross products X'X and X'y on the executors, and only that small
(k+1) x (k+1) system travels to the driver to be solved. Exact quantiles
come from a per-group histogram of distinct values, so a group is never
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ols_fit(df: DataFrame, target: str, features: Sequence[str]) -> dict:
    """Ordinary least squares of ``target`` on an intercept and ``features``.

    Returns {'terms', 'coefficients', 'rows', 'r2'}; rows with a null in any
    used column are skipped.
    """
    cols = ["__one", *features]
    rows = df.where(
        F.col(target).isNotNull() & F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in features) or "true")
    ).select(F.lit(1.0).alias("__one"), *[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias("__y"))
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    sums += [F.sum(F.col(a) * F.col("__y")).alias(f"xy_{i}") for i, a in enumerate(cols)]
    sums += [F.sum(F.col("__y") * F.col("__y")).alias("yy"), F.count("*").alias("n")]
    agg = rows.agg(*sums).collect()[0].asDict()
    n = int(agg["n"] or 0)
    k = len(cols)
    if n == 0:
        return {"terms": ["intercept", *features], "coefficients": [None] * k, "rows": 0, "r2": None}
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = agg[f"xx_{i}_{j}"]
    xty = np.array([agg[f"xy_{i}"] for i in range(k)])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    yy = agg["yy"]
    ss_res = yy - 2 * beta @ xty + beta @ xtx @ beta
    mean_y = xty[0] / n
    ss_tot = yy - n * mean_y * mean_y
    r2 = float(1 - ss_res / ss_tot) if ss_tot > 0 else None
    return {"terms": ["intercept", *features], "coefficients": [float(b) for b in beta], "rows": n, "r2": r2}


def ols_table(spark: SparkSession, fit: dict) -> DataFrame:
    """The fit as one row per term: term, coefficient, rows, r2."""
    schema = T.StructType(
        [
            T.StructField("term", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
            T.StructField("rows", T.LongType()),
            T.StructField("r2", T.DoubleType()),
        ]
    )
    data = [(t, c, fit["rows"], fit["r2"]) for t, c in zip(fit["terms"], fit["coefficients"])]
    return spark.createDataFrame(data, schema)


def exact_quantiles(df: DataFrame, group: str, value: str, levels: dict[str, float]) -> DataFrame:
    """Per group, the smallest value whose cumulative share of rows reaches each level.

    Works on the (group, value, count) histogram, whose size is bounded by
    the distinct values per group rather than by the rows.
    """
    hist = df.groupBy(group, value).agg(F.count("*").alias("n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = hist.select(
        group,
        value,
        F.sum("n").over(upto).alias("cum"),
        F.sum("n").over(whole).alias("total"),
    )
    aggs = [F.min(F.when(F.col("cum") >= F.col("total") * F.lit(level), F.col(value))).alias(name) for name, level in levels.items()]
    return cum.groupBy(group).agg(F.max("total").alias("count"), *aggs)
