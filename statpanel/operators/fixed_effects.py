"""Least squares within entities and periods (two-way fixed effects).

Each entity's few rows are brought to their own means in one group. Only sums
of products leave the groups: their number depends on the periods, not on the
entities, and the small system that they form is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this share of its own variance, what is left of a term is rounding error.
NEGLIGIBLE = 1e-10


def _summed(rows: DataFrame, entity: str, products, size: int) -> np.ndarray:
    """The sum over all entities of the ``size`` x ``size`` matrix that ``products`` gives for each."""

    def entries(group: pd.DataFrame) -> pd.DataFrame:
        values = products(group).ravel()
        at = np.flatnonzero(values)
        return pd.DataFrame({"place": at, "value": values[at]})

    sums = rows.groupBy(entity).applyInPandas(entries, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    matrix = np.zeros(size * size)
    for r in sums.collect():
        matrix[r.place] = r.value
    return matrix.reshape(size, size)


def two_way_effects(df: DataFrame, outcome: str, terms: Sequence[str], entity: str, period: str) -> dict[str, tuple]:
    """(coefficient, standard error) of every term, with an intercept for each entity and for each period.

    ``df`` has one row per entity and period, without nulls. Standard errors are
    robust and clustered by entity, without a small-sample correction. All are
    None where the coefficients are not uniquely determined.
    """
    variables = [outcome, *terms]
    n = len(variables)
    rows = df.select(entity, period, *[F.col(c).cast("double").alias(c) for c in variables])
    periods = sorted(r[0] for r in rows.select(period).distinct().collect())

    def within(group: pd.DataFrame) -> np.ndarray:
        dummies = group[period].to_numpy()[:, None] == np.array(periods)[None, :]
        values = np.concatenate([group[variables].to_numpy(), dummies], axis=1)
        return values - values.mean(axis=0)

    def with_raw(group: pd.DataFrame) -> np.ndarray:
        # The last row and column keep the plain sums of squares, against which rounding is judged.
        found = np.zeros((n + len(periods) + 1,) * 2)
        found[:-1, :-1] = within(group).T @ within(group)
        found[-1, :n] = (group[variables].to_numpy() ** 2).sum(axis=0)
        return found

    sums = _summed(rows, entity, with_raw, n + len(periods) + 1)
    raw, sums = sums[-1, 1:n], sums[:-1, :-1]
    by_period = np.linalg.pinv(sums[n:, n:], rcond=NEGLIGIBLE, hermitian=True) @ sums[n:, :n]
    left = sums[:n, :n] - sums[:n, n:] @ by_period
    own = np.diag(left)[1:]
    none = {term: (None, None) for term in terms}
    if not len(periods) or (own <= NEGLIGIBLE * raw).any():
        return none
    scale = np.sqrt(own)
    if np.linalg.eigvalsh(left[1:, 1:] / np.outer(scale, scale))[0] <= NEGLIGIBLE:
        return none
    inverse = np.linalg.inv(left[1:, 1:])
    coefficients = inverse @ left[1:, 0]

    def scores(group: pd.DataFrame) -> np.ndarray:
        values = within(group)
        rest = values[:, :n] - values[:, n:] @ by_period
        score = rest[:, 1:].T @ (rest[:, 0] - rest[:, 1:] @ coefficients)
        return np.outer(score, score)

    errors = np.sqrt(np.diag(inverse @ _summed(rows, entity, scores, n - 1) @ inverse))
    return {term: (float(c), float(e)) for term, c, e in zip(terms, coefficients, errors, strict=True)}
