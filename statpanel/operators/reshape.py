"""Long/wide reshaping with explicit column lists (no value-discovery jobs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    columns: Mapping[str, str],
    other: str | None = None,
) -> DataFrame:
    """Long to wide by summing ``value`` per label, one column per listed label.

    ``columns`` maps label values to output names. Absent combinations are 0.
    Rows whose label is not listed go to ``other`` when given (so nothing
    is lost), else they are ignored. Implemented as conditional sums in one
    aggregation, so partial aggregation happens before the shuffle.
    """
    lab, val = F.col(label), F.coalesce(F.col(value), F.lit(0))
    aggs = [F.sum(F.when(lab == F.lit(k), val).otherwise(F.lit(0))).alias(name) for k, name in columns.items()]
    if other is not None:
        listed = F.array(*[F.lit(k) for k in columns])
        aggs.append(F.sum(F.when(~F.array_contains(listed, lab), val).otherwise(F.lit(0))).alias(other))
    return df.groupBy(*keys).agg(*aggs)


def unstack_key(df: DataFrame, row_keys: Sequence[str], column_key: str, value: str, values: Sequence[str]) -> DataFrame:
    """Turn one key into columns without aggregating: gaps stay null, a duplicate is an error."""
    agg = []
    for v in values:
        match = F.col(column_key) == F.lit(v)
        agg.append(
            F.when(
                F.sum(F.when(match, 1).otherwise(0)) > 1,
                F.raise_error(F.lit(f"duplicate entry for {column_key}={v}")),
            )
            .otherwise(F.max(F.when(match, F.col(value))))
            .alias(v)
        )
    return df.groupBy(*row_keys).agg(*agg)


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str, value: str, cast: str) -> DataFrame:
    """Wide to long: one row per id row and measure; nulls are kept."""
    return df.select(*ids, *[F.col(m).cast(cast).alias(m) for m in measures]).unpivot(
        list(ids), list(measures), name, value
    )
