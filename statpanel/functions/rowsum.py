"""Three ways of summing across columns, which differ only in null handling.

=============  ==============  =================  ==============
inputs         row_sum_zero    row_sum_min_count  row_sum_strict
=============  ==============  =================  ==============
2, 3           5               5                  5
2, null        2               2                  null
null, null     0               null               null
=============  ==============  =================  ==============
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(columns) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in columns]


def row_sum_zero(*columns) -> Column:
    """Sum skipping nulls; all-null gives 0 (spending row totals)."""
    cols = _cols(columns)
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])


def row_sum_min_count(*columns) -> Column:
    """Sum skipping nulls; all-null gives null (enrollment totals)."""
    cols = _cols(columns)
    return F.when(F.coalesce(*cols).isNotNull(), row_sum_zero(*cols))


def row_sum_strict(*columns) -> Column:
    """Plain addition: any null gives null (MBO and secondary totals)."""
    return reduce(lambda a, b: a + b, _cols(columns))
