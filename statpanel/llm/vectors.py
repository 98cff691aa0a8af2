"""Vectors as whole numbers, and exact arithmetic on them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MAX_NORM = 2.0**30


def whole_vectors(table: DataFrame, scale: int, keep: Sequence[str], width: int | None = None) -> DataFrame:
    """Rows of ``table`` (``embedding``) as the columns ``keep`` and ``vector``, floor(scale * component).

    Rows without a vector, with a null or non-finite component, or with a
    length other than ``width`` (if given) are left out. So are vectors that
    reach a length of 2**30 after scaling: inner products and squared distances
    of all others fit 64 bits.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            with np.errstate(over="ignore", invalid="ignore"):
                whole = np.floor(scale * numbers)
                squares = np.bincount(row, whole * whole, len(sizes))
            good = lists.is_valid().to_numpy(zero_copy_only=False) & (squares < MAX_NORM**2)
            if width is not None:
                good &= sizes == width
            ends = np.concatenate([[0], np.cumsum(sizes[good])]).astype(np.int32)
            vectors = pa.ListArray.from_arrays(pa.array(ends), pa.array(whole[good[row]].astype(np.int32)))
            kept = batch.select(list(keep)).filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([*kept.columns, vectors], names=[*keep, "vector"])

    types = {field.name: field.dataType.simpleString() for field in table.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in keep) + ", vector array<int>"
    return table.select(*keep, "embedding").mapInArrow(convert, schema)


def as_matrix(lists: pa.ChunkedArray | pa.ListArray, width: int) -> np.ndarray:
    """One row of 64-bit integers per list; shorter lists are filled up with zeros."""
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = pc.list_flatten(lists).to_numpy()
    return out


def norms(matrix: np.ndarray) -> np.ndarray:
    """Squared length of each row."""
    return (matrix * matrix).sum(axis=1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), dtype=np.int64)
    # No partial sum exceeds the product of two lengths, so below 2**53 the fast floating-point product is exact.
    if float(norms(a).max()) * float(norms(b).max()) < 2.0**106:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T
