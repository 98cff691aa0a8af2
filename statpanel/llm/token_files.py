"""Document lengths from flat token files that have no index.

A file is a plain sequence of token ids, in which one id ends each document. A
task scans a file block by block for that id with one vectorised comparison per
block. A prefix scan over the blocks' summaries then tells how many documents
came before each block and how many tokens its first document already had.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.session import checkpoint_root

BLOCK_TOKENS = 1 << 22


def _scan(end_id: int, dtype: str, block_tokens: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(dtype).itemsize
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                data = content.as_buffer()
                if data.size % width:
                    raise ValueError(f"{path}: its size is no multiple of {width} bytes")
                tokens = np.frombuffer(data, dtype)
                for block, start in enumerate(range(0, len(tokens), block_tokens)):
                    part = tokens[start : start + block_tokens]
                    ends = np.flatnonzero(part == end_id).astype(np.int32)
                    yield pa.RecordBatch.from_pylist(
                        [{"path": path.as_py(), "block": block, "size": len(part), "ends": ends}],
                        pa.schema([("path", pa.string()), ("block", pa.int32()), ("size", pa.int64()), ("ends", pa.list_(pa.int32()))]),
                    )

    return rows


def document_lengths(
    spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document in the files under ``path``: path, ``document`` (from 0 in its file) and ``n_tokens``.

    ``dtype`` is the numpy type of an id. The end id is not counted, so two in a
    row enclose a document of length 0. Tokens after the last end id are a
    document too. Documents do not continue in the next file. Spark holds a file
    as one value, so files stay under 2 GB. Empty files have no documents.
    """
    checkpoint_root(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    blocks = files.mapInArrow(_scan(end_id, dtype, block_tokens), "path string, block int, size long, ends array<int>")
    blocks = blocks.checkpoint()
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    last_end = F.when(F.size("ends") > 0, F.col("start") + F.element_at("ends", -1) + 1)
    stitched = (
        blocks.withColumn("start", start)
        .withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("last_end", last_end)
        .withColumn("open", F.col("start") - F.coalesce(F.max("last_end").over(before), F.lit(0)))
        .withColumn("is_last", F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull())
    )
    whole = F.transform(
        "ends", lambda e, k: F.when(k == 0, F.col("open") + e).otherwise(e - F.get("ends", k - 1) - 1).cast("long")
    )
    rest = F.when(F.size("ends") > 0, F.col("size") - F.element_at("ends", -1) - 1).otherwise(F.col("open") + F.col("size"))
    unfinished = F.when(F.col("is_last") & (rest > 0), F.array(rest)).otherwise(F.array().cast("array<long>"))
    counted = stitched.select("path", "documents", F.posexplode(F.concat(whole, unfinished)).alias("k", "n_tokens"))
    return counted.select("path", (F.col("documents") + F.col("k")).alias("document"), "n_tokens")
