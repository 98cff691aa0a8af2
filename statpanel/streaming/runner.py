"""Structured Streaming plumbing shared by the incremental jobs.

Input tables are Parquet folders (or single Parquet files) that receive new
files over time; each is read with the file stream source, so Spark's
checkpoint records which files have been processed and a restarted query
resumes exactly where it stopped.

Every micro-batch handler is idempotent: what it writes is keyed by the batch
id (staging folders are overwritten, keyed tables resolve a key to the row of
the newest batch), so a batch that is replayed after a failure rewrites the
same content instead of adding it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from statpanel.sources.tables import filesystem, table_path

BatchHandler = Callable[[DataFrame, int], None]


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` in ``folder`` as a stream of its files.

    A table stored as a folder is streamed as that folder; a table stored as
    one Parquet file is streamed from its parent folder through a file-name
    filter, since the file source lists folders.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = filesystem(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
    query_name: str | None = None,
) -> None:
    """Process everything the stream holds now, batch by batch, then stop.

    ``availableNow`` keeps the source's batch limits (``maxFilesPerTrigger``)
    and ends once the files present at start are processed; run it again (or
    with a processing-time trigger) to take in later files.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()


def stage_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch below ``root`` in its own ``batch_id=N`` folder (a replay overwrites it)."""
    batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_staged(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every staged batch under ``root`` (without the batch column); empty when nothing is staged."""
    fs, hpath = filesystem(spark, root)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def _numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers N of the finished folders ``prefix=N`` in ``root``, ascending."""
    fs, hpath = filesystem(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [status.getPath() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    done = [p.getName() for p in found if p.getName().startswith(f"{prefix}=") and fs.exists(path(p, "_SUCCESS"))]
    return sorted(int(name.partition("=")[2]) for name in done)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """What :func:`stage_batch` wrote to ``root`` so far, with the ``batch_id`` that wrote each row.

    Batches that :func:`compact_batches` merged are read from there, and their
    own folders are not opened.
    """
    merged = _numbers(spark, f"{root}/merged", "upto")
    last = merged[-1] if merged else -1
    single = [n for n in _numbers(spark, root, "batch_id") if n > last]
    rows = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
    if merged:
        rows = rows.unionByName(spark.read.parquet(f"{root}/merged/upto={last}"))
    if single:
        reader = spark.read.schema(StructType([*schema.fields, StructField("batch_id", IntegerType())]))
        rows = rows.unionByName(reader.option("basePath", root).parquet(*[f"{root}/batch_id={n}" for n in single]))
    return rows


def compact_batches(
    spark: SparkSession,
    root: str,
    schema: StructType,
    current_batch: int,
    combine: Callable[[DataFrame], DataFrame],
    every: int,
) -> None:
    """Merge the batches before ``current_batch`` into one folder once there are ``every`` of them.

    ``combine`` reduces their rows and keeps a ``batch_id``. The folder's name
    records the last batch it holds. Batches before the current one are
    committed and never replayed, so a replay can add nothing that was merged.
    """
    merged = _numbers(spark, f"{root}/merged", "upto")
    waiting = [n for n in _numbers(spark, root, "batch_id") if (merged[-1] if merged else -1) < n < current_batch]
    if len(waiting) >= every:
        rows = combine(read_batches(spark, root, schema).where(F.col("batch_id") < current_batch))
        rows.write.mode("overwrite").parquet(f"{root}/merged/upto={waiting[-1]}")


def with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    """Tag rows with the id of the batch that produced them (newest batch wins in keyed tables)."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    """An empty DataFrame with the schema of ``df`` (to give an empty result its columns)."""
    return spark.createDataFrame([], df.schema)


def stage_lines(spark: SparkSession, root: str, lines: DataFrame, batch_id: int) -> DataFrame:
    """Stage one batch of report lines and its path index; return the batch's distinct paths.

    Lines go to ``root/lines/batch_id=N``; the distinct paths of the batch go
    to ``root/index/batch_id=N``. Both are overwritten when a batch is
    replayed.
    """
    stage_batch(spark, f"{root}/lines", lines, batch_id)
    paths = spark.read.parquet(f"{root}/lines/batch_id={batch_id}").select("path").distinct()
    stage_batch(spark, f"{root}/index", paths, batch_id)
    return spark.read.parquet(f"{root}/index/batch_id={batch_id}")


def staged_lines_of(spark: SparkSession, root: str, paths: DataFrame, schema: StructType) -> DataFrame:
    """Every staged line of the files in ``paths``, reading only the batches that hold them.

    The index (one row per path and batch) says which batch folders to open,
    so the cost follows the touched files, not everything staged so far.
    """
    index = spark.read.parquet(f"{root}/index")
    batches = sorted(r.batch_id for r in index.join(paths, "path", "left_semi").select("batch_id").distinct().collect())
    if not batches:
        return spark.createDataFrame([], schema)
    folders = [f"{root}/lines/batch_id={b}" for b in batches]
    return spark.read.schema(schema).parquet(*folders).join(paths, "path", "left_semi")
