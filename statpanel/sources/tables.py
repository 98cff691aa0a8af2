"""Reading input tables and writing durable result tables.

Inputs are Parquet tables named after their dataset inside one folder.
Written tables are folders of numbered versions, each a plain Parquet table
(``v=1``, ``v=2``, ...). Every write adds a version and readers take the latest
complete one, so a failed run leaves the table as it was, and results read from
an earlier version stay readable. Old versions are never removed here: whoever
runs the jobs deletes them once nothing reads them any more.

A *keyed table* is updated by key. Its first version is whole. Later ones hold
only the keys that changed: their rows, and a list of the keys, which commits the
version. A reader takes each key from the newest version that lists it. After
some such versions a whole one is written again, so that readers open few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.session import checkpoint_root

WHOLE_AFTER = 16
VERSION = "table_version"

TABLES = (
    "municipality_codes",
    "primary_enrollment",
    "secondary_enrollment",
    "spending_report_lines",
    "regional_report_lines",
    "poverty_report_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, root: str, marker: str | None = "_SUCCESS") -> list[int]:
    """The version numbers at ``root`` that hold the file ``marker`` (None: all, unfinished ones too), ascending."""
    fs, hpath = filesystem(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if marker is None or fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                found.append(int(name[2:]))
    return sorted(found)


def _next_version(spark: SparkSession, root: str) -> int:
    return max(_versions(spark, root, marker=None), default=0) + 1


def write_table(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return that version."""
    target = f"{root}/v={_next_version(spark, root)}"
    df.write.parquet(target)
    return spark.read.parquet(target)


def key_match(left: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi (``how='left_semi'``) or anti join on ``keys`` where null keys match each other."""
    renamed = keys_df.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how)


def _changes(spark: SparkSession, root: str) -> tuple[int | None, list[int]]:
    """The newest whole version of a keyed table and the later versions that hold changed keys."""
    whole = _versions(spark, root)
    if not whole:
        return None, []
    return whole[-1], [v for v in _versions(spark, root, "keys/_SUCCESS") if v > whole[-1]]


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of a keyed table, or None when it does not exist."""
    whole, changes = _changes(spark, root)
    if whole is None:
        return None
    rows = spark.read.parquet(f"{root}/v={whole}")
    if not changes:
        return rows
    listed = spark.read.parquet(*[f"{root}/v={v}/keys" for v in changes])
    keys = [c for c in listed.columns if c != VERSION]
    newest = listed.groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
    changed = spark.read.parquet(*[f"{root}/v={v}/rows" for v in changes])
    kept = key_match(rows, newest, keys, "left_anti")
    return kept.unionByName(key_match(changed, newest, [*keys, VERSION], "left_semi").drop(VERSION))


def replace_keys(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    keys: Sequence[str],
    affected: DataFrame | None = None,
) -> DataFrame:
    """Replace every row whose key is in ``affected`` (default: the keys of ``rows``) by ``rows``.

    Keys may repeat in ``rows``; an affected key without rows leaves the table.
    Only the affected keys are written. Replacing the same keys by the same rows
    again changes nothing, so an interrupted update can be repeated.
    """
    whole, changes = _changes(spark, root)
    if whole is None:
        return write_table(spark, rows, root)
    number = _next_version(spark, root)
    target = f"{root}/v={number}"
    rows.withColumn(VERSION, F.lit(number)).write.parquet(f"{target}/rows")
    changed = spark.read.parquet(f"{target}/rows") if affected is None else affected
    changed.select(*keys).distinct().withColumn(VERSION, F.lit(number)).write.parquet(f"{target}/keys")
    current = read_keyed(spark, root)
    return write_table(spark, current, root) if len(changes) + 1 >= WHOLE_AFTER else current


def merge_keyed(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` into the keyed table at ``root`` and return its current rows.

    Per key the row that is largest by ``newest_first`` wins, whether it was
    already in the table or arrives now, so merging the same rows twice
    changes nothing. Only keys that arrive are written.
    """
    current = read_keyed(spark, root)
    combined = updates
    if current is not None:
        checkpoint_root(spark)
        updates = updates.checkpoint()  # read twice below
        combined = updates.unionByName(key_match(current, updates, keys, "left_semi"))
    value_cols = [c for c in combined.columns if c not in keys]
    winners = combined.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*newest_first)).alias("__row")
    ).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in value_cols])
    return replace_keys(spark, root, winners.select(*combined.columns), keys)
