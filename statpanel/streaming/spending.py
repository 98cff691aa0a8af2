"""Incremental budgeted education spending from arriving report files.

A report file can only be parsed whole (its header names the categories and
its last line is a footer), so the stream is a stream of *files*: lines are
staged per micro-batch, and a file is used once all its lines, numbered 1 to
n without gaps, are staged. Each file's budget subtotals per (year,
municipality) are kept in a per-file table; a new or re-delivered file
replaces its own rows there, and only the (year, municipality) keys it
touches are re-summed over all files into the result table. Sums are exact
decimals, so the result does not depend on batching or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.cells import clean_line
from statpanel.functions.numbers import MONEY
from statpanel.plans import spending as S
from statpanel.session import job_folder
from statpanel.sources.tables import merge_keyed, read_keyed, read_table, table_path
from statpanel.streaming.runner import (
    empty_like,
    run_until_caught_up,
    stage_lines,
    staged_lines_of,
    table_stream,
    with_batch,
)

KEYS = ("year", "municipality")
FILE_KEYS = ("path", "year", "municipality")


LONGEST_PREAMBLE = 4


def complete_files(lines: DataFrame) -> DataFrame:
    """Paths whose staged lines are exactly 1..n and end with the footer.

    The footer is the only line after the preamble that has text and no
    separator, so the first part of a file is never taken for the whole.
    """
    per_file = lines.groupBy("path").agg(
        F.count_distinct("line_number").alias("lines"),
        F.min("line_number").alias("first"),
        F.max("line_number").alias("last"),
        F.max_by("line", "line_number").alias("end"),
    )
    text = F.trim(clean_line(F.col("end")))
    footer = (F.col("last") > LONGEST_PREAMBLE) & (text != "") & ~text.contains(";")
    return per_file.where((F.col("first") == 1) & (F.col("lines") == F.col("last")) & footer).select("path")


def newest_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_number): a line delivered again keeps its newest copy."""
    newest = lines.groupBy("path", "line_number").agg(
        F.max_by(F.struct("line", "file_modified"), F.col("file_modified")).alias("row")
    )
    return newest.select("path", "line_number", "row.line", "row.file_modified")


def file_budget_sums(lines: DataFrame) -> DataFrame:
    """Budget subtotal per file, year and municipality (both non-null)."""
    detail = S.detail_rows(lines).where(
        (F.col("report_type") == F.lit(S.BUDGET)) & F.col("year").isNotNull() & F.col("municipality").isNotNull()
    )
    return detail.groupBy(*FILE_KEYS).agg(F.sum("total").cast(MONEY).alias("total"))


def budget_totals_stream(
    spark: SparkSession,
    folder: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the budget totals kept at ``root`` up to date with the spending lines table."""
    staging = f"{root}/staged"
    per_file_root = f"{root}/file_sums"
    result_root = f"{root}/totals"
    stream = table_stream(spark, folder, "spending_report_lines", max_files_per_trigger)
    line_schema = stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = stage_lines(spark, staging, S.spending_lines(batch), batch_id)
        lines = newest_lines(staged_lines_of(spark, staging, touched, line_schema))
        ready = lines.join(complete_files(lines), "path", "left_semi")
        sums = with_batch(file_budget_sums(ready), batch_id)
        per_file = merge_keyed(spark, per_file_root, sums, FILE_KEYS, ("batch_id",))
        affected = per_file.where(F.col("batch_id") == batch_id).select(*KEYS).distinct()
        totals = (
            per_file.join(affected, list(KEYS), "left_semi")
            .groupBy(*KEYS)
            .agg(F.sum("total").cast(MONEY).alias("total"))
        )
        merge_keyed(spark, result_root, with_batch(totals, batch_id), KEYS, ("batch_id",))

    run_until_caught_up(stream, f"{root}/checkpoint", handle)
    totals = read_keyed(spark, result_root)
    if totals is None:
        return S.expenses_budget_totals(empty_like(spark, read_table(spark, folder, "spending_report_lines")))
    return totals.select(*KEYS, "total")


def streaming_budget_totals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Budgeted education spending per year and municipality, kept current as report files arrive."""
    root = job_folder(spark, "streaming_budget_totals", table_path(folder, "spending_report_lines"))
    return budget_totals_stream(spark, folder, root, max_files_per_trigger)
