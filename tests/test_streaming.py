"""Streaming jobs end with exactly the batch result, whatever the batching and restarts.

Inputs are copies of the sf0.001 tables split into several Parquet files;
report files are split across those parts on purpose, so a file arrives in
pieces over several micro-batches. Each job first sees only some parts, is
stopped, and resumes when the remaining parts arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from statpanel import jobs
from statpanel.sources.tables import read_table
from statpanel.streaming.enrollment import streaming_primary_enrollment, streaming_secondary_enrollment
from statpanel.streaming.panel import PanelRefresh, streaming_panel_refresh
from statpanel.streaming.runner import compact_batches, read_batches, stage_batch
from statpanel.streaming.spending import streaming_budget_totals
from tests.rows import difference, spark_rows

TABLES = (
    "municipality_codes",
    "primary_enrollment",
    "secondary_enrollment",
    "spending_report_lines",
    "regional_report_lines",
    "poverty_report_lines",
)


def split_parts(spark, source: str, parts: int) -> dict:
    """Per table, ``parts`` DataFrames whose union is the table (lines split by line number)."""
    out = {}
    for name in TABLES:
        df = read_table(spark, source, name)
        key = F.col("line_number") if "line_number" in df.columns else F.xxhash64(*df.columns)
        out[name] = [df.where(F.pmod(key, F.lit(parts)) == i) for i in range(parts)]
    return out


def deliver(parts: dict, target: str, index: int) -> None:
    for name, frames in parts.items():
        frames[index].coalesce(1).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def check(job, batch_job, spark, source, target, parts):
    split = split_parts(spark, source, parts)
    for i in range(parts - 1):
        deliver(split, target, i)
    job(spark, target, max_files_per_trigger=1)
    deliver(split, target, parts - 1)
    got = spark_rows(job(spark, target, max_files_per_trigger=1))
    expected = spark_rows(batch_job(spark, source))
    assert got == expected, difference(got, expected)


def test_streaming_budget_totals(spark, data_root, scratch_dir):
    check(streaming_budget_totals, jobs.expenses_budget_totals, spark, os.path.join(data_root, "sf0.001"), scratch_dir, 3)


def test_streaming_primary_enrollment(spark, data_root, scratch_dir):
    check(streaming_primary_enrollment, jobs.enrollment_primary, spark, os.path.join(data_root, "sf0.001"), scratch_dir, 3)


def test_streaming_secondary_enrollment(spark, data_root, scratch_dir):
    check(
        streaming_secondary_enrollment, jobs.enrollment_secondary, spark, os.path.join(data_root, "sf0.001"), scratch_dir, 3
    )


def test_streaming_panel_refresh(spark, data_root, scratch_dir):
    check(streaming_panel_refresh, jobs.merged_panel, spark, os.path.join(data_root, "sf0.001"), scratch_dir, 2)


def test_panel_refresh_across_merged_batches(spark, data_root, scratch_dir):
    def job(session, folder, max_files_per_trigger):
        return PanelRefresh(session, folder, f"{scratch_dir}/state", merge_after=1).run(max_files_per_trigger)

    check(job, jobs.merged_panel, spark, os.path.join(data_root, "sf0.001"), f"{scratch_dir}/tables", 3)
    assert os.listdir(f"{scratch_dir}/state/contributions/secondary/merged")
    assert not os.path.exists(f"{scratch_dir}/state/staging/secondary_enrollment")


def test_a_replayed_batch_counts_once_after_merging(spark, scratch_dir):
    def put(batch_id, *rows):
        frame = spark.createDataFrame(rows, "k string, n long")
        compact_batches(spark, scratch_dir, frame.schema, batch_id, total, every=2)
        stage_batch(spark, scratch_dir, frame, batch_id)
        return frame.schema

    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))

    def sums(schema):
        return {(r.k, r.n) for r in total(read_batches(spark, scratch_dir, schema)).collect()}

    put(0, ("a", 1), ("b", 2))
    put(1, ("a", 10))
    schema = put(2, ("a", 100))  # merges the batches 0 and 1
    assert sums(schema) == {("a", 111), ("b", 2)}
    put(2, ("a", 100))  # the same batch again, as after a failure
    assert sums(schema) == {("a", 111), ("b", 2)}
    put(3, (None, 5))
    put(4, ("b", 7))
    assert sums(schema) == {("a", 111), ("b", 9), (None, 5)}
    assert sorted(f for f in os.listdir(f"{scratch_dir}/merged")) == ["upto=1", "upto=3"]


def test_streaming_jobs_on_empty_inputs_give_empty_typed_results(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    for name in TABLES:
        df = read_table(spark, source, name)
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    primary = streaming_primary_enrollment(spark, scratch_dir)
    budget = streaming_budget_totals(spark, scratch_dir)
    assert primary.count() == 0 and primary.columns == ["year", "municipality", "primary_total"]
    assert budget.count() == 0 and budget.columns == ["year", "municipality", "total"]


def test_first_part_of_a_file_gives_no_result(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, source, "spending_report_lines")
    path = lines.agg(F.min("path")).first()[0]
    target = os.path.join(scratch_dir, "spending_report_lines.parquet")
    early = (F.col("path") != path) | (F.col("line_number") <= 9)
    lines.where(early).coalesce(1).write.mode("append").parquet(target)
    complete = spark_rows(jobs.expenses_budget_totals(spark, source))
    before = spark_rows(streaming_budget_totals(spark, scratch_dir))
    assert 0 < len(before) < len(complete)
    lines.where(~early).coalesce(1).write.mode("append").parquet(target)
    assert spark_rows(streaming_budget_totals(spark, scratch_dir)) == complete
