"""Finished steps leave no shuffle files behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from statpanel.llm.steps import CLEANUP, finished


def test_shuffles_of_a_finished_step_are_gone(spark):
    before = spark.conf.get(CLEANUP, "false")
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    known = set(range(10_000))
    held = {k for k in known if tracker.containsShuffle(k)}
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).agg(F.count("*").alias("n"))
    step = finished(counts.where("n > 0"))
    assert {k for k in known if tracker.containsShuffle(k)} <= held
    assert step.agg(F.sum("n")).first()[0] == 1000
    assert spark.conf.get(CLEANUP) == before
