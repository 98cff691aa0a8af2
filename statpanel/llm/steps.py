"""Steps of long jobs, kept in the cluster's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from statpanel.session import checkpoint_root


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def finished(step: DataFrame) -> DataFrame:
    """``step`` as a checkpoint, after which the shuffle files behind it are gone.

    Spark is told to remove them as soon as the checkpoint is written. Shuffles that
    are no part of the step go when the driver collects garbage. A driver with memory
    to spare puts that off while disks fill up, so it is asked for here, too.
    """
    spark = step.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        step = step.select("*").checkpoint()  # a new query, as a query keeps the setting it was made with
    finally:
        spark.conf.set(CLEANUP, before)
    spark.sparkContext._jvm.System.gc()
    return step
