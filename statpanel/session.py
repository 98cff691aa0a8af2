"""Spark session settings and shared storage locations.

Jobs never pick storage folders on their own: durable outputs (quarantine
tables, keyed result tables, streaming checkpoints) live below the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins from runtime sizes
# (broadcasting small aggregated sides only when they measure small), coalesces
# small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("statpanel")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job outputs.

    This is ``spark.checkpoint.dir`` when the cluster names one. Without it,
    jobs fall back to a folder inside the session's warehouse
    (``spark.sql.warehouse.dir``), the store Spark itself uses for managed
    tables, and register that folder for ``DataFrame.checkpoint()`` too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_statpanel_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for one job over one set of inputs, below the checkpoint root.

    The same job over the same inputs always gets the same folder, so a rerun
    resumes (or rewrites idempotently) instead of double counting.
    """
    digest = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/statpanel/{job}/{digest}"
