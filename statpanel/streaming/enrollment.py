"""Incremental primary and secondary enrollment.

School rows arrive as new Parquet files in the fact folders. Both jobs are
streaming aggregations: Spark keeps one state row per result key (year and
code, or year and municipality), so late rows of old school years still
count, and the state is bounded by the number of keys, never by the facts.
Each micro-batch emits the keys it changed (update mode) with their new
totals, and the handler upserts them into a keyed result table in which the
newest batch wins per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statpanel.plans import enrollment as E
from statpanel.session import job_folder
from statpanel.sources.tables import merge_keyed, read_keyed, read_table, table_path
from statpanel.streaming.runner import empty_like, run_until_caught_up, table_stream, with_batch


def _upsert(spark: SparkSession, root: str, keys: tuple[str, ...]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(spark, root, with_batch(batch, batch_id), keys, ("batch_id",))

    return handle


def primary_totals_stream(
    spark: SparkSession,
    folder: str,
    state_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the per-(year, code) primary totals at ``state_root`` up to date; return them."""
    keys = ("year", "municipality_code")
    stream = table_stream(spark, folder, "primary_enrollment", max_files_per_trigger)
    run_until_caught_up(
        E.primary_code_totals(stream),
        f"{state_root}/checkpoint",
        _upsert(spark, f"{state_root}/totals", keys),
        output_mode="update",
    )
    totals = read_keyed(spark, f"{state_root}/totals")
    if totals is None:
        return E.primary_code_totals(empty_like(spark, read_table(spark, folder, "primary_enrollment")))
    return totals.drop("batch_id")


def streaming_primary_enrollment(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Primary pupils per year and municipality, kept current as primary rows arrive.

    The lookup is static and small; names are attached to the per-code
    totals after the stream has caught up, so a repeated lookup row repeats
    its output row exactly as in the batch job.
    """
    root = job_folder(spark, "streaming_primary_enrollment", table_path(folder, "primary_enrollment"))
    totals = primary_totals_stream(spark, folder, root, max_files_per_trigger)
    return E.name_code_totals(totals, read_table(spark, folder, "municipality_codes"))


def streaming_secondary_enrollment(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Secondary pupils per year, municipality and main track, upserted per key as rows arrive."""
    root = job_folder(spark, "streaming_secondary_enrollment", table_path(folder, "secondary_enrollment"))
    keys = ("year", "municipality")
    stream = table_stream(spark, folder, "secondary_enrollment", max_files_per_trigger)
    run_until_caught_up(
        E.enrollment_secondary(stream, pre_aggregate=False),
        f"{root}/checkpoint",
        _upsert(spark, f"{root}/totals", keys),
        output_mode="update",
    )
    totals = read_keyed(spark, f"{root}/totals")
    if totals is None:
        return E.enrollment_secondary(empty_like(spark, read_table(spark, folder, "secondary_enrollment")))
    return totals.drop("batch_id")
