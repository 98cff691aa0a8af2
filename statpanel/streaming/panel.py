"""Incremental refresh of the merged (year, municipality) panel from six inputs.

Every input table is read as a stream: the three report tables as whole files,
the school tables and the code lookup as rows. Each micro-batch leaves a
*contribution* in a folder of its own (so a replayed batch overwrites it
instead of adding to it):

* school rows: their partial sums per (year, code) or (year, municipality), not
  the rows; sums are exact, so the value of a key is the sum of its partials;
* report lines: the lines are staged, and every file the batch completes is
  parsed into its rows (regional counts, poverty rates, budget sums per file);
  a file delivered again replaces its earlier contribution;
* lookup rows: staged as they are (the lookup is small).

After some batches their contributions are merged into one: sums are added up, and
of each report file only the newest delivery stays.

The batch's *affected keys* are the (year, municipality) pairs whose panel
rows it can change. Only those rows are rebuilt, from the per-key tables that
the contributions add up to, and written to the panel table as a new version. Per-batch work therefore grows with the batch and with the
per-key tables, never with all facts seen so far. A key is rebuilt whenever an
input touching it arrives, so once every input is processed the table equals
the batch panel over all inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statpanel.functions.numbers import MONEY
from statpanel.plans import enrollment as E
from statpanel.plans import panel as P
from statpanel.plans import poverty as PV
from statpanel.plans import spending as S
from statpanel.session import job_folder
from statpanel.sources.tables import key_match, read_keyed, read_table, replace_keys
from statpanel.streaming.runner import (
    compact_batches,
    read_batches,
    read_staged,
    run_until_caught_up,
    stage_batch,
    stage_lines,
    staged_lines_of,
    table_stream,
)
from statpanel.streaming.spending import complete_files, file_budget_sums, newest_lines

KEYS = ("year", "municipality")
REPORT_TABLES = ("spending_report_lines", "regional_report_lines", "poverty_report_lines")
ROW_TABLES = ("municipality_codes", "primary_enrollment", "secondary_enrollment")
SECONDARY_SUMS = (*E.TRACK_COLUMNS, "other_tracks")
SUMMED = {"primary": (("year", "municipality_code"), ("primary_total",)), "secondary": (KEYS, SECONDARY_SUMS)}
MERGE_AFTER = 16


class PanelRefresh:
    """Staged inputs, per-batch contributions and the panel table of one job rooted at ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str, merge_after: int = MERGE_AFTER):
        self.spark = spark
        self.merge_after = merge_after
        self.folder = folder
        self.root = root
        self.schemas = {t: read_table(spark, folder, t).schema for t in (*REPORT_TABLES, *ROW_TABLES)}

    # ------------------------------------------------------------ storage

    def staging(self, table: str) -> str:
        return f"{self.root}/staging/{table}"

    def staged(self, table: str) -> DataFrame:
        return read_staged(self.spark, self.staging(table), self.schemas[table])

    def contribution_root(self, name: str) -> str:
        return f"{self.root}/contributions/{name}"

    def add_contribution(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's contribution (replacing a replayed one) and return it as written."""
        root = self.contribution_root(name)
        compact_batches(self.spark, root, rows.schema, batch_id, lambda r: self.combined(name, r), self.merge_after)
        stage_batch(self.spark, root, rows, batch_id)
        return self.spark.read.parquet(f"{root}/batch_id={batch_id}")

    def contributions(self, name: str, schema: StructType) -> DataFrame:
        """All contributions so far, with the ``batch_id`` that wrote each."""
        return read_batches(self.spark, self.contribution_root(name), schema)

    @staticmethod
    def combined(name: str, rows: DataFrame) -> DataFrame:
        """Fewer rows that stand for the same: sums per key, or each file's newest delivery."""
        if name in SUMMED:
            keys, sums = SUMMED[name]
            return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.max("batch_id").alias("batch_id"))
        # One row per file (its newest batch), joined back: no file's rows meet in one task.
        newest = rows.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(newest, ["path", "batch_id"], "left_semi")

    # ------------------------------------------------------------ per-key tables

    def file_rows(self, name: str, schema: StructType) -> DataFrame:
        """Parsed report rows, each file from its newest delivery only."""
        return self.combined(name, self.contributions(name, schema))

    def regional(self) -> DataFrame:
        return self.file_rows("regional", self._regional_schema).drop("path", "batch_id")

    def poverty(self) -> DataFrame:
        return self.file_rows("poverty", self._poverty_schema).drop("path", "batch_id")

    def budget(self) -> DataFrame:
        per_file = self.file_rows("spending", self._spending_schema)
        return per_file.groupBy(*KEYS).agg(F.sum("total").cast(MONEY).alias("total"))

    def primary_per_code(self) -> DataFrame:
        return self.combined("primary", self.contributions("primary", self._primary_schema)).drop("batch_id")

    def secondary(self) -> DataFrame:
        return self.combined("secondary", self.contributions("secondary", self._secondary_schema)).drop("batch_id")

    def panel_rows(self, affected: DataFrame) -> DataFrame:
        """Merged panel rows for the ``affected`` keys, from the per-key tables."""

        def only(df: DataFrame) -> DataFrame:
            return key_match(df, affected, KEYS, "left_semi")

        primary = E.name_code_totals(self.primary_per_code(), self.staged("municipality_codes"))
        enrollment = E.enrollment_panel(only(self.regional()), only(primary), only(self.secondary()))
        return P.merged_panel(enrollment, only(self.budget()), only(self.poverty()))

    # ------------------------------------------------------------ contributions of one batch

    def contribute(self, table: str, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's contribution for ``table``; return the (year, municipality) keys it affects.

        For report tables ``batch`` is the batch's distinct paths (the lines are staged already);
        for the other tables it is the batch's rows.
        """
        if table in REPORT_TABLES:
            # ``batch`` holds the distinct paths the batch delivered lines for.
            lines = staged_lines_of(self.spark, self.staging(table), batch, self.schemas[table])
            if table == "spending_report_lines":
                lines = S.spending_lines(lines)
            lines = newest_lines(lines)
            ready = lines.join(complete_files(lines), "path", "left_semi")
            name, rows = self._parse(table, ready)
            written = self.add_contribution(name, rows, batch_id)
            # Keys of earlier deliveries of the same files may lose rows, so they count too.
            earlier = self.contributions(name, rows.schema).join(written.select("path").distinct(), "path", "left_semi")
            return written.select(*KEYS).unionByName(earlier.select(*KEYS))
        if table == "primary_enrollment":
            written = self.add_contribution("primary", E.primary_code_totals(batch), batch_id)
            lookup = E.municipality_lookup(self.staged("municipality_codes"))
            return written.join(lookup, "municipality_code").select(*KEYS)
        if table == "secondary_enrollment":
            return self.add_contribution("secondary", E.enrollment_secondary(batch), batch_id).select(*KEYS)
        # Lookup rows: name every year in which primary facts carry their codes.
        per_code = self.primary_per_code().select("year", "municipality_code")
        return per_code.join(E.municipality_lookup(batch), "municipality_code").select(*KEYS)

    def _parse(self, table: str, lines: DataFrame) -> tuple[str, DataFrame]:
        """Rows of complete report files, each tagged with its path."""
        if table == "spending_report_lines":
            return "spending", file_budget_sums(lines)
        if table == "regional_report_lines":
            return "regional", E.regional_counts(lines, with_path=True)
        return "poverty", PV.poverty_rate(lines, with_path=True)

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[table])

    @property
    def _regional_schema(self) -> StructType:
        return self._parse("regional_report_lines", self._empty("regional_report_lines"))[1].schema

    @property
    def _poverty_schema(self) -> StructType:
        return self._parse("poverty_report_lines", self._empty("poverty_report_lines"))[1].schema

    @property
    def _spending_schema(self) -> StructType:
        return self._parse("spending_report_lines", self._empty("spending_report_lines"))[1].schema

    @property
    def _primary_schema(self) -> StructType:
        return E.primary_code_totals(self._empty("primary_enrollment")).schema

    @property
    def _secondary_schema(self) -> StructType:
        return E.enrollment_secondary(self._empty("secondary_enrollment")).schema

    # ------------------------------------------------------------ batches

    def handler(self, table: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            if table in REPORT_TABLES:
                batch = stage_lines(self.spark, self.staging(table), batch, batch_id)
            elif table == "municipality_codes":
                stage_batch(self.spark, self.staging(table), batch, batch_id)
            affected_root = f"{self.root}/affected/{table}/batch_id={batch_id}"
            self.contribute(table, batch, batch_id).distinct().write.mode("overwrite").parquet(affected_root)
            affected = self.spark.read.parquet(affected_root)
            if affected.head(1):
                replace_keys(self.spark, f"{self.root}/panel", self.panel_rows(affected), KEYS, affected)

        return handle

    def run(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Catch every input up (lookup first, so primary facts find their names), then return the panel."""
        for table in ("municipality_codes", *REPORT_TABLES, "primary_enrollment", "secondary_enrollment"):
            stream = table_stream(self.spark, self.folder, table, max_files_per_trigger)
            run_until_caught_up(stream, f"{self.root}/checkpoint/{table}", self.handler(table))
        panel = read_keyed(self.spark, f"{self.root}/panel")
        if panel is None:
            return self.panel_rows(self.spark.createDataFrame([], "year int, municipality string"))
        return panel.select(*P.PANEL_COLUMNS)


def streaming_panel_refresh(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The merged panel table, kept current as any of its six inputs receives new rows or files."""
    root = job_folder(spark, "streaming_panel_refresh", folder)
    return PanelRefresh(spark, folder, root).run(max_files_per_trigger)
