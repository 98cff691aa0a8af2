"""Reading statistical report files: preamble, two header rows, body, footer.

A report arrives as a *lines table* with one row per physical line:
``path, line_number (1-based), line, file_modified``. :func:`read_report_lines`
builds that table from real files; the parsed datasets below only ever see the
lines table, so the same code serves files on storage and line tables kept in
Parquet.

Layout of every report file::

    line 1 .. p            preamble (title, notes)       p = 4 (spending, poverty), 3 (regional)
    line p + 1             column names
    line p + 2             units row, discarded
    line p + 3 .. last - 1 body rows (empty lines skipped)
    last line              footer (source note), dropped

Per-file facts (last line, header) come from one aggregation by ``path``; that
table has one row per file and is joined back to the lines, so no file is ever
gathered into a single task, however large it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.cells import (
    DEFAULT_NULL_MARKERS,
    DOT_MARKER,
    clean_line,
    null_markers,
    split_cells,
)
from statpanel.session import checkpoint_root

LINE_COLUMNS = ("path", "line_number", "line", "file_modified")


@dataclass(frozen=True)
class ReportLayout:
    """How one dataset's report files are laid out."""

    dataset: str
    preamble: int
    null_markers: tuple[str, ...]
    key_names: tuple[str, ...]
    file_prefix: str

    @property
    def header_line(self) -> int:
        return self.preamble + 1

    @property
    def first_body_line(self) -> int:
        return self.preamble + 3


SPENDING = ReportLayout(
    dataset="spending",
    preamble=4,
    null_markers=DEFAULT_NULL_MARKERS + (DOT_MARKER,),
    key_names=("municipality", "report_type", "task"),
    file_prefix="Gemeenten_",
)
REGIONAL = ReportLayout(
    dataset="regional",
    preamble=3,
    null_markers=DEFAULT_NULL_MARKERS + (DOT_MARKER,),
    key_names=("year", "municipality"),
    file_prefix="Regionale_kerncijfers_",
)
# Poverty files do not declare '.' as missing: such a cell is an error there.
POVERTY = ReportLayout(
    dataset="poverty",
    preamble=4,
    null_markers=DEFAULT_NULL_MARKERS,
    key_names=("year", "municipality", "income_threshold"),
    file_prefix="Laag_en_langdurig_laag_inkomen_",
)
LAYOUTS = {layout.dataset: layout for layout in (SPENDING, REGIONAL, POVERTY)}


def read_report_lines(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Read every file under ``root`` (recursively) whose name matches ``pattern`` as a lines table.

    Files are read line by line in ordinary splits, so a large file is spread
    over many tasks. Line numbers are made exact by numbering lines within
    each split and adding the line counts of the file's earlier splits, taken
    from a small per-split table. The numbered lines are checkpointed once, so
    a recomputed task can never renumber them.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_modification_time").alias("file_modified"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    # Both branches below must see the same row ids: materialise them once in
    # the cluster's checkpoint folder (this also cuts the lineage to the files).
    checkpoint_root(spark)
    raw = raw.checkpoint()
    blocks = raw.groupBy("path", "block_start").agg(
        F.min("row_id").alias("block_first_id"), F.count("*").alias("block_lines")
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0)))
    numbered = raw.join(blocks, ["path", "block_start"]).select(
        "path",
        (F.col("row_id") - F.col("block_first_id") + F.col("lines_before") + 1).cast("int").alias("line_number"),
        "line",
        "file_modified",
    )
    return numbered


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail at once when ``df`` has no row (a dataset without any file)."""
    if not df.head(1):
        raise FileNotFoundError(f"no file found for {what}")
    return df


def file_name(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder(path: Column) -> Column:
    """The part of a path up to the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def header_rows(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """One row per file with column names: path, header_cells (raw names).

    The line number is tested in the scan, so only header lines are read as text.
    """
    headers = lines.where((F.col("line_number") == layout.header_line) & F.col("line").isNotNull())
    text = headers.groupBy("path").agg(F.max(clean_line(F.col("line"))).alias("text"))
    return text.select("path", split_cells(F.col("text")).alias("header_cells"))


def report_files(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """One row per file: path, file_modified, last_line, header_cells (raw names, null without a header)."""
    ends = lines.groupBy("path").agg(
        F.max("file_modified").alias("file_modified"), F.max("line_number").alias("last_line")
    )
    return ends.join(header_rows(lines, layout), "path", "left")


def body_rows(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """Every body row of every file: dataset, path, line_number, cells, header_cells, file_modified.

    ``cells`` are the unquoted texts, with the layout's missing markers as null;
    ``header_cells`` are the file's raw column names, by position.
    """
    files = report_files(lines, layout)
    text = clean_line(F.col("line"))
    candidates = lines.where(F.col("line_number") >= layout.first_body_line).select(
        "path", "line_number", text.alias("text")
    )
    in_body = F.col("line_number") < F.col("last_line")
    joined = candidates.join(files, "path").where(in_body & (F.col("text") != F.lit("")))
    # The cells depend on the file's last line as well as on the text, so a
    # filter on a parsed cell can never be pushed below this join, where it
    # would see (and fail on) the footer line.
    cells = F.when(in_body, null_markers(split_cells(F.col("text")), layout.null_markers))
    return joined.select(
        F.lit(layout.dataset).alias("dataset"),
        "path",
        "line_number",
        cells.alias("cells"),
        "header_cells",
        "file_modified",
    )


def header_names(layout: ReportLayout) -> Column:
    """The working column names: fixed key names for the leading positions, else the raw name."""
    keys = F.array(*[F.lit(k) for k in layout.key_names])
    return F.transform(
        F.col("header_cells"),
        lambda name, i: F.when(i < len(layout.key_names), F.element_at(keys, i + 1)).otherwise(name),
    )


def report_headers(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """One row per file and header position: dataset, path, position, raw_name, name."""
    named = header_rows(lines, layout).select("path", "header_cells", header_names(layout).alias("names"))
    return named.select(
        F.lit(layout.dataset).alias("dataset"),
        "path",
        F.posexplode(F.arrays_zip(F.col("header_cells").alias("raw_name"), F.col("names").alias("name"))),
    ).select(
        "dataset",
        "path",
        F.col("pos").cast("int").alias("position"),
        F.col("col.raw_name").alias("raw_name"),
        F.col("col.name").alias("name"),
    )


def cell(position: int) -> Column:
    """Body cell at a 0-based position, null when the row is shorter."""
    return F.try_element_at(F.col("cells"), F.lit(position + 1))


def header_position(name: str) -> Column:
    """0-based position of a named column in the row's own file header; fails when absent."""
    pos = F.array_position(F.col("header_cells"), F.lit(name))
    return F.when(pos > 0, pos - 1).otherwise(
        F.raise_error(F.concat(F.lit(f"column '{name}' missing in header of "), F.col("path"))).cast("long")
    )


def cell_named(name: str) -> Column:
    """Body cell under the header column called ``name``."""
    return F.try_element_at(F.col("cells"), (header_position(name) + 1).cast("int"))


def file_inventory(lines: DataFrame, layout: ReportLayout) -> DataFrame:
    """Audit facts per file: line and body counts, header width, byte-order mark, line endings."""
    first_line = F.when(F.col("line_number") == 1, F.col("line").startswith("\ufeff"))
    header = F.when(F.col("line_number") == layout.header_line, clean_line(F.col("line")))
    files = lines.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.max("line_number").alias("last_line"),
        F.max("file_modified").alias("file_modified"),
        F.coalesce(F.max(first_line), F.lit(False)).alias("has_bom"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.max(header).alias("header_text"),
    )
    body = body_rows(lines, layout)
    widths = body.groupBy("path").agg(
        F.count("*").alias("body_rows"),
        F.sum(F.when(F.size("cells") != F.size("header_cells"), 1).otherwise(0)).alias("width_mismatches"),
    )
    return files.join(widths, "path", "left").select(
        F.lit(layout.dataset).alias("dataset"),
        "path",
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("body_rows"), F.lit(0)).cast("bigint").alias("body_rows"),
        F.when(F.col("header_text").isNotNull(), F.size(split_cells(F.col("header_text"))))
        .cast("int")
        .alias("header_cells"),
        F.coalesce(F.col("width_mismatches"), F.lit(0)).cast("bigint").alias("width_mismatches"),
        F.col("file_modified").cast("timestamp").alias("file_modified"),
        "has_bom",
        "crlf",
    )
