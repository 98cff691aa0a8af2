"""The municipality code lookup: validation, a clean dimension, and code lineages.

The lookup is a geographic export with one row per code and snapshot year.
It is dirty: a code can appear twice, and a dissolved municipality keeps its
old code next to its successor's under the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.text import alias_values
from statpanel.operators.graph import connected_components
from statpanel.plans.enrollment import primary_pupils


def municipality_dimension(codes: DataFrame) -> DataFrame:
    """One row per code from its latest snapshot (ties: smallest name)."""
    latest = Window.partitionBy("gemeente_code").orderBy(
        F.col("jaar").desc_nulls_last(), F.col("gemeente_name").asc_nulls_last()
    )
    per_code = Window.partitionBy("gemeente_code")
    ranked = codes.select(
        "gemeente_code",
        "gemeente_name",
        "provincie_name",
        "jaar",
        F.row_number().over(latest).alias("pick"),
        F.count("*").over(per_code).alias("rows"),
    )
    return ranked.where(F.col("pick") == 1).select(
        F.col("gemeente_code").alias("code"),
        alias_values(F.col("gemeente_name")).alias("name"),
        F.col("provincie_name").alias("province"),
        F.col("jaar").alias("snapshot_year"),
        "rows",
    )


def lookup_duplicate_codes(codes: DataFrame) -> DataFrame:
    """Codes with more than one row, and names shared by two or more codes."""
    years = F.array_sort(F.collect_set("jaar"))
    by_code = (
        codes.groupBy("gemeente_code")
        .agg(F.count("*").alias("rows"), F.count_distinct("gemeente_name").alias("distinct_names"), years.alias("years"))
        .where(F.col("rows") > 1)
        .select(
            F.lit("code").alias("kind"),
            F.col("gemeente_code").cast("string").alias("value"),
            "rows",
            "distinct_names",
            "years",
        )
    )
    by_name = (
        codes.groupBy("gemeente_name")
        .agg(F.count("*").alias("rows"), F.count_distinct("gemeente_code").alias("codes"), years.alias("years"))
        .where(F.col("codes") >= 2)
        .select(
            F.lit("name").alias("kind"),
            F.col("gemeente_name").alias("value"),
            "rows",
            F.lit(1).cast("bigint").alias("distinct_names"),
            "years",
        )
    )
    return by_code.unionByName(by_name)


def municipality_code_lineage(codes: DataFrame) -> DataFrame:
    """Codes grouped into lineages (components linked by shared names), with the current code."""
    components = connected_components(codes, "gemeente_code", "gemeente_name")
    rows = codes.select(
        F.col("gemeente_code").alias("node"), F.col("gemeente_name").alias("name"), F.col("jaar")
    ).join(components, "node")
    per_lineage = rows.groupBy("component").agg(
        F.count_distinct("node").alias("lineage_size"),
        F.max_by("node", F.struct(F.col("jaar"), F.col("node"))).alias("current_code"),
        F.array_sort(F.collect_set("name")).alias("names"),
    )
    return components.join(per_lineage, "component").select(
        F.col("node").alias("code"),
        F.col("component").alias("lineage_id"),
        "lineage_size",
        "current_code",
        "names",
    )


def primary_by_lineage(primary: DataFrame, codes: DataFrame) -> DataFrame:
    """Primary pupils per year and current municipality, following dissolved codes.

    Facts are summed per (year, code) before they meet the lineage table,
    which has exactly one row per code, so no fact is counted twice.
    """
    lineage = municipality_code_lineage(codes).select(F.col("code").alias("gemeentenummer"), "current_code")
    names = municipality_dimension(codes).select(F.col("code").alias("current_code"), F.col("name").alias("municipality"))
    per_code = primary.where(F.col("gemeentenummer").isNotNull()).groupBy(
        F.col("peiljaar").alias("year"), "gemeentenummer"
    ).agg(F.sum(primary_pupils(F.col("aantal_leerlingen"))).alias("pupils"))
    placed = per_code.join(lineage, "gemeentenummer")
    totals = placed.groupBy("year", "current_code").agg(F.sum("pupils").alias("primary_total"))
    return totals.join(names, "current_code", "left").select("year", "current_code", "municipality", "primary_total")
