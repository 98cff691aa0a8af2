"""School planning and policy questions answered per current municipality.

Facts are placed as in :mod:`statpanel.plans.lineage_panel`: through the code of
the school's municipality, dissolved codes counting toward their successor, and
rows that were delivered more than once counting once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.tracks import MAIN_TRACKS
from statpanel.operators.reshape import pivot_sum
from statpanel.plans.enrollment import TRACK_COLUMNS, distinct_deliveries, distinct_primary, primary_pupils, secondary_located
from statpanel.plans.lineage_panel import code_place, place_facts, with_names


def _sum(columns) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _diversity(whole: Column) -> Column:
    """Entropy of the track columns of a row with ``whole`` pupils: 0 when all are in one track."""
    shares = [F.col(track) / whole for track in TRACK_COLUMNS]
    return _sum([F.when(share > 0, -share * F.log(share)).otherwise(0.0) for share in shares])


def school_track_separation(secondary: DataFrame, locations: DataFrame, codes: DataFrame) -> DataFrame:
    """How far the schools of a municipality separate pupils by track, per year.

    ``separation`` is the part of the municipality's diversity of tracks that lies
    between its schools: 0 when all have the same mix and 1 when each has one
    track. It is null where all pupils are in one track. Schools without pupils in
    the five main tracks are left out, and so are schools of no known municipality.
    """
    located = secondary_located(distinct_deliveries(secondary), locations).withColumn("place", code_place("municipality_code"))
    placed = place_facts(located.where("year is not null"), codes).where("current_code is not null")
    schools = pivot_sum(placed, ("year", "current_code", "brinvestigingsnummer"), "track", "pupils", MAIN_TRACKS)
    schools = schools.withColumn("pupils", _sum([F.col(t) for t in TRACK_COLUMNS])).where("pupils > 0")
    totals = schools.groupBy("year", "current_code").agg(
        F.count("*").alias("schools"),
        F.sum(F.col("pupils") * _diversity(F.col("pupils"))).alias("within"),
        *[F.sum(c).alias(c) for c in (*TRACK_COLUMNS, "pupils")],
    )
    totals = totals.withColumn("diversity", _diversity(F.col("pupils")))
    separation = F.when(F.col("diversity") > 0, 1 - F.col("within") / F.col("pupils") / F.col("diversity"))
    return with_names(totals, codes).select(
        "year", "current_code", "municipality", "schools", "pupils", separation.alias("separation")
    )


def primary_pupil_projection(primary: DataFrame, codes: DataFrame, years_ahead: int = 5) -> DataFrame:
    """Primary pupils per municipality and age for the years after the last one.

    Each group of children moves up one age a year and is multiplied by how such
    groups grew or shrank in that municipality over all pairs of successive
    years. Ages that no group moves into, such as the youngest, stay as they are
    in the last year. An empty table gives an empty result.
    """
    # The years and ages of the table are few; they decide which pairs of years can be compared.
    known = primary.agg(F.collect_set("peiljaar").alias("years"), F.collect_set("leeftijd").alias("ages")).first()
    last, ages = max(known.years, default=0), sorted(known.ages) or [0]
    facts = distinct_primary(primary).groupBy("peiljaar", "leeftijd", "gemeentenummer").agg(
        F.sum(primary_pupils(F.col("aantal_leerlingen"))).alias("pupils")
    )
    placed = place_facts(facts.withColumn("place", code_place("gemeentenummer")), codes).where("current_code is not null")

    def pupils_of(age: Column, years: list[int]) -> Column:
        return F.coalesce(F.sum(F.when((F.col("leeftijd") == age) & F.col("peiljaar").isin(years), F.col("pupils"))), F.lit(0))

    by_age = placed.groupBy("current_code").agg(
        F.array(
            *[
                F.struct(
                    F.lit(age).alias("age"),
                    pupils_of(F.lit(age), [last]).cast("double").alias("now"),
                    pupils_of(F.lit(age), [y for y in known.years if y - 1 in known.years]).alias("arrived"),
                    pupils_of(F.lit(age - 1), [y for y in known.years if y + 1 in known.years]).alias("set_out"),
                )
                for age in ages
            ]
        ).alias("ages")
    )
    rows = by_age.select("current_code", F.inline("ages"))
    younger = Window.partitionBy("current_code").orderBy("age")
    ratio = F.when(F.col("set_out") != 0, F.col("arrived") / F.col("set_out"))
    rows = rows.withColumns({"ratio": ratio, "pupils_0": F.col("now")})
    for k in range(1, years_ahead + 1):
        moved = F.lag(f"pupils_{k - 1}").over(younger) * F.col("ratio")
        rows = rows.withColumn(f"pupils_{k}", F.coalesce(moved, "now"))
    years = [F.struct(F.lit(last + k).alias("year"), F.col(f"pupils_{k}").alias("pupils")) for k in range(1, years_ahead + 1)]
    projected = rows.select("current_code", "age", F.inline(F.array(*years)))
    return with_names(projected, codes).select("current_code", "municipality", "year", "age", "pupils")
