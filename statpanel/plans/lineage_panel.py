"""The panel by current municipality: every fact placed once, whatever name or code it carries.

Sources name municipalities in three ways: school rows by code, possibly that of
a dissolved municipality or of none; secondary schools by town, through the
register of locations; report files by name. The *lineages* of the code lookup
join them: each code and each name of the lookup belongs to exactly one lineage,
whose current code stands for it.

Each source is summed per year and place first. The sums are stacked into one
table of facts, joined once with the places of the lookup and grouped once, so
the panel needs no chain of joins, and its keys cannot repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import MONEY
from statpanel.functions.rowsum import row_sum_min_count, row_sum_strict
from statpanel.functions.text import MUNICIPALITY_ALIASES, alias_values
from statpanel.functions.tracks import MAIN_TRACKS
from statpanel.operators.reshape import pivot_sum
from statpanel.plans.enrollment import (
    TRACK_COLUMNS,
    distinct_deliveries,
    distinct_primary,
    location_register,
    primary_pupils,
    secondary_located,
)
from statpanel.plans.lookup import municipality_code_lineage, municipality_dimension
from statpanel.plans.panel import PANEL_MEASURES
from statpanel.plans.spending import BUDGET

COUNTS = ("primary_total", "mbo1", "mbo2", "hbo", "wo", *TRACK_COLUMNS, "other_tracks")
LOOKUP_NAMES = {alias: name for name, alias in MUNICIPALITY_ALIASES.items()}
OBSERVED = "year is not null and current_code is not null"


# ---------------------------------------------------------------- places


def code_place(code: str) -> Column:
    """The place of facts that carry a municipality code."""
    return F.concat(F.lit("code "), F.col(code).cast("string"))


def _name_place(name: str) -> Column:
    return F.concat(F.lit("name "), alias_values(F.col(name), LOOKUP_NAMES))


def known_places(codes: DataFrame) -> DataFrame:
    """Every code and every name of the lookup with the current code of its lineage: place, current_code."""
    lineage = municipality_code_lineage(codes)
    names = lineage.select(F.explode("names").alias("name"), "current_code").distinct()
    return lineage.select(code_place("code").alias("place"), "current_code").union(
        names.select(F.concat(F.lit("name "), "name"), "current_code")
    )


def place_facts(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """``facts`` with the ``current_code`` of the municipality that each belongs to, null where none fits."""
    return facts.join(known_places(codes), "place", "left").drop("place")


# ---------------------------------------------------------------- facts


def primary_facts(primary: DataFrame) -> DataFrame:
    """Primary pupils per year and code; rows delivered more than once count once."""
    return (
        distinct_primary(primary)
        .groupBy(F.col("peiljaar").alias("year"), F.col("gemeentenummer").alias("municipality_code"))
        .agg(F.sum(primary_pupils(F.col("aantal_leerlingen"))).alias("primary_total"))
        .withColumns({"source": F.lit("primary"), "place": code_place("municipality_code")})
    )


def secondary_facts(secondary: DataFrame, locations: DataFrame) -> DataFrame:
    """Secondary pupils per year, town and code of the school's municipality; repeated deliveries count once."""
    located = secondary_located(distinct_deliveries(secondary), locations).withColumnRenamed("place", "municipality")
    keys = ("year", "municipality", "municipality_code")
    wide = pivot_sum(located, keys, "track", "pupils", MAIN_TRACKS, other="other_tracks")
    return wide.withColumns({"source": F.lit("secondary"), "place": code_place("municipality_code")})


def named_facts(source: str, rows: DataFrame) -> DataFrame:
    """Report rows (year, municipality, measures), placed by their exact municipality name; equal rows count once."""
    return rows.distinct().withColumns({"source": F.lit(source), "place": _name_place("municipality")})


def budget_facts(current_spending: DataFrame) -> DataFrame:
    """Budgeted spending per year and municipality, from the current row of every task."""
    budget = current_spending.where(F.col("report_type") == BUDGET).groupBy("year", "municipality")
    return named_facts("spending", budget.agg(F.sum("total").cast(MONEY).alias("education_expenses")))


def stack_facts(*facts: DataFrame) -> DataFrame:
    """All facts in one table; measures that a source lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)


# ---------------------------------------------------------------- panel


def clean_panel(placed: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per year and current municipality with any fact.

    Counts and money are summed over the facts of the lineage, null where no fact
    has a value; the child poverty rate is the largest one. Totals follow from
    these sums as in the enrollment panel.
    """
    sums = placed.where(OBSERVED).groupBy("year", "current_code").agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        F.sum("education_expenses").cast(MONEY).alias("education_expenses"),
        F.max("child_poverty_rate").alias("child_poverty_rate"),
    )
    totals = sums.withColumns(
        {
            "total_enrollment": row_sum_min_count(*COUNTS),
            "mbo_total": row_sum_strict("mbo1", "mbo2"),
            "secondary_total": row_sum_strict(*TRACK_COLUMNS),
        }
    )
    return with_names(totals, codes).select("year", "current_code", "municipality", *PANEL_MEASURES)


def with_names(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``rows`` with the name of the municipality that their ``current_code`` stands for."""
    names = municipality_dimension(codes).select(F.col("code").alias("current_code"), F.col("name").alias("municipality"))
    return rows.join(names, "current_code")


def unplaced_facts(placed: DataFrame) -> DataFrame:
    """Facts without a year or without a municipality, with the name, town or code they carry."""
    first = ("source", "year", "municipality_code", "municipality")
    measures = [c for c in placed.columns if c not in (*first, "current_code")]
    return placed.where(f"not ({OBSERVED})").select(*first, *measures)


# ---------------------------------------------------------------- analyses


def secondary_commuter_balance(placed: DataFrame, codes: DataFrame) -> DataFrame:
    """Secondary pupils living in a municipality beside those at school there.

    ``placed`` holds facts of secondary schools and of the reports' own counts by
    home municipality (``resident_pupils``). Municipalities with both figures in
    a year are returned; a positive ``net_inflow`` means that they draw pupils.
    """
    sums = placed.where(OBSERVED).groupBy("year", "current_code").agg(
        F.sum("resident_pupils").alias("resident_pupils"),
        F.sum(row_sum_strict(*TRACK_COLUMNS, "other_tracks")).alias("attending_pupils"),
    )
    ratio = F.when(F.col("resident_pupils") != 0, F.col("attending_pupils").cast("double") / F.col("resident_pupils"))
    return with_names(sums.dropna(subset=["resident_pupils", "attending_pupils"]), codes).select(
        "year",
        "current_code",
        "municipality",
        "resident_pupils",
        "attending_pupils",
        (F.col("attending_pupils") - F.col("resident_pupils")).alias("net_inflow"),
        ratio.alias("attendance_ratio"),
    )


def poverty_group_outcomes(panel: DataFrame, groups: int = 5) -> DataFrame:
    """School tracks and spending per pupil of municipalities grouped by child poverty, per year.

    Municipalities with a rate are ordered by it (ties: by code) and cut into
    ``groups`` of equal size, 1 having the lowest rates. Shares and spending
    divide sums over the group, so that large municipalities weigh more.
    """
    year = Window.partitionBy("year")
    position = F.row_number().over(year.orderBy("child_poverty_rate", "current_code")) - 1
    ranked = panel.where(F.col("child_poverty_rate").isNotNull()).withColumn(
        "poverty_group", (1 + F.floor(groups * position / F.count("*").over(year))).cast("int")
    )
    both = F.col("education_expenses").isNotNull() & F.col("total_enrollment").isNotNull()
    pupils = row_sum_min_count(*TRACK_COLUMNS)

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(F.sum(whole) != 0, F.coalesce(F.sum(part), F.lit(0)).cast("double") / F.sum(whole))

    return ranked.groupBy("year", "poverty_group").agg(
        F.count("*").alias("municipalities"),
        F.min("child_poverty_rate").alias("min_rate"),
        F.max("child_poverty_rate").alias("max_rate"),
        ratio(F.when(both, 1000 * F.col("education_expenses")), F.when(both, F.col("total_enrollment"))).alias("euros_per_pupil"),
        *[ratio(F.col(track), pupils).alias(f"{track}_share") for track in ("praktijk", "havo_vwo", "vmbo", "havo", "vwo")],
    )


# ---------------------------------------------------------------- graph


def _node(kind: str, *parts: str) -> Column:
    """``kind:part:part``, null if any part is."""
    return F.concat(F.lit(kind), *[p for part in parts for p in (F.lit(":"), F.col(part).cast("string"))])


def _triples(rows: DataFrame, subject: Column, predicate: str, value: Column) -> DataFrame:
    """Distinct triples; text and nodes go to ``object``, numbers to ``value``."""
    found = rows.select(subject.alias("subject"), F.lit(predicate).alias("predicate"), value.alias("end"))
    is_text = found.schema["end"].dataType.simpleString() == "string"
    ends = (F.col("end"), F.lit(None)) if is_text else (F.lit(None), F.col("end"))
    return (
        found.dropna()
        .distinct()
        .select("subject", "predicate", ends[0].cast("string").alias("object"), ends[1].cast("double").alias("value"))
    )


def knowledge_graph(panel: DataFrame, secondary: DataFrame, locations: DataFrame, codes: DataFrame) -> DataFrame:
    """Municipalities, provinces, schools, boards and yearly observations as distinct linked triples.

    A triple is (subject, predicate, object) or, for numbers, (subject,
    predicate, value). Every lineage of the lookup is a municipality, with the
    name and province of its current code. Each predicate is made distinct on its
    own, so no shuffle holds the whole graph.
    """
    places = known_places(codes)
    current = municipality_dimension(codes).join(places.select(F.col("current_code").alias("code")).distinct(), "code")
    municipality, school = _node("municipality", "code"), _node("school", "brinvestigingsnummer")
    register = location_register(locations).withColumn("place", code_place("municipality_code"))
    towns = secondary.select("brinvestigingsnummer", "plaatsnaam_vestiging").distinct()
    placed = towns.join(register, ["brinvestigingsnummer", "plaatsnaam_vestiging"]).join(places, "place")
    observation = _node("observation", "current_code", "year")
    figures = panel.select(
        observation.alias("subject"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("predicate"), F.col(m).cast("double").alias("value")) for m in ("year", *PANEL_MEASURES)])
        ).alias("figure"),
    ).select("subject", "figure.predicate", F.lit(None).cast("string").alias("object"), "figure.value")
    return reduce(
        DataFrame.union,
        [
            _triples(current, municipality, "name", F.col("name")),
            _triples(current, municipality, "in_province", _node("province", "province")),
            _triples(secondary, school, "run_by", _node("board", "bevoegd_gezag")),
            _triples(placed, school, "in_municipality", _node("municipality", "current_code")),
            _triples(panel, observation, "of", _node("municipality", "current_code")),
            figures.where("value is not null"),
        ],
    )
