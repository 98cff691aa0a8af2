"""Pupil counts by education level from three sources.

* regional report files: MBO (two learning paths), HBO and WO students by the
  municipality they live in;
* primary schools: pupils per school location, year and age, placed in a
  municipality through its code and the code lookup;
* secondary schools: pupils per location, year, free-text track label and
  grade, placed by the town of the location.

Tables are aggregated to (year, municipality) before any join, so every join
runs on small per-key tables; the heavy work is one partially-aggregated scan
per source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import parse_count, parse_int
from statpanel.functions.rowsum import row_sum_min_count, row_sum_strict
from statpanel.functions.text import MUNICIPALITY_ALIASES, alias_values, municipality_from_place
from statpanel.functions.tracks import MAIN_TRACKS, VMBO_PATHS, classify_subtrack, classify_track
from statpanel.operators.joins import align_panels
from statpanel.operators.keys import distinct_rows, row_hash
from statpanel.operators.reshape import pivot_sum
from statpanel.sources.reports import REGIONAL, body_rows, cell, cell_named

PANEL_KEYS = ("year", "municipality")

# Header names of the regional report columns the panel uses.
REGIONAL_PREFIX = "Onderwijs|Naar woongemeente|Leerlingen/studenten|"
REGIONAL_MEASURES = {
    "mbo1": REGIONAL_PREFIX + "Beroepsopleidende leerweg",
    "mbo2": REGIONAL_PREFIX + "Beroepsbegeleidende leerweg",
    "hbo": REGIONAL_PREFIX + "Hoger beroepsonderwijs",
    "wo": REGIONAL_PREFIX + "Wetenschappelijk onderwijs",
}

# Secondary pupils by the municipality they live in.
RESIDENT_PUPILS = {"resident_pupils": REGIONAL_PREFIX + "Voortgezet onderwijs"}

SUPPRESSED = -1
TRACK_COLUMNS = tuple(MAIN_TRACKS.values())

ENROLLMENT_PANEL_COLUMNS = (
    "year",
    "municipality",
    "total",
    "secondary_total",
    "primary_total",
    "mbo1",
    "mbo2",
    "mbo_total",
    "hbo",
    "wo",
    "havo",
    "havo_vwo",
    "praktijk",
    "vmbo",
    "vwo",
    "other_tracks",
)


# ---------------------------------------------------------------- regional


def regional_counts(
    lines: DataFrame, with_path: bool = False, measures: Mapping[str, str] = REGIONAL_MEASURES
) -> DataFrame:
    """MBO, HBO and WO students per body row of the regional report (repeats kept).

    Measure columns are found by header name in each file; the report's own
    secondary-school column is not among them (secondary pupils come from the
    school file, so using both would count them twice). ``with_path`` keeps
    the file path as a first column.
    """
    body = body_rows(lines, REGIONAL)
    return body.select(
        *(["path"] if with_path else []),
        parse_int(cell(0)).alias("year"),
        cell(1).alias("municipality"),
        *[parse_count(cell_named(header)).alias(name) for name, header in measures.items()],
    )


# ---------------------------------------------------------------- primary


def primary_pupils(pupils: Column) -> Column:
    """A suppressed count (-1) counts as 0; other values as they are."""
    return F.when(pupils == SUPPRESSED, F.lit(0)).otherwise(pupils)


def distinct_primary(primary: DataFrame) -> DataFrame:
    """Location, year, age, municipality code and pupils of primary rows, with rows delivered more than once once."""
    columns = ("peiljaar", "leeftijd", "gemeentenummer", "aantal_leerlingen")
    return distinct_rows(primary, ("brin_nummer", "vestigingsnummer"), columns)


def municipality_lookup(codes: DataFrame) -> DataFrame:
    """Every lookup row as (municipality_code, municipality), names aliased; repeats kept."""
    return codes.select(
        F.col("gemeente_code").alias("municipality_code"),
        alias_values(F.col("gemeente_name"), MUNICIPALITY_ALIASES).alias("municipality"),
    )


def location_count(*cols: str) -> Column:
    return F.count_distinct(*[F.col(c) for c in cols])


def primary_by_code(primary: DataFrame) -> DataFrame:
    """Primary pupils per year and municipality code, before names are attached."""
    facts = primary.where(F.col("gemeentenummer").isNotNull())
    return facts.groupBy(F.col("peiljaar").alias("year"), F.col("gemeentenummer").alias("municipality_code")).agg(
        F.sum(primary_pupils(F.col("aantal_leerlingen"))).alias("pupils"),
        F.sum(F.when(F.col("aantal_leerlingen") == SUPPRESSED, 1).otherwise(0)).cast("bigint").alias("suppressed"),
        location_count("brin_nummer", "vestigingsnummer").alias("locations"),
    )


def enrollment_primary(primary: DataFrame, codes: DataFrame) -> DataFrame:
    """Primary pupils per year and municipality via the code lookup.

    Facts are summed per (year, code) first and only then joined to the
    lookup, so the join sees one row per code and year. Each lookup row gives
    its own output row: two codes with one name give two rows with one key,
    and unknown or null codes contribute nothing.
    """
    return name_code_totals(primary_code_totals(primary), codes)


def primary_code_totals(primary: DataFrame) -> DataFrame:
    """Primary pupils per (year, municipality_code) as ``primary_total``; null codes dropped.

    Works on a static table and on a stream alike (a streaming aggregation
    keeps one state row per year and code).
    """
    return primary.where(F.col("gemeentenummer").isNotNull()).groupBy(
        F.col("peiljaar").alias("year"), F.col("gemeentenummer").alias("municipality_code")
    ).agg(F.sum(primary_pupils(F.col("aantal_leerlingen"))).alias("primary_total"))


def name_code_totals(per_code: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach names to per-code totals: one output row per matching lookup row."""
    return per_code.join(municipality_lookup(codes), "municipality_code", "inner").select(
        "year", "municipality", "primary_total"
    )


def primary_by_name(primary: DataFrame, codes: DataFrame) -> DataFrame:
    """Primary pupils per year and municipality name, each code of the name counted once.

    Unlike :func:`enrollment_primary` this gives one row per key, however often
    the lookup repeats a code, and adds up the codes that share a name.
    """
    named = primary_code_totals(primary).join(municipality_lookup(codes).distinct(), "municipality_code")
    return named.groupBy("year", "municipality").agg(F.sum("primary_total").alias("primary_total"))


def primary_unknown_codes(primary: DataFrame, codes: DataFrame) -> DataFrame:
    """Primary facts whose code is null or unknown to the lookup."""
    known = codes.select(F.col("gemeente_code").alias("gemeentenummer")).distinct()
    return primary.join(known, "gemeentenummer", "left_anti")


def primary_unknown_summary(unplaced: DataFrame) -> DataFrame:
    """Unplaced primary facts per year and code (a null code is its own group)."""
    return unplaced.groupBy(F.col("peiljaar").alias("year"), F.col("gemeentenummer").alias("municipality_code")).agg(
        F.count("*").alias("rows"),
        F.sum(primary_pupils(F.col("aantal_leerlingen"))).alias("pupils"),
        location_count("brin_nummer", "vestigingsnummer").alias("locations"),
    )


def primary_age_distribution(primary: DataFrame) -> DataFrame:
    """National primary pupils per year and age, suppressed counts reported apart."""
    suppressed = F.col("aantal_leerlingen") == SUPPRESSED
    return primary.groupBy(F.col("peiljaar").alias("year"), F.col("leeftijd").alias("age")).agg(
        F.coalesce(F.sum(F.when(~suppressed, F.col("aantal_leerlingen"))), F.lit(0)).cast("bigint").alias("pupils"),
        F.sum(F.when(suppressed, 1).otherwise(0)).cast("bigint").alias("suppressed"),
        F.count("*").alias("rows"),
        location_count("brin_nummer", "vestigingsnummer").alias("locations"),
    )


def primary_repeated_rows(primary: DataFrame) -> DataFrame:
    """Exact repeated primary rows and the pupils they would count twice."""
    cols = primary.columns
    groups = primary.groupBy(*cols).agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1)
    return groups.select(
        F.col("peiljaar").alias("year"),
        "brin_nummer",
        "vestigingsnummer",
        F.col("leeftijd").alias("age"),
        F.col("gemeentenummer").alias("municipality_code"),
        "occurrences",
        ((F.col("occurrences") - 1) * primary_pupils(F.col("aantal_leerlingen"))).cast("bigint").alias("extra_pupils"),
    )


# ---------------------------------------------------------------- secondary


def secondary_classified(secondary: DataFrame, split_vmbo: bool = False, pre_aggregate: bool = True) -> DataFrame:
    """Secondary rows with a grade, a place and a track: year, municipality, grade, track, pupils.

    With ``pre_aggregate`` (the default) pupils are first summed per (year,
    place, grade, label). That aggregation is combined map-side, so the
    shuffle and the label rules only see one row per distinct combination,
    however many fact rows (or however skewed a place) there are. Streams
    pass ``pre_aggregate=False`` because a streaming query allows one
    aggregation.
    """
    # Null tests on the raw columns reach the Parquet scan; a municipality
    # derived from a non-null place is never null.
    present = secondary.where(F.col("leerjaar").isNotNull() & F.col("plaatsnaam_vestiging").isNotNull())
    pupils = F.coalesce(F.col("aantal_leerlingen"), F.lit(0))
    if pre_aggregate:
        present = present.groupBy(
            "schooljaar", "plaatsnaam_vestiging", "leerjaar", "onderwijstype_vo_en_leer_of_verblijfsjaar"
        ).agg(F.sum(pupils).alias("aantal_leerlingen"))
    label = F.col("onderwijstype_vo_en_leer_of_verblijfsjaar")
    track = classify_subtrack(label) if split_vmbo else classify_track(label)
    rows = present.select(
        F.col("schooljaar").alias("year"),
        municipality_from_place(F.col("plaatsnaam_vestiging")).alias("municipality"),
        F.col("leerjaar").alias("grade"),
        track.alias("track"),
        pupils.alias("pupils"),
    )
    return rows.where(F.col("track").isNotNull())


def enrollment_secondary(secondary: DataFrame, pre_aggregate: bool = True) -> DataFrame:
    """Secondary pupils per year and municipality, one column per main track plus other_tracks."""
    rows = secondary_classified(secondary, pre_aggregate=pre_aggregate)
    return pivot_sum(rows, PANEL_KEYS, "track", "pupils", MAIN_TRACKS, other="other_tracks")


def enrollment_secondary_by_grade(secondary: DataFrame) -> DataFrame:
    """As :func:`enrollment_secondary`, per grade as well (before grades are rolled up)."""
    rows = secondary_classified(secondary)
    return pivot_sum(rows, (*PANEL_KEYS, "grade"), "track", "pupils", MAIN_TRACKS, other="other_tracks")


def enrollment_secondary_split(secondary: DataFrame) -> DataFrame:
    """Secondary pupils with VMBO split into its learning paths; vmbo_all adds them back up."""
    rows = secondary_classified(secondary, split_vmbo=True)
    columns = {
        "PRAKTIJK": "praktijk",
        "HAVO/VWO": "havo_vwo",
        "VMBO": "vmbo",
        **VMBO_PATHS,
        "HAVO": "havo",
        "VWO": "vwo",
    }
    wide = pivot_sum(rows, PANEL_KEYS, "track", "pupils", columns, other="other_tracks")
    vmbo_all = row_sum_strict("vmbo", *VMBO_PATHS.values())
    return wide.select(
        "year",
        "municipality",
        "praktijk",
        "havo_vwo",
        "vmbo",
        *VMBO_PATHS.values(),
        vmbo_all.alias("vmbo_all"),
        "havo",
        "vwo",
        "other_tracks",
    )


def enrollment_secondary_long(secondary: DataFrame) -> DataFrame:
    """Secondary pupils per year, municipality and every track name the rules produce."""
    rows = secondary_classified(secondary)
    return rows.groupBy("year", "municipality", "track").agg(F.sum("pupils").alias("pupils"))


def grade_progression(secondary: DataFrame) -> DataFrame:
    """Pupils per year, municipality, track and grade beside those of the next grade a year later.

    A cohort keeps its year minus its grade, so the next group is the one a
    year later in the same window. ``progression`` exceeds 1 where pupils join;
    it is null without a next group or without pupils.
    """
    keys = ("year", "municipality", "track", "grade")
    groups = secondary_classified(secondary).groupBy(*keys).agg(F.sum("pupils").alias("pupils"))
    cohort = Window.partitionBy("municipality", "track", F.col("year") - F.col("grade")).orderBy("year").rangeBetween(1, 1)
    followed = groups.withColumn("next_pupils", F.when(F.col("year").isNotNull(), F.max("pupils").over(cohort)))
    ratio = F.when(F.col("pupils") != 0, F.col("next_pupils").cast("double") / F.col("pupils"))
    return followed.select(*keys, "pupils", "next_pupils", ratio.alias("progression"))


def location_register(locations: DataFrame) -> DataFrame:
    """The municipality code of each location id in a town, from its latest registration (which may have none)."""
    return locations.groupBy("brinvestigingsnummer", F.col("plaatsnaam").alias("plaatsnaam_vestiging")).agg(
        F.max_by("gemeentenummer", "registratie_id").alias("municipality_code")
    )


def distinct_deliveries(secondary: DataFrame) -> DataFrame:
    """The columns that :func:`secondary_located` needs, with rows delivered again under another ``_id`` once."""
    label = "onderwijstype_vo_en_leer_of_verblijfsjaar"
    columns = ("schooljaar", "plaatsnaam_vestiging", label, "leerjaar", "aantal_leerlingen")
    return distinct_rows(secondary.drop("_id"), ("brinvestigingsnummer",), columns)


def secondary_located(secondary: DataFrame, locations: DataFrame) -> DataFrame:
    """Pupils per year, school, town, track and code of the municipality that the school lies in (null: unregistered).

    Rows and tracks count as in :func:`enrollment_secondary`. Pupils are summed
    per location and label before the join, so a large school is one row there.
    """
    label, location = "onderwijstype_vo_en_leer_of_verblijfsjaar", ["brinvestigingsnummer", "plaatsnaam_vestiging"]
    sums = (
        secondary.where(F.col("leerjaar").isNotNull() & F.col("plaatsnaam_vestiging").isNotNull())
        .groupBy("schooljaar", *location, label)
        .agg(F.sum(F.coalesce(F.col("aantal_leerlingen"), F.lit(0))).alias("pupils"))
    )
    rows = sums.join(location_register(locations), location, "left").select(
        F.col("schooljaar").alias("year"),
        "brinvestigingsnummer",
        F.col("plaatsnaam_vestiging").alias("place"),
        "municipality_code",
        classify_track(F.col(label)).alias("track"),
        "pupils",
    )
    return rows.where(F.col("track").isNotNull())


def secondary_by_code(secondary: DataFrame, locations: DataFrame) -> DataFrame:
    """Secondary pupils per year and code of the municipality that each school lies in.

    Pupils of unregistered locations stay, under a null code.
    """
    keys = ("year", "municipality_code")
    return pivot_sum(secondary_located(secondary, locations), keys, "track", "pupils", MAIN_TRACKS, other="other_tracks")


def track_label_catalog(secondary: DataFrame) -> DataFrame:
    """How every distinct label is classified, with its rows, pupils and years."""
    per_label = secondary.groupBy(F.col("onderwijstype_vo_en_leer_of_verblijfsjaar").alias("label")).agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum("aantal_leerlingen"), F.lit(0)).alias("pupils"),
        F.min("schooljaar").alias("first_year"),
        F.max("schooljaar").alias("last_year"),
    )
    return per_label.select(
        "label",
        classify_track(F.col("label")).alias("track"),
        classify_subtrack(F.col("label")).alias("split_track"),
        "rows",
        "pupils",
        "first_year",
        "last_year",
    )


def secondary_place_names(secondary: DataFrame, codes: DataFrame) -> DataFrame:
    """Each raw town name, the municipality name derived from it, and whether the lookup knows it."""
    places = secondary.where(F.col("plaatsnaam_vestiging").isNotNull()).groupBy(
        F.col("plaatsnaam_vestiging").alias("place")
    ).agg(F.count("*").alias("rows"))
    named = places.select("place", municipality_from_place(F.col("place")).alias("municipality"), "rows")
    known = municipality_lookup(codes).select("municipality").distinct().withColumn("known", F.lit(True))
    return named.join(known, "municipality", "left").select(
        "place", "municipality", "rows", F.coalesce(F.col("known"), F.lit(False)).alias("in_lookup")
    )


def track_shares(wide: DataFrame) -> DataFrame:
    """Share of each main track in the five-track total (other_tracks not in the base)."""
    base = sum((F.col(c) for c in TRACK_COLUMNS), F.lit(0))
    return wide.select(
        "year",
        "municipality",
        *[
            F.when(base != 0, F.col(c).cast("double") / base.cast("double")).alias(f"{c}_share")
            for c in ("praktijk", "havo_vwo", "vmbo", "havo", "vwo")
        ],
    )


def province_secondary_enrollment(secondary: DataFrame) -> DataFrame:
    """Secondary pupils per year, province and denomination of the location (all rows)."""
    return secondary.groupBy(
        F.col("schooljaar").alias("year"),
        F.col("provincie_vestiging").alias("province"),
        F.col("denominatie_vestiging").alias("denomination"),
    ).agg(
        location_count("brinvestigingsnummer").alias("locations"),
        F.coalesce(F.sum("aantal_leerlingen"), F.lit(0)).alias("pupils"),
        F.count("*").alias("rows"),
    )


def board_enrollment(secondary: DataFrame) -> DataFrame:
    """Secondary pupils and locations per school board and year, ranked within the year.

    A board's rank is the number of boards with more pupils, from a running
    count over the distinct pupil numbers of the year, plus its place among the
    boards with as many. So no task sorts all boards of a year.
    """
    boards = secondary.groupBy(F.col("schooljaar").alias("year"), F.col("bevoegd_gezag").alias("board")).agg(
        F.min("naam_bevoegd_gezag").alias("board_name"),
        location_count("brinvestigingsnummer").alias("locations"),
        F.coalesce(F.sum("aantal_leerlingen"), F.lit(0)).alias("pupils"),
    )
    sizes = boards.groupBy(F.col("year").alias("size_year"), F.col("pupils").alias("size")).agg(F.count("*").alias("boards"))
    larger = Window.partitionBy("size_year").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("larger", F.coalesce(F.sum("boards").over(larger), F.lit(0)))
    ranked = boards.join(sizes, F.col("year").eqNullSafe(F.col("size_year")) & (F.col("pupils") == F.col("size")))
    equal = Window.partitionBy("year", "pupils").orderBy(F.col("board").asc_nulls_first())
    return ranked.select(*boards.columns, (F.col("larger") + F.row_number().over(equal)).cast("int").alias("rank"))


def location_sizes(secondary: DataFrame) -> DataFrame:
    """Pupils per secondary location and year (non-null counts summed over all rows)."""
    return secondary.groupBy(F.col("schooljaar").alias("year"), F.col("brinvestigingsnummer").alias("location")).agg(
        F.coalesce(F.sum("aantal_leerlingen"), F.lit(0)).alias("size")
    )


def school_location_counts(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Distinct school locations per year and code (primary) or place (secondary)."""
    prim = primary.groupBy(
        F.col("peiljaar").alias("year"), F.col("gemeentenummer").cast("string").alias("area")
    ).agg(location_count("brin_nummer", "vestigingsnummer").alias("locations"))
    sec = secondary.groupBy(F.col("schooljaar").alias("year"), F.col("plaatsnaam_vestiging").alias("area")).agg(
        location_count("brinvestigingsnummer").alias("locations")
    )
    return prim.select(F.lit("primary").alias("sector"), "year", "area", "locations").unionByName(
        sec.select(F.lit("secondary").alias("sector"), "year", "area", "locations")
    )


def school_openings_closings(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Per sector and year: active locations, first appearances and last sightings.

    One aggregation per (sector, location) yields its first year, last year
    and set of years (at most one entry per year, so bounded); exploding the
    set and counting per (sector, year) gives all three figures from a single
    scan of each input. The sector's first year opens nothing and its last
    year closes nothing.
    """
    prim = primary.select(
        F.lit("primary").alias("sector"),
        F.concat_ws("\x1f", "brin_nummer", "vestigingsnummer").alias("location"),
        F.col("peiljaar").alias("year"),
    )
    sec = secondary.select(
        F.lit("secondary").alias("sector"), F.col("brinvestigingsnummer").alias("location"), F.col("schooljaar").alias("year")
    )
    spans = (
        prim.unionByName(sec)
        .where(F.col("year").isNotNull())
        .groupBy("sector", "location")
        .agg(F.min("year").alias("first"), F.max("year").alias("last"), F.collect_set("year").alias("years"))
    )
    per_year = (
        spans.select("sector", "first", "last", F.explode("years").alias("year"))
        .groupBy("sector", "year")
        .agg(
            F.count("*").alias("active"),
            F.sum(F.when(F.col("year") == F.col("first"), 1).otherwise(0)).alias("opened"),
            F.sum(F.when(F.col("year") == F.col("last"), 1).otherwise(0)).alias("closed"),
        )
    )
    sector = Window.partitionBy("sector")
    return per_year.select(
        "sector",
        "year",
        "active",
        F.when(F.col("year") == F.min("year").over(sector), F.lit(0)).otherwise(F.col("opened")).cast("bigint").alias("opened"),
        F.when(F.col("year") == F.max("year").over(sector), F.lit(0)).otherwise(F.col("closed")).cast("bigint").alias("closed"),
    )


def _deliveries(secondary: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``_id``, ``columns`` and ``row``, a hash of everything but ``_id``, with the rows of a location brought together.

    Copies agree in ``columns`` and ``row``, so long text need not be shuffled or
    kept to find them. Nulls are equal, and text is compared exactly.
    """
    content = row_hash([c for c in secondary.columns if c != "_id"])
    return secondary.select("_id", *columns, content.alias("row")).repartition("brinvestigingsnummer")


def secondary_duplicate_deliveries(secondary: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but ``_id``: kept id, dropped ids, group size."""
    columns = ("schooljaar", "brinvestigingsnummer", "aantal_leerlingen")
    equal = Window.partitionBy("row", *columns)
    repeated = _deliveries(secondary, columns).withColumn("copies", F.count("*").over(equal)).where(F.col("copies") >= 2)
    groups = repeated.groupBy(*columns, "row", "copies").agg(F.array_sort(F.collect_list("_id")).alias("ids"))
    return groups.select(
        F.get("ids", F.lit(0)).alias("keep_id"),
        F.slice(F.col("ids"), 2, 1 << 30).alias("dropped_ids"),
        "copies",
        F.col("schooljaar").alias("year"),
        F.col("brinvestigingsnummer").alias("location"),
        F.col("aantal_leerlingen").alias("pupils"),
    )


def secondary_deduplicated(secondary: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but ``_id``, with the values of its smallest ``_id``."""
    columns = (
        "schooljaar",
        "brinvestigingsnummer",
        "plaatsnaam_vestiging",
        "onderwijstype_vo_en_leer_of_verblijfsjaar",
        "leerjaar",
        "aantal_leerlingen",
    )
    kept = _deliveries(secondary, columns).groupBy(*columns, "row").agg(F.min("_id").alias("_id"))
    return kept.select(
        F.col("_id").alias("row_id"),
        F.col("schooljaar").alias("year"),
        F.col("brinvestigingsnummer").alias("location"),
        F.col("plaatsnaam_vestiging").alias("place"),
        F.col("onderwijstype_vo_en_leer_of_verblijfsjaar").alias("label"),
        F.col("leerjaar").alias("grade"),
        F.col("aantal_leerlingen").alias("pupils"),
    )


# ---------------------------------------------------------------- panel


def enrollment_panel(regional: DataFrame, primary_totals: DataFrame, secondary_wide: DataFrame) -> DataFrame:
    """All levels per (year, municipality) with totals that avoid double counting.

    Inputs are the per-key tables of :func:`regional_counts`,
    :func:`enrollment_primary` and :func:`enrollment_secondary`. They are
    aligned on all their keys (null keys match, repeated keys multiply).
    ``total`` adds every measure present, unknown tracks included;
    ``mbo_total`` and ``secondary_total`` are strict sums of fixed parts.
    """
    joined = align_panels((regional, primary_totals, secondary_wide), PANEL_KEYS)
    measures = ("primary_total", "mbo1", "mbo2", "hbo", "wo", *TRACK_COLUMNS, "other_tracks")
    return joined.select(
        "year",
        "municipality",
        row_sum_min_count(*measures).alias("total"),
        row_sum_strict("praktijk", "vmbo", "havo", "vwo", "havo_vwo").alias("secondary_total"),
        "primary_total",
        "mbo1",
        "mbo2",
        row_sum_strict("mbo1", "mbo2").alias("mbo_total"),
        "hbo",
        "wo",
        "havo",
        "havo_vwo",
        "praktijk",
        "vmbo",
        "vwo",
        "other_tracks",
    )


def enrollment_panel_split(regional: DataFrame, primary_totals: DataFrame, secondary_split: DataFrame) -> DataFrame:
    """As :func:`enrollment_panel` with VMBO split into its learning paths.

    ``secondary_split`` is :func:`enrollment_secondary_split`. ``total`` adds
    every measure once (``vmbo_all`` is their sum, so it is left out), and
    ``secondary_total`` uses ``vmbo_all``, so splitting never changes a total.
    """
    joined = align_panels((regional, primary_totals, secondary_split), PANEL_KEYS)
    paths = tuple(VMBO_PATHS.values())
    measures = ("primary_total", "mbo1", "mbo2", "hbo", "wo", "praktijk", "havo_vwo", "vmbo", *paths, "havo", "vwo")
    return joined.select(
        "year",
        "municipality",
        row_sum_min_count(*measures, "other_tracks").alias("total"),
        row_sum_strict("praktijk", "vmbo_all", "havo", "vwo", "havo_vwo").alias("secondary_total"),
        "primary_total",
        "mbo1",
        "mbo2",
        row_sum_strict("mbo1", "mbo2").alias("mbo_total"),
        "hbo",
        "wo",
        "havo",
        "havo_vwo",
        "praktijk",
        "vmbo",
        *paths,
        "vmbo_all",
        "vwo",
        "other_tracks",
    )


def enrollment_totals(panel: DataFrame) -> DataFrame:
    """Only year, municipality and total, for panel rows with a total."""
    return panel.where(F.col("total").isNotNull()).select("year", "municipality", "total")
