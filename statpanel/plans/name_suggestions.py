"""The known municipality that an unknown name most resembles.

Names are compared without case, accents, white space and punctuation. A known
name is cut into one segment more than there may be edits, so any name within
that distance holds at least one segment unchanged, shifted by at most the number
of edits. Names meet by these segments, which finds every pair that is near enough
without comparing all names with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1


def reduced(name: str) -> Column:
    """A name's letters and digits in lower case, without accents."""
    decomposed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), F.col(name), F.lit(False))
    return F.regexp_replace(F.lower(decomposed), r"[^\p{L}\p{Nd}]", "")


def _segment(size: Column, number: Column, shift: Column, text: str) -> Column:
    """What ``text`` has in the place of a segment of a name of ``size`` letters, moved by ``shift``; null outside it."""
    start, end = F.floor(size * number / SEGMENTS), F.floor(size * (number + 1) / SEGMENTS)
    inside = (start + shift >= 0) & (end + shift <= F.length(text))
    part = F.substring(F.col(text), (start + shift + 1).cast("int"), (end - start).cast("int"))
    return F.when(inside, F.struct(size.cast("int").alias("size"), number.cast("int").alias("number"), part.alias("part")))


def name_suggestions(source_names: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per (source, name) that is no name of the code lookup, with the known name nearest to it.

    ``source_names`` has a ``source`` and a ``name`` for each row that carries
    one; null names are left out. ``candidates`` counts the known names at the
    smallest ``distance``; the first of them in binary order is the suggestion.
    Names more than two edits away from every known name have none, nor do names
    without a letter or digit.
    """
    known = codes.select(F.col("gemeente_name").alias("name")).where("name is not null").distinct()
    unknown = source_names.where("name is not null").groupBy("source", "name").agg(F.count("*").alias("rows"))
    unknown = unknown.join(known, "name", "left_anti").withColumn("reduced", reduced("name"))

    targets = known.select(F.col("name").alias("suggestion"), reduced("name").alias("target"))
    numbers = F.sequence(F.lit(0), F.lit(SEGMENTS - 1))
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    whole = targets.select("target").distinct().select(
        "target", F.explode(F.transform(numbers, lambda k: _segment(F.length("target"), k, F.lit(0), "target"))).alias("segment")
    )
    asked = unknown.where("reduced != ''").select("reduced").distinct()
    sizes = asked.withColumn("size", F.explode(F.sequence(F.greatest(F.length("reduced") - MAX_EDITS, F.lit(0)), F.length("reduced") + MAX_EDITS)))
    places = F.flatten(F.transform(numbers, lambda k: F.transform(shifts, lambda s: _segment(F.col("size"), k, s, "reduced"))))
    parts = sizes.select("reduced", F.explode(F.array_distinct(places)).alias("segment")).where("segment is not null")

    near = parts.join(whole, "segment").select("reduced", "target").distinct()
    near = near.withColumn("distance", F.levenshtein("reduced", "target", MAX_EDITS)).where("distance >= 0")
    ranked = near.join(targets, "target").groupBy("reduced", "distance").agg(
        F.min("suggestion").alias("suggestion"), F.count("*").alias("candidates")
    )
    best = ranked.groupBy("reduced").agg(F.min(F.struct("distance", "suggestion", "candidates")).alias("best"))
    return unknown.join(best, "reduced", "left").select(
        "source", "name", "rows", "best.suggestion", "best.distance", F.coalesce("best.candidates", F.lit(0).cast("long")).alias("candidates")
    )
