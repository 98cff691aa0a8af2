"""Mixing text sources to target weights, with DataFrame operations only.

Temperature mixing raises each source's share of all tokens to an exponent: 1
keeps the shares, smaller values favour small sources. The exponent is found by
repeated bisection, so that the mix has a wanted entropy or so that no source is
repeated more often than allowed. The weights are then realised without dropping
anything: the least repeated source is read once, others several times, the last
time in part. A part is a budget of tokens, filled with the source's blocks in
an order of their own for each pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statpanel.session import checkpoint_root

BLOCKS = 1024  # blocks per source, whatever its size
BROADCAST_SOURCES = 2000  # their plans have at most 2000 * BLOCKS block numbers, 8 MB
SALTS = 16
SECTIONS = 32
PASSES = 4  # 32**4 sections: the exponent is exact to about a millionth


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+"), ""))


def mixing_weights(sizes: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> DataFrame:
    """Weights for sources of the given ``tokens``: (source, tokens, weight, repeats).

    Give one target: ``max_repeats`` takes the flattest mix in which no source is
    read more than that many times, ``entropy`` (in nats) the mix that has it, or
    the nearest that can be reached. ``weight`` sums to 1 and ``repeats`` is at
    least 1. An empty table gives an empty result.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats is at least 1")
    sized = sizes.select("source", "tokens", F.log(F.greatest("tokens", F.lit(1))).alias("_log"))
    top = sized.agg(F.max("_log").alias("high"), F.min("_log").alias("low")).first()
    if top.high is None:
        return sizes.select("source", "tokens", F.lit(1.0).alias("weight"), F.lit(1.0).alias("repeats"))
    low, high = 0.0, 1.0 if max_repeats is not None else 16.0
    for _ in range(PASSES):
        step = (high - low) / SECTIONS
        # The smallest exponent that meets the target; a larger one gives fewer repeats and less entropy.
        grid = F.explode(F.array(*[F.lit(low + k * step) for k in range(SECTIONS + 1)])).alias("x")
        relative = F.col("_log") - F.lit(top.high)
        part = F.exp(F.col("x") * relative)
        sums = sized.select(grid, "_log").groupBy("x").agg(F.sum(part).alias("z"), F.sum(part * relative).alias("s"))
        if max_repeats is not None:
            met = (1 - F.col("x")) * F.lit(top.high - top.low) <= math.log(max_repeats) + 1e-12
        else:
            met = F.log("z") - F.col("x") * F.col("s") / F.col("z") <= entropy + 1e-12
        found = sums.where(met).agg(F.min("x")).first()[0]
        high = high if found is None else found
        low = max(low, high - step)
    power = F.exp(F.lit(high) * (F.col("_log") - F.lit(top.high)))
    total = sized.agg(F.sum(power)).first()[0]
    least = min((high - 1) * (x - top.high) for x in (top.low, top.high))
    repeats = F.exp(F.lit(high - 1) * (F.col("_log") - F.lit(top.high)) - F.lit(least))
    return sized.select("source", "tokens", (power / total).alias("weight"), repeats.alias("repeats"))


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = 4.0,
    entropy: float | None = None,
    source_column: str = "source",
    text_column: str = "text",
    carry: tuple[str, ...] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """The documents as often as their source's weight asks for.

    Returns the columns in ``carry``, ``read_pass`` (from 0) and ``read_order``,
    the place from 0 to 1 at which the document is read. Sorted by it alone, each
    part of the result has the sources' weights. Every row occurs at least once. Null and
    empty sources count as one source, texts without words have no tokens but
    stay, and repeated rows are separate rows. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    block = F.pmod(F.xxhash64(F.lit(seed), *carry), F.lit(BLOCKS)).cast("int")
    blocks = (
        docs.select(source.alias("source"), block.alias("block"), word_count(F.col(text_column)).alias("tokens"))
        .groupBy("source", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .checkpoint()
    )
    weights = mixing_weights(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), max_repeats, entropy)
    whole = F.floor(F.col("repeats") + 1e-9)


    def order(number: Column) -> Column:
        """The place of each block in a pass: an odd factor permutes the block numbers."""
        factor, shift = (F.pmod(F.xxhash64(F.lit(seed), number, F.lit(k)), F.lit(BLOCKS)) for k in (0, 1))
        return F.pmod((2 * factor + 1) * F.col("block") + shift, F.lit(BLOCKS))

    # A source has at most BLOCKS rows here, so its running sum is a small window.
    filled = F.sum("b.tokens").over(Window.partitionBy("b.source").orderBy(order(whole), "block"))
    chosen = blocks.alias("b").join(weights.alias("w"), "source").select(
        "source", "block", "repeats", whole.cast("int").alias("whole"),
        (filled <= (F.col("repeats") - whole) * F.col("w.tokens")).alias("again"),
    )
    plan = chosen.groupBy("source").agg(
        F.first("whole").alias("whole"), F.first("repeats").alias("repeats"), F.collect_list(F.when(F.col("again"), F.col("block"))).alias("again")
    )
    inputs = [F.col(c).alias(f"carried{k}") for k, c in enumerate(carry)]
    rows = docs.select(source.alias("source"), block.alias("block"), *inputs)
    if blocks.select("source").distinct().count() <= BROADCAST_SOURCES:
        rows = rows.join(F.broadcast(plan), "source")
    else:
        # One source may hold much of the corpus, so its rows are spread over several join keys.
        salted = plan.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = rows.withColumn("salt", F.col("block") % SALTS).join(salted, ["source", "salt"])
    last = F.col("whole") - F.when(F.array_contains("again", F.col("block")), 0).otherwise(1)
    read = rows.withColumn("read_pass", F.explode(F.sequence(F.lit(0), last)))
    number = F.col("read_pass").cast("long")
    within = F.pmod(F.xxhash64(F.lit(seed), number, *[f"carried{k}" for k in range(len(carry))]), F.lit(1 << 20)) / (1 << 20)
    place = (number + (order(number) + within) / BLOCKS) / F.col("repeats")
    return read.select(*[F.col(f"carried{k}").alias(c) for k, c in enumerate(carry)], "read_pass", place.alias("read_order"))
