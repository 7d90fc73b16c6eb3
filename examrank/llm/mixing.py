"""Mixing sources to target weights with a temperature.

A source with the share p of all tokens gets the weight p^t, normalised.  The
exponent t (1 keeps the shares, 0 makes sources equal) is bisected until the
mix meets a target: an entropy of the weights, or a limit on how often a
source may repeat.  The weights are then realised exactly to a token budget:
a source is used whole as often as its budget allows, and the rest comes from
the front of a pseudo-random permutation of its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examrank.session import stored

BLOCKS = 64        # of a source, at least
ROWS = 100_000     # rows of a block, about, in a source that holds them all
STEPS = 50


def count_words(text: Column) -> Column:
    """Words between white space; 0 for NULL or blank text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def source_weights(totals: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None,
                   budget: int | None = None) -> DataFrame:
    """``totals`` (source, tokens) with ``exponent``, ``weight`` and ``repeats``.

    Give ``entropy`` (0 to 1, a share of the highest possible) or
    ``max_repeats``, not both.  The highest exponent that meets the target is
    taken; 0 if none does.  ``budget`` is the number of tokens to draw; without
    it, the smallest budget that uses every source whole at least once.
    Sources without tokens get weight 0 and are used once.  All sources
    together form one row of the search, at 8 bytes a source."""
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either an entropy or a repetition limit")
    logs = F.transform("_tokens", lambda n: F.log(n.cast("double")))
    one = totals.where("tokens > 0").agg(F.sort_array(F.collect_list("tokens")).alias("_tokens"))
    one = one.select(logs.alias("_logs"), F.aggregate("_tokens", F.lit(0.0), lambda a, n: a + n).alias("_all"))
    top, low = F.element_at("_logs", -1), F.element_at("_logs", 1)

    def total(t):
        """Sum of (tokens / most tokens)^t, which is at least 1."""
        return F.aggregate("_logs", F.lit(0.0), lambda a, x: a + F.exp(t * (x - top)))

    def met(t):
        if entropy is not None:
            z = total(t)
            mean = F.aggregate("_logs", F.lit(0.0), lambda a, x: a + F.exp(t * (x - top)) * t * (x - top)) / z
            return F.log(z) - mean >= entropy * F.log(F.size("_logs"))
        if budget is None:
            return (1 - t) * (top - low) <= F.log(F.lit(float(max_repeats)))
        return F.exp(t * (low - top) - low) * budget / total(t) <= max_repeats

    def halve(r, _):
        mid = (r["low"] + r["high"]) / 2
        ok = met(mid)
        if entropy is None:  # more repeats at lower exponents: look for the lowest one that is allowed
            return F.struct(F.when(ok, r["low"]).otherwise(mid).alias("low"), F.when(ok, mid).otherwise(r["high"]).alias("high"))
        return F.struct(F.when(ok, mid).otherwise(r["low"]).alias("low"), F.when(ok, r["high"]).otherwise(mid).alias("high"))

    search = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), halve,
                         lambda r: r["high"] if entropy is None else r["low"])
    size = F.greatest(F.size("_logs"), F.lit(1))
    one = one.where(F.size("_logs") > 0).withColumn("exponent", search)
    one = one.select("exponent", total(F.col("exponent")).alias("_z"), top.alias("_top"), size.alias("_n"))
    share = F.exp(F.col("exponent") * (F.log(F.col("tokens").cast("double")) - F.col("_top"))) / F.col("_z")
    drawn = F.lit(float(budget)) if budget is not None else F.exp("_top") * F.col("_z")
    out = totals.join(F.broadcast(one), F.lit(True), "left")  # ``one`` is a single row of four numbers
    return out.select(
        "source", "tokens", "exponent", F.when(F.col("tokens") > 0, share).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, F.round(share * drawn / F.col("tokens"), 9)).otherwise(1.0).alias("repeats"))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", max_repeats: float | None = 2.0,
                entropy: float | None = None, budget: int | None = None, seed: int = 7) -> DataFrame:
    """``docs`` drawn to the target weights: every row as often as it is used.

    Returns all columns and ``copy`` (from 1; a column of that name is
    replaced).  Without a ``budget`` every row is used at least once.  A NULL
    source is a source of its own; rows without words go along with the whole
    passes over their source.  Rows are ordered by a hash of all their columns, so
    a rerun draws the same rows from any order of the table.  No group of rows
    meets in one task except the one block per source that the budget cuts."""
    key = F.xxhash64(*[c for c in docs.columns if c != "copy"], F.lit(seed))
    n_blocks = max(BLOCKS, docs.count() // ROWS)
    rows = docs.drop("copy").withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null")),
        "_words": count_words(F.col(text)), "_key": key, "_block": F.pmod(key, F.lit(n_blocks)).cast("int")})
    blocks = stored(rows.groupBy("_source", "_block").agg(F.sum("_words").alias("_n")))
    totals = blocks.groupBy(F.col("_source").alias("source")).agg(F.sum("_n").alias("tokens"))
    weights = source_weights(totals, max_repeats, entropy, budget)
    order = Window.partitionBy("_source").orderBy(F.xxhash64("_source", "_block", F.lit(seed)), "_block")
    plan = blocks.join(weights, F.col("_source") == F.col("source")).select(
        "_source", "_block", "_n", F.floor("repeats").alias("_whole"),
        ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).alias("_rest"),
        F.sum("_n").over(order).alias("_upto"))
    plan = stored(plan.select(
        "_source", "_block", "_whole", F.when(F.col("_upto") <= F.col("_rest"), 1)
        .when(F.col("_upto") - F.col("_n") < F.col("_rest"), -1).otherwise(0).alias("_more"),
        (F.col("_rest") - F.col("_upto") + F.col("_n")).alias("_left")))
    rows = rows.join(plan, ["_source", "_block"])
    cut = F.col("_more") == -1
    within = Window.partitionBy("_source", "_block").orderBy("_key")
    edge = (rows.where(cut).withColumn("_upto", F.sum("_words").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_more", (F.col("_upto") <= F.col("_left")).cast("int")).drop("_upto"))
    rows = rows.where(~cut).unionByName(edge).withColumn("_copies", (F.col("_whole") + F.col("_more")).cast("int"))
    rows = rows.where("_copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return rows.select(*[c for c in docs.columns if c != "copy"], "copy")
