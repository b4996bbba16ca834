"""Mixing sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent and
normalised: 1 keeps the natural mix, 0 makes all sources equal.  The exponent is
found by bisection, either for a target entropy or for the flattest mix that
repeats no source too often.  A token budget is then filled with blocks of
documents: every source runs through its blocks in a new random order each time
round, until its part of the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.session import cut_lineage

BLOCKS = 1_024
STEPS = 40


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _too_flat(shares: Column, exponent: Column, repeats: float, entropy: float | None,
              max_repeats: float | None) -> Column:
    """Whether the weights are more even, or repeat the smallest source more
    often, than the limits allow.  ``repeats`` is the budget in corpus sizes."""
    total = F.aggregate(shares, F.lit(0.0), lambda t, s: t + F.pow(s, exponent))
    over = F.lit(False)
    if entropy is not None:
        logs = F.aggregate(shares, F.lit(0.0), lambda t, s: t + F.pow(s, exponent) * F.log(s))
        over |= F.log(total) - exponent * logs / total > entropy * F.log(F.size(shares))
    if max_repeats is not None:
        over |= repeats * F.pow(F.array_min(shares), exponent - 1) / total > max_repeats
    return over


def bisect_exponent(sources: DataFrame, repeats: float = 1.0, entropy: float | None = None,
                    max_repeats: float | None = None) -> float:
    """The smallest exponent in [0, 1], so the flattest mix, within the limits.

    ``sources`` has a row with its ``tokens`` for each source.  ``entropy`` is a
    share of the entropy of equal weights.  If even the natural mix is beyond a
    limit, the natural mix is taken.
    """
    listed = sources.agg(F.collect_list(F.col("tokens").cast("double")).alias("tokens"))
    total = F.aggregate("tokens", F.lit(0.0), lambda t, n: t + n)
    shares = listed.select(F.transform("tokens", lambda n: n / total).alias("shares"))

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        flat = _too_flat(F.col("shares"), middle, repeats, entropy, max_repeats)
        return F.struct(F.when(flat, middle).otherwise(ends["low"]).alias("low"),
                        F.when(flat, ends["high"]).otherwise(middle).alias("high"))

    ends = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)),
                       F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), halve)
    return shares.select(ends["high"]).first()[0]


def weigh(sources: DataFrame, exponent: float) -> DataFrame:
    """``sources`` with ``weight``: normalised powers of their token shares."""
    total = sources.agg(F.sum("tokens"), F.sum(F.pow("tokens", F.lit(exponent)))).first()
    return sources.withColumn("weight", F.pow("tokens", F.lit(exponent)) / F.lit(total[1]))


def schedule(blocks: DataFrame, repeats: float, entropy: float | None,
             max_repeats: float | None, seed: int) -> DataFrame:
    """The blocks that fill the budget: ``origin, block, epoch, place``.

    A source passes through all its blocks once an epoch, each time in another
    order; its last epoch ends with the block that brings it nearest to its part
    of the budget.
    """
    sources = cut_lineage(blocks.groupBy("origin").agg(F.sum("tokens").alias("tokens")))
    budget = repeats * (sources.agg(F.sum("tokens")).first()[0] or 0)
    weighted = weigh(sources, bisect_exponent(sources, repeats, entropy, max_repeats))
    quota = weighted.select("origin", (F.col("weight") * budget).alias("quota"),
                            F.ceil(F.col("weight") * budget / F.col("tokens")).alias("epochs"))
    turns = (blocks.join(quota, "origin")
             .withColumn("epoch", F.explode(F.expr("sequence(0, cast(epochs as int))")))
             .withColumn("shuffled", F.xxhash64("origin", "block", "epoch", F.lit(seed))))
    order = Window.partitionBy("origin").orderBy("epoch", "shuffled", "block")
    spent = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (turns.withColumns({"spent": spent, "place": F.row_number().over(order)})
            .where(F.col("spent") - F.col("tokens") / 2 <= F.col("quota"))
            .select("origin", "block", "epoch", "place"))


def mix(docs: DataFrame, repeats: float = 1.0, entropy: float | None = 0.95,
        max_repeats: float | None = 4.0, seed: int = 1) -> DataFrame:
    """The training mixture of ``docs``: ``doc`` (all columns of a document),
    ``tokens, epoch, block, place``, one row each time a document is used.

    The budget is ``repeats`` times the corpus.  Reading by ``place`` within a
    source gives its order.  Documents without words are never used; those
    without a source form one of their own.  Repeated rows count as they are.
    """
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", count_words(F.col("doc.text")).alias("tokens"),
        F.coalesce(F.concat(F.lit("="), "doc.source"), F.lit("")).alias("origin"),
        F.pmod(F.xxhash64("doc.doc_id", F.lit(seed)), F.lit(BLOCKS)).alias("block")).where("tokens > 0")
    blocks = cut_lineage(rows.groupBy("origin", "block").agg(F.sum("tokens").alias("tokens")))
    chosen = cut_lineage(schedule(blocks, repeats, entropy, max_repeats, seed))
    return rows.join(chosen, ["origin", "block"]).select("doc", "tokens", "epoch", "block", "place")
