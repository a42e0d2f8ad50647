"""Mixing sources to tempered weights within a budget.

A source with the token share p gets a weight proportional to p**t.  The
exponent t is bisected: t = 1 keeps the corpus as it is, smaller values flatten
the mix.  The flattest mix is taken that meets a repetition limit, or the least
flattening that reaches a target entropy.

The weights are then realised as block permutations.  A source's documents are
dealt into blocks; an epoch runs through the blocks in an order of its own, and
the last epoch stops when the source's token budget is spent.  Everything is
DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import stored

BLOCKS = 1024
# Each pass over the source table narrows the exponent by this factor.
STEPS = 64
PASSES = 5


def token_count(text: str) -> Column:
    """Number of words: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def temperature(
    sources: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None
) -> float:
    """The exponent for a table of sources with a column ``tokens``.

    With ``max_repeats``, the smallest exponent at which no source is repeated
    more often while the most plentiful one is used once.  With ``min_entropy``
    (nats), the largest exponent whose weights have at least this entropy; 0 if
    none has.  1 if there are no tokens.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    total = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    if not total[0]:
        return 1.0
    share = (F.col("tokens") / F.lit(float(total[0]))).alias("p")
    shares = sources.where("tokens > 0").select(share)
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        width = (high - low) / STEPS
        tried = shares.select("p", F.explode(F.array(*[F.lit(low + i * width) for i in range(STEPS + 1)])).alias("t"))
        weight = F.pow("p", "t")
        rows = tried.groupBy("t").agg(
            F.sum(weight).alias("z"), F.sum(weight * F.col("t") * F.log("p")).alias("e"),
            F.max(F.pow(F.col("p") / F.lit(total[1] / total[0]), F.col("t") - 1)).alias("repeats"),
        ).orderBy("t").collect()
        if max_repeats is not None:
            fits = [r["t"] for r in rows if r["repeats"] <= max_repeats]
            high = min(fits, default=1.0)
            low = max(0.0, high - width)
        else:
            fits = [r["t"] for r in rows if math.log(r["z"]) - r["e"] / r["z"] >= min_entropy]
            low = max(fits, default=0.0)
            high = min(1.0, low + width)
    return high if max_repeats is not None else low


def mix_sources(
    docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None, budget: int | None = None,
    seed: int = 0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """One row for each use of a document in the mixed corpus.

    ``docs`` plus ``tokens``, ``weight`` (its source's share of the mix),
    ``epoch`` (from 1) and ``place``: within an epoch of a source, ascending
    (``place``, id) is the block permutation.  ``budget`` is the tokens of the mix;
    without one, it is the least that uses every document at least once.

    Null is a source of its own.  Sources without tokens have weight 0 and are
    used once.  Rows sharing an id are ordered by text.  Input columns with the
    names of the added ones are replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("tokens", "weight", "epoch", "place")
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("null"))
    deal = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column).cast("string")), F.lit(BLOCKS))
    docs = docs.withColumns({"_source": source, "_block": deal, "tokens": token_count(text_column)})
    blocks = stored(docs.groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    sources = stored(blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    exponent = temperature(sources, max_repeats, min_entropy)
    scale = sources.where("tokens > 0").agg(
        F.max("tokens").alias("most"), F.sum(F.pow("tokens", F.lit(exponent))).alias("z")
    ).first()
    most, z = scale["most"] or 1, scale["z"] or 1.0
    spend = float(budget) if budget is not None else most / (most**exponent / z)
    weight = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent)) / z).otherwise(0.0)
    # Rounding must not push a whole epoch just below its end.
    uses = F.when(F.col("tokens") > 0, F.round(F.col("weight") * spend / F.col("tokens"), 9)).otherwise(1.0)
    targets = sources.withColumn("weight", weight).select(
        "_source", "weight", F.floor(uses).alias("_whole"), ((uses - F.floor(uses)) * F.col("tokens")).alias("_part")
    )
    order = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed), "_block"), "_block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = blocks.withColumn("_before", before).drop("tokens").join(targets, "_source")

    within = Window.partitionBy("_source", "_block").orderBy(
        id_column, F.crc32(F.coalesce(F.col(text_column), F.lit("")))
    ).rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("tokens").over(within), F.lit(0))
    # The last epoch takes documents until its budget is spent, so it ends with the one that crosses it.
    last = (F.col("_before") + F.col("_used") < F.col("_part")).cast("int")
    return (
        docs.withColumn("_used", used).join(plan, ["_source", "_block"])
        .withColumn("_uses", (F.col("_whole") + last).cast("int"))
        .where("_uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), "_uses")))
        .withColumn("place", F.xxhash64(F.lit(seed) + F.when(F.col("epoch") <= F.col("_whole"), F.col("epoch")).otherwise(0), "_block"))
        .drop("_source", "_block", "_used", "_before", "_whole", "_part", "_uses")
    )
