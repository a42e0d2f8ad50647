"""Equi-joins that stay balanced when a few keys hold much of the data.

A shuffle join sends every row of a key to one task; a key holding a third of
a large fact table makes that task the whole job.  ``skew_safe_join``:

1. joins by broadcast when the lookup side fits the broadcast bound;
2. otherwise finds *hot* keys from a sample of the fact's key column (keys
   whose sampled share exceeds what one shuffle partition should carry; the
   list is bounded by ``max_hot``), and
3. salts only those keys: a hot fact row gets a salt 0..R-1 from a hash of
   the row (deterministic, so a retried task salts alike), a hot lookup row is
   repeated once per salt, and the join runs on (key, salt).  Cold keys keep
   salt 0.  Each fact row still meets each matching lookup row exactly once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import broadcast_bound

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    return df.count() <= broadcast_bound(df)


def hot_keys(
    df: DataFrame, key: str, partitions: int,
    fraction: float = SAMPLE_FRACTION, max_hot: int = MAX_HOT_KEYS, seed: int = 17,
) -> dict:
    """Keys whose share of ``df``'s rows exceeds 1/``partitions``, with that
    share, estimated from a sample of the key column."""
    total = df.count()
    if total == 0:
        return {}
    sample = df.select(key).filter(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    expected = total * fraction
    threshold = max(5.0, expected / partitions)
    top = (
        sample.groupBy(key).count().filter(F.col("count") >= threshold)
        .orderBy(F.desc("count")).limit(max_hot).collect()
    )
    return {r[key]: r["count"] / expected for r in top}


def salted_join(
    fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
    hot: dict, partitions: int, how: str = "inner",
) -> DataFrame:
    """Join on ``fact_key == lookup_key`` with the ``hot`` keys salted."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"salting keeps fact rows whole only for fact-side joins, not {how}")
    if not hot:
        return fact.join(lookup, F.col(fact_key) == F.col(lookup_key), how)
    salts = min(partitions, max(2, math.ceil(max(hot.values()) * partitions)))
    keys = list(hot)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    salted_fact = fact.withColumn(
        "_salt", F.when(F.col(fact_key).isin(keys), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0))
    )
    copies: Column = F.when(
        F.col(lookup_key).isin(keys), F.sequence(F.lit(0), F.lit(salts - 1))
    ).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.withColumn("_lookup_salt", F.explode(copies))
    cond = (F.col(fact_key) == F.col(lookup_key)) & (F.col("_salt") == F.col("_lookup_salt"))
    out = salted_fact.join(salted_lookup, cond, how).drop("_salt")
    return out.drop("_lookup_salt") if "_lookup_salt" in out.columns else out


def skew_safe_join(
    fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, how: str = "inner",
    key_source: DataFrame | None = None, fits: bool | None = None,
) -> DataFrame:
    """Broadcast join when ``lookup`` is small, else a salted shuffle join.

    Hot keys are sampled from ``key_source`` (default ``fact``): pass the
    stored table the fact comes from, so sampling scans one column of it
    rather than recomputing an intermediate result.  ``fits`` passes a size
    check already made (see ``joins.fit_broadcast``).
    """
    if fits if fits is not None else fits_broadcast(lookup):
        return fact.join(F.broadcast(lookup), F.col(fact_key) == F.col(lookup_key), how)
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(key_source if key_source is not None else fact, fact_key, partitions)
    return salted_join(fact, lookup, fact_key, lookup_key, hot, partitions, how)
