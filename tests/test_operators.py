"""Multiset change algebra, mutation, caps and running maxima."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cairn.operators.limits import cap_rows
from cairn.operators.multiset import apply_changes, expand_counts, multiset_diff, net_changes
from cairn.operators.mutate import AmbiguousMergeError, classify_matches, delete_where, update_where, upsert
from cairn.operators.prefix import max_before
from helpers import rows

FEED = "commit_seq bigint, change_action string, id bigint, product string"
PAYLOAD = ["id", "product"]


def test_net_changes_cases(spark):
    feed = spark.createDataFrame(
        [
            # insert then update before consuming: one INSERT of the last image
            (1, "INSERT", 1, "a"), (2, "DELETE", 1, "a"), (2, "INSERT", 1, "b"),
            # insert then delete: nothing
            (1, "INSERT", 2, "x"), (3, "DELETE", 2, "x"),
            # update to the same value: nothing
            (4, "DELETE", 3, "s"), (4, "INSERT", 3, "s"),
            # two updates: DELETE of the first image, INSERT of the last
            (5, "DELETE", 4, "p"), (5, "INSERT", 4, "q"), (6, "DELETE", 4, "q"), (6, "INSERT", 4, "r"),
            # two identical inserts: two INSERT rows; NULLs are values
            (7, "INSERT", None, None), (8, "INSERT", None, None),
        ],
        FEED,
    )
    got = rows(net_changes(feed, PAYLOAD))
    assert got == sorted(
        [(1, "b", "INSERT"), (4, "p", "DELETE"), (4, "r", "INSERT"), (None, None, "INSERT"), (None, None, "INSERT")],
        key=lambda t: tuple((x is not None, x) for x in t),
    )


def test_expand_counts_large_blocks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 23), ("d", -2)], "k string, n long")
    out = expand_counts(df, "n", block=5)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 7, "c": 23}


def test_diff_round_trip(spark):
    rnd = random.Random(7)
    old = [(rnd.choice([1, 2, 3, None]), rnd.choice(["x", "y", None])) for _ in range(60)]
    new = [(rnd.choice([1, 2, 4, None]), rnd.choice(["x", "z", None])) for _ in range(50)]
    o = spark.createDataFrame(old, "id bigint, product string")
    n = spark.createDataFrame(new, "id bigint, product string")
    diff = multiset_diff(o, n, PAYLOAD)
    rebuilt = apply_changes(o, diff, PAYLOAD)
    assert rows(rebuilt) == rows(n)


T = "id bigint, v string"


@pytest.mark.parametrize("most_broadcast", [None, 0])
def test_upsert_cases(spark, most_broadcast):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n")], T)
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m"), (5, "e"), (5, "e2")], T)
    got = rows(upsert(target, source, "id", max_broadcast_rows=most_broadcast))
    # both copies of id 2 take the NULL; new ids, a NULL id and a repeated
    # unmatched id are inserted; the NULL-id target row stays.
    assert got == rows(spark.createDataFrame(
        [(1, "a"), (2, None), (2, None), (None, "n"), (3, "c"), (None, "m"), (5, "e"), (5, "e2")], T))


def test_upsert_ambiguous(spark):
    target = spark.createDataFrame([(1, "a")], T)
    source = spark.createDataFrame([(1, "x"), (1, "y")], T)
    with pytest.raises(AmbiguousMergeError):
        upsert(target, source, "id")


def test_classify(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], T)
    source = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (3, "c"), (None, "m")], T)
    got = rows(classify_matches(target, source, "id"))
    assert got == rows(spark.createDataFrame(
        [(1, 1, 2, "conflict"), (2, 1, 1, "update"), (3, 0, 1, "insert"), (None, 1, 0, "keep"), (None, 0, 1, "insert")],
        "id bigint, target_rows bigint, source_rows bigint, outcome string"))


def test_delete_and_update_where(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], T)
    assert rows(delete_where(df, F.col("id") < 2)) == [(None, "b"), (3, "c")]
    got = rows(update_where(df, F.col("id") == 3, {"v": F.lit("z")}))
    assert got == [(None, "b"), (1, "a"), (3, "z")]


def test_cap_rows(spark, workspace):
    spark.range(0, 1000, 1, 7).write.parquet(workspace + "/r")
    stored = spark.read.parquet(workspace + "/r")
    capped = cap_rows(stored, 250)
    ids = [r[0] for r in capped.collect()]
    assert len(ids) == 250 and len(set(ids)) == 250
    assert cap_rows(stored, 5000) is stored


def test_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randint(0, 100)) for i in range(1, 300)]
    df = spark.createDataFrame(data, "seq bigint, v bigint")
    got = {r["seq"]: r["prior"] for r in max_before(df, "seq", "v", "prior", block=16).collect()}
    running = None
    for seq, v in data:
        assert got[seq] == running
        running = v if running is None else max(running, v)


def test_salted_join_matches_plain_join(spark):
    from cairn.operators.skew import hot_keys, salted_join

    rnd = random.Random(5)
    # a third of the fact rows share key 1; NULL and unknown keys drop out
    fact_rows = [(1 if i % 3 == 0 else rnd.choice([2, 3, 4, 5, None, 99]), i) for i in range(3000)]
    fact = spark.createDataFrame(fact_rows, "k bigint, v bigint")
    dim = spark.createDataFrame([(k, f"n{k}") for k in [1, 2, 3, 4, 5]], "dk bigint, name string")
    hot = hot_keys(fact, "k", partitions=8, fraction=0.5)
    assert 1 in hot
    got = salted_join(fact, dim, "k", "dk", hot, partitions=8)
    assert sorted(got.columns) == ["dk", "k", "name", "v"]
    plain = fact.join(dim, F.col("k") == F.col("dk"))
    assert rows(got.select("k", "v", "name")) == rows(plain.select("k", "v", "name"))
    left = salted_join(fact, dim, "k", "dk", hot, partitions=8, how="left")
    assert left.count() == fact.count()


def test_salting_spreads_a_hot_key(spark):
    from cairn.operators.skew import hot_keys, salted_join

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        n = 24000
        fact = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("k"),
            F.col("id").alias("v"),
        )
        dim = spark.range(1, 600).select(F.col("id").alias("dk"), F.col("id").cast("string").alias("name"))
        hot = hot_keys(fact, "k", partitions=8, fraction=0.2)
        assert list(hot) == [1]
        joined = salted_join(fact, dim, "k", "dk", hot, partitions=8)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        assert sum(sizes) == n
        plain = fact.join(dim, F.col("k") == F.col("dk"))
        plain_sizes = [r["count"] for r in plain.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        # the hot key's third of the rows no longer lands in one partition
        assert max(plain_sizes) > n / 3
        assert max(sizes) < n / 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
