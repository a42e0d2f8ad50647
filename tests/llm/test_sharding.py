from __future__ import annotations

from collections import Counter

from cairn.llm.sharding import plan_runs, ring, shard_rows


def test_rows_at_most_one_apart_and_slots_gapless(spark):
    rows = [(i * 37, f"t{i}", 9) for i in range(1001)] + [(5, "same", 1)] * 30 + [(None, None, 1)] * 5
    df = spark.createDataFrame(rows, "doc_id bigint, text string, shard int")
    got = shard_rows(df, 7).collect()
    assert len(got) == len(rows)
    loads = Counter(r.shard for r in got)
    assert max(loads.values()) - min(loads.values()) <= 1 and len(loads) == 7
    for s, n in loads.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    again = shard_rows(df.repartition(5), 7).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert shard_rows(df.where("doc_id < -1"), 7).count() == 0


def test_most_rows_stay_in_their_own_shard():
    rows = {a: 50 for a in range(1 << 14)}
    own = {(a, i) for a, lo, hi, s, _ in plan_runs(rows, 24) for i in [s]}
    moved = sum(hi - lo for a, lo, hi, s, _ in plan_runs(rows, 24) if lo > 0)
    assert len(ring(24)) == 24 * 256 and len(own) >= len(rows)
    assert moved < 0.15 * sum(rows.values())


def test_a_new_shard_moves_few_rows():
    rows = {a: 50 for a in range(1 << 14)}

    def place(shards):
        return {(a, r): s for a, lo, hi, s, _ in plan_runs(rows, shards) for r in range(lo, hi)}

    before, after = place(24), place(25)
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 0.25 * len(before)  # a plain modulo moves 96 %
