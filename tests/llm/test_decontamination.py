from __future__ import annotations

import random

import numpy as np

from cairn.llm.decontamination import Benchmark, _grams, align, least_score, matches, with_benchmark_matches
from cairn.llm.hashing import word_hashes


def test_alignment_matches_the_full_table():
    rng = random.Random(4)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in "ab")
        h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                h[i + 1][j + 1] = max(0, h[i][j] + (1 if x == y else -1), h[i][j + 1] - 1, h[i + 1][j] - 1)
        assert align(np.array(a, np.uint64), np.array(b, np.uint64))[0] == max(map(max, h))


def test_finds_verbatim_and_edited_copies_only(spark, prose):
    rng = random.Random(1)
    items = [(i, " ".join(prose(rng.randrange(15, 50), 500 + i))) for i in range(30)] + [(99, None), (98, "w1 w2"), (None, "x y z")]
    rows, want = [], set()
    for i in range(200):
        words = prose(rng.choice([0, 30, 400]), i)
        if i % 5 == 0:
            item, copy = rng.choice(items[:30])
            copy = copy.upper().split()
            for k in range(3, len(copy), rng.choice([7, 100])):
                copy[k] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
            want.add((i, item))
        elif i % 5 == 1:
            words += items[i % 30][1].split()[:5]  # too short to be a copy
        rows.append((i, "\n".join(words), "m"))
    rows.append((1000, None, "m"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, matches string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = with_benchmark_matches(docs, bench).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, m.item_id) for r in got for m in r.matches} == want
    assert all(0.5 <= m.score <= 1 for r in got for m in r.matches)
    assert all(r.matches == [] for r in with_benchmark_matches(docs, bench.limit(0)).collect())
    assert with_benchmark_matches(docs.limit(0), bench).count() == 0


def test_finds_the_only_copy_of_an_item_however_its_edits_fall(spark, prose):
    rows, items = [(-1, " ".join(prose(400, 1)))], []
    for size in (20, 40):
        for every in (4, 5, 6):
            words = prose(size, 100 * size + every, 10**6)
            items.append((len(items), " ".join(words)))
            words[every - 1 :: every] = prose(len(words[every - 1 :: every]), every, 10**6)
            rows.append((items[-1][0], " ".join(prose(50, size) + words + prose(50, every))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = with_benchmark_matches(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r.doc_id: [m.item_id for m in r.matches] for r in got} == {-1: []} | {i: [i] for i, _ in items}


def test_seeds_lose_no_alignment():
    rng = random.Random(8)
    found = 0
    for _ in range(1500):
        item, text = (" ".join(rng.choices("abcd", k=rng.randrange(3, n))) for n in (12, 40))
        item, words = (word_hashes(t.encode()) for t in (item, text))
        benchmark = Benchmark({1: item})
        benchmark.choose_seeds({g: rng.randrange(100) for g in set(_grams(item).tolist())})
        score = align(item, words)[0]
        want = [score / len(item)] if score >= least_score(item) else []
        got = matches(text, benchmark)
        assert [m["score"] for m in got] == want
        found += len(want)
    assert 100 < found < 1400
