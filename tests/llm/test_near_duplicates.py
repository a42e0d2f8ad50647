"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from cairn.llm.components import connected_components
from cairn.llm.near_duplicates import near_duplicates


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups(links, ids):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def expected(rows, n, percent=80):
    sets = [(i, shingles(t, n)) for i, t in rows]
    links = [
        (a, b) for k, (a, s) in enumerate(sets) for b, t in sets[:k]
        if s and t and 100 * len(s & t) >= percent * len(s | t)
    ]
    return groups(links, [i for i, _ in rows])


@pytest.mark.parametrize("n", [2, 5])
def test_matches_all_pairs(spark, prose, n):
    rng = random.Random(n)
    rows, i = [], 0
    for base in range(12):
        words = prose(rng.choice([6, 40, 200]), base)
        for copy in range(rng.choice([1, 2, 9])):
            edited = list(words)
            for _ in range(rng.choice([0, 1, 3, 8]) if copy else 0):
                edited[rng.randrange(len(edited))] = f"new{rng.randrange(999)}"
            rows.append((i * 7 % 1009, " ".join(edited).upper() if copy == 1 else "\t".join(edited)))
            i += 1
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (2005, "é É"), (2006, "é é")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, component_id string, id int")
    got = {r.doc_id: r for r in near_duplicates(df, words=n).collect()}
    want = expected(rows, n)
    assert {k: r.component_id for k, r in got.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(shingles(t, n)) for k, t in rows}


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, None),
            (5, "k l m n o p"), (1, "k l m n o p")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (-1, -1, True), (1, 1, True), (1, 1, True), (1, 1, True), (3, 3, True), (5, 1, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    ids = list(range(400))
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links + [(None, 3)], "a bigint, b bigint"))
    want = groups(links, ids)
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert sorted(map(tuple, got.collect())) == sorted((i, want[i]) for i in linked)
