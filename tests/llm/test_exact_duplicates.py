from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from cairn.llm.exact_duplicates import Trie, exact_duplicates, merged


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), i is None, i))
    out = []
    for i, text in rows:
        key = re.sub(r"[ \t-\r]", "", text or "")
        keep = min(groups[key])[2]
        out.append((i, keep, len(groups[key]), i == keep, sha256(key.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows, **options):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, kept int").repartition(4)
    got = exact_duplicates(df, **options).collect()
    assert sorted(((*r[:4], r.digest.hex()) for r in got), key=str) == expected(rows)


def some_rows():
    rng = random.Random(3)
    texts = ["", " ", None, "a b", "ab", "a\tb ", "abc", "été", "été", "x" * 50_000, "x" * 50_000 + "y", " ", "𝒳 y"]
    rows = [(i, rng.choice(texts)) for i in range(400)]
    return rows + [(1000 + i, "copy " * 3 + " " * (i % 3)) for i in range(300)] + [(2000, "only one")]


@pytest.mark.parametrize("trie_bytes", [64 << 20, 2000])
def test_groups(spark, trie_bytes):
    check(spark, some_rows(), trie_bytes=trie_bytes)


def test_groups_without_broadcasts(spark):
    spark.conf.set("cairn.broadcast.maxRows", "0")
    try:
        check(spark, some_rows())
    finally:
        spark.conf.unset("cairn.broadcast.maxRows")


def test_null_ids_repeated_rows_and_empty_tables(spark):
    check(spark, [(None, "a"), (3, "a"), (4, "b"), (4, "b"), (None, "c")])
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_trie_keeps_every_text(prose):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(12))).encode() for _ in range(3000)]
    trie, spilled, want = Trie(), [], {}
    for i, text in enumerate(texts):
        trie.insert(text, (1, i, 1))
        want[text] = merged(want.get(text), (1, i, 1))
        if i % 500 == 499:
            spilled += trie.spill()
    found = {}
    for text, owner in [*spilled, *trie.drain()]:
        found[text] = merged(found.get(text), owner)
    assert found == want and trie.held == 0
