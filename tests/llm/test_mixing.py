from __future__ import annotations

import math
from collections import defaultdict

import pytest

from cairn.llm.mixing import mix_sources, temperature


@pytest.fixture()
def docs(spark):
    rows, i = [], 0
    for source, n in (("a", 900), ("b", 200), (None, 60), ("d", 5)):
        for _ in range(n):
            rows.append((i, "word " * (i % 7 + 1), source, 0.5))
            i += 1
    rows += [(i, None, "empty", 1.0), (None, "x", "b", 1.0), (1, "again", "a", 1.0), (1, "again", "a", 1.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, weight double")


def test_every_document_is_used_and_none_beyond_the_limit(docs):
    out = mix_sources(docs, max_repeats=3.0).collect()
    own, used, weight = defaultdict(int), defaultdict(int), {}
    for r in docs.collect():
        own[r.source] += len((r.text or "").split())
    for r in out:
        used[r.source] += r.tokens
        weight[r.source] = r.weight
        assert 1 <= r.epoch <= 3
    assert {r.doc_id for r in out} == {r.doc_id for r in docs.collect()}
    assert used["a"] == own["a"]
    assert used["d"] == pytest.approx(3 * own["d"], abs=7)
    assert sum(weight.values()) == pytest.approx(1)
    for s in ("a", "b", None, "d"):
        assert used[s] / sum(used.values()) == pytest.approx(weight[s], abs=0.01)


def test_budget_cuts_the_last_epoch(docs):
    out = mix_sources(docs, max_repeats=1.0, budget=1000).collect()
    assert sum(r.tokens for r in out) == pytest.approx(1000, abs=4 * 7)
    assert mix_sources(docs.where("doc_id < -1")).count() == 0


def test_temperature(spark):
    sources = spark.createDataFrame([(1000,), (10,), (0,)], "tokens bigint")
    assert temperature(sources, max_repeats=10) == pytest.approx(0.5, abs=1e-6)
    assert temperature(sources, min_entropy=math.log(2)) == pytest.approx(0, abs=1e-6)
    assert temperature(sources.where("tokens = 0"), max_repeats=2) == 1
