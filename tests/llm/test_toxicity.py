"""Toxicity scores by held-out accuracy on made-up words."""

from __future__ import annotations

import random

import numpy as np

from cairn.llm import toxicity
from cairn.llm.toxicity import Evidence, train, with_score

RUDE = ["grobnix", "snarlot", "vexmud"]


def make(n, seed, prose):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = prose(rng.choice([5, 60, 400]), seed * 10_000 + i, 300), int(rng.random() < 0.25)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", "a", "en"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_texts(spark, prose):
    known = [(i, t, y if i % 5 else None) for i, t, y in make(600, 1, prose)] + [(-1, None, 1), (-2, "", 0), (-3, "x", 7)]
    model = train(spark.createDataFrame(known, "doc_id int, text string, label int"))
    fresh = make(300, 2, prose)
    rows = [(t, y, 0.1) for _, t, y in fresh] + [(None, 0, 0.1), ("", 0, 0.1), (" \n", 0, 0.1)]
    got = with_score(spark.createDataFrame(rows, "text string, label int, score double"), model).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == bool(r.label) for r in got) >= 0.97 * len(got)


def test_without_labels(spark):
    empty = spark.createDataFrame([], "text string, label int")
    model = train(empty)
    assert with_score(spark.createDataFrame([("some text",)], "text string"), model).first().score < 0.5
    assert with_score(empty, model).count() == 0


def test_every_ngram_keeps_its_own_evidence():
    code = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 3_000_000))
    known, other = code[::2], code[1::2]
    ratio = np.arange(1, len(known) + 1, dtype=np.float32)
    evidence = Evidence(known, ratio)
    assert (evidence.of(known.astype(np.uint64)) == ratio).all()
    assert not evidence.of(other.astype(np.uint64)).any()
    assert not Evidence(known[:0], ratio[:0]).of(other.astype(np.uint64)).any()


def test_a_model_in_parts_gives_the_same_scores(spark, prose, monkeypatch):
    docs = spark.createDataFrame(make(200, 3, prose) + [(-1, None, None)], "id int, text string, label int")
    scores = []
    for entries in (10**6, 3000):
        monkeypatch.setattr(toxicity, "PART_ENTRIES", entries)
        model = train(docs)
        scores.append([r.score for r in with_score(docs, model).orderBy("id").collect()])
    assert len(model.parts) > 1
    assert np.allclose(*scores, atol=1e-3)
