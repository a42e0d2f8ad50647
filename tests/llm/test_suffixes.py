"""Repeated byte strings against a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cairn.llm import suffixes


def expected(texts, window):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            if seen[text[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("period, cover", suffixes.DIFFERENCE_COVERS.items())
def test_covers_hold_every_difference(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window, block", [(200, 2 << 20), (40, 700), (3, 50)])
def test_matches_count_of_all_strings(spark, prose, monkeypatch, window, block):
    # Small blocks cut texts into pieces and spread equal strings over blocks.
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", block)
    rng = random.Random(window)
    shared = [" ".join(prose(n, 70 + n)) for n in (8, 39, 40, 41, 150)]
    texts = []
    for i in range(50):
        text = " ".join(prose(rng.choice([0, 3, 30, 150]), i))
        for _ in range(rng.choice([0, 1, 2])):
            part = rng.choice(shared)
            if rng.random() < 0.4:
                at = rng.randrange(len(part))
                part = part[:at] + "!" + part[at + 1 :]
            at = rng.randrange(len(text) + 1)
            text = text[:at] + part[rng.randrange(5) :] + text[at:]
        texts.append(text)
    half = " ".join(prose(60, 999))[: window]
    texts += [None, "", " ", "a " * 170, "é" * 180, texts[5], texts[5], "x" * (window + 1), half, half + "?", half[:-1]]
    rows = [(i if i != 3 else None, t, "k") for i, t in enumerate(texts)] + [(7, texts[7], "k"), (8, texts[9], "k")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = suffixes.remove_repeated_strings(df, window, buckets=2).collect()
    want = expected([t for _, t, _ in rows], window)
    assert sorted((r.doc_id or -1, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(
        (i or -1, *w) for (i, _, _), w in zip(rows, want))


def test_empty_table(spark):
    assert suffixes.remove_repeated_strings(spark.createDataFrame([], "doc_id bigint, text string"), 200).count() == 0
