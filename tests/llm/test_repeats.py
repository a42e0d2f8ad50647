"""Repeated passages against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cairn.llm.repeats import remove_repeats


def expected(texts, unit, window):
    units = [(t or "").encode().split() if unit == "words" else [bytes([b]) for b in (t or "").encode()] for t in texts]
    seen = Counter(tuple(u[i : i + window]) for u in units for i in range(len(u) - window + 1))
    out = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - window + 1):
            if seen[tuple(u[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(u), sum(gone), spans, (b" " if unit == "words" else b"").join(w for w, g in zip(u, gone) if not g)))
    return out


@pytest.mark.parametrize("unit, window, anchor", [("words", 12, 4), ("bytes", 30, 9)])
def test_matches_count_of_all_windows(spark, prose, unit, window, anchor):
    rng = random.Random(window)
    shared = [prose(n, 90 + n) for n in (11, 12, 14, 40, 90)]
    texts = []
    for i in range(60):
        words = prose(rng.choice([0, 3, 30, 150]), i)
        for _ in range(rng.choice([0, 1, 2])):
            part = list(rng.choice(shared))
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = f"edit{i}"
            at = rng.randrange(len(words) + 1)
            words[at:at] = part[rng.randrange(3):]
        texts.append(" ".join(words))
    texts += [None, "", " ", "a " * 70, "é" * 80, texts[5], texts[5], "x" * 200]
    rows = [(i if i != 3 else None, t, "k") for i, t in enumerate(texts)] + [(7, texts[7], "k"), (8, texts[9], "k")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = remove_repeats(df, unit, window, anchor).collect()
    want = expected([t for _, t, _ in rows], unit, window)
    assert sorted((r.doc_id or -1, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(
        (i or -1, *w) for (i, _, _), w in zip(rows, want))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string"), "words", 35, 10).count() == 0
