"""Personal data against the plain patterns.  All addresses, numbers and keys are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from cairn.llm.personal_data import base_spans, estimate, luhn, personal_data

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain(text):
    def good(kind, t):
        digits = re.sub("[^0-9]", "", t)
        return [True, kind == 1 and all(int(p) <= 255 for p in t.split(".")),
                16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15][kind]

    return [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if good(k, m[0])]


def test_base_spans_match_plain_patterns():
    rng = random.Random(2)
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999",
             " ", "-", ".", "_", "é", "\n", "7", "00", "+", "(", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "4111-1111-1111-1112"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 9)))
        assert base_spans(text) == plain(text), text


def test_labelers_are_estimated():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.8, 0.7])
    votes = np.where(rng.random((20_000, 3)) < right, truth[:, None], ~truth[:, None]).astype(int)
    patterns, place, n = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, rates = estimate(patterns, n.astype(float))
    assert np.abs(rates[0] - right).max() < 0.05
    assert ((chance[place.ravel()] > 0.5) == truth).mean() > 0.93


def test_credentials_and_odd_rows(spark, prose):
    rng = random.Random(3)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGH234567") for _ in range(16))
    digest = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, " ".join([*prose(20, i), *([key()] if i % 4 == 0 else [f'token = "{digest()}"'] if i % 4 == 1 else
             ["chapter-12-introduction", "version2release"])]), 1) for i in range(200)] + [(None, None, 1), (5, "", 1)]
    got = personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, base int")).collect()
    assert len(got) == len(rows)
    for r, (i, text, _) in zip(sorted(got, key=lambda r: (r.doc_id is None, r.doc_id or 0, len(r.secrets))), sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, bool(r[1])))):
        assert len(r.secrets) == (1 if text and i % 4 < 2 else 0), text
    assert personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
