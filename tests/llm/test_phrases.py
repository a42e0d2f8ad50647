from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cairn.llm.phrases import collocations, parse


def expected(rows, longest=5, least=100, most=2000):
    """Straight from the definition, with every phrase counted where it stands."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    out = {}
    for (lang, p), a in frequent.items():
        if any(other == lang and len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q)))
               for (other, q), b in frequent.items()):
            continue
        score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, rank, p.decode(), -a, l, r, n[lang], -score)
                  for lang, found in out.items() for rank, (score, a, p, l, r) in enumerate(sorted(found)[:most], 1))


def made_up_texts():
    rng = random.Random(5)
    words = ["The", "cat", "SAT", "on", "a", "mat", "Été", "x", "of", " "]
    rows = []
    for i in range(700):
        parts = rng.choices(words, k=rng.randrange(1, 40))
        parts[len(parts) // 2] = rng.choice(["kick the bucket", "kick  the\tbucket", "one two three four five six seven, eight", "a.b", "?!"])
        rows.append((rng.choice(["en", "en", "de", None, "und", ""]), rng.choice([" ", "  ", "\t"]).join(parts) + rng.choice(["", ".", "\r\n"])))
    return [*rows, *rows[:50], ("en", None), ("en", ""), ("fr", " "), ("en", "again " * 5000)]


@pytest.mark.parametrize(("least", "most"), [(10, 2000), (100, 7)])
def test_same_as_counting_everything(spark, least, most):
    rows = made_up_texts()
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    assert sorted(map(tuple, collocations(df, least=least, most=most).collect())) == expected(rows, least=least, most=most)


def test_without_broadcast_joins(spark):
    rows = made_up_texts()
    spark.conf.set("cairn.broadcast.maxRows", "0")
    try:
        df = spark.createDataFrame(rows, "lang string, text string")
        assert sorted(map(tuple, collocations(df, longest=3, least=20).collect())) == expected(rows, longest=3, least=20)
    finally:
        spark.conf.unset("cairn.broadcast.maxRows")


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_chunks_hold_every_phrase_once(prose):
    texts = [" ".join(prose(n, n, 30)) for n in (0, 1, 3, 4, 5, 6, 200, 1000)]
    at, chunks, own = parse([t.encode() for t in texts], 4)
    found = Counter()
    for i, chunk, n in zip(at.tolist(), chunks.to_pylist(), own.tolist()):
        words = chunk.split()
        found.update((i, tuple(words[k : k + 5])) for k in range(n) if k + 5 <= len(words))
    words = [t.split() for t in texts]
    assert found == Counter((i, tuple(w[k : k + 5])) for i, w in enumerate(words) for k in range(len(w) - 4))
    assert len(chunks) > 20
