"""Vector groups against all cosines."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from cairn.llm import vectors


def test_matches_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    monkeypatch.setattr(vectors, "TILE", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 8))
    x = np.concatenate([rng.normal(size=(200, 8)), *(c + rng.normal(size=(12, 8)) * 0.3 for c in centres), centres[:1].repeat(90, 0)])
    ids = rng.permutation(len(x)) * 3
    u = x / np.linalg.norm(x, axis=1)[:, None]
    near = u @ u.T >= 0.9
    np.fill_diagonal(near, False)
    least = ids.copy()
    while True:
        new = np.array([min([least[i], *least[near[i]]]) for i in range(len(x))])
        if (new == least).all():
            break
        least = new
    rows = [(int(i), v.tolist(), 1) for i, v in zip(ids, x)]
    odd = [(10_001, None, 1), (10_002, [0.0] * 8, 1), (10_003, [None] + [1.0] * 7, 1), (10_004, [float("nan")] * 8, 1),
           (10_005, [], 1), (10_006, [1.0], 1), (10_007, [2.0], 1), (None, [1.0], 1), (10_008, [float("inf")] * 8, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, links int")
    got = {r.vec_id: r for r in vectors.near_vectors(df, 0.9).collect()}
    assert len(got) == len(rows) + len(odd)
    for i, n, c in zip(ids, near.sum(axis=1), least):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (n, c, i == c)
    assert [got[i].n_links for i in (10_001, 10_002, 10_003, 10_004, 10_005, 10_006, 10_007, 10_008, None)] == [0, 0, 0, 0, 0, 1, 1, 0, 0]
    assert got[10_007].component_id == 10_006 and got[None].kept
    assert vectors.near_vectors(df.where("vec_id < 0"), 0.9).count() == 0


def test_memory_does_not_grow_with_the_cells_visited():
    rng = np.random.default_rng(7)
    x, pivots = rng.normal(size=(2000, 64)), rng.normal(size=(100, 64))
    x, pivots = (v / np.linalg.norm(v, axis=1)[:, None] for v in (x, pivots))
    members = [{"id": i, "vector": v.tobytes()} for i, v in enumerate(x)]
    kind = pa.list_(pa.struct([("id", pa.int64()), ("vector", pa.binary())]))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([64]), pa.array([0]), pa.array([0]), pa.array([members], kind)], ["size", "cell", "part", "members"])
    tracemalloc.start()
    sent = sum(out.nbytes for out in vectors._visits({64: pivots}, 2.0)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sent > 90_000_000 and peak < 30_000_000
