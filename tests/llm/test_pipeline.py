from __future__ import annotations

from collections import Counter

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_filter(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    for name, stage in STAGES:
        out = stage(spark, docs, folder).cache()
        n, before = out.count(), docs.count()
        if name == "sharding":
            assert {"shard", "slot"} <= set(out.columns) and n == before
            break
        assert out.columns == docs.columns
        if name == "mixing":
            assert before <= n <= 2 * before
        else:
            assert 0.5 * before < n < before
        docs = out


def test_odd_rows_empty_tables_and_clashing_names(spark, data_dir):
    """Made-up documents: rows sharing an id, nulls, and columns named as those that the stages add."""
    folder = f"{data_dir}/sf0.001"
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1, words, "a"), (2, words + " more", "a"), (3, words, "b"), (3, "another text", "b"), (3, "another text", "b"),
            (None, words, None), (None, None, "a"), (5, None, None), (6, "", "a"), (7, " ", "b")]
    extra = ["score", "matches", "tokens", "weight", "epoch", "place", "count"]
    docs = spark.createDataFrame([(*r, *[f"{c}{r[0]}" for c in extra]) for r in rows],
                                 "doc_id bigint, text string, source string, " + ", ".join(f"{c} string" for c in extra))
    for name, stage in STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        out = stage(spark, docs, folder)
        got = Counter((r.doc_id, r.text) for r in out.collect())
        want = Counter(r[:2] for r in rows)
        if name == "near_duplicates":
            want = Counter(dict.fromkeys(want, 1)) - Counter([(2, words + " more")])
        assert set(got) == set(want) and (name == "mixing" or got == want)
        assert all(r[c] == f"{c}{r.doc_id}" for r in out.collect() for c in extra)


def test_run(spark, data_dir):
    assert run(spark, f"{data_dir}/sf0.001").count() > 100
