"""The queries over a data folder of made-up documents."""

from __future__ import annotations

from hashlib import sha256

from cairn.llm import queries


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Invented addresses and numbers; the card numbers pass the Luhn check and belong to nobody.
    text = "a@b.example, 10.0.0.1 and 4111 1111 1111 1111 or 4111111111111111; c@d.example e@f.example"
    rows = [(1, text), (2, None), (3, "call +44 20 7946 0000")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(got.items())] == [(3, 1, 2, 0), (0, 0, 0, 0), (0, 0, 0, 1)]
    assert got[2].base_sha256 == sha256(b"").hexdigest()
    assert got[3].base_sha256 == sha256(b"phone:5:21").hexdigest() and got[3].spans == "phone:5:21"
