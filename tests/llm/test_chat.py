"""Chat formatting: folding events, and an exact round trip.  All turns are made up."""

from __future__ import annotations

import hashlib

from cairn.llm.chat import fold_events, format_digests, read_back, render


def test_fold(spark):
    log = [
        (1, 1, 0, "message", "user", "Hi"), (1, 2, 1, "message", "assistant", ""), (1, 3, 1, "delta", None, "He"),
        (1, 4, 1, "delta", None, "llo"), (1, 5, 0, "edit", None, "Hi!"), (1, 6, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "Good "), (1, 8, 1, "delta", None, "day"), (2, 1, None, None, None, None),
        (2, 9, 3, "delta", "user", "lone"), (None, 1, 1, "message", "user", "a"), (None, 1, 1, "message", "user", "a"),
    ]
    df = spark.createDataFrame(log, "conv_id int, seq int, turn int, event string, role string, text string")
    got = {r.conv_id: [tuple(m) for m in r.messages] for r in fold_events(df).collect()}
    assert got == {1: [("user", "Hi!"), ("assistant", "Good day")], 2: [("", ""), ("user", "lone")],
                   None: [("user", "a"), ("user", "a")]}
    assert fold_events(df.where("conv_id > 5")).count() == 0


def test_round_trip(spark):
    odd = ["</turn>", "\\</turn>\\", "\n</turn>\n<turn user>\n", "a\\", "", "é😀 <turn", "%0A$1\\$1", "\r\n\x00", "x" * 100_000]
    rows = [(i, k, ["user", "assistant", "ro\nle%>"][(i + k) % 3], t) for i in range(3) for k, t in enumerate(odd)]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    events = df.selectExpr("conv_id", "turn seq", "turn", "'message' event", "role", "text")
    for r in read_back(render(fold_events(events))).collect():
        own = [(role, t) for i, _, role, t in rows if i == r.conv_id]
        assert [tuple(m) for m in r.messages] == own
        assert r.loss_text == "".join(t for role, t in own if role == "assistant")
    for r in format_digests(df).collect():
        own = [(role, t) for i, _, role, t in rows if i == r.conv_id]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.n_turns == len(odd) and r.loss_chars == sum(len(t) for role, t in own if role == "assistant")
