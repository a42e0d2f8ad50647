"""Properties of the change algebra on random feeds, against plain Python."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cairn.operators.multiset import apply_changes, as_of, change_history, multiset_diff, net_changes

SCHEMA = "id bigint, product string"
FEED = "commit_seq bigint, change_action string, id bigint, product string"
image = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", None]))
change = st.tuples(st.integers(1, 5), st.sampled_from(["INSERT", "DELETE"]), image)


def key(t):
    return tuple((x is not None, x) for x in t)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(image, max_size=12), feed=st.lists(change, max_size=20))
def test_change_algebra(spark, base, feed):
    b = spark.createDataFrame(base, SCHEMA)
    f = spark.createDataFrame([(s, a, i, p) for s, a, (i, p) in feed], FEED)
    score = Counter()
    for _, action, img in feed:
        score[img] += 1 if action == "INSERT" else -1
    want_net = Counter()
    for img, n in score.items():
        if n:
            want_net[img + ("INSERT" if n > 0 else "DELETE",)] += abs(n)
    got_net = Counter(tuple(r) for r in net_changes(f, ["id", "product"]).collect())
    assert got_net == want_net
    counts = Counter(base)
    counts.update(score)
    want_current = sorted((img for img, n in counts.items() if n > 0 for _ in range(n)), key=key)
    current = apply_changes(b, f, ["id", "product"])
    assert sorted((tuple(r) for r in current.collect()), key=key) == want_current
    # old rows plus their difference give the new rows back
    diff = multiset_diff(b, current, ["id", "product"])
    rebuilt = apply_changes(b, diff, ["id", "product"])
    assert sorted((tuple(r) for r in rebuilt.collect()), key=key) == want_current


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(image, max_size=8), feed=st.lists(change, max_size=20))
def test_history_reads_as_of_any_commit(spark, base, feed):
    b = spark.createDataFrame(base, SCHEMA)
    history = change_history(b, spark.createDataFrame([(s, a, i, p) for s, a, (i, p) in feed], FEED), ["id", "product"]).persist()
    for commit in range(6):
        counts = Counter(base)
        for s, action, img in feed:
            counts[img] += (1 if action == "INSERT" else -1) if s <= commit else 0
        want = Counter({img: n for img, n in counts.items() if n > 0})
        assert Counter(tuple(r) for r in as_of(history, commit, ["id", "product"]).collect()) == want
    # Spans are unbroken: where one ends and another begins, the number of copies differs.
    spans = {(r.id, r.product, r.from_commit): r for r in history.collect()}
    assert len(spans) == history.count()
    for r in spans.values():
        following = spans.get((r.id, r.product, r.to_commit)) if r.to_commit else None
        assert following is None or following.copies != r.copies
    history.unpersist()
