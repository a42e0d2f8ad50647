from __future__ import annotations

from hashlib import sha256

from cairn.llm.manifest import fold, leaf_digest, manifest, with_folded_root


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_and_proofs(nodes: list[str]) -> tuple[str, list[str]]:
    """Whole-tree reference: the root and every node's siblings from the leaf up."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        nodes, below = [h("".join(nodes[i] for i in r)) for r in runs], [[x for i in r for x in below[i]] for r in runs]
    return nodes[0], proofs


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    groups, leaves = {}, {}
    for i, source, text in rows:
        groups.setdefault(source, []).append((i, h(encoded(i) + encoded(source) + encoded(text))))
    trees = {}
    for source, members in groups.items():
        members.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1]))
        trees[source] = root_and_proofs([m[1] for m in members])
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = root_and_proofs([trees[s][0] for s in order])
    for source, top in zip(order, tops):
        for (i, leaf), proof in zip(groups[source], trees[source][1]):
            leaves.setdefault((source, i), set()).add((leaf, trees[source][0], root, proof + top))
    return leaves


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(3)
    df = df.select("doc_id", "source", "text", leaf_digest("doc_id", "source", "text").alias("leaf"), leaf_digest("text").alias("other"))
    got = with_folded_root(manifest(df, carried=["other"])).collect()
    assert len(got) == len(rows)
    found = {}
    for r in got:
        found.setdefault((r.source, r.doc_id), set()).add(tuple(x.hex() for x in (r.leaf, r.subroot, r.root, r.witness)))
        assert r.folded_root == r.root
        assert fold(bytes(r.other), bytes(r.witness), [(r.place, r.size), (r.group_place, r.groups)]) != r.root
    assert found == expected(rows)


def test_roots_and_witnesses(spark):
    # 800 leaves pass the block of 243 twice; the other groups have 1, 3, 4, 10 and 244.
    rows = [(i * 7, "big", f"t{i}\n") for i in range(800)]
    for source, n in (("a", 1), ("é", 3), ("B", 4), (None, 10), ("", 244)):
        rows += [(10_000 + i, source, None if i % 5 == 0 else f"{source}{i}") for i in range(n)]
    check(spark, rows)


def test_shared_and_null_ids(spark):
    check(spark, [(1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, None), (2, "b", "")])


def test_one_row_and_none(spark):
    check(spark, [(5, "a", "x")])
    rows = spark.createDataFrame([], "doc_id bigint, source string, leaf binary, place string")
    assert with_folded_root(manifest(rows)).count() == 0


def test_without_broadcasts(spark):
    spark.conf.set("cairn.broadcast.maxRows", "0")
    try:
        check(spark, [(i, "ab"[i % 2], str(i)) for i in range(600)])
    finally:
        spark.conf.unset("cairn.broadcast.maxRows")
