"""Merkle manifest of a table: one root for all rows, and a proof for each.

Rows are the leaves of one tree per group, and the groups' roots the leaves of a
last tree.  Every three consecutive nodes become one, level by level.

A tree grows by appending nodes.  Nodes whose run is still open wait with the
partial witnesses of the leaves below them; once the run is complete, each
witness takes in the digests of its siblings.  Aligned blocks of 243 nodes do so
independently, each in one pass over its sorted rows, and their roots are
appended to the next layer in turn.  A layer is 243 times smaller than the one
below, so even 10**12 rows take six.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.storage import stored
from cairn.operators.joins import bounded_broadcast

FAN = 3
BLOCK_LEVELS = 5
BLOCK = FAN**BLOCK_LEVELS


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as ``-`` if null, else its length in bytes, ``:`` and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def node_digest(members: Sequence[bytes]) -> bytes:
    return sha256(b"".join(members).hex().encode()).digest()


def levels(size: int) -> int:
    """How many levels join ``size`` nodes into one."""
    n = 0
    while size > 1:
        size, n = -(-size // FAN), n + 1
    return n


class Appender:
    """A tree of ``height`` levels that keeps the witness of every appended node."""

    def __init__(self, height: int):
        self.open: list[list[tuple[bytes, int, int]]] = [[] for _ in range(height)]
        self.witnesses: list[bytearray] = []
        self.root = b""

    def append(self, digest: bytes) -> None:
        n = len(self.witnesses)
        self.witnesses.append(bytearray())
        self._join(0, digest, n, n + 1)

    def _join(self, level: int, digest: bytes, first: int, end: int) -> None:
        """Add a subtree over the nodes first to end - 1 to the open run of a level."""
        if level == len(self.open):
            self.root = digest
            return
        self.open[level].append((digest, first, end))
        if len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        for i, (_, first, end) in enumerate(run):
            siblings = b"".join(d for j, (d, _, _) in enumerate(run) if j != i)
            for witness in self.witnesses[first:end]:
                witness += siblings
        self._join(level + 1, node_digest([d for d, _, _ in run]), run[0][1], run[-1][2])

    def finish(self) -> None:
        """Complete the runs that the last nodes left open."""
        for level in range(len(self.open)):
            if self.open[level]:
                self._complete(level)


def _append_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the witness within its block and the block's root to nodes sorted by tree and place."""
    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        if batch.num_rows:
            # A block may go on in the next batch.
            last = int(np.flatnonzero(batch.column("place").to_numpy() % BLOCK == 0)[-1])
            if last:
                yield _proven(batch.slice(0, last))
            waiting = batch.slice(last)
    if waiting is not None:
        yield _proven(waiting)


def _proven(batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes, digests = batch.column("size").to_pylist(), batch.column("digest").to_pylist()
    starts = np.flatnonzero(batch.column("place").to_numpy() % BLOCK == 0).tolist()
    witnesses, roots = [], []
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        tree = Appender(min(BLOCK_LEVELS, levels(sizes[start])))
        for digest in digests[start:end]:
            tree.append(digest)
        tree.finish()
        witnesses += map(bytes, tree.witnesses)
        roots += [tree.root] * (end - start)
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(witnesses, pa.binary()), pa.array(roots, pa.binary())],
        [*batch.schema.names, "witness", "root"])


def _placed(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, key, digest, ...) with their place in the tree, by key, and the size of the tree."""
    ordered = nodes.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    ordered = stored(ordered.select("*", F.monotonically_increasing_id().alias("row")), "ordered-nodes")
    part = F.shiftright("row", 33)
    # One row for each tree in each range of the order.
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"),
                       (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    on = F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part"))
    return ordered.join(bounded_broadcast(stored(runs, "runs")), on).select(
        *nodes.columns, (F.col("row") + F.col("shift")).alias("place"), "size")


def _appended(nodes: DataFrame, largest: int) -> DataFrame:
    """Placed nodes with their whole witness and the root of their tree; the largest tree has ``largest`` nodes."""
    block = F.floor(F.col("place") / BLOCK)
    grouped = nodes.repartition("tree", block).sortWithinPartitions("tree", "place")
    fields = [T.StructField("witness", T.BinaryType()), T.StructField("root", T.BinaryType())]
    done = grouped.mapInArrow(_append_blocks, T.StructType([*nodes.schema.fields, *fields]))
    if largest <= BLOCK:
        return done
    done = stored(done, "blocks")
    blocks = done.where(F.col("place") % BLOCK == 0).select(
        "tree", block.alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("digest"))
    above = _appended(blocks, -(-largest // BLOCK)).select(
        F.col("tree").alias("_tree"), F.col("place").alias("_block"),
        F.col("witness").alias("_witness"), F.col("root").alias("_root"))
    on = F.col("tree").eqNullSafe(F.col("_tree")) & (block == F.col("_block"))
    return done.join(bounded_broadcast(stored(above, "block-roots"), 100_000), on).select(
        *nodes.columns, F.concat("witness", "_witness").alias("witness"), F.col("_root").alias("root"))


def _with_proofs(nodes: DataFrame) -> DataFrame:
    placed = _placed(nodes)
    return _appended(placed, placed.agg(F.max("size")).first()[0] or 0)


def manifest(
    rows: DataFrame, group_column: str = "source", id_column: str = "doc_id", leaf_column: str = "leaf",
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row for each of ``rows``: its leaf, its place in the trees, its witness and the roots.

    Columns: the group, the id, the leaf, those ``carried``, then place and size
    (in the group's tree), group_place and groups (in the last tree), subroot, root
    and witness: the digests of all siblings from the leaf up, 32 bytes each.
    Digests are binary.  Leaves ascend by id, groups by their value, nulls first;
    rows sharing an id ascend by leaf, and equal rows are interchangeable.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    nodes = rows.select(
        F.col(group_column).alias("tree"), F.col(id_column).alias("key"), F.col(leaf_column).alias("digest"),
        F.struct(F.lit(0).alias("_"), *carried).alias("carried"))
    leaves = stored(_with_proofs(nodes), "leaves")
    subroots = leaves.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))
    tops = _with_proofs(subroots).select(
        F.col("key").alias("_group"), F.col("place").alias("group_place"), F.col("size").alias("groups"),
        F.col("witness").alias("_witness"), F.col("root").alias("_root"))
    tops = bounded_broadcast(stored(tops, "subroots"), 100_000)
    return leaves.join(tops, F.col("tree").eqNullSafe(F.col("_group"))).select(
        F.col("tree").alias(group_column), F.col("key").alias(id_column), F.col("digest").alias(leaf_column),
        *[F.col("carried")[c].alias(c) for c in carried], "place", "size", "group_place", "groups",
        F.col("root").alias("subroot"), F.col("_root").alias("root"), F.concat("witness", "_witness").alias("witness"))


def fold(leaf: bytes, witness: bytes, path: Sequence[tuple[int, int]]) -> bytes:
    """The root that a leaf and its witness give; ``path`` holds its place and the size of each tree on the way."""
    at = 0
    for place, size in path:
        while size > 1:
            others = min(FAN, size - place // FAN * FAN) - 1
            siblings = [witness[i : i + 32] for i in range(at, at + 32 * others, 32)]
            at += 32 * others
            siblings.insert(place % FAN, leaf)
            leaf, place, size = node_digest(siblings), place // FAN, -(-size // FAN)
    return leaf


def with_folded_root(proofs: DataFrame, leaf_column: str = "leaf", root_column: str = "folded_root") -> DataFrame:
    """Rows of a manifest with the root recomputed from a leaf and the witness.

    It differs from ``root`` unless the leaf is the one in the manifest.  A null leaf
    gives null.  An input column named as the new one is replaced.
    """
    proofs = proofs.drop(root_column)
    needed = [leaf_column, "witness", "place", "size", "group_place", "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(*[batch.column(c).to_pylist() for c in needed])
            roots = [None if leaf is None else fold(leaf, w, [(p, n), (q, m)]) for leaf, w, p, n, q, m in values]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.binary())], [*batch.schema.names, root_column])

    return proofs.mapInArrow(run, T.StructType([*proofs.schema.fields, T.StructField(root_column, T.BinaryType())]))
