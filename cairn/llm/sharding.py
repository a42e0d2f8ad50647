"""Shards of equal size by consistent hashing with bounded loads.

Every shard has virtual nodes on a hash ring.  The ring is cut into a fixed
number of arcs; an arc's keys belong to the next virtual node clockwise.  A
shard takes its capacity and no more: keys beyond it go on clockwise to the next
shards with room (Mirrokni, Thorup, Zadimoghaddam 2018).  Capacities differ by
one row at most, so loads do too, and only the overflow leaves its own shard.

Only the number of rows per arc reaches the driver.  It plans runs of ranks for
each arc, and every row finds its shard from its rank within its arc.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARC_BITS = 14
VIRTUAL_NODES = 256


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(position, shard) of all virtual nodes in clockwise order; positions are below 2**63."""
    return sorted(
        (int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big") >> 1, s)
        for s in range(shards) for v in range(virtual_nodes)
    )


def plan_runs(rows_by_arc: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(arc, first rank, end rank, shard, slot of the first rank) for runs that cover all rows."""
    nodes = ring(shards)
    positions = [p for p, _ in nodes]
    owner = {a: bisect_left(positions, (a + 1) << (63 - ARC_BITS)) % len(nodes) for a in rows_by_arc}
    total = sum(rows_by_arc.values())
    room = {s: total // shards for s in range(shards)}
    # The odd rows go to the shards that come first on the ring.
    for s in list(dict.fromkeys(s for _, s in nodes))[: total % shards]:
        room[s] += 1
    filled = dict.fromkeys(range(shards), 0)
    runs = []

    def take(arc: int, start: int, shard: int) -> int:
        n = min(rows_by_arc[arc] - start, room[shard])
        if n:
            runs.append((arc, start, start + n, shard, filled[shard]))
            room[shard] -= n
            filled[shard] += n
        return start + n

    placed = {a: take(a, 0, nodes[owner[a]][1]) for a in sorted(rows_by_arc)}
    for arc, start in placed.items():
        at = owner[arc]
        while start < rows_by_arc[arc]:
            at = (at + 1) % len(nodes)
            start = take(arc, start, nodes[at][1])
    return runs


def shard_rows(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the columns ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are placed by their id, so the order of the table does not matter.
    Rows sharing an id, or with a null one, start on the same arc and are ordered
    by text; equal rows are interchangeable.  An input column named shard or slot
    is replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    arc = F.shiftrightunsigned(F.xxhash64(F.col(id_column).cast("string")), 64 - ARC_BITS)
    counts = {r["arc"]: r["count"] for r in docs.groupBy(arc.alias("arc")).count().collect()}
    runs = docs.sparkSession.createDataFrame(
        plan_runs(counts, shards), "_arc bigint, _from bigint, _to bigint, shard int, _base bigint"
    )
    within = Window.partitionBy("_key").orderBy(id_column, F.crc32(F.coalesce(F.col(text_column), F.lit(""))))
    ranked = docs.withColumn("_key", arc).withColumn("_rank", F.row_number().over(within) - 1)
    # At most one run for each arc and shard, whatever the size of the table.
    return (
        ranked.join(F.broadcast(runs), F.expr("_key = _arc and _rank >= _from and _rank < _to"))
        .withColumn("slot", F.col("_base") + F.col("_rank") - F.col("_from"))
        .drop("_key", "_rank", "_arc", "_from", "_to", "_base")
    )
