"""Near-duplicate vectors: an exact metric range join over pivot cells.

Each unit vector belongs to the cell of its nearest pivot.  By the triangle
inequality, a vector within distance r of another cell's member is at most 2r
farther from that cell's pivot than from its own, and at most r from the plane
between both pivots; where both hold, it visits that cell.  Cells are then joined
independently.  Vectors travel in packed blocks of bounded size, so a cell that
holds most of the table is many tasks, and pairs never become rows: a pair of
blocks gives link counts and the blocks' own connected parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.storage import stored

# Large blocks, as each is sent once for every cell that it visits; they are multiplied in small tiles.
BLOCK = 8192
TILE = 1024
MOST_PIVOTS = 1024


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and unit vectors of the usable rows: not null, not zero, all finite."""
    rows, found = [], []
    for i, v in enumerate(column):
        if v.is_valid and len(v.values) and not v.values.null_count:
            x = v.values.to_numpy().astype(np.float64)
            # Scaled first, so that squares neither overflow nor vanish.
            most = np.abs(x).max()
            if np.isfinite(most) and most > 0:
                x = x / most
                rows.append(i)
                found.append(x / np.sqrt(x @ x))
    return np.array(rows, np.int64), found


def _by_size(ids: np.ndarray, found: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of different lengths have no cosine; each length is a world of its own."""
    sizes = np.array([len(x) for x in found])
    for d in np.unique(sizes):
        own = np.flatnonzero(sizes == d)
        yield ids[own], np.array([found[i] for i in own])


def _cells(pivots: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = unit_vectors(batch.column(1))
            if len(rows):
                for ids, x in _by_size(batch.column(0).to_numpy(zero_copy_only=False)[rows], found):
                    home = (x @ pivots[x.shape[1]].T).argmax(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids.astype(np.int64)), pa.array(np.full(len(ids), x.shape[1])), pa.array(home),
                         pa.array([v.tobytes() for v in x], pa.binary())], ["id", "size", "cell", "vector"])

    return run


def _visits(pivots: dict[int, np.ndarray], radius: float):
    """A packed block for its own cell, and for each later cell the part that must visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, home, part = (batch.column(c)[i].as_py() for c in ("size", "cell", "part"))
                members = batch.column("members")[i].values
                ids = members.field("id").to_numpy(zero_copy_only=False)
                x = np.frombuffer(b"".join(members.field("vector").to_pylist())).reshape(len(ids), -1)
                p = pivots[size]
                near = x @ p.T
                far = np.sqrt(np.maximum(0, 2 - 2 * near))
                between = np.sqrt(np.maximum(0, 2 - 2 * p @ p[home]))
                # (near[home] - near[j]) / between is the distance to the plane between both pivots.
                reach = (far - far[:, [home]] <= 2 * radius) & (near[:, [home]] - near <= radius * between)
                reach[:, home] = True
                # One copy at a time: a block that visits many cells would fill the memory otherwise.
                for j in range(home, len(p)):
                    if reach[:, j].any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([size]), pa.array([j]), pa.array([j == home]), pa.array([part]),
                             pa.array([ids[reach[:, j]].tobytes()], pa.binary()), pa.array([x[reach[:, j]].tobytes()], pa.binary())],
                            ["size", "cell", "home", "part", "ids", "vectors"])

    return run


def _parts(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest member reachable over links a-b, for members 0 to n - 1."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


def _links(cosine: float):
    """(id, links, part) of the members of two blocks that have links between the blocks.

    Rows come sorted by size, cell and target, the target's own block first; it is
    compared with itself and with each block after it, so two blocks are held at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, one, x = None, None, None
        for batch in batches:
            for i in range(batch.num_rows):
                size, cell, target, same = (batch.column(c)[i].as_py() for c in ("size", "cell", "target", "same"))
                two = np.frombuffer(batch.column("ids")[i].as_py(), np.int64)
                y = np.frombuffer(batch.column("vectors")[i].as_py()).reshape(-1, size)
                if same:
                    held, one, x = (size, cell, target), two, y
                elif held != (size, cell, target):
                    continue  # no vector has its home in this block
                # Ascending ids, so that the least member is the one with the least id.
                ids, place = np.unique(np.concatenate([one, two]), return_inverse=True)
                n, part = np.zeros(len(ids), np.int64), np.arange(len(ids))
                for at in range(0, len(x), TILE):
                    a, b = np.nonzero(x[at : at + TILE] @ y.T >= cosine)
                    if same:
                        a, b = a[a + at < b], b[a + at < b]
                    a, b = place[a + at], place[len(one) + b]
                    n += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                    # Only links between parts change them.
                    a, b = part[a], part[b]
                    part = _parts(a[a != b], b[a != b], len(ids))[part]
                if n.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[n > 0]), pa.array(n[n > 0]), pa.array(ids[part[n > 0]])], ["id", "links", "part"])

    return run


def near_vectors(vectors: DataFrame, cosine: float, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id, kept.

    Vectors are linked when their cosine, in double precision, is at least
    ``cosine`` (above 0).  ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest id reachable, ``kept`` marks the vector that
    has it.

    Vectors that are null, empty, zero or hold null or non-finite components are
    linked with nothing, as are vectors of different lengths.  Ids should be
    unique: of rows sharing an id, the first by value is compared and all get its
    result.  Rows with a null id are linked with nothing, have no component and
    are kept.  Other columns are ignored.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and size(vector) > 0")
    sizes = usable.groupBy(F.size("vector").alias("size")).count().collect()
    pivots = {}
    for r in sizes:
        n = min(MOST_PIVOTS, -(-r["count"] // BLOCK))
        # Any pivots give a right result; ordering by hash makes them a fair sample.
        drawn = usable.where(F.size("vector") == r["size"]).orderBy(F.xxhash64("id"), "vector").limit(2 * n).toArrow()
        found = unit_vectors(drawn.column("vector").combine_chunks())[1][:n]
        pivots[r["size"]] = np.array(found) if found else np.eye(1, r["size"])
    placed = stored(
        usable.groupBy("id").agg(F.min("vector").alias("vector"))
        .mapInArrow(_cells(pivots), "id bigint, size bigint, cell bigint, vector binary"), "cells")
    # At most as many rows as there are pivots.
    parts = placed.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    visits = (
        placed.join(F.broadcast(parts), ["size", "cell"]).groupBy("size", "cell", part)
        .agg(F.collect_list(F.struct("id", "vector")).alias("members"))
        .mapInArrow(_visits(pivots, float(np.sqrt(2 - 2 * cosine)) + 1e-9),
                    "size bigint, cell bigint, home boolean, part bigint, ids binary, vectors binary")
    )
    # Each home block of a cell meets itself, the later ones and all guests.
    last = F.when(F.col("home"), F.col("part")).otherwise(F.col("parts") - 1)
    met = visits.join(F.broadcast(parts), ["size", "cell"]).withColumn("target", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    found = stored(
        met.select("size", "cell", "target", (F.col("home") & (F.col("part") == F.col("target"))).alias("same"), "ids", "vectors")
        .repartition("size", "cell", "target").sortWithinPartitions("size", "cell", "target", F.desc("same"))
        .mapInArrow(_links(cosine), "id bigint, links bigint, part bigint"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    labels = connected_components(found, "id", "part")
    return (
        rows.select("id").join(links, "id", "left").join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                F.coalesce("component", "id").alias("component_id"),
                (F.col("id").isNull() | (F.coalesce("component", "id") == F.col("id"))).alias("kept"))
    )
