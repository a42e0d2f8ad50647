"""Near-duplicate documents by MinHash: sketch, band, verify, connect.

1. Each document's set of word shingles gets a sketch by *fast similarity
   sketching* (Dahlgaard, Knudsen, Thorup 2017): in round i every shingle is
   hashed into one of the sketch's bins and the least value stays; rounds go on
   until every bin is filled, and last rounds of one bin each guarantee that.
2. Documents with equal sets form a class; only one of each class goes on.
3. Sketches are cut into bands.  Classes sharing a band meet in a bucket.
4. Every bucket member is verified against the bucket's smallest id on full
   shingle sets.  In buckets that still hold several components, members of
   different components are compared too, in blocks.  So a bucket of n alike
   copies costs about n comparisons, and no pair of a bucket is left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.hashing import BASE, mix, shingle_hashes, word_hashes
from cairn.llm.storage import rekeyed, stored
from cairn.operators.joins import bounded_broadcast

# A pair at similarity 0.8 shares no band with chance (1 - 0.8**5)**32, 3 in a
# million; one at 0.85 with 1 in 10**8.
BANDS = 32
BAND_ROWS = 5
# Shingles and band keys in a block of documents that are compared at a time (512 KB).
BLOCK_SIZE = 65_536


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The ``bins`` coordinates of a non-empty set's similarity sketch.

    A value is the round in the high 24 bits and a hash below, so a bin keeps
    what the earliest round put there.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    low = np.uint64((1 << 40) - 1)
    least = np.full(bins, empty, np.uint64)
    for i in range(bins):
        h = mix(shingles + np.uint64((i + 1) * BASE % (1 << 64)))
        value = (h & low) | np.uint64(i << 40)
        np.minimum.at(least, ((h >> np.uint64(40)) % np.uint64(bins)).astype(np.int64), value)
        if not (least == empty).any():
            return least
    for j in np.flatnonzero(least == empty):
        h = mix(shingles + np.uint64((bins + int(j) + 1) * BASE % (1 << 64)))
        least[j] = (h & low).min() | np.uint64((bins + int(j)) << 40)
    return least


def bands_of(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the sketch."""
    rows = sketch(shingles, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mix(key * np.uint64(BASE) + rows[:, i])
    return key.view(np.int64)


def _shingles(text: str | None, n: int) -> np.ndarray:
    # bytes.lower() changes A-Z only.
    return shingle_hashes(word_hashes((text or "").encode("utf-8", "surrogatepass").lower()), n)


def _profile(n: int):
    """Per document: set size, a 128-bit digest of the set, and band keys (null for no words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, bands = [], [], [], []
            for text in batch.column(1):
                s = _shingles(text.as_py(), n)
                sizes.append(len(s))
                first.append(int(s.sum().view(np.int64)) if len(s) else 0)
                second.append(int(mix(s ^ np.uint64(BASE)).sum().view(np.int64)) if len(s) else 0)
                bands.append(bands_of(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest_1", "digest_2", "bands"],
            )

    return run


def _similar(n: int, percent: int):
    """The pairs whose shingle sets meet the threshold, from rows (a, b, text a, text b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}  # the hub's set serves the rows that follow
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            keep = []
            for i in range(len(a)):
                if a[i] not in known:
                    known = {a[i]: _shingles(batch.column(2)[i].as_py(), n)}
                s, t = known[a[i]], _shingles(batch.column(3)[i].as_py(), n)
                both = len(s) + len(t) - len(np.union1d(s, t))
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep))], ["a", "b"]
            )

    return run


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough; texts of other documents are not moved."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct()
    texts = texts.join(bounded_broadcast(stored(wanted, "wanted").toDF("id")), "id", "left_semi")
    with_b = pairs.join(texts.toDF("b", "text_b"), "b")
    rows = with_b.join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b")
    return stored(rows.mapInArrow(_similar(n, percent), "a bigint, b bigint"), "similar")


def _pack(n: int):
    """Replace a text by its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_shingles(t.as_py(), n).view(np.int64) for t in batch.column("text")]
            columns = [batch.column(c) for c in ("block", "id", "label", "bands")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sets, pa.list_(pa.int64()))], ["block", "id", "label", "bands", "shingles"]
            )

    return run


def _block_links(percent: int):
    """Links between the documents of two blocks that share a band and not a component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                one, two = ({f: batch.column(c)[i].values.field(f) for f in ("id", "label", "bands", "shingles")}
                            for c in (0, 1))
                ids, others = one["id"].to_numpy(), two["id"].to_numpy()
                labels, other_labels = one["label"].to_numpy(), two["label"].to_numpy()
                bands = one["bands"].flatten().to_numpy().reshape(-1, BANDS)
                other_bands = two["bands"].flatten().to_numpy().reshape(-1, BANDS)
                sizes = one["shingles"].value_lengths().to_numpy()
                other_sizes = two["shingles"].value_lengths().to_numpy()
                both = np.concatenate([one["shingles"].flatten().to_numpy(), two["shingles"].flatten().to_numpy()])
                codes = np.unique(both, return_inverse=True)[1]
                starts = np.concatenate([[0], np.cumsum(sizes)])
                other_codes = codes[starts[-1]:]
                other_starts = np.concatenate([[0], np.cumsum(other_sizes)[:-1]])
                marked = np.zeros(codes.max() + 1, np.int64)
                for k in range(len(ids)):
                    meet = (bands[k] == other_bands).any(axis=1) & (labels[k] != other_labels)
                    if not meet.any():
                        continue
                    own = codes[starts[k]:starts[k + 1]]
                    marked[own] = 1
                    common = np.add.reduceat(marked[other_codes], other_starts)
                    marked[own] = 0
                    similar = 100 * common >= percent * (sizes[k] + other_sizes - common)
                    found += [(int(ids[k]), int(o)) for o in others[meet & similar]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in found], pa.int64()), pa.array([p[1] for p in found], pa.int64())], ["a", "b"]
            )

    return run


def _remaining_links(unsettled: DataFrame, classes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between members of one bucket that lie in different components so far.

    ``unsettled`` holds all members of buckets with several components.  The
    documents are packed into blocks of about BLOCK_SIZE numbers, near each other if
    they share a hub.  Blocks that meet in a bucket are compared as a whole, so no
    pair of documents becomes a row unless it is a link.
    """
    near = unsettled.groupBy("id").agg(
        F.min("hub").alias("near"), F.first("label").alias("label"), F.first("n").alias("n"))
    near = stored(near, "open")
    counts = near.groupBy("near").agg(F.ceil(F.sum(F.col("n") + BANDS) / BLOCK_SIZE).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    blocks = stored(
        near.join(counts.select(rekeyed("near").alias("near"), "parts"), "near")
        .select("id", "label", F.xxhash64("near", part).alias("block")),
        "blocks",
    )
    packed = stored(
        texts.join(bounded_broadcast(blocks), "id")
        .join(classes.select("id", "bands"), "id")
        .mapInArrow(_pack(n), "block bigint, id bigint, label bigint, bands array<bigint>, shingles array<bigint>")
        .dropDuplicates(["id"])
        .groupBy("block").agg(F.collect_list(F.struct("id", "label", "bands", "shingles")).alias("docs")),
        "packed",
    )
    meeting = stored(unsettled.select("key", "id").join(blocks, "id").select("key", "block").distinct(), "meeting")
    pairs = (
        meeting.withColumnRenamed("block", "one").join(meeting.withColumnRenamed("block", "two"), "key")
        .where("one <= two").select("one", "two").distinct()
    )
    rows = (
        pairs.repartition("one", "two")
        .join(packed.toDF("one", "docs_one"), "one").join(packed.toDF("two", "docs_two"), "two")
        .select("docs_one", "docs_two")
    )
    return stored(rows.mapInArrow(_block_links(percent), "a bigint, b bigint"), "late-links")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``words``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of at least ``percent`` / 100, checked
    on full sets.  ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that has it.

    A text with fewer words is one shingle; a null text or one without words has
    none and is linked with nothing.  Rows with a null id are linked with nothing,
    have no component and are kept.  Rows sharing an id count as one node and are
    all marked alike.  An empty table gives an empty result; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    profile = stored(
        texts.mapInArrow(
            _profile(words), "id bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint, bands array<bigint>"
        ),
        "profile",
    )
    linkable = profile.where("id is not null and n_shingles > 0")
    classes = stored(
        linkable.groupBy("digest_1", "digest_2")
        .agg(F.min(F.struct("id", "n_shingles", "bands")).alias("first"))
        .select("digest_1", "digest_2", "first.*"),
        "classes",
    )
    members = classes.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    hubs = stored(
        members.groupBy("key").agg(F.min(F.struct("id", "n")).alias("hub"), F.count("*").alias("size"))
        .where("size > 1").select("key", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n")),
        "hubs",
    )
    # The similarity is at most the ratio of the set sizes.
    members = stored(members.join(hubs, "key"), "buckets")
    fits = "100 * least({0}, {1}) >= " + str(percent) + " * greatest({0}, {1})"
    by_hub = members.where(F.expr("id != hub and " + fits.format("n", "hub_n")))
    links = _verified(by_hub.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), texts, words, percent)

    labels = connected_components(links)
    placed = stored(
        members.join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "id", "n", "hub", F.coalesce("component", "id").alias("label")),
        "labelled",
    )
    mixed = placed.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    unsettled = stored(placed.join(mixed.select(rekeyed("key").alias("key")), "key"), "unsettled")
    # The components found so far stand for their links, one for each member.
    links = labels.toDF("a", "b").union(_remaining_links(unsettled, classes, texts, words, percent))
    # Rows that share an id but not a text tie their classes together.
    same_id = linkable.join(classes.select("digest_1", "digest_2", F.col("id").alias("first")), ["digest_1", "digest_2"])
    same_id = stored(same_id.select("id", "first").distinct(), "members")
    repeated = same_id.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b")
    if not repeated.isEmpty():
        repeated = same_id.join(repeated.select("id", "a"), "id").select("a", F.col("first").alias("b"))
        links = links.union(repeated)
    labels = connected_components(links).withColumnRenamed("node", "first")
    component = (
        same_id.join(labels, "first", "left")
        .groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    )
    return (
        profile.select("id", "n_shingles").join(component.select(rekeyed("id").alias("id"), "component_id"), "id", "left")
        .select(
            F.col("id").alias(id_column), "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.col("id").isNull() | (F.coalesce("component_id", "id") == F.col("id"))).alias("kept"),
        )
    )
