"""Passages that occur twice: seed and extend over all documents.

A passage is a window of a fixed number of units (words, or bytes).  What is
found is every window that also starts anywhere else, in any document.

1. *Seeds.*  Winnowing picks an anchor in every window: the short run of units
   with the least hash.  Equal windows have equal anchors, at equal offsets.
   Consecutive windows with one anchor form a segment.
2. *Join.*  Only anchors that occur more than once go on.
3. *Extend.*  Anchors are extended both ways to their whole segments.  Equal
   segments repeat as a whole.  Where segments around one anchor differ, a common
   window still holds half a window less the anchor on one side of it, so only
   segments that share such a side are left.  The window is slid over them on the
   shared sides, once for each different segment.
4. Overlapping repeats are merged, which leaves the maximal ones.

All comparisons are groupings by content, so a passage with n copies costs n
rows and no pairs.  Content is compared by two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.hashing import BYTE_VALUES, mix, prefix_hash, span_hash, word_hashes
from cairn.llm.storage import rekeyed, stored
from cairn.operators.joins import bounded_broadcast

UNITS: dict[str, Callable[[bytes], np.ndarray]] = {
    "words": word_hashes,
    "bytes": lambda text: BYTE_VALUES[np.frombuffer(text, np.uint8)],
}


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(units: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, first and last window start, anchor start of each segment of a text.

    Last come the hashes of the units left and right of the anchor, as many as any
    window has on its longer side; -1 where no window of the segment has so many.
    """
    if len(units) < window:
        none = np.zeros(0, np.uint64)
        return (none, none, *[none.astype(np.int64)] * 5)
    total = prefix_hash(units)
    starts = np.arange(len(units) - anchor + 1)
    grams = span_hash(total, starts, starts + anchor)
    # The hash above, the position below: equal hashes give the leftmost.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    chosen = (_sliding_least(ranked, window - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(chosen))
    first = np.concatenate([[0], cuts + 1])
    last = np.concatenate([cuts, [len(chosen) - 1]])
    at = chosen[first]
    shape = ((at - first) << 32 | (last - first)).astype(np.uint64)
    side = _longer_side(window, anchor)
    end = at + anchor
    left = _side_hash(total, at - side, at, at - side >= first)
    right = _side_hash(total, end, end + side, end + side <= last + window)
    return grams[at], mix(span_hash(total, first, last + window) ^ mix(shape)), first, last, at, left, right


def _longer_side(window: int, anchor: int) -> int:
    """Any window has so many units at least left or right of its anchor."""
    return (window - anchor + 1) // 2


def _side_hash(total: np.ndarray, start: np.ndarray, end: np.ndarray, within: np.ndarray) -> np.ndarray:
    """31-bit hashes of the spans; -1 for those not within their segment."""
    content = span_hash(total, np.where(within, start, 0), np.where(within, end, 0))
    return np.where(within, (content >> np.uint64(33)).astype(np.int64), -1)


def _anchors(unit: str, window: int, anchor: int):
    """The anchors of (doc, digest, text) with their segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [segments(UNITS[unit](_encoded(t.as_py())), window, anchor) for t in part.column(2)]
                a, s, *places = (np.concatenate(x) for x in zip(*found))
                rows = np.repeat(np.arange(part.num_rows), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)),
                     pa.array(a.view(np.int64)), pa.array(s.view(np.int64)),
                     *[pa.array(p.astype(np.int32)) for p in places]],
                    ["doc", "digest", "anchor", "segment", "first", "last", "at", "left", "right"])

    return run


def _windows(unit: str, window: int):
    """Every window of the given segments of a text, by content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                total = prefix_hash(UNITS[unit](_encoded(batch.column(2)[i].as_py())))
                parts = batch.column(3)[i].values
                first, last = parts.field("first").to_numpy(), parts.field("last").to_numpy()
                n = (last - first + 1).astype(np.int64)
                start = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
                content = span_hash(total, start, start + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(parts.field("anchor").to_numpy(), n)), pa.array(content.view(np.int64)),
                     pa.array(np.full(len(start), batch.column(0)[i].as_py())),
                     pa.array(np.full(len(start), batch.column(1)[i].as_py())),
                     pa.array(start.astype(np.int32)), pa.array(np.repeat(parts.field("copies").to_numpy(), n) == 1)],
                    ["anchor", "content", "doc", "digest", "start", "single"])

    return run


def _identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, doc, digest, text): rows that share doc and digest are equal in id and text."""
    row_id = F.col(id_column).cast("bigint")
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        row_id.alias("id"), F.coalesce(row_id, F.lit(0)).alias("doc"),
        F.xxhash64(row_id.isNull(), text).alias("digest"), text.alias("text"))


def repeated_windows(texts: DataFrame, unit: str, window: int, anchor: int) -> DataFrame:
    """(doc, digest, spans): runs (first, last) of window starts whose windows also start elsewhere."""
    doc = "doc bigint, digest bigint"
    found = stored(texts.mapInArrow(
        _anchors(unit, window, anchor),
        f"{doc}, anchor bigint, segment bigint, first int, last int, at int, left int, right int"), "anchors")
    repeated = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "seeds")
    found = stored(found.join(repeated, "anchor"), "segments")

    different = stored(
        found.groupBy("anchor", "segment").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc", "digest", "first", "last", "at", "left", "right")).alias("one"))
        .select("anchor", "segment", "copies", "one.*"), "different-segments")
    whole = found.join(
        different.where("copies > 1").select("anchor", "segment"), ["anchor", "segment"], "left_semi"
    ).select("doc", "digest", "first", "last")

    sides = different.select("anchor", "segment", F.posexplode(F.array("left", "right")).alias("side", "content"))
    sides = sides.where("content >= 0")
    shared = sides.groupBy("anchor", "side", "content").count().where("count > 1").select(
        rekeyed("anchor").alias("anchor"), "side", "content")
    alike = sides.join(shared, ["anchor", "side", "content"]).groupBy("anchor", "segment").agg(
        (F.min("side") == 0).alias("on_left"), (F.max("side") == 1).alias("on_right"))
    # Windows whose longer side is not shared occur once.
    side = _longer_side(window, anchor)
    first = F.when(F.col("on_left"), F.col("first")).otherwise(
        F.greatest("first", F.col("at") + F.lit(anchor + side - window)))
    last = F.when(F.col("on_right"), F.col("last")).otherwise(F.least("last", F.col("at") - F.lit(side)))
    to_slide = stored(
        different.join(alike, ["anchor", "segment"]).withColumns({"first": first, "last": last})
        .groupBy("doc", "digest").agg(F.collect_list(F.struct("anchor", "first", "last", "copies")).alias("parts")),
        "open-segments")
    wanted = bounded_broadcast(to_slide.select("doc", "digest"))
    moved = texts.join(wanted, ["doc", "digest"], "left_semi").dropDuplicates(["doc", "digest"])
    slid = stored(
        moved.join(to_slide, ["doc", "digest"]).select("doc", "digest", "text", "parts")
        .mapInArrow(_windows(unit, window), f"anchor bigint, content bigint, {doc}, start int, single boolean"),
        "windows")
    twice = slid.groupBy("anchor", "content").count().where("count > 1").select(
        rekeyed("anchor").alias("anchor"), rekeyed("content").alias("content"))
    partly = slid.where("single").join(twice, ["anchor", "content"]).select(
        "doc", "digest", F.col("start").alias("first"), F.col("start").alias("last"))
    return stored(
        whole.union(partly).groupBy("doc", "digest").agg(F.collect_list(F.struct("first", "last")).alias("spans")),
        "repeats")


def cut(unit: str, window: int):
    """Take the repeated units out of (id, text, spans)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                text = _encoded(text.as_py())
                units = text.split() if unit == "words" else text
                gone = np.zeros(len(units) + 1, np.int64)
                if runs.is_valid:
                    np.add.at(gone, runs.values.field("first").to_numpy(), 1)
                    np.add.at(gone, runs.values.field("last").to_numpy() + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                sizes.append(len(units))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                if unit == "words":
                    kept.append(b" ".join([w for w, g in zip(units, gone) if not g]))
                else:
                    kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_units", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(
    docs: DataFrame, unit: str, window: int, anchor: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, n_units, n_removed, n_spans, kept.

    A unit (a word, or with ``unit="bytes"`` a byte of UTF-8) goes if a window of
    ``window`` units covers it that also starts anywhere else, in the same or
    another document.  Windows are judged on the input and never cross documents.
    ``kept`` is what is left, words joined by one space, as bytes; ``n_spans``
    counts the removed runs.  ``anchor`` is the length of the seeds in units.

    A null text counts as empty.  Texts shorter than the window lose nothing.
    Rows may repeat or share ids: each is judged by its own text.  Other columns
    are ignored.  An empty table gives an empty result.
    """
    rows = _identified(docs, id_column, text_column)
    spans = repeated_windows(rows.select("doc", "digest", "text"), unit, window, anchor)
    return (
        rows.join(spans, ["doc", "digest"], "left").select("id", "text", "spans")
        .mapInArrow(cut(unit, window), "id bigint, n_units bigint, n_removed bigint, n_spans bigint, kept binary")
        .withColumnRenamed("id", id_column)
    )
