"""Strings of bytes that occur twice: blockwise suffix sorting over a difference cover.

Every position of every text starts a suffix, and a string of ``window`` bytes
repeats where two suffixes agree that far.  Sorting all suffixes at once would
take many times the input in memory and on disk, so:

1. *Cover sample.*  Positions whose remainder modulo a period lies in a
   difference cover are sorted first, by as many bytes as any window has left
   behind its sampled positions.  Whatever two positions are compared, some shift
   below the period moves both into the sample.  So of two equal windows, sampled
   positions at one shift have equal strings, wherever the windows stand.
2. *Suffix buckets.*  Only windows over a sampled position of a repeated string
   can tie with another.  They are sorted by content, one bucket of the sort order
   after the other; the files of a bucket are gone before the next begins.
3. Suffixes that tie with a neighbour start a repeated string.

Texts go through in blocks of about 2 MB.  A block sends each distinct string
once, as a sorted array of 64-bit names, and gets back one bit for each.  So a
string with n copies costs at most one name a block, and no pairs.  Two different
strings share a name with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.hashing import BYTE_VALUES, prefix_hash, span_hash
from cairn.llm.repeats import cut
from cairn.llm.storage import rekeyed, shuffles_removed, stored

# Perfect difference sets: each remainder but 0 is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    3: [0, 1],
    7: [0, 1, 3],
    13: [0, 1, 3, 9],
    31: [0, 1, 3, 8, 12, 18],
    57: [0, 1, 3, 13, 32, 36, 43, 52],
    91: [0, 1, 3, 9, 27, 49, 56, 61, 77, 81],
    133: [0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109],
}
BLOCK_BYTES = 2 << 20
# Names in a slot, which one task sorts: 16 MB.
SLOT_NAMES = 2 << 20

_BLOCK = "block bigint, pieces binary, data binary"
_PIECE = np.dtype([("first_key", "<i8"), ("second_key", "<i8"), ("offset", "<i8"), ("size", "<i8"), ("copies", "<i8")])


def cover_period(window: int) -> int:
    """The longest known period that leaves a third of the window for the sampled strings."""
    return max(p for p in DIFFERENCE_COVERS if p <= max(3, 2 * window // 3))


def _packed(window: int):
    """Blocks of (first_key, second_key, copies, text); long texts go in pieces that overlap by a window less one."""

    def block(pieces: list, data: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([np.array(pieces, _PIECE).tobytes()], pa.binary()),
             pa.array([pa.compress(b"".join(data), "zstd", asbytes=True)], pa.binary())], ["pieces", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, data, held = [], [], 0
        for batch in batches:
            for first, second, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
                for at in range(0, len(text) - window + 1, BLOCK_BYTES):
                    part = text[at : at + BLOCK_BYTES + window - 1]
                    pieces.append((first, second, at, len(part), copies))
                    data.append(part)
                    held += len(part)
                    if held >= BLOCK_BYTES:
                        yield block(pieces, data)
                        pieces, data, held = [], [], 0
        if pieces:
            yield block(pieces, data)

    return run


class Block:
    """The texts of one block, and the names of their strings."""

    def __init__(self, pieces: bytes, data: bytes):
        self.pieces = np.frombuffer(pieces, _PIECE)
        self.end = np.cumsum(self.pieces["size"])
        self.start = self.end - self.pieces["size"]
        text = pa.decompress(data, int(self.end[-1]), "zstd", asbytes=True)
        self._total = prefix_hash(BYTE_VALUES[np.frombuffer(text, np.uint8)])

    def names(self, at: np.ndarray, length: int) -> np.ndarray:
        return span_hash(self._total, at, at + length)

    def sampled(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The positions in the cover sample, and the names of the strings that start there."""
        period = cover_period(window)
        length = window - period + 1
        chosen = np.zeros(period, bool)
        chosen[DIFFERENCE_COVERS[period]] = True
        at = np.concatenate([
            a + np.flatnonzero(np.resize(chosen, b - a - length + 1)) for a, b in zip(self.start, self.end)])
        return at, self.names(at, length)

    def windows_over(self, at: np.ndarray, window: int) -> np.ndarray:
        """Marks the starts of all windows over the given positions of the cover sample, as bits."""
        edge = np.zeros(int(self.end[-1]) + 1, np.int32)
        piece = np.searchsorted(self.end, at, "right")
        first = np.maximum(at - cover_period(window) + 1, self.start[piece])
        last = np.minimum(at, self.end[piece] - window)
        np.add.at(edge, first, 1)
        np.add.at(edge, np.maximum(last + 1, first), -1)
        return np.packbits(np.cumsum(edge[:-1]) > 0)


def _marked(bits: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))


def repeated_at(names: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Whether each name is repeated, in its block or by the flags of the distinct names in order."""
    _, place, copies = np.unique(names, return_inverse=True, return_counts=True)
    return (flags | (copies > 1))[place]


def _sent(names_of: Callable[[Block, dict], np.ndarray], slots: int, wanted: range):
    """The sorted distinct names of each block, one row for each of the wanted slots of the sort order."""
    # Slots are equal ranges of all 64-bit numbers; these are the last numbers of the wanted ones.
    least = np.uint64(-(-(wanted.start << 64) // slots))
    most = np.array([-(-((slot + 1) << 64) // slots) - 1 for slot in wanted], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names = names_of(Block(row["pieces"], row["data"]), row)
                names = np.unique(names[(names >= least) & (names <= most[-1])])
                ends = np.searchsorted(names, most, "right")
                parts = [(s, names[a:b].tobytes()) for s, a, b in zip(wanted, [0, *ends], ends) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(parts), pa.int64()), pa.array([s for s, _ in parts], pa.int32()),
                     pa.array([n for _, n in parts], pa.binary())], ["block", "slot", "names"])

    return run


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort all names of a task; flag those that tie."""
    held = [(b, s, np.frombuffer(n, np.uint64)) for batch in batches for b, s, n in zip(*(c.to_pylist() for c in batch.columns))]
    if not held:
        return
    ordered = np.sort(np.concatenate([names for _, _, names in held]))
    tied = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    for at in range(0, len(held), 1000):
        part = held[at : at + 1000]
        flags = [_among(names, tied).astype(np.uint8).tobytes() for _, _, names in part]
        yield pa.RecordBatch.from_arrays(
            [pa.array([b for b, _, _ in part], pa.int64()), pa.array([s for _, s, _ in part], pa.int32()),
             pa.array(flags, pa.binary())], ["block", "slot", "flags"])


def _among(names: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """Which of the sorted names are among the sorted tied ones."""
    if not len(tied):
        return np.zeros(len(names), bool)
    near = tied[np.searchsorted(tied, names[0]) : np.searchsorted(tied, names[-1], "right")]
    found = np.zeros(len(names), bool)
    found[np.searchsorted(names, near[np.isin(near, names, assume_unique=True)])] = True
    return found


def _sorted_bucket(blocks: DataFrame, names_of, slots: int, wanted: range) -> DataFrame:
    """(block, slot, flags) for one bucket of the sort order, a range of its slots."""
    sent = blocks.mapInArrow(_sent(names_of, slots, wanted), "block bigint, slot int, names binary")
    return stored(
        sent.repartition(len(wanted), "slot").mapInArrow(_ties, "block bigint, slot int, flags binary"), "ties", "zstd")


def _answered(blocks: DataFrame, ties: DataFrame, use: Callable[[dict, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``use`` applied to each block and the flags of its distinct names, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield use(row, np.frombuffer(b"".join(part["flags"] for part in row["parts"] or []), bool))

    parts = ties.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slot", "flags"))).alias("parts"))
    return blocks.join(parts, "block", "left").mapInArrow(run, schema)


def _with_open_windows(window: int):
    """A block with marks at the windows over a sampled position whose string is repeated."""

    def use(row: dict, flags: np.ndarray) -> pa.RecordBatch:
        block = Block(row["pieces"], row["data"])
        at, names = block.sampled(window)
        marks = block.windows_over(at[repeated_at(names, flags)], window)
        return pa.RecordBatch.from_arrays(
            [pa.array([row["block"]], pa.int64()),
             *[pa.array([value], pa.binary()) for value in (row["pieces"], row["data"], marks.tobytes())]],
            ["block", "pieces", "data", "open"])

    return use


def _runs(window: int):
    """Runs (first, last) of repeated window starts for each piece of a block."""

    def use(row: dict, flags: np.ndarray) -> pa.RecordBatch:
        block = Block(row["pieces"], row["data"])
        at = _marked(row["open"])
        starts = np.zeros(int(block.end[-1]) + 1, np.int8)
        starts[at[repeated_at(block.names(at, window), flags)]] = 1
        for piece, begin, end in zip(block.pieces, block.start, block.end):
            if piece["copies"] > 1:
                starts[begin : end - window + 1] = 1
        # No window starts in the last bytes of a piece, so runs end within it.
        change = np.diff(starts, prepend=0)
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
        piece = np.searchsorted(block.end, first, "right")
        shift = block.pieces["offset"][piece] - block.start[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(block.pieces["first_key"][piece]), pa.array(block.pieces["second_key"][piece]),
             pa.array(first + shift), pa.array(last + shift)], ["first_key", "second_key", "first", "last"])

    return use


def repeated_strings(texts: DataFrame, window: int, buckets: int = 4) -> DataFrame:
    """(first_key, second_key, spans): runs (first, last) of the starts of repeated strings of ``window`` bytes.

    ``texts`` holds (first_key, second_key, text); rows with the same keys have the same text.
    """
    distinct = (
        texts.where(F.octet_length("text") >= window).groupBy("first_key", "second_key")
        .agg(F.count("*").alias("copies"), F.first("text").cast("binary").alias("text"))
    )
    blocks = stored(
        distinct.mapInArrow(_packed(window), "pieces binary, data binary")
        .select(F.monotonically_increasing_id().alias("block"), "pieces", "data"), "blocks", rows_per_group=8)
    # About one position in ten is in the sample; the open suffixes may be nearly all positions.
    slots = 8 + blocks.count() * BLOCK_BYTES // buckets // SLOT_NAMES

    ties = _sorted_bucket(blocks, lambda block, _: block.sampled(window)[1], slots, range(slots))
    blocks = stored(
        _answered(blocks, ties, _with_open_windows(window), f"{_BLOCK}, open binary"), "sampled-blocks", rows_per_group=8)

    def suffixes(block: Block, row: dict) -> np.ndarray:
        return block.names(_marked(row["open"]), window)

    found = [_sorted_bucket(blocks, suffixes, buckets * slots, range(b * slots, (b + 1) * slots)) for b in range(buckets)]
    runs = _answered(
        blocks, reduce(DataFrame.union, found), _runs(window), "first_key bigint, second_key bigint, first bigint, last bigint")
    return stored(
        runs.groupBy("first_key", "second_key").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeats")


def remove_repeated_strings(
    docs: DataFrame, window: int, buckets: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, n_units, n_removed, n_spans, kept.

    A byte of a text in UTF-8 goes if a string of ``window`` bytes (3 at least)
    covers it that also starts anywhere else, in the same or another document.
    Strings are judged on the input and never cross documents.  ``kept`` is what
    is left; ``n_spans`` counts the removed runs.  ``buckets`` is the number of
    parts in which the suffixes are sorted: more take less disk at a time, and
    one more pass over the texts each.

    A null text counts as empty.  Texts shorter than the window lose nothing.
    Rows may repeat or share ids: each is judged by its own text.  Other columns
    are ignored.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("id"), text.alias("text"),
        F.xxhash64(text).alias("first_key"), F.xxhash64(F.lit("second"), text).alias("second_key"))
    with shuffles_removed(docs.sparkSession):
        spans = repeated_strings(rows.select("first_key", "second_key", "text"), window, buckets)
    spans = spans.select(rekeyed("first_key").alias("first_key"), "second_key", "spans")
    return (
        rows.join(spans, ["first_key", "second_key"], "left").select("id", "text", "spans")
        .mapInArrow(cut("bytes", window), "id bigint, n_units bigint, n_removed bigint, n_spans bigint, kept binary")
        .withColumnRenamed("id", id_column)
    )
