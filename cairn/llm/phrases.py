"""Collocations: phrases whose words occur together far more often than by chance.

Occurrences are counted by prefix-free parsing.  The text is cut into chunks
wherever the next words hash to a trigger, so equal passages give equal chunks
wherever they stand.  A chunk reaches over the trigger that ends it, and so holds
every phrase that begins before that trigger; phrases that begin in it belong to
the next chunk alone.  The distinct chunks form a dictionary with frequencies, and
phrases are counted in the dictionary, weighted.

A phrase is as rare as its rarest part.  So the dictionary is read for words, for
pairs of frequent words, for triples of frequent pairs, and for phrases that hold
frequent triples only.
What is frequent goes to the tasks as a bit table of bounded size.  It may say yes
too often but never no, and only bears on the work, as the last pass counts the
phrases themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.hashing import BASE, BYTE_VALUES, mix, prefix_hash, span_hash
from cairn.llm.storage import stored
from cairn.operators.joins import bounded_broadcast

# One place in so many begins a new chunk.
TRIGGER_RATE = 16
# Hashing takes about 50 times as much memory.
BLOCK_BYTES = 2 << 20
# The bit table of frequent items: bits for each item, and at most.
BITS_PER_ITEM = 32
MOST_BITS = 1 << 29
# Up to this length, phrases are counted by hash first.
MOST_COUNTED = 3
# Phrases that share these bits of their hash are counted as one where only a bound is needed.
COUNTED_BITS = np.uint64((1 << 40) - 1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD, GAP, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[9, 32]] = GAP
KINDS[[10, 11, 12, 13, *b".,;:!?"]] = BREAK


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BLOCK_BYTES."""
    held, size = [], 0
    for batch in batches:
        step = max(1, int(batch.num_rows * BLOCK_BYTES / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            size += held[-1].nbytes
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.StringArray:
    """The spans [start, end) of UTF-8 bytes; they may overlap."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    at = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def parse(texts: list[bytes], overlap: int) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    """The chunks of the texts: text index, words (each with a space behind it), and how many are its own.

    A chunk's last words, up to ``overlap``, belong to the next chunk.
    """
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    kinds = KINDS[data]
    edges = np.diff((kinds == WORD).view(np.int8), prepend=np.int8(0))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    n = len(start)
    if not n:
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64)
    piece = np.cumsum(kinds == BREAK)[start]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    keep = kinds == WORD
    keep[end], data[end] = True, 32
    data = data[keep]
    size = end - start + 1
    end = np.cumsum(size)
    start = end - size

    words = span_hash(prefix_hash(BYTE_VALUES[data]), start, end - 1)
    new = np.concatenate([[True], piece[1:] != piece[:-1]])
    cut = new.copy()
    places = max(0, n - overlap + 1)
    total = np.zeros(places, np.uint64)
    for i in range(overlap):
        total = total * np.uint64(BASE) + words[i : i + places]
    cut[:places] |= (mix(total) % np.uint64(TRIGGER_RATE) == 0) & (piece[:places] == piece[n - places :])
    first = np.flatnonzero(cut)
    following = np.append(first[1:], n)
    goes_on = np.append(~new[first[1:]], False)
    return text[first], _strings(data, start[first], end[following + overlap * goes_on - 1]), following - first


def _parse_texts(overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            text, chunk, own = parse([t.as_py().encode() for t in block.column("text")], overlap)
            found = pa.table({"lang": block.column("lang").take(pa.array(text)), "chunk": chunk, "own": pa.array(own)})
            found = found.group_by(["lang", "chunk", "own"]).aggregate([([], "count_all")])
            yield from found.rename_columns(["lang", "chunk", "own", "n"]).to_batches()

    return run


class Chunks:
    """The words of a block of the dictionary."""

    def __init__(self, block: pa.RecordBatch):
        chunk = block.column("chunk")
        offsets = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        self.data = np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        self.end = np.flatnonzero(self.data == 32)
        self.start = np.concatenate([[0], self.end[:-1] + 1]) if len(self.end) else self.end
        first = np.searchsorted(self.end, offsets - offsets[0])
        n = np.diff(first)
        self.chunk = np.repeat(np.arange(len(chunk)), n)
        place = np.arange(len(self.end)) - np.repeat(first[:-1], n)
        # How many phrase lengths are possible from here: none in words that belong to the next chunk.
        own = block.column("own").to_numpy()[self.chunk]
        self.room = np.where(place < own, n[self.chunk] - place, 0)
        self.seed = block.column("seed").to_numpy().view(np.uint64)[self.chunk]
        self.n = block.column("n").to_numpy()[self.chunk]
        self.words = span_hash(prefix_hash(BYTE_VALUES[self.data]), self.start, self.end)

    def keys(self, length: int) -> np.ndarray:
        """Hashes of the phrases of so many words from each place, by language."""
        places = max(0, len(self.words) - length + 1)
        total = self.seed[:places]
        for i in range(length):
            total = total * np.uint64(BASE) + self.words[i : i + places]
        return np.append(mix(total), np.zeros(len(self.words) - places, np.uint64))


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(8 * len(table) - 1)
    return (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _likely(chunks: Chunks, length: int, frequent: list) -> np.ndarray:
    """Where phrases of so many words begin whose parts are all frequent, as far as known.

    ``frequent`` holds the bit tables of phrases of one word, two words and so on.
    """
    good = chunks.room >= length
    if frequent:
        size = min(length, len(frequent))
        known = _holds(np.frombuffer(frequent[size - 1].value, np.uint8), chunks.keys(size))
        for i in range(min(length - size + 1, len(good))):
            good[: len(good) - i] &= known[i:]
    return np.flatnonzero(good)


def _count(length: int, frequent: list):
    """Occurrences by hash of the phrases of a length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            chunks = Chunks(block)
            at = _likely(chunks, length, frequent)
            found = pa.table({"key": (chunks.keys(length)[at] & COUNTED_BITS).view(np.int64), "n": chunks.n[at]})
            yield from found.group_by("key").aggregate([("n", "sum")]).rename_columns(["key", "n"]).to_batches()

    return run


def _phrases(longest: int, frequent: list):
    """Occurrences of the phrases of up to ``longest`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            chunks, found = Chunks(block), []
            for length in range(1, longest + 1):
                at = _likely(chunks, length, frequent)
                found.append(pa.table({
                    "lang": block.column("lang").take(pa.array(chunks.chunk[at])),
                    "phrase": _strings(chunks.data, chunks.start[at], chunks.end[at + length - 1]),
                    "words": pa.array(np.full(len(at), length, np.int32)), "n": pa.array(chunks.n[at]),
                }).group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")]))
            yield from pa.concat_tables(found).rename_columns(["lang", "phrase", "words", "n"]).to_batches()

    return run


def bit_table(keys: DataFrame) -> bytes:
    """A table with the bit of every key set; its size follows their number, up to a bound."""
    bits = min(MOST_BITS, 1 << max(15, (BITS_PER_ITEM * keys.count()).bit_length()))
    # Spark's bitmaps count from 1 and hold 32,768 bits each.
    at = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = bytearray(bits // 8)
    for part, found in parts.toLocalIterator():
        table[(part - 1) * 4096 : part * 4096] = found
    return bytes(table)


def phrase_counts(dictionary: DataFrame, longest: int, least: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more: lang, phrase, words, n."""
    spark, frequent = dictionary.sparkSession, []
    seeded = dictionary.withColumn("seed", F.xxhash64("lang"))
    for length in range(1, min(longest, MOST_COUNTED) + 1):
        counts = seeded.mapInArrow(_count(length, frequent[:]), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
        frequent.append(spark.sparkContext.broadcast(bit_table(stored(counts.where(F.col("n") >= least).select("key"), "frequent"))))
    counts = seeded.mapInArrow(_phrases(longest, frequent), "lang string, phrase string, words int, n bigint")
    counts = stored(counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-counts")
    for table in frequent:
        table.destroy()
    return counts


def _top(phrases: DataFrame, most: int) -> DataFrame:
    """Each language's best phrases, ranked from 1; cut down within parts of a language first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = phrases.withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order)))
    best = best.where(F.col("rank") <= most).drop("_part")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000,
    lang_column: str = "lang", text_column: str = "text",
) -> DataFrame:
    """Each language's ``most`` strongest phrases: lang, rank, phrase, a, l, r, n and score.

    Phrases have 2 to ``longest`` words, stand between punctuation marks and occur
    ``a`` times, ``least`` or more.  A phrase is cut where its parts, with ``l`` and
    ``r`` occurrences, come together least surprisingly; ``score`` is 1000 a n / (l r)
    there, rounded down, among ``n`` words.  Phrases that only occur within one
    longer phrase are left out.

    Letters A to Z count as small ones.  A null text counts as empty, a null language
    as ``und``.  Repeated rows count as often as they occur.  Ties go to the more
    frequent phrase, then by its bytes.  Other columns are ignored.  An empty table
    gives an empty result.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    chunks = texts.mapInArrow(_parse_texts(longest - 1), "lang string, chunk string, own bigint, n bigint")
    dictionary = stored(chunks.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")), "dictionary", "zstd")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("total"))
    counts = phrase_counts(dictionary, longest, least)
    phrases = counts.where("words > 1")

    within = phrases.where("words > 2").select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    within = within.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    phrases = phrases.join(within, ["lang", "phrase"], "left").where("longer is null or longer < n")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"), "words").select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    parts = bounded_broadcast(counts.select("lang", "phrase", "n"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    cuts = cuts.join(bounded_broadcast(stored(totals, "words-by-language")), "lang")
    # Decimals of 38 digits: the products pass 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    return _top(scored, most).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
