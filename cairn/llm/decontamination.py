"""Benchmark decontamination: word-pair seeds, then local alignment.

The words of every text are scanned for pairs of neighbouring words of each
benchmark item.  Where seeds hit, Smith-Waterman alignment of the item with the
passage around them tells edited copies from chance, so a passage need not be
verbatim.

No copy escapes the seeds.  Equal words form at most one run more than there are
edits, so an alignment that scores s shares at least s - 1 of the item's pairs.
All pairs but s - 2 therefore always include a shared one, whichever they are;
the pairs left out are those most common in the texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.hashing import BASE, mix, word_hashes

SEED_WORDS = 2
# Benchmark items that executors hold at a time; a larger benchmark takes more passes.
ITEMS_PER_PASS = 20_000
# An alignment scores 1 for an equal word and -1 for a changed, missing or added
# one; this share of the item's words is a copy.  One word in four may be changed.
LEAST_SCORE = 0.5
# A copy of a short item scores this much at least.
LEAST_WORDS = 3

MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("end_word", pa.int64())]))


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "surrogatepass").lower())


def _grams(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - SEED_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        total = total * np.uint64(BASE) + words[i : n + i]
    return mix(total)


def least_score(item: np.ndarray) -> int:
    """The lowest alignment score of a copy of the item."""
    return max(LEAST_WORDS, math.ceil(LEAST_SCORE * len(item)))


@dataclass
class Benchmark:
    """Items with their word hashes and sorted pairs, and where each seed stands in which items."""

    items: dict[int, np.ndarray]
    pairs: dict[int, np.ndarray] = field(default_factory=dict)
    seeds: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    places: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def choose_seeds(self, counts: dict[int, int]) -> None:
        """Take the rarest pairs of each item, as many as no copy can do without; ties are all taken."""
        places = defaultdict(list)
        for item, words in self.items.items():
            if len(words) < LEAST_WORDS:
                continue
            grams = _grams(words)
            self.pairs[item] = np.unique(grams)
            seen = [counts.get(g, 0) for g in grams.tolist()]
            common = sorted(seen)[len(words) - least_score(words)]
            for at, g in enumerate(grams.tolist()):
                if seen[at] <= common:
                    places[g].append((item, at))
        self.places = dict(places)
        self.seeds = np.array(sorted(places), np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of the values that are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.flatnonzero(known[at] == values)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of the item in the passage, and the passage word after it."""
    best, end = 0, 0
    row = np.zeros(len(passage) + 1, np.int64)
    steps = np.arange(len(passage) + 1)
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        # Words added in the passage cost 1 each: a running maximum along the row.
        row = np.maximum.accumulate(new + steps) - steps
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def matches(text: str | None, benchmark: Benchmark) -> list[dict]:
    """The items that the text holds a copy of, each with its best alignment."""
    words = _words(text)
    grams = _grams(words)
    stretches = defaultdict(list)
    for p in _among(grams, benchmark.seeds).tolist():
        for item, at in benchmark.places[int(grams[p])]:
            stretches[item].append(p - at)
    found = []
    for item, starts in stretches.items():
        own = benchmark.items[item]
        slack = len(own) // 2 + 1
        best, end, upto = 0, 0, -1
        for i, start in enumerate(starts := sorted(starts)):
            if i + 1 < len(starts) and starts[i + 1] - start <= slack:
                upto = start if upto < 0 else upto
                continue
            first, last = max(0, (upto if upto >= 0 else start) - slack), start + len(own) + slack
            upto = -1
            if len(_among(grams[first : last - 1], benchmark.pairs[item])) < least_score(own) - 1:
                continue
            score, at = align(own, words[first:last])
            if score > best:
                best, end = score, first + at
        if best >= least_score(own):
            found.append({"item_id": item, "score": best / len(own), "end_word": end})
    return sorted(found, key=lambda m: m["item_id"])


def _count(grams: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(grams), np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = _grams(_words(text.as_py()))
                np.add.at(total, np.searchsorted(grams, found[_among(found, grams)]), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams[seen].view(np.int64)), pa.array(total[seen])], ["gram", "n"])

    return run


def _matcher(benchmark: Broadcast):
    @F.arrow_udf("array<struct<item_id:bigint,score:double,end_word:bigint>>")
    def match(text: pa.Array) -> pa.Array:
        return pa.array([matches(t.as_py(), benchmark.value) for t in text], MATCH)

    return match


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", match_column: str = "matches",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """``docs`` with an array of (item_id, score, end_word) for the items each text copies.

    ``score`` is the alignment score over the item's words, 1 for a verbatim copy;
    ``end_word`` is the number of the text's word after the copy.  Letter case
    of A-Z and white space do not matter.

    Null texts and texts or items of fewer than three words match nothing; rows
    with a null item id are ignored, of items sharing an id the first by text
    counts.  An input column with the name of the added one is replaced.
    """
    sc = docs.sparkSession.sparkContext
    items = (
        benchmark.where(F.col(item_column).isNotNull()).groupBy(F.col(item_column).cast("bigint").alias("id"))
        .agg(F.min(item_text_column).alias("text"))
    )
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = F.array().cast("array<struct<item_id:bigint,score:double,end_word:bigint>>")
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).collect()
        block = Benchmark({r["id"]: _words(r["text"]) for r in part})
        grams = np.unique(np.concatenate([_grams(w) for w in block.items.values()] or [np.zeros(0, np.uint64)]))
        counts = docs.select(text_column).mapInArrow(_count(grams), "gram bigint, n bigint")
        totals = counts.groupBy("gram").agg(F.sum("n").alias("n")).collect()
        block.choose_seeds({r["gram"] % (1 << 64): r["n"] for r in totals})
        found = F.concat(found, _matcher(sc.broadcast(block))(F.col(text_column).cast("string")))
    return docs.withColumn(match_column, found)
