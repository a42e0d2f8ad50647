"""Toxicity by class-conditional Kneser-Ney language models.

One character model is learnt from toxic and one from ordinary texts.  Where a
class has seen little, both back off to the same continuation counts, gathered
from all documents, so a rare expression speaks for neither class.

Every word gets the difference of its two log-likelihoods, once letter by letter
and once as a whole word.  A text's features are the length-normalised difference
of the whole text and, for both views, that of its most toxic word and the mean
of its three most toxic ones; a logistic curve fitted on labelled rows that the
language models have not seen turns them into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.hashing import mix, word_hashes
from cairn.llm.storage import rekeyed, stored

ORDER = 6  # bytes; one n-gram fits a bigint
DISCOUNT = 0.75
# What is taken from a whole word's count of 1, 2 and more (modified Kneser-Ney).
WORD_DISCOUNTS = (0.7, 1.1, 1.4)
# Whole words are numbered from here, n-grams below.
WORDS_FROM = 1 << 62
# N-grams and words whose evidence a task holds at a time, in about 70 MB; a
# larger model is read part by part.
PART_ENTRIES = 4_000_000
# Labelled rows that the logistic curve is fitted on.
CALIBRATION_ROWS = 20_000
# A task hands on its counts when it holds this many n-grams.
CHUNK = 2_000_000
FEATURES = 5


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams as numbers, and the byte that ends each; words are separated by one space."""
    data = b" " * (ORDER - 1) + b"".join(w + b" " for w in text.lower().encode("utf-8", "surrogatepass").split())
    data = np.frombuffer(data, np.uint8)
    wide = data.astype(np.uint64)
    three = (wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:]
    return (three[:-3] << np.uint64(24)) | three[3:], data[ORDER - 1 :]


def whole_words(text: str) -> np.ndarray:
    """The text's distinct words as numbers."""
    words = np.unique(word_hashes(text.lower().encode("utf-8", "surrogatepass")))
    return (words >> np.uint64(2)) | np.uint64(WORDS_FROM)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(ngram, toxic, ordinary) from (text, label); unlabelled texts count 0 for either class."""

    def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        code, toxic, ordinary = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(code, kind="stable")
        code = code[order]
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        return code[first], np.add.reduceat(toxic[order], first), np.add.reduceat(ordinary[order], first)

    def counted(waiting: dict) -> list[tuple[np.ndarray, ...]]:
        found = []
        for label, codes in waiting.items():
            if any(map(len, codes)):
                code, n = np.unique(np.concatenate(codes), return_counts=True)
                none = np.zeros(len(n), np.int64)
                found.append((code, n if label == 1 else none, n if label == 0 else none))
            codes.clear()
        return found

    def batch(total: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in total], ["ngram", "toxic", "ordinary"])

    waiting, size, total = {None: [], 0: [], 1: []}, 0, None
    for rows in batches:
        for text, label in zip(rows.column(0), rows.column(1).to_pylist()):
            text = text.as_py() or ""
            codes = ngrams(text)[0]
            waiting[label].append(codes)
            if label is not None:
                waiting[label].append(whole_words(text))
            size += len(codes)
            if size >= CHUNK:
                total = summed(counted(waiting) + ([total] if total else []))
                size = 0
                if len(total[0]) >= CHUNK:
                    yield batch(total)
                    total = None
    rest = counted(waiting) + ([total] if total else [])
    if rest:
        yield batch(summed(rest))


def evidence(counts: DataFrame) -> DataFrame:
    """(ngram, ratio): the log of toxic over ordinary probability of each n-gram's last byte."""
    counts = counts.withColumn("context", F.shiftright("ngram", 8)).withColumn(
        "shorter", F.col("ngram").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1)))
    contexts = counts.groupBy("context").agg(
        F.sum("toxic").alias("toxic_all"), F.count_if(F.col("toxic") > 0).alias("toxic_kinds"),
        F.sum("ordinary").alias("ordinary_all"), F.count_if(F.col("ordinary") > 0).alias("ordinary_kinds"),
    )
    followers = counts.groupBy("shorter").agg(F.count("*").alias("before")).withColumn(
        "shorter_context", F.shiftright("shorter", 8))
    shared = followers.groupBy("shorter_context").agg(
        F.sum("before").alias("before_all"), F.count("*").alias("kinds"))
    followers = followers.join(shared.select(rekeyed("shorter_context").alias("shorter_context"), "before_all", "kinds"),
                               "shorter_context")
    backoff = (F.col("before") - DISCOUNT + DISCOUNT * F.col("kinds") / 256) / F.col("before_all")

    def probability(label: str) -> Column:
        total = F.col(f"{label}_all")
        seen = F.greatest(F.col(label) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{label}_kinds") * F.col("backoff")
        return F.when(total > 0, seen / total).otherwise(F.col("backoff"))

    return (
        counts.join(contexts.withColumn("context", rekeyed("context")), "context")
        .join(followers.select(rekeyed("shorter").alias("shorter"), backoff.alias("backoff")), "shorter")
        .select("ngram", F.log(probability("toxic") / probability("ordinary")).cast("float").alias("ratio"))
    )


def word_evidence(counts: DataFrame) -> DataFrame:
    """The same for whole words, which back off to their share of all labelled texts' words.

    Words of a single text say nothing and are left out.
    """
    def discount(label: str) -> Column:
        return F.when(F.col(label) == 0, 0.0).when(F.col(label) == 1, WORD_DISCOUNTS[0]).when(
            F.col(label) == 2, WORD_DISCOUNTS[1]).otherwise(WORD_DISCOUNTS[2])

    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
                       F.sum(discount("toxic")).alias("toxic_off"), F.sum(discount("ordinary")).alias("ordinary_off")).first()
    seen = F.col("toxic") + F.col("ordinary")
    if not total["toxic"] or not total["ordinary"]:
        return counts.select("ngram", F.lit(0.0).cast("float").alias("ratio"))
    share = seen / float(total["toxic"] + total["ordinary"])

    def probability(label: str) -> Column:
        return (F.col(label) - discount(label) + total[f"{label}_off"] * share) / float(total[label])

    return counts.where(seen > 1).select(
        "ngram", F.log(probability("toxic") / probability("ordinary")).cast("float").alias("ratio"))


class Evidence:
    """What each n-gram and whole word says, by its exact number; others say 0.

    The numbers stand in the order of their hashes, which never coincide, behind
    an index of the hashes' first bits.
    """

    def __init__(self, code: np.ndarray, ratio: np.ndarray) -> None:
        key = mix(code.astype(np.uint64))
        order = np.argsort(key)
        bits = max(1, len(key).bit_length())
        self.shift = np.uint64(64 - bits)
        size = np.bincount((key >> self.shift).astype(np.int64), minlength=1 << bits)
        self.first = (np.cumsum(size) - size).astype(np.int32)
        self.key = np.append(key[order], np.uint64((1 << 64) - 1))
        self.ratio = np.append(ratio[order], 0).astype(np.float32)

    def of(self, code: np.ndarray) -> np.ndarray:
        key = mix(code)
        at = self.first[key >> self.shift]
        found = self.key[at]
        before = np.flatnonzero(found < key)
        while len(before):
            at[before] += 1
            found[before] = self.key[at[before]]
            before = before[found[before] < key[before]]
        return np.where(found == key, self.ratio[at], np.float32(0))


def _shared(ratios: DataFrame) -> list[Broadcast]:
    """The evidence in parts that fit a task's memory, each sent to the executors by itself."""
    ratios = stored(ratios.where("ratio != 0"), "evidence")
    n = max(1, -(-ratios.count() // PART_ENTRIES))
    parts = []
    for i in range(n):
        rows = ratios.where(F.pmod(F.xxhash64("ngram"), F.lit(n)) == i).toArrow()
        evidence = Evidence(rows.column("ngram").to_numpy(), rows.column("ratio").to_numpy())
        parts.append(ratios.sparkSession.sparkContext.broadcast(evidence))
    return parts


def _opened(parts: list[Broadcast]) -> Iterator[Evidence]:
    """One part after the other.  ``value`` would keep each in memory, so it only serves a single one."""
    for part in parts:
        path = getattr(part, "_path", None)
        yield part.value if len(parts) == 1 or path is None else part.load_from_path(path)


def _most(words: np.ndarray) -> tuple[float, float]:
    """The largest value, and the mean of the three largest, negative ones as 0."""
    top = np.partition(words, -3)[-3:] if len(words) > 3 else words
    return float(top.max()), float(np.maximum(top, 0).sum() / 3)


def _weighed(text: str | None, evidence: Evidence) -> list[np.ndarray]:
    """Evidence per byte, of each word by letters, and of each distinct whole word; sums over parts of a model hold for all of it."""
    codes, last = ngrams(text or "")
    ends = np.flatnonzero(last == 32)[1:]  # the first space stands before the first word
    if not len(ends):
        return []
    ratio, whole = np.split(evidence.of(np.concatenate([codes, whole_words(text)])), [len(codes)])
    starts = np.concatenate([[0], ends[:-1]])
    return [ratio.mean(keepdims=True), np.add.reduceat(ratio[: ends[-1]], starts), whole]


def features(texts: list[str | None], parts: list[Broadcast]) -> np.ndarray:
    """Evidence per byte; by letters and by whole words: of the most toxic word, and of the three most toxic ones."""
    total: list[list[np.ndarray]] = [[] for _ in texts]
    for evidence in _opened(parts):
        for i, text in enumerate(texts):
            more = _weighed(text, evidence)
            total[i] = [a + b for a, b in zip(total[i], more)] if total[i] else more
    rows = [(float(t[0][0]), *_most(t[1]), *_most(t[2])) if t else (0.0,) * FEATURES for t in total]
    return np.array(rows).reshape(-1, FEATURES)


@dataclass
class ToxicityModel:
    parts: list[Broadcast]  # of the evidence
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the constant

    def scores(self, texts: list[str | None]) -> np.ndarray:
        z = ((features(texts, self.parts) - self.centre) / self.scale) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    def release(self) -> None:
        """Free the executors' copies; results that aren't stored yet can't be computed afterwards."""
        for part in self.parts:
            part.destroy()


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([0.1] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, text_column: str = "text", label_column: str = "label") -> ToxicityModel:
    """Learn from all rows of ``docs``; ``label`` is 1 (toxic), 0 (ordinary) or null (unlabelled).

    Three quarters of the labelled texts teach the class models, the rest fits
    the curve; equal texts stay together.  Other labels count as null.  Without
    labelled texts of both classes, every score is the smoothed share of toxic ones.
    """
    label = F.when(F.col(label_column).isin(0, 1), F.col(label_column).cast("int"))
    held = F.pmod(F.xxhash64(text_column), F.lit(4)) == 0
    docs = docs.select(F.col(text_column).alias("text"), label.alias("label"), held.alias("held"))
    counts = docs.select("text", F.when(~F.col("held"), F.col("label")).alias("label")).mapInArrow(
        _count, "ngram bigint, toxic bigint, ordinary bigint")
    counts = stored(counts.groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "ngrams")
    ratios = evidence(counts.where(F.col("ngram") < WORDS_FROM)).union(
        word_evidence(counts.where(F.col("ngram") >= WORDS_FROM)))
    parts = _shared(ratios)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column(0).to_pylist(), parts).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(x, pa.list_(pa.float64())), batch.column(2)], ["label", "x", "draw"])

    known = (
        docs.where("held and label is not null").select("text", "label", F.xxhash64(F.lit(1), "text").alias("draw"))
        .mapInArrow(measure, "label int, x array<double>, draw bigint")
        .orderBy("draw", "label").limit(CALIBRATION_ROWS).toArrow()
    )
    y = known.column("label").to_numpy().astype(float)
    x = np.array(known.column("x").to_pylist()).reshape(-1, FEATURES)
    if len(set(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 10)
        return ToxicityModel(parts, np.zeros(FEATURES), np.ones(FEATURES),
                             np.array([0] * FEATURES + [np.log(share / (1 - share))]))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    return ToxicityModel(parts, centre, scale, _logistic((x - centre) / scale, y))


def with_score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; an input column of that name is replaced.

    A null text counts as empty; an empty one is scored too.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.to_pylist()))

    return docs.withColumn(score_column, score(F.col(text_column).cast("string")))
