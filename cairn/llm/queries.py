"""The operators applied to a data folder's tables, with production settings.

Each function takes (spark, folder) and returns its operator's whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (
    decontamination, exact_duplicates, manifest, mixing, near_duplicates, personal_data, phrases, repeats, sharding,
    suffixes, toxicity, vectors,
)
from cairn.operators.joins import bounded_broadcast
from cairn.sources.tables import read_table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of a document in a mix that repeats no source more than twice."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "tokens", "weight", "epoch", "place"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; row counts of the 24 shards differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), "text",
    )
    return sharding.shard_rows(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on two-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=2)


def _held_out() -> Column:
    """One document in five, by id, whose label is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model learnt from ``docs`` and the folder's labels."""
    labels = read_table(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    labels = labels.dropDuplicates(["doc_id"])
    known = docs.select("doc_id", "text").join(bounded_broadcast(labels), "doc_id", "left")
    return toxicity.train(known.select("text", "label"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_score(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once."""
    cut = suffixes.remove_repeated_strings(read_table(spark, folder, "documents"), window=200)
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 35-word passages that occur more than once."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"), "words", window=35, anchor=10)
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every embedding, linked at a cosine of 0.9."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"), cosine=0.9)


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item and how close it is."""
    docs = decontamination.with_benchmark_matches(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def _spans_of(kind: int) -> Column:
    """How many spans of ``base`` are of a kind."""
    return F.size(F.filter("base", lambda span: span["kind"] == kind))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data and credentials of every document."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    count = [_spans_of(k).cast("bigint").alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS[:4])]
    return found.select(
        "doc_id", *count, F.sha2(personal_data.described(F.col("base")), 256).alias("base_sha256"),
        personal_data.described(F.concat("base", "secrets")).alias("spans"))


def _digest_text(column: str) -> Column:
    return F.lower(F.hex(column)).alias(column)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, and what it says of the documents once half of them lost their line breaks."""
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        *columns, manifest.leaf_digest(*columns, "text").alias("leaf"),
        manifest.leaf_digest(*columns, F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))).alias("found"))
    proofs = manifest.with_folded_root(manifest.manifest(leaves, carried=["found"]), "found")
    return proofs.select(
        "doc_id", *map(_digest_text, ["leaf", "subroot", "root"]), F.sha2(F.lower(F.hex("witness")), 256).alias("proof_sha256"),
        _digest_text("folded_root"), (F.col("folded_root") == F.col("root")).alias("verified"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, of those equal but for white space."""
    return exact_duplicates.exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, folder, "documents"))
