"""From raw documents to a training corpus in shards.

Each stage takes the documents that the one before it kept, as a Parquet table,
and hands on a table with the same columns; the last one adds the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.config import tune
from cairn.llm import decontamination, mixing, near_duplicates, queries, sharding, toxicity
from cairn.llm.storage import stored
from cairn.operators.joins import bounded_broadcast
from cairn.sources.tables import read_table


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.5 or more.

    Null and empty texts are scored as empty ones.  Repeated rows stay or go
    together.  All columns pass unchanged; an empty table gives an empty result.
    """
    tune(spark)
    score = _free_name(docs, "score")
    model = queries.toxicity_model(spark, docs, folder)
    kept = stored(toxicity.with_score(docs, model, score_column=score).where(F.col(score) < 0.5).select(docs.columns), "not-toxic")
    model.release()
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without words and those with a null id all stay.  Rows sharing an id
    are compared with nothing else: one row stays of each of their texts.  All
    columns pass unchanged; an empty table gives an empty result.
    """
    tune(spark)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    repeated = bounded_broadcast(repeated)
    single = docs.join(repeated, "doc_id", "left_anti")
    groups = stored(near_duplicates.near_duplicates(single), "groups")
    single = single.join(bounded_broadcast(groups.where("not kept").select("doc_id")), "doc_id", "left_anti")
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a copy of a benchmark item.

    Null and empty texts hold none.  Repeated rows stay or go together.  All columns
    pass unchanged; an empty table gives an empty result.
    """
    tune(spark)
    matches = _free_name(docs, "matches")
    found = decontamination.with_benchmark_matches(docs, read_table(spark, folder, "benchmark"), match_column=matches)
    return found.where(F.size(matches) == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of scarce sources, at most twice each; every document stays.

    Null is a source of its own, and documents without words are used once.  All
    columns pass unchanged; an empty table gives an empty result.
    """
    added = {"tokens", "weight", "epoch", "place"} & set(docs.columns)
    aside = {c: _free_name(docs, f"{c}_given") for c in added}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(aside), max_repeats=2.0)
    return mixed.select([F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the rows into 24 shards of equal size, in the columns ``shard`` and ``slot``.

    Null ids, repeated rows and an empty table are fine; input columns named as the
    new ones are replaced.
    """
    return sharding.shard_rows(docs, 24)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
