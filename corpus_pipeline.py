"""From raw documents to a shuffled, sharded training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and
read again before the next stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.llm import decontaminate, mixing, neardup, sharding, toxicity
from silverloom.llm.components import stored
from silverloom.llm.jobs import SHARDS
from silverloom.llm.samples import labelled_sample
from silverloom.sources.storage import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on all labels, does not find toxic."""
    model = toxicity.fit_on(labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic"))
    packed = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(packed, model, ["row"]).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return neardup.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    found = decontaminate.find_passages(packed, read_table(spark, data_dir, "benchmark"), ["row"])
    return found.where(~decontaminate.is_contaminated()).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources; a document taken several times has as many rows."""
    rows = docs.select(
        F.struct("*").alias("row"), "source", mixing.n_words().alias("size"), mixing.quality_weight().alias("quality"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )
    return mixing.mix(rows).where("copies > 0").select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in shuffled shards, with their ``shard`` and ``slot``; columns of
    these names that they had before give way."""
    docs = docs.drop("shard", "slot")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("tie"))
    return sharding.assign_shards(rows, SHARDS, [F.col("doc_id"), F.col("tie")]).select("row.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
