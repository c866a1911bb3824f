"""Ready-made corpus jobs over stored tables: one function of (spark, data_dir) each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.llm import (
    decontaminate, language_model, licenses, mixing, neardup, quality, quality_model, sharding, token_files, toxicity, urls,
)
from silverloom.llm.samples import labelled_sample
from silverloom.sources.storage import read_table

SHARDS = 40


def remainder(parts: int):
    """The remainder by which documents are held out from learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that learns from four in five labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_on(labelled_sample(docs, labels, "toxic", remainder(5) != 0))
    scored = toxicity.score(docs.select("doc_id", "text"), model, ["doc_id"])
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, by a model that learns from three in four labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality_model.fit_on(labelled_sample(docs, labels, "quality", remainder(4) != 2))
    scored = quality_model.score(docs.select("doc_id", "text"), model, ["doc_id"])
    return scored.select("doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark, and of which items."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontaminate.find_passages(docs, benchmark, ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85% or more."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), size=3, threshold=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.n_words().alias("size"), mixing.quality_weight().alias("quality"), F.xxhash64("doc_id", "text").alias("tie")
    )
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and slot in a reproducible shuffle with even row counts."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.assign_shards(docs, SHARDS, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-likelihood, by a model that learns from six in seven."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = language_model.score(docs, remainder(7) != 2, ["doc_id"])
    return scored.select("doc_id", (remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: Hosts and path starts that are settled beforehand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, and by which rule or template."""
    judged = urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's place, length and checksum in bit-packed files of token ids. The
    tokenizer is read from the folder that TOKENIZER_DIR names."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    files = token_files.write_ids(read_table(spark, data_dir, "documents"), tokenizer, end=2)
    return token_files.read_documents(files)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"), ["doc_id"])
    names = F.array_sort(F.array_distinct("licenses.license"))
    return found.select("doc_id", F.size("licenses").alias("n_notices"), names.alias("licenses"), F.col("licenses").alias("notices"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether line-first cleaning keeps it."""
    judged = quality.judge(read_table(spark, data_dir, "documents"), ["doc_id"], with_text=False)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )
