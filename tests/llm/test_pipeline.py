"""Each stage of the corpus pipeline by itself. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, score string, row string"


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 7))) for _ in range(n))


def table(spark, texts, ids=None):
    """Documents with columns named like some that the stages add."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(k, t, "en", "ab"[n % 2], None, "s", "x", None) for n, (k, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


@pytest.fixture()
def data_dir(spark, scratch):
    rows = [(k, k % 2) for k in range(200)]
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("item", prose(7000, 30)), ("none", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_toxic_documents_go(spark, data_dir):
    texts = [prose(k) + " zzvile words" * (k % 2) for k in range(240)] + [None, ""]
    kept = pipeline.drop_toxic(spark, table(spark, texts), data_dir)
    assert kept.columns == table(spark, []).columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(1, 240, 2))) <= 2 and len(ids & set(range(0, 240, 2))) >= 118


def test_one_near_duplicate_stays(spark, data_dir):
    long = prose(1, 300)
    texts = [long, long.replace(" ", " new ", 1), long, prose(2), None, "", None]
    kept = pipeline.drop_near_duplicates(spark, table(spark, texts), data_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6]
    # Ids that are missing or repeated don't matter.
    kept = pipeline.drop_near_duplicates(spark, table(spark, texts[:5], [None, None, 5, 5, 5]), data_dir)
    assert Counter(r.text for r in kept.collect()) == Counter([long, prose(2), None])


def test_contaminated_documents_go(spark, data_dir):
    item = prose(7000, 30)
    texts = [f"{prose(1)} {item.upper()}", f"{prose(2, 2000)} {' '.join(item.split()[:13])}", prose(3), None]
    kept = pipeline.drop_contaminated(spark, table(spark, texts), data_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_mix_and_shards_keep_whole_rows(spark, data_dir):
    docs = table(spark, [prose(k) for k in range(300)] + [None])
    mixed = pipeline.mix_sources(spark, docs, data_dir)
    taken = Counter(r.source for r in mixed.collect())
    assert mixed.columns == docs.columns and taken["a"] > 2 * taken["b"] > 0
    placed = pipeline.shard(spark, mixed, data_dir)
    rows = placed.collect()
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert len(rows) == sum(taken.values()) and len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_empty_tables_pass_every_stage(spark, data_dir):
    docs = table(spark, [])
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        assert docs.count() == 0
