"""Corpus operators against plain restatements of what they compute. All texts here are
made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from silverloom.llm import decontaminate, language_model, licenses, mixing, neardup, samples, sharding, token_files, toxicity, urls
from silverloom.llm.words import SPACED, find_words, text_slices

ODD = [None, "", "   \n\t", "one", "a b", "é ü ß 漢字", "word " * 3000, "a b c d e f", "a b c d e f"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def labelled(spark, rows):
    """Documents and their toxic labels from (text, label) pairs."""
    labels = spark.createDataFrame([(k, label) for k, (_, label) in enumerate(rows)], "doc_id long, toxic int")
    return documents(spark, [text for text, _ in rows]), labels


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n)]


def test_words_agree_with_a_pattern():
    texts = [*ODD, "Ab aB AB"]
    for part in text_slices(pa.array(texts, pa.string()), 40):
        words = find_words(part, SPACED)
        for row in range(part.last - part.first):
            plain = re.findall(r"[^\x20\x09-\x0D]+", texts[part.first + row] or "")
            assert words.bounds[row + 1] - words.bounds[row] == len(plain)
    same = find_words(next(text_slices(pa.array(["Ab aB", "AB x"]))))
    assert len({*same.hashes.tolist()}) == 2


@pytest.mark.parametrize("size,threshold", [(3, 0.85), (5, 0.8)])
def test_duplicate_groups_match_all_pairs(spark, size, threshold):
    draw, base, texts = random.Random(1), prose(2, 120), list(ODD)
    for _ in range(60):
        words = list(base)
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = prose(draw.random(), 1)[0] + "x"
        texts.append(" ".join(words))
    texts += [" ".join(prose(k, 50)) for k in range(100, 120)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * threshold) * len(sets[a] | sets[b]):
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    found = neardup.near_duplicates(documents(spark, texts), size, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in range(len(texts))
    }


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "x"), (None, "x"), (3, None)]
    kept = neardup.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "x"), (1, "a b c d e f"), (3, "")]


def test_benchmark_passages(spark, monkeypatch):
    item = " ".join(prose(5, 20))
    items = spark.createDataFrame([("long", item), ("short", "Alpha, beta!"), ("none", "..."), (None, "x"), ("null", None)], "item_id string, text string")
    texts = [f"Start {item.upper()} end", "so alpha BETA it is", "alpha gamma beta", " ".join(item.split()[:12]), *ODD]
    expected = {0: (22, 20, ["long"]), 1: (5, 2, ["short"])}
    for limit in (decontaminate.BROADCAST_BYTES, 40):  # in one pass, then in several
        monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", limit)
        found = decontaminate.find_passages(documents(spark, texts), items, ["doc_id"])
        rows = found.select("doc_id", "n_words", decontaminate.hit_words().alias("hit"), "items").collect()
        assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in rows if r.hit} == expected
        assert len(rows) == len(texts)
    assert decontaminate.without_spans("so alpha, beta it", [(1, 3)]) == "so  it"


def test_passages_of_items_without_an_id(spark):
    item = " ".join(prose(9, 20))
    items = spark.createDataFrame([(None, item), ("short", "alpha beta")], "item_id string, text string")
    found = decontaminate.find_passages(documents(spark, [f"{item} alpha beta", item]), items, ["doc_id"])
    rows = found.select("doc_id", decontaminate.hit_words().alias("hit"), "items").collect()
    assert {r.doc_id: (r.hit, r["items"]) for r in rows} == {0: (22, ["short"]), 1: (20, [])}


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(4)

    def text(toxic: bool) -> str:
        words = prose(draw.random(), draw.randint(20, 200))
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["zzrude", "zzvile"]))
        return " ".join(words)

    rows = [(text(k % 3 == 0), int(k % 3 == 0)) for k in range(240)]
    sample = samples.labelled_sample(*labelled(spark, rows[:160]), "toxic")
    assert len(sample) == 160
    model = toxicity.fit_on(sample)
    scored = toxicity.score(documents(spark, [t for t, _ in rows[160:]] + ODD), model, ["doc_id"]).collect()
    score = {r.doc_id: r.score for r in scored}
    assert sum((score[k] >= 0.5) == bool(label) for k, (_, label) in enumerate(rows[160:])) >= 78
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == 80 + len(ODD)


def test_copies_and_long_texts_leave_room_in_the_fitting_sample(spark, monkeypatch):
    monkeypatch.setattr(samples, "FIT_ROWS", 20)
    monkeypatch.setattr(samples, "FIT_BYTES", 1000)
    texts = [f"text {k}" for k in range(12)]
    rows = [(t, 1) for t in texts for _ in range(30)] + [(f"{k} " * 600, 1) for k in range(9)] + [("clean", 0), (None, 0), (None, 0)]
    sample = samples.labelled_sample(*labelled(spark, rows), "toxic")
    assert sorted(sample["text"][sample["label"] == 1]) == sorted(texts)
    assert (sample["label"] == 0).sum() == 2


def test_samples_stay_bounded_and_leave_out_odd_labels(spark, monkeypatch):
    monkeypatch.setattr(samples, "FIT_ROWS", 10)
    docs, labels = labelled(spark, [(f"text {k}", k % 2) for k in range(200)])
    assert samples.labelled_sample(docs, labels, "toxic")["label"].value_counts().to_dict() == {0: 10, 1: 10}
    odd = spark.createDataFrame([(1, None), (None, 1), (2, 7), (3, 0), (3, 1), (999, 1)], "doc_id long, toxic int")
    assert samples.labelled_sample(docs, odd, "toxic").values.tolist() == [["text 3", 1]]
    assert len(samples.labelled_sample(docs.limit(0), labels, "toxic")) == 0


def test_targets_stop_at_the_ceiling(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 500), (None, 90)], "source string, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert target["a"] == 30 and sum(target.values()) == pytest.approx(1100)
    # The rest by weight 2, 1, 5; the last one would pass three times its size.
    assert target[None] == 270 and target["b"] == pytest.approx(2 * target["c"])


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "ab"[k % 3 == 0], k % 17, 1.0) for k in range(9000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "tie long, source string, size long, quality double")).collect()
    assert len(mixed) == len(rows)
    for source in "ab":
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 17
        assert max(r.copies for r in own) <= 3
    empty = spark.createDataFrame([], "tie long, source string, size long, quality double")
    assert mixing.mix(empty).count() == 0


def test_low_quality_draws_fill_no_range(spark, monkeypatch):
    """Ranges of keys stay even for any weight, and a hot source is split like others."""
    monkeypatch.setattr(mixing, "RANGE_ROWS", 10)
    rows = spark.range(20_000).selectExpr("id AS tie", "'a' AS source", "1L AS size", "IF(id % 3 = 0, 1.0, 0.25) AS quality")
    parts = [r["count"] for r in mixing.in_ranges(rows, "size", "quality", "tie").groupBy("__part").count().collect()]
    assert sum(parts) == 20_000 and len(parts) > 1500 and max(parts) < 60
    assert mixing.mix(rows).agg({"copies": "sum"}).first()[0] == 20_000
    half = rows.unionByName(rows.selectExpr("tie + 20000 AS tie", "'b' AS source", "size", "quality"))
    taken = {r.source: (r.copies, r.target) for r in mixing.mix(half).groupBy("source").agg(F.sum("copies").alias("copies"), F.max("target").alias("target")).collect()}
    assert all(abs(copies - target) <= 1 for copies, target in taken.values())


@pytest.mark.parametrize("rows", [1, 2, 7, 1000, 4097])
def test_permutation_is_one(rows):
    assert sorted(sharding.permute(np.arange(rows), rows, 3)) == list(range(rows))


def test_shards_are_even_and_gapless(spark):
    placed = sharding.assign_shards(spark.range(103).selectExpr("id % 50 AS key"), 8, ["key"]).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} == {12, 13}


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31])
def test_packed_ids_round_trip(bits, tmp_path):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 150_001).astype(np.uint32)
    assert np.array_equal(token_files.unpack(token_files.pack(ids, bits), bits, len(ids)), ids)
    with open(tmp_path / "f", "wb") as out:
        writer = token_files.Writer(out, bits)
        for doc, part in enumerate(np.array_split(ids, 7)):
            writer.add(doc, part)
        writer.close()
    with pa.OSFile(str(tmp_path / "f")) as source:
        reader = token_files.Reader(source)
        for first, last in ((0, 5), (65_530, 65_540), (70_000, 150_001), (9, 9)):
            assert np.array_equal(reader.ids(first, last), ids[first:last])


def test_model_probabilities_sum_to_one():
    known = language_model.Vocabulary(
        np.arange(1, 1101, dtype=np.uint64), np.full(1100, 5), np.arange(1100), np.full(language_model.TAIL_CLASSES, 9.0), 5500, 1100
    )
    p = language_model.new_parameters(known)
    every = np.arange(language_model.HEAD + language_model.TAIL_CLASSES)
    state = np.repeat(np.random.default_rng(1).normal(size=(1, language_model.HIDDEN)).astype(np.float32), len(every), axis=0)
    assert np.exp(language_model.outputs(p, state, every)[0]).sum() == pytest.approx(1, abs=1e-3)
    # Scores don't depend on what is read alongside.
    targets, draw = np.random.default_rng(2).integers(0, len(every), 500), np.array([0, 3, 200, 201, 500])
    together = language_model.follow(p, targets, draw)
    alone = [language_model.follow(p, targets[a:b], np.array([0, b - a])) for a, b in itertools.pairwise(draw)]
    assert np.allclose(together, np.concatenate(alone), atol=1e-4)


@pytest.mark.parametrize("held", [1, 50, 700, 5000])
def test_most_frequent_words(spark, held):
    draw = random.Random(held)
    rows = [(draw.getrandbits(64) - (1 << 63), int(draw.paretovariate(0.7))) for _ in range(4000)]
    found = language_model.most_frequent(spark.createDataFrame(rows, "word long, n long"), held)
    assert found[["word", "n"]].values.tolist() == [list(r) for r in sorted(rows, key=lambda r: (-r[1], r[0]))[:held]]


def test_base_scores_follow_the_counts(spark):
    docs = documents(spark, ["a b a", "b c", None, "a zz"])
    rows = {r.doc_id: r for r in language_model.score(docs, docs.doc_id < 3, ["doc_id"]).collect()}
    counts, total = {"a": 2, "b": 2, "c": 1, None: 3}, 8
    expected = sum(np.log10((counts.get(w, 0) + 1) / (total + 4 + 1)) for w in ("a", "zz", None))
    assert rows[3].base_score == pytest.approx(expected) and (rows[3].n_tokens, rows[3].n_known) == (3, 2)
    assert rows[2].n_tokens == 1 and rows[0].train_tokens == total


def test_model_beats_the_counts_beside_a_very_long_text(spark):
    """Texts follow a fixed order of words, but for one that repeats a few words."""
    draw, order = random.Random(5), prose(6, 40)
    texts = ["odd words again " * 8000]
    for _ in range(600):
        first = draw.randrange(40)
        texts.append(" ".join(order[(first + k) % 40] for k in range(draw.randint(5, 60))))
    docs = documents(spark, texts)
    held_out = language_model.score(docs, docs.doc_id % 5 != 1, ["doc_id"]).where("doc_id % 5 = 1")
    score, base = held_out.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base


def test_every_training_text_reaches_the_network(spark):
    for text in ("a b a", "b c d", "one two"):
        docs = documents(spark, [text])
        known = language_model.vocabulary(language_model.count_words(docs))
        learnt, start = language_model.train(docs, known), language_model.new_parameters(known)
        assert not np.array_equal(learnt["gates"], start["gates"])


def test_pieces_cover_every_document():
    size = language_model.PIECE
    found = language_model.pieces(np.array([0, 1, size + 1, 3 * size + 2]))
    assert found.tolist() == [0, 1, size + 1, 2 * size + 1, 3 * size + 1, 3 * size + 2]
    assert language_model.pieces(np.array([0])).tolist() == [0]


def test_license_notices(spark):
    texts = ["x\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "a driving license is needed here", *ODD]
    rows = {r.doc_id: [(x.license, x.line, x.differences) for x in r.licenses] for r in licenses.find_licenses(documents(spark, texts), ["doc_id"]).collect()}
    assert rows[0] == [("MIT", 1, 0)] and rows[1] == [("CC-BY-NC-4.0", 0, 0)] and not any(rows[k] for k in range(2, len(texts)))


def test_whole_wrapped_and_reworded_licenses():
    """Notices made up for the test, and whole license texts."""
    templates = licenses.all_templates()
    matcher = licenses.Matcher(templates)

    def names(text: str) -> list[str]:
        return [x["license"] for x in licenses.licenses_in(text, matcher)]

    for t in templates:
        if not t.named:
            assert names("Some words before.\n" + t.text) == [t.license]
            assert names(" ".join(t.text.split())) == [t.license]
    header = licenses.HEADERS["GPL-3.0"].replace("This program", "Our tool").split()
    wrapped = "\n".join("# " + " ".join(header[k : k + 9]) for k in range(0, len(header), 9))
    assert names("x = 1\n" + wrapped) == ["GPL-3.0"]
    assert names("This code is dual-licensed under the Apache License, Version 2.0 or the MIT License, as you like.") == ["Apache-2.0", "MIT"]
    assert names("You may share this text under the terms\nof the Mozilla Public\nLicense, version 2.0") == ["MPL-2.0"]
    assert names("// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nint x;") == ["MIT", "GPL-2.0"]
    assert names("Permission to enter needs a license and a warranty under the law.") == []


def test_url_rules_and_templates(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    given = [None, "no scheme", "http://A.Example.NET/en/1?x", "http://example.net/de", "http://net", "http://planet/en/", "http://x.org/a#b"]
    rows = urls.judge_urls(spark.createDataFrame([(u,) for u in given], "url string"), rules).collect()
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found[None] == found["no scheme"] == ("", "", None, "allow")
    assert found[given[2]] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[given[3]] == ("example.net", "/de", "net/", "block")
    assert found["http://planet/en/"][2] is None and found["http://x.org/a#b"][1] == "/a"


def test_url_templates_reject_pages_without_a_rule(spark):
    rules = {"bad.example/de/": "block", "good.example/de/": "allow"}
    given = [f"http://{h}.example/{lang}/{k}" for h in ("bad", "good", "new") for lang in ("de", "en") for k in range(100, 140)]
    deep = [f"http://deep.example/a/b/c/d/e/{name}/{end}" for name in prose(8, 30) for end in ("x", "y")]
    rows = urls.judge_urls(spark.createDataFrame([(u,) for u in given + deep], "url string"), rules).collect()
    assert len(rows) == len(given + deep)
    assert {(r.host, r.verdict) for r in rows if r.path.startswith("/en/")} == {("bad.example", "block"), ("good.example", "allow"), ("new.example", "allow")}
    assert {"/".join(r.template) for r in rows if r.host == "deep.example"} == {"a/b/c/d/e/*/x", "a/b/c/d/e/*/y"}


def test_size_reduction_ranks_license_templates():
    """Both notices, made up here, claim the word "agreement". The first saves more bytes,
    although the second has more words."""
    long_words = licenses.Template("Long", "incontrovertibly jurisdictional agreement", False)
    short_words = licenses.Template("Short", "agreement of the as is on it by to", False)
    matcher = licenses.Matcher([short_words, long_words])
    found = sorted(matcher.search("incontrovertibly jurisdictional agreement of the as is on it by to"))
    assert [(name, differences) for name, _, differences in found] == [("Long", 0), ("Short", 1)]
