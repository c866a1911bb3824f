"""Line rules against a plain restatement. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from silverloom.llm import quality

ODD = [None, "", " \n\t\n", "one", "\n\n", "é ü 漢字", "word " * 3000, "A b c d e a b c d e " * 3]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def sentences(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join("".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(9)).capitalize() + "." for _ in range(n)]


def figures(text: str | None) -> tuple[int, ...]:
    """The figures of a text, one word and line at a time."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n")]
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_figures_equal_a_plain_count(spark):
    draw = random.Random(5)
    texts = [draw.choice([" ", "\n", " \n"]).join(draw.choice(["Ab", "ab", "c#", "é|", "<b>"]) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    texts = [t for t in ODD if t is None or len(t) < 10_000] + texts
    rows = quality.judge(documents(spark, texts), ["doc_id"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == figures(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_lines_that_fail(spark):
    prose = sentences(1, 6)
    menu = "\n".join(["About us", "Our products", "Contact", "Latest news", "Careers at the firm", "Press", "Help for users"])
    crumbs = "Start › Shop › Garden › Tools › Spades › Handles"
    texts = [menu, "\n".join([prose[0], crumbs, "A heading", *prose[1:], "1. first thing", "2. second thing"]), "\n".join([menu, prose[0]]), *ODD]
    rows = {r.doc_id: r for r in quality.judge(documents(spark, texts), ["doc_id"]).collect()}
    assert not rows[0].base_failed and not rows[0].kept and rows[0].clean_text == ""
    assert rows[1].kept and rows[1].clean_text == texts[1].replace(crumbs + "\n", "")
    assert not rows[2].kept and rows[2].clean_text == prose[0]
    assert quality.judge(documents(spark, texts).limit(0), ["doc_id"]).count() == 0


def test_lines_shared_by_many_documents(spark):
    """A notice in no list fails where it stands in many documents; copies of one
    document, also with a changed word, keep their lines."""
    notice = "Dieser Text stammt aus dem grossen Archiv der Stadt."
    texts = ["\n".join([*sentences(k, 2), notice, *sentences(k + 100, 2)]) for k in range(30)]
    poem = sentences(999, 6)
    copies = ["\n".join([*poem[:3], poem[3].replace(" ", f" x{k} ", k % 2), *poem[4:]]) for k in range(60)]
    rows = {r.doc_id: r for r in quality.judge(documents(spark, texts + copies), ["doc_id"]).collect()}
    assert all(r.kept for r in rows.values())
    assert all((notice in rows[k].clean_text) is False for k in range(30))
    assert all(rows[30 + k].clean_text == copies[k] for k in range(60))
