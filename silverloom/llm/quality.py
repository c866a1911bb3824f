"""Line-first quality rules: clean each text line by line, then judge what is left.

A line fails when it is

* punctuation: all signs without letters, or a short line without an end mark next to
  another such line, as in menus and cut-off lists. A heading between sentences and
  items that begin with a mark or number pass;
* navigation: most of its words stand between separators;
* boilerplate: a known notice, or a short line that stands in many documents between
  ever different neighbours. Copies of a document repeat its lines between the same
  neighbours, so they don't count.

A text that loses more than half of its words is rejected. The cleaned text keeps the
other lines as they are. Null and empty texts have no words and fail.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.llm.words import EXACT, LINES, SPACED, TextSlice, find_words, hash_runs, mix, run_starts, text_slices

#: Share of a text's words that may go with failed lines.
MOST_LOST = 0.5
#: Words in the runs whose repetition counts.
RUN = 5
#: Words in the longest line that can be a menu entry or a notice.
MENU_WORDS, NOTICE_WORDS = 8, 12
#: Bytes in the longest line that is looked for in other documents.
SHARED_BYTES = 120
#: Documents that share a boilerplate line, at least, and its share of all short lines,
#: at least: so there are never more than 100,000 such lines.
SHARED_BY, SHARED_PART = 10, 1e-5

#: Notices that say nothing of a page's subject.
NOTICES = re.compile(
    rb"all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
    rb"|enable javascript|click here|read more|sign up|log ?in|subscribe|share on|follow us|powered by",
    re.IGNORECASE,
)
#: Words that only separate others.
SEPARATORS = frozenset(w.encode() for w in ("|", "||", ">", ">>", "/", "//", "»", "›", "•", "·", "→"))
_END = re.compile("[.!?:;…。！？؟।][\"')\\]»”’]*\\s*$".encode())
_ITEM = re.compile("\\s*(?:[-*+•–]|[0-9]+[.)]|[a-z][.)])\\s".encode())
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STARTS = (np.arange(256) & 0xC0) != 0x80


def line_fails(line: bytes) -> bool:
    """Whether a line fails whatever stands around it."""
    words = line.split()
    if not words:
        return False
    if len(words) >= 3 and 3 * sum(w in SEPARATORS for w in words) >= len(words):
        return True
    if len(words) <= NOTICE_WORDS and NOTICES.search(line):
        return True
    return not _LETTER.search(line)


def is_loose(line: bytes) -> bool:
    """Whether a line could be a menu entry: short, without an end mark, no list item."""
    return len(line.split()) <= MENU_WORDS and not _END.search(line) and not _ITEM.match(line)


def _row(data: bytes, shared: np.ndarray) -> tuple[int, int, bytes]:
    """Repeated lines, words lost with failed lines, and the cleaned text. ``shared``
    tells which of the lines that aren't empty are boilerplate."""
    seen: set[bytes] = set()
    repeated, lost, kept = 0, 0, []
    lines = data.split(b"\n")
    flags = np.zeros(len(lines), bool)
    flags[[k for k, line in enumerate(lines) if line]] = shared
    full = [k for k, line in enumerate(lines) if line.strip()]
    loose = [is_loose(lines[k]) for k in full]
    for place, k in enumerate(full):
        if loose[place] and (loose[place - 1 : place] == [True] or loose[place + 1 : place + 2] == [True]):
            flags[k] = True
    for line, failed in zip(lines, flags, strict=True):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
        if failed or line_fails(line):
            lost += len(line.split())
        else:
            kept.append(line)
    return repeated, lost, b"\n".join(kept)


def _line_places(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Each different short line of each document, and a hash of the first words of the
    lines around it."""
    lines, words = find_words(text, LINES), find_words(text, SPACED)
    if not len(lines.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))
    first = np.append(words.hashes, np.uint64(0))[np.searchsorted(words.starts, lines.starts)]
    around = np.zeros(len(row), np.uint64)
    same = row[1:] == row[:-1]
    around[1:] += np.where(same, mix(first[:-1]), np.uint64(0))
    around[:-1] += np.where(same, first[1:], np.uint64(0))
    short = np.flatnonzero(lines.ends - lines.starts <= SHARED_BYTES)
    _, places = np.unique(np.stack((row[short].astype(np.uint64), lines.hashes[short])), axis=1, return_index=True)
    return lines.hashes[short[places]].view(np.int64), around[short[places]].view(np.int64)


def shared_lines(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the short lines that many documents share, in no more than half
    of them between the same neighbours."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _line_places(text)], names=["line", "around"])

    places = docs.select("text").mapInArrow(placed, "line long, around long").groupBy("line", "around").count()
    lines = places.groupBy("line").agg(F.sum("count").alias("n"), F.max("count").alias("most")).persist()
    try:
        least = max(SHARED_BY, SHARED_PART * (lines.agg(F.sum("n")).first()[0] or 0))
        found = lines.where((F.col("n") >= least) & (2 * F.col("most") <= F.col("n"))).select("line").toPandas()["line"]
    finally:
        lines.unpersist()
    return np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))


_FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")


def judge(docs: DataFrame, keep: list[str], with_text: bool = True) -> DataFrame:
    """The columns ``keep`` of every row with its figures (_FIGURES), ``base_failed``,
    ``kept`` and, if asked for, ``clean_text``; ``keep`` must not name any of these."""
    n = len(keep)
    common = docs.sparkSession.sparkContext.broadcast(shared_lines(docs))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column(n)):
                words, own_lines = find_words(text, EXACT), find_words(text, LINES)
                shared = np.isin(own_lines.hashes, common.value)
                counts = np.diff(words.bounds)
                begins = np.concatenate(([0], np.cumsum(_STARTS[text.data] & SPACED.is_word[text.data])))
                signs = np.concatenate(([0], np.cumsum(_SYMBOLS[text.data])))
                starts, bounds = run_starts(words, RUN)
                hashes = hash_runs(words, starts, RUN)
                repeats, lines, lost, clean = [], [], [], []
                for row in range(len(counts)):
                    own = hashes[bounds[row] : bounds[row + 1]]
                    _, place, times = np.unique(own, return_inverse=True, return_counts=True)
                    again = np.flatnonzero(times[place] > 1)
                    inside = np.zeros(counts[row] + 1, np.int64)
                    np.add.at(inside, again, 1)
                    np.add.at(inside, again + RUN, -1)
                    repeats.append(np.count_nonzero(np.cumsum(inside)))
                    a, b, c = _row(
                        text.data[text.offsets[row] : text.offsets[row + 1]].tobytes(),
                        shared[own_lines.bounds[row] : own_lines.bounds[row + 1]],
                    )
                    lines.append(a)
                    lost.append(b)
                    clean.append(c.decode() if with_text else None)
                columns = [counts, np.diff(begins[text.offsets]), np.diff(signs[text.offsets]), lines, repeats, lost]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(text.first, text.last - text.first) for c in batch.columns[:n]),
                        *(pa.array(c, pa.int64()) for c in columns),
                        pa.array(clean, pa.string()),
                    ],
                    names=[*keep, *_FIGURES, "clean_text"],
                )

    schema = docs.select(*keep).schema
    for name in _FIGURES:
        schema = schema.add(name, "long")
    found = docs.select(*keep, F.col("text").alias("__text")).mapInArrow(judged, schema.add("clean_text", "string"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = found.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("lost_words") <= MOST_LOST * F.col("n_words"))
    )
    return found if with_text else found.drop("clean_text")
