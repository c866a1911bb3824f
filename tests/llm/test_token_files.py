"""Token id files against the tokenizer's own ids. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from silverloom.llm import token_files

ODD = [None, "", " \n\t", "one", "It's Rock'n'Roll!!  42 e\u0301", "a <|endoftext|> b", "漢字 ¿qué?", "word " * 3000]


def texts(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    signs = "abcXYZ '  0123.,!?-_\"#éÉß漢\u0301\u00a0\n"
    return ["".join(draw.choice(signs) for _ in range(draw.randint(1, 120))) for _ in range(n)]


def word_tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def spaced_tokenizer() -> str:
    """Ids of single characters, white space and case included."""
    tokenizer = Tokenizer(models.BPE({c: k for k, c in enumerate(pre_tokenizers.ByteLevel.alphabet())}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


@pytest.mark.parametrize("make,by_piece", [(word_tokenizer, True), (spaced_tokenizer, False)])
def test_ids_equal_those_of_whole_texts(monkeypatch, make, by_piece):
    monkeypatch.setattr(token_files, "REMEMBERED", 500)
    monkeypatch.setattr(token_files, "SLICE_BYTES", 4000)
    encoder = token_files.Encoder(make())
    assert encoder.by_piece == by_piece
    given = [*ODD, *texts(1, 3000)]
    for text, ids in zip(given, encoder.encode(pa.array(given), 2), strict=True):
        assert ids.tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2], text


def test_written_tables_read_back(spark):
    given = [*ODD, *texts(2, 200)]
    rows = [(7 * k % 1000, t) for k, t in enumerate(given)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = token_files.read_documents(token_files.write_ids(docs, word_tokenizer(), 2)).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(word_tokenizer()), 0
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0])), found, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_documents(token_files.write_ids(docs.limit(0), word_tokenizer(), 2)).count() == 0
