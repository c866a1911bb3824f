"""Token ids in fixed-width bit-packed files with random access.

An id takes as many bits as the largest id of the vocabulary needs. A file holds blocks
of ``BLOCK_IDS`` ids, then an index: the offset of each block, the documents' ids and
where their tokens start. Its last bytes tell where the index begins. Blocks unpack with
numpy, eight ids at a time; a reader fetches only the blocks it needs.

Tasks write through pyarrow's file systems into the shared folder, each attempt under a
name of its own. Only attempts that succeeded are listed, so a lost executor leaves at
most an unlisted file.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverloom.llm.components import stored
from silverloom.llm.words import SPACED, TextSlice, Words, find_words, text_slices
from silverloom.sources.storage import scratch_dir

BLOCK_IDS = 1 << 16
#: Pieces of text whose ids a Python process remembers (about 40 bytes each), until it
#: starts anew.
REMEMBERED = 4_000_000
#: Bytes of text whose pieces are looked up together.
SLICE_BYTES = 4 << 20


def id_bits(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` one after the other in ``bits`` bits each, lowest bit first."""
    padded = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    padded.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(padded), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = padded[:, k] << np.uint64(shift)
        for j in range((shift + bits + 7) // 8):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for j in range((shift + bits + 7) // 8):
            value |= rows[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & mask
    return out.reshape(-1)[:count]


class Writer:
    """One file. Ids are appended document by document and written block by block."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.held: list[np.ndarray] = []
        self.waiting = self.total = self.at = 0
        self.offsets: list[int] = []
        self.documents: list[int | None] = []
        self.starts = [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append(doc_id)
        self.held.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        self.starts.append(self.total)
        if self.waiting >= 4 * BLOCK_IDS:
            self._write(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.concatenate([np.zeros(0, np.uint32), *self.held])
        for first in range(0, count, BLOCK_IDS):
            self.offsets.append(self.at)
            self.at += self.out.write(pack(ids[first : min(first + BLOCK_IDS, count)], self.bits))
        self.held = [ids[count:]]
        self.waiting = len(ids) - count

    def close(self) -> None:
        self._write(self.waiting)
        missing = [k for k, d in enumerate(self.documents) if d is None]
        documents = np.array([d or 0 for d in self.documents], "<i8")
        parts = [np.array(self.offsets, "<u8").tobytes(), documents.tobytes(), np.array(self.starts, "<u8").tobytes()]
        head = json.dumps({"bits": self.bits, "ids": self.total, "sizes": [len(p) for p in parts], "without_id": missing}).encode()
        self.out.write(b"".join(parts) + head + len(head).to_bytes(8, "little"))


class Reader:
    """Random access to a written file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        length = int.from_bytes(source.read_at(8, size - 8), "little")
        self.head = json.loads(source.read_at(length, size - 8 - length))
        at = size - 8 - length - sum(self.head["sizes"])
        arrays = []
        for n, kind in zip(self.head["sizes"], ("<u8", "<i8", "<u8"), strict=True):
            arrays.append(np.frombuffer(source.read_at(n, at), kind))
            at += n
        self.end = size - 8 - length - sum(self.head["sizes"])
        self.offsets, self.documents, self.starts = arrays

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` of the file, from the blocks that hold them."""
        out = []
        for block in range(first // BLOCK_IDS, -(-last // BLOCK_IDS)):
            begin = int(self.offsets[block])
            end = int(self.offsets[block + 1]) if block + 1 < len(self.offsets) else self.end
            count = min(BLOCK_IDS, self.head["ids"] - block * BLOCK_IDS)
            ids = unpack(self.source.read_at(end - begin, begin), self.head["bits"], count)
            out.append(ids[max(first - block * BLOCK_IDS, 0) : last - block * BLOCK_IDS])
        return np.concatenate(out) if out else np.zeros(0, np.uint32)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


#: Texts that show whether a tokenizer can encode pieces of a text one by one.
PROBES = (
    "The cat  sat\ton the\nmat, DIDN'T it? It's 42.5% of 'real' x2 (a-b)...", "one", "Ünï cödé naïve café's e\u0301a 漢字かな 2nd 日本 🙂!",
    "rock'n'roll ''s !'s 's''re we'LL <b>bold</b> #tag @me a_b C++ $5,000 http://x.y/z?q=1", " a\u00a0b\u2003c \u2028 d ",
)
# Letters, digits and signs of ASCII, by byte; white space and other bytes have 0.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 3
_KINDS[48:58] = 2
_KINDS[65:91] = _KINDS[97:123] = 1


def find_pieces(text: TextSlice) -> Words:
    """Stretches between white space, cut where letters, digits and signs of ASCII meet,
    but not after an apostrophe. Upper and lower case are alike."""
    kinds = _KINDS[text.data]
    meet = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0) & (text.data[:-1] != 39)
    return find_words(text, SPACED, np.flatnonzero(meet) + 1)


class Encoder:
    """Ids of texts. Many tokenizers drop white space and case and never join letters with
    signs; they encode each piece of a text by itself, so different pieces are encoded once
    and remembered. With any other tokenizer, and where a text holds one of its special
    tokens, whole texts are encoded."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        self.by_piece = True
        self.by_piece = all(
            np.array_equal(a, b) for a, b in zip(self.encode(pa.array(PROBES), 0), self._whole(list(PROBES), 0), strict=True)
        )

    def _forget(self) -> None:
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, texts: list[str], end: int) -> Iterator[np.ndarray]:
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array([*encoded.ids, end], np.uint32)

    def encode(self, texts: pa.Array, end: int) -> Iterator[np.ndarray]:
        """The ids of every text, each followed by ``end``."""
        for text in text_slices(texts, SLICE_BYTES):
            data = text.data.tobytes()
            if not self.by_piece or any(token in data for token in self.special):
                for a, b in zip(text.offsets, text.offsets[1:], strict=False):
                    yield from self._whole([data[a:b].decode()], end)
                continue
            pieces = find_pieces(text)
            places = self._places(data, pieces)
            counts = self.sizes[places]
            ends = np.concatenate(([0], np.cumsum(counts)))
            out = self.ids[np.repeat(self.begins[places] - ends[:-1], counts) + np.arange(ends[-1])]
            bounds = ends[pieces.bounds]
            for a, b in zip(bounds, bounds[1:], strict=False):
                yield np.append(out[a:b], np.uint32(end))

    def _places(self, data: bytes, pieces: Words) -> np.ndarray:
        """Where each piece stands among the remembered ones, after new ones are added."""
        hashes, first, places = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new[at == len(self.hashes)] = True
        sizes, ids = [], []
        starts, stops = pieces.starts[first[new]].tolist(), pieces.ends[first[new]].tolist()
        for k in range(0, len(starts), 10_000):
            some = [data[a:b].decode() for a, b in zip(starts[k : k + 10_000], stops[k : k + 10_000], strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            sizes += map(len, found)
            ids += chain.from_iterable(found)
        begins = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes if sizes else np.zeros(0, np.int64)
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.begins = np.insert(self.begins, at[new], begins)
        self.sizes = np.insert(self.sizes, at[new], sizes)
        self.ids = np.concatenate((self.ids, np.array(ids, np.uint32)))
        return (at + np.cumsum(new) - new)[places]


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> Encoder:
    """The encoder of this Python process; later tasks find the pieces of earlier ones."""
    return Encoder(tokenizer)


def write_ids(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Write the ids of all texts in ascending doc_id order, rows without an id first,
    each text followed by ``end``. Lists the files: place in the order, path, and the
    number of ids before and in each."""
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    bits = id_bits(max(Tokenizer.from_str(tokenizer).get_vocab_size(), end + 1))
    shared, folder = spark.sparkContext.broadcast(tokenizer), scratch_dir(spark, "token-ids")
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = encoder_of(shared.value), None
        files, path = open_folder(folder)
        name = f"{path}/{uuid.uuid4().hex}.ids"
        place, out = 0, None
        for batch in batches:
            if writer is None and batch.num_rows:
                place = batch.column(0)[0].as_py()
                out = files.open_output_stream(name)
                writer = Writer(out, bits)
            for doc_id, ids in zip(batch.column(1).to_pylist(), encoder.encode(batch.column(2), end), strict=True):
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([name]), pa.array([writer.total])], names=["place", "path", "n"])

    tie = F.xxhash64("text")
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    written = stored(rows.select(F.spark_partition_id().alias("place"), "doc_id", "text").mapInArrow(write, "place int, path string, n long"), "token-files")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """From written files: each document's ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and the ``ids_crc32`` of its ids as 32-bit numbers."""
    spark: SparkSession = files.sparkSession
    folder = scratch_dir(spark, "token-ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(folder)[0]
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(file["path"]) as source:
                    reader = Reader(source)
                    without = set(reader.head["without_id"])
                    count = len(reader.documents)
                    first = 0
                    while first < count:  # about a million ids at a time
                        last = int(np.searchsorted(reader.starts, reader.starts[first] + (1 << 20), side="right")) - 1
                        last = min(max(last, first + 1), count)
                        starts = reader.starts[first : last + 1].astype(np.int64)
                        ids = reader.ids(int(starts[0]), int(starts[-1])).astype("<u4")
                        sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts - starts[0], starts[1:] - starts[0], strict=False)]
                        doc_ids = [None if k in without else int(reader.documents[k]) for k in range(first, last)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(starts[:-1] + file["start"]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        first = last

    spread = files.repartition(spark.sparkContext.defaultParallelism * 2, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
