"""Reading one CSV file with many tasks although its fields may hold line breaks.

Spark gives a multi-line CSV file to one task, because a line break may or may not end a
record. The number of quotes before it tells: it ends a record where that number is even.
Spark's text reader splits the file into blocks of whole lines, and then

1. the quotes of every block are counted, and summed up over the blocks before it;
2. every task joins its lines into records, knowing whether it starts inside a field;
3. the few records that cross from one block into the next are put together.

The records are written once to the scratch folder, as plain text, and parsed from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECES = "source_file string, source_block long, source_row long, record string, begins boolean, ends boolean"


class _Block:
    """Joins the lines of one block, batch by batch."""

    def __init__(self, file: str, start: int, inside: bool, separator: str):
        self.file, self.start, self.separator = file, start, separator
        self.rows = 0
        # Whether the record at hand began in this block, and its lines so far.
        self.begins, self.held = not inside, None

    def add(self, lines: pa.Array) -> pa.RecordBatch:
        """The records that end in ``lines``."""
        if self.held is not None:
            lines = pa.concat_arrays([pa.array([self.held], pa.string()), lines])
        quotes = pc.count_substring(lines, '"').to_numpy()
        # Whether each line ends inside a field; the first one starts inside if its record
        # began in another block.
        inside = (np.cumsum(quotes) + (not self.begins)) % 2 == 1
        starts = np.flatnonzero(~np.concatenate(([False], inside[:-1])))
        count = len(starts) - bool(inside[-1])
        records = pa.ListArray.from_arrays(np.append(starts, len(lines)).astype(np.int32), lines)
        joined = pc.binary_join(records, self.separator)
        self.held = joined[-1].as_py() if inside[-1] else None
        begins = np.ones(count, bool)
        if count:
            begins[0] = self.begins
            self.begins = True
        return self._batch(joined.slice(0, count), begins, True)

    def close(self) -> pa.RecordBatch:
        """What is left over for the next block."""
        rest = pa.array([] if self.held is None else [self.held], pa.string())
        return self._batch(rest, np.full(len(rest), self.begins), False)

    def _batch(self, records: pa.Array, begins: np.ndarray, ends: bool) -> pa.RecordBatch:
        n = len(records)
        rows = np.arange(self.rows, self.rows + n)
        self.rows += n
        place = [pa.array([self.file] * n, pa.string()), pa.array([self.start] * n, pa.int64()), pa.array(rows)]
        return pa.RecordBatch.from_arrays(
            [*place, records, pa.array(begins), pa.array([ends] * n, pa.bool_())],
            names=["source_file", "source_block", "source_row", "record", "begins", "ends"],
        )


def split_records(spark: SparkSession, path: str, work_dir: str, line_separator: str = "\n") -> DataFrame:
    """Every record of the CSV files at ``path`` as text, headers left out, with
    ``source_file``, ``source_block`` and ``source_row``, which order records as in the
    files. Quotes may only stand in or around quoted fields, as CSV writers put them.
    ``work_dir`` must be a new folder."""
    lines = spark.read.option("lineSep", line_separator).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n"))
    inside = blocks.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # One small row for each block of a file.
    known = spark.sparkContext.broadcast({(r["file"], r["block"]): r["inside"] for r in inside.collect()})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            files, starts, values = batch.columns
            first = 0
            while first < len(values):
                key = (files[first].as_py(), starts[first].as_py())
                own = pc.and_(pc.equal(files, key[0]), pc.equal(starts, key[1])).to_numpy(zero_copy_only=False)[first:]
                last = first + (len(own) if own.all() else int(np.argmin(own)))
                if block is None or (block.file, block.start) != key:
                    if block is not None:
                        yield block.close()
                    if key not in known.value:
                        raise RuntimeError(f"{key[0]} was cut into other blocks than before; read it again")
                    block = _Block(*key, known.value[key], line_separator)
                yield block.add(values.slice(first, last - first))
                first = last
        if block is not None:
            yield block.close()

    pieces = lines.mapInArrow(joined, _PIECES).withColumn("whole", F.col("begins") & F.col("ends"))
    pieces.write.partitionBy("whole").parquet(f"{work_dir}/records")
    stored = spark.read.schema(f"{_PIECES}, whole boolean").parquet(f"{work_dir}/records")

    # At most two pieces of each block are not whole records.
    order = Window.partitionBy("source_file").orderBy("source_block", "source_row")
    parts = stored.where("NOT whole").withColumn("number", F.sum(F.col("begins").cast("int")).over(order))
    place = F.struct("source_block", "source_row", "record")
    crossing = parts.groupBy("source_file", "number").agg(F.sort_array(F.collect_list(place)).alias("parts")).select(
        "source_file", F.col("parts")[0]["source_block"].alias("source_block"), F.col("parts")[0]["source_row"].alias("source_row"),
        F.array_join("parts.record", line_separator).alias("record"),
    )
    every = stored.where("whole").select("source_file", "source_block", "source_row", "record").unionByName(crossing)
    return every.where("NOT (source_block = 0 AND source_row = 0) AND record <> ''")
