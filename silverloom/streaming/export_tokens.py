"""Streaming extraction of the distinct (game, list column, name) triples.

Export files that land in a folder are read as a stream. Each micro-batch cleans the six
list columns and writes its own distinct triples into a folder named by its batch id.
Readers take the distinct triples of all batches, so repeated records, re-delivered files
and a batch that is written again after a stop add nothing. The stream keeps no state
but its checkpoint of the files it has read, so it can run for ever.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from silverloom.operators.tokens import stacked_names
from silverloom.schema import EXPORT_TABLE_SCHEMA, LIST_COLUMNS

TRIPLE = ["game_id", "list_column", "name"]
ROWS_PER_TASK = 1_000_000  # stored triples that one task compares when they are read


def export_token_stream(spark: SparkSession, source_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The triples of export files landing in ``source_dir``, repeats included."""
    reader = spark.readStream.schema(EXPORT_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source_dir)
    return stacked_names(records, [c.source for c in LIST_COLUMNS], keep=["game_id"])


def start_export_tokens(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream into parquet files at ``output_dir``.

    With ``available_now`` the query processes what has landed (in batches of
    ``max_files_per_trigger`` files) and stops; otherwise it keeps running.
    A batch is shuffled as a whole, so set this limit where many files may be waiting.
    Restarting with the same ``checkpoint_dir`` resumes where it stopped.
    """
    stream = export_token_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)

    def write(triples: DataFrame, batch_id: int) -> None:
        triples.select(*TRIPLE).distinct().write.mode("append").parquet(f"{output_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_export_tokens(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, **kwargs) -> None:
    """Process everything that has landed, then stop."""
    query = start_export_tokens(spark, source_dir, output_dir, checkpoint_dir, available_now=True, **kwargs)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_export_tokens(spark: SparkSession, output_dir: str) -> DataFrame:
    """The distinct triples that the stream has written.

    The more are stored, the more tasks compare them. No triple is frequent enough to
    burden one task, since each batch has written it once.
    """
    stored = spark.read.parquet(output_dir).select(*TRIPLE)
    tasks = math.ceil(stored.count() / ROWS_PER_TASK)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        stored = stored.repartition(tasks, *TRIPLE)
    return stored.distinct()
