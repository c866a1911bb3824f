"""Sessions of users from a stream of events, late and repeated ones included.

An event may arrive at any time, even when it joins two visits that seemed to be over, so
no watermark may drop it. Each micro-batch therefore writes its own distinct events, three
narrow columns, into a folder named by its batch id. Readers take the distinct events of
all batches and group them by visits: repeated events and a batch that is written again
after a stop add nothing, and the order of arrival makes no difference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from silverloom.operators.events import sessions

EVENTS_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
KEY = ["event_id", "user_id", "ts"]


def run_event_log(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, *, max_files_per_trigger: int | None = None) -> None:
    """Take in all event files that have landed at ``source`` (a folder or
    a pattern), then stop. Running it again
    with the same ``checkpoint_dir`` goes on where it stopped."""
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source).where("user_id IS NOT NULL AND ts IS NOT NULL").select(*KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    query = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_sessions(spark: SparkSession, output_dir: str, gap: dt.timedelta) -> DataFrame:
    """The visits in all events taken in so far."""
    stored = spark.read.schema("event_id long, user_id long, ts timestamp_ntz").parquet(f"{output_dir}/batch=*")
    return sessions(stored, gap)
