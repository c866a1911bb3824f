"""Reading the published (live) layer stored as one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverloom.schema import LIVE_TABLES
from silverloom.sources.storage import read_table


def read_live_layer(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """The stored live tables keyed by their silver names (games, metrics, ...)."""
    wanted = LIVE_TABLES if names is None else {k: v for k, v in LIVE_TABLES.items() if v in names}
    return {silver: read_table(spark, data_dir, live) for live, silver in wanted.items()}
