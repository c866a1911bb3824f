"""Where jobs put intermediate and published data.

Scratch data goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so that any
executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails clearly when none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run: UTC time, then random hex."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/silverloom/{job}/{new_run_id()}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` in ``data_dir`` (one parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name))
