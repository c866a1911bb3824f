"""Profiles of an export: repeated keys and distinct-name estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.operators.tokens import stacked_names

# Relative standard error of the distinct-name estimates: at 1% the estimate
# lies within 5% of the exact count with overwhelming probability, and the
# sketch stays a few kilobytes per list column.
MEMBER_ESTIMATE_RSD = 0.01


def approx_members(export: DataFrame, columns: Sequence[str], rsd: float = MEMBER_ESTIMATE_RSD) -> DataFrame:
    """``list_column, approx_members``: an estimate of the distinct cleaned names
    of each list column, from mergeable sketches (no shuffle of the names). A column
    without any name has 0."""
    names = stacked_names(export, columns, keep=())
    found = names.groupBy("list_column").agg(
        F.approx_count_distinct("name", rsd).cast("long").alias("approx_members")
    )
    listed = export.sparkSession.createDataFrame([(c,) for c in columns], "list_column string")
    return listed.join(found, "list_column", "left").fillna(0, ["approx_members"])


def record_fingerprint(columns: Sequence[str], types: dict[str, str]):
    """SHA-256 of a canonical JSON form of ``columns`` (NULLs kept as null).

    Two records get the same fingerprint exactly when their values are equal,
    barring a SHA-256 collision. Floating-point zeros are normalised first, as
    equality treats -0.0 and 0.0 alike.
    """
    fields = [
        (F.col(c) + F.lit(0.0)).alias(c) if types.get(c) in ("double", "float") else F.col(c)
        for c in columns
    ]
    canonical = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.sha2(canonical, 256)


def repeated_keys(records: DataFrame, key: str, line: str, data_columns: Sequence[str]) -> DataFrame:
    """Keys held by two or more records: ``records``, ``versions`` (distinct
    records comparing ``data_columns``, NULL equal to NULL), and the first and
    last ``line``.

    Each record is reduced to its key, line and a fingerprint of its data columns
    before anything is shuffled, so wide text columns never leave their task.
    """
    types = dict(records.dtypes)
    narrow = records.select(key, line, record_fingerprint(data_columns, types).alias("__fp"))
    return (
        narrow.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.count_distinct("__fp").cast("long").alias("versions"),
            F.min(line).alias("first_line"),
            F.max(line).alias("last_line"),
        )
        .where(F.col("records") > 1)
    )
