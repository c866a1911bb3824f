"""Headerless CSV export of a table that reads back unchanged.

Spark's writer quotes fields holding the delimiter, a quote or a line break.
With ``escape='"'`` inner quotes are doubled (the default would use a
backslash), and whitespace trimming is switched off (it is on by default when
writing). NULL is written as a bare empty field and empty text as ``""``;
reading with ``CSV_READ_OPTIONS`` maps them back to NULL and ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from silverloom.sources.bronze import CSV_READ_OPTIONS

CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless CSV files under ``path``, one per partition."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``export_csv`` back with ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
