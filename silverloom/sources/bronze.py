"""Reading the raw export.

In production the export is one or more CSV files whose first line is a header
that is ignored: columns are named by position. A stored copy of the export is a
table with the same 40 columns plus ``export_line``, the record's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.schema import EXPORT_LINE, EXPORT_SCHEMA, EXPORT_TABLE_SCHEMA
from silverloom.sources.csv_records import split_records
from silverloom.sources.storage import read_table

# Read options that keep quoted fields intact: doubled quotes escape a quote,
# quoted fields may span lines, and a quoted empty field stays an empty string
# while a bare empty field is NULL (the sentinel below never matches real text
# in practice; it only stops the reader from mapping "" to NULL).
CSV_NULL_SENTINEL = "\u0000"
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": CSV_NULL_SENTINEL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Left to itself, Spark takes the first line break it meets, even a quoted one.
    "lineSep": "\n",
}

# Columns that record where each CSV record came from; together they give file order.
SOURCE_ORDER = ("source_file", "source_block", "source_row")


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Whether a file at ``path`` is larger than what one task reads of a table."""
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    return (largest or 0) > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_export_csv(
    spark: SparkSession,
    path: str,
    *,
    with_source_order: bool = False,
    multiline: bool = True,
    line_separator: str = "\n",
    work_dir: str | None = None,
) -> DataFrame:
    """Read export CSV files: header line skipped, 40 columns named by position
    with declared types, and any malformed record (wrong field count, a value
    that does not fit its type) stops the job. Spark checks only the columns that a
    query reads, so a query of some columns passes over faults in the others; the
    load writes all 40 first. Pass ``line_separator="\\r\\n"`` for Windows files.

    Spark reads a multi-line CSV file in one task. For large files name a new folder in
    ``work_dir``: if a file is larger than Spark's partitions, many tasks then read it, and
    all records are written there once and parsed from there. Or pass ``multiline=False`` when no field holds a line break.
    With ``with_source_order`` the frame also carries ``source_file, source_block,
    source_row``, which order records as in the files.
    """
    options = dict(CSV_READ_OPTIONS, multiLine=str(multiline).lower(), lineSep=line_separator)
    if work_dir is not None and _has_large_file(spark, path):
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXPORT_SCHEMA.fields)
        parsed = F.from_csv("record", fields, dict(options, mode="FAILFAST")).alias("fields")
        records = split_records(spark, path, work_dir, line_separator).select(parsed, *SOURCE_ORDER)
        return records.select("fields.*", *(SOURCE_ORDER if with_source_order else ()))
    reader = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(**options)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
    )
    df = reader.csv(path)
    if with_source_order:
        df = df.select(
            *EXPORT_SCHEMA.fieldNames(),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("source_block"),
            F.monotonically_increasing_id().alias("source_row"),
        )
    return df


def read_export_table(spark: SparkSession, data_dir: str, name: str = "game_export") -> DataFrame:
    """The stored export: ``export_line`` plus the 40 data columns."""
    return read_table(spark, data_dir, name).select(*EXPORT_TABLE_SCHEMA.fieldNames())


__all__ = ["read_export_csv", "read_export_table", "SOURCE_ORDER", "EXPORT_LINE", "CSV_READ_OPTIONS"]
