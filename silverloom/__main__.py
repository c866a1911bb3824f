"""Command line: load an export into a published layer, or run the reports.

    python -m silverloom load   --export PATH [--csv] --work DIR --target DIR
    python -m silverloom report --layer DIR --out DIR [--as-of YYYY-MM-DD]
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from silverloom.plans import reports
from silverloom.plans.silver import load_export
from silverloom.schema import EXPORT_LINE
from silverloom.sources.bronze import SOURCE_ORDER, read_export_csv
from silverloom.sources.layers import read_layer


def _load(spark: SparkSession, args) -> int:
    if args.csv:
        export = read_export_csv(spark, args.export, with_source_order=True, work_dir=f"{args.work.rstrip('/')}/csv")
        order = SOURCE_ORDER
    else:
        export = spark.read.parquet(args.export)
        order = (EXPORT_LINE,)
    summary, run_id, published = load_export(spark, export, args.work, args.target, row_order=order)
    summary.show(truncate=False)
    print(f"run {run_id}: {'published' if published else 'refused'}")
    return 0 if published else 1


def _report(spark: SparkSession, args) -> int:
    layer = read_layer(spark, args.layer)
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
    for name, report in reports.REPORTS.items():
        kwargs = {"as_of": as_of} if name in reports.DATED_REPORTS else {}
        report(layer, **kwargs).write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{name}")
    return 0


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="silverloom")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="build, check and publish the silver layer")
    load.add_argument("--export", required=True)
    load.add_argument("--csv", action="store_true", help="the export is CSV files with a header line")
    load.add_argument("--work", required=True, help="a new folder for intermediate tables")
    load.add_argument("--target", required=True, help="the layer store")
    report = sub.add_parser("report", help="run the five reports over the published layer")
    report.add_argument("--layer", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--as-of")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"silverloom-{args.command}").getOrCreate()
    try:
        return _load(spark, args) if args.command == "load" else _report(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
