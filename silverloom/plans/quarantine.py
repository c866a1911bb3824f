"""Loading the sound records of a dirty export and setting the others aside.

A record is rejected for its own faults, or because a later sound record of the same
game is loaded. Only record positions and reasons are compared; the export itself is
joined once with the rejected positions, which are few and broadcast while small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.plans.faults import own_faults
from silverloom.plans.silver import build_silver
from silverloom.schema import EXPORT_LINE
from silverloom.sources.layers import publish_validated, read_layer, row_counts

QUARANTINE = "quarantine"
SUPERSEDED = "another record of the game was loaded"


def rejected_records(export: DataFrame, work_dir: str) -> DataFrame:
    """``export_line`` and sorted ``reasons`` of every record that is not loaded. A
    reason reads like ``games.release_date: not_null``. The faults are found once and
    kept in ``work_dir``."""
    reason = F.concat("table_name", F.lit("."), "columns", F.lit(": "), "rule")
    faulty = own_faults(export).groupBy(EXPORT_LINE).agg(F.sort_array(F.collect_set(reason)).alias("reasons"))
    faulty.write.parquet(f"{work_dir}/faults")
    faulty = export.sparkSession.read.schema(faulty.schema).parquet(f"{work_dir}/faults")
    sound = export.select(EXPORT_LINE, "game_id").join(faulty, EXPORT_LINE, "left_anti")
    latest = sound.groupBy("game_id").agg(F.max(EXPORT_LINE).alias("__latest"), F.count(F.lit(1)).alias("__n")).where("__n > 1")
    superseded = sound.join(latest, "game_id").where(F.col(EXPORT_LINE) < F.col("__latest"))
    return faulty.unionByName(superseded.select(EXPORT_LINE, F.array(F.lit(SUPERSEDED)).alias("reasons")))


def split_export(spark: SparkSession, export: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """The records to load, one per game, and the others with their ``reasons``. Both
    are read from one written copy of the export."""
    path = f"{work_dir}/judged"
    rejected = rejected_records(export, work_dir)
    # Spark knows the size of what is stored, so it broadcasts few rejected records and
    # doesn't shuffle the export for them.
    rejected.write.parquet(f"{work_dir}/rejected")
    rejected = spark.read.schema(rejected.schema).parquet(f"{work_dir}/rejected")
    judged = export.join(rejected, EXPORT_LINE, "left").select(*export.columns, "reasons")
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    return judged.where("reasons IS NULL").drop("reasons"), judged.where("reasons IS NOT NULL")


def load_sound_records(spark: SparkSession, export: DataFrame, work_dir: str, target: str) -> DataFrame:
    """Build the 16 silver tables from the sound records and publish them together with
    the table ``quarantine``. One row per table: ``table_name`` and ``row_count``, read
    back from the layer. A violation stops the job; the previous layer then stays."""
    loaded, rejected = split_export(spark, export, work_dir)
    tables = {**build_silver(spark, loaded, work_dir), QUARANTINE: rejected}
    summary, run_id, published = publish_validated(spark, tables, target)
    if not published:
        broken = {r.table_name: r.violations for r in summary.where("violations > 0").collect()}
        raise ValueError(f"layer refused, violations by table: {broken}")
    counts = row_counts(spark, read_layer(spark, target, specs={}, run_id=run_id))
    return spark.createDataFrame([(name, counts[name]) for name in tables], "table_name string, row_count bigint")
