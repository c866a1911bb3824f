"""Jobs that build, check and publish whole layers.

Each job takes ``(spark, data_dir)``. Jobs that write keep their output in a
fresh folder under the session's shared checkpoint folder (see
``sources.storage``); the library functions they call take any target path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverloom.jobs import export as export_jobs
from silverloom.jobs.export import bridge_sql, dimension_sql, names_sql, release_date_sql
from silverloom.operators import quality
from silverloom.operators.tables import build_games
from silverloom.plans import merge, quarantine, report_refresh as refresh, reports
from silverloom.plans.silver import build_normalized, build_silver
from silverloom.schema import GAMES, INT16, INT32, LIST_COLUMNS, LIVE_TABLES, SILVER
from silverloom.sources.bronze import read_export_table
from silverloom.sources.catalog import read_live_layer
from silverloom.sources.csv_io import export_csv, read_csv_export
from silverloom.sources.layers import (
    checked_report,
    publish_validated,
    read_layer,
    read_run,
    refresh_layer,
    row_counts,
    write_run,
)
from silverloom.sources.storage import new_run_id, read_table, scratch_dir


def _built(spark: SparkSession, data_dir: str, job: str) -> tuple[dict[str, DataFrame], str]:
    root = scratch_dir(spark, job)
    export = read_export_table(spark, data_dir)
    return build_silver(spark, export, f"{root}/work"), root


def _checked(spark: SparkSession, data_dir: str, job: str, rules) -> DataFrame:
    """Build the 16 tables, stage them unpublished and report ``rules``."""
    tables, root = _built(spark, data_dir, job)
    return checked_report(spark, tables, f"{root}/candidate", SILVER, rules)


# --- the load --------------------------------------------------------------------


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 silver tables from the export, check them and publish all
    or nothing; one summary row per table."""
    tables, root = _built(spark, data_dir, "bronze_to_silver")
    summary, _, _ = publish_validated(spark, tables, f"{root}/layer", SILVER)
    return summary


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sound records of the export as the 16 silver tables, and the others
    with their reasons as the table ``quarantine``; one row per table."""
    root = scratch_dir(spark, "quarantine_load")
    return quarantine.load_sound_records(spark, read_export_table(spark, data_dir), f"{root}/work", f"{root}/layer")


def merge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the live layer brought up to date with the export's sound records, and
    count the games of every genre, developer and tag. Only the new records are checked:
    faults that the live layer already has don't block the merge."""
    root = scratch_dir(spark, "merge_export")
    records, _ = quarantine.split_export(spark, read_export_table(spark, data_dir), f"{root}/work")
    run_id = merge.publish_merge(spark, records, f"{root}/layer", first=read_live_layer(spark, data_dir))
    return merge.member_counts(read_layer(spark, f"{root}/layer", specs={}, run_id=run_id))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the live layer, and bring the stored report on genres,
    developers and tags up to date from the games that this changed."""
    root = scratch_dir(spark, "report_refresh")
    live = read_live_layer(spark, data_dir)
    refresh.store_report(live, f"{root}/report-live")
    records, _ = quarantine.split_export(spark, read_export_table(spark, data_dir), f"{root}/work")
    run_id = merge.publish_merge(spark, records, f"{root}/layer", first=live)
    merged = read_layer(spark, f"{root}/layer", specs={}, run_id=run_id)
    refresh.refresh_report(spark, f"{root}/report-live", records, live, merged, f"{root}/report-{run_id}")
    return refresh.read_report(spark, f"{root}/report-{run_id}")


def normalize_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six dimensions and six bridges, and list every member with the
    number of distinct games linked to it (its bridge's row count, known from
    the distinct tokens the bridge is built from)."""
    root = scratch_dir(spark, "normalize_many")
    export = read_export_table(spark, data_dir)
    tables, dims = build_normalized(spark, export, f"{root}/work")
    write_run(tables, f"{root}/tables", new_run_id())
    return dims.select(F.col("list_column").alias("dimension"), "member_id", "name", F.col("games").cast("long"))


# --- checks of the built layer ------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "check_not_null", (quality.NOT_NULL,))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "check_unique", (quality.UNIQUE,))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "check_foreign_key", (quality.FOREIGN_KEY,))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, "check_domain", (quality.DOMAIN,))


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(
        spark, data_dir, "silver_quality_report", (quality.NOT_NULL, quality.DOMAIN, quality.UNIQUE, quality.FOREIGN_KEY)
    )


# --- writing layers -----------------------------------------------------------------


def layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the same target twice without validation, then count each table
    of the current layer: a rerun replaces every table whole. The rerun takes the
    built rows from where the first run stored them, so no table is built twice."""
    tables, root = _built(spark, data_dir, "layer_refresh")
    target = f"{root}/layer"
    run_id = refresh_layer(spark, tables, target)
    schemas = {name: df.schema for name, df in tables.items()}
    refresh_layer(spark, read_run(spark, target, run_id, list(tables), schemas), target)
    counts = row_counts(spark, read_layer(spark, target, specs={}))
    return spark.createDataFrame(
        [(name, counts[name]) for name in tables],
        "table_name string, row_count bigint",
    )


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored live tables as a candidate layer and publish them only
    when every rule that involves them passes."""
    candidate = read_live_layer(spark, data_dir)
    labels = {silver: live for live, silver in LIVE_TABLES.items()}
    root = scratch_dir(spark, "validated_publish")
    summary, _, _ = publish_validated(spark, candidate, f"{root}/layer", SILVER, labels)
    return summary


# Target of ``table_load``: the games columns as built, in the published order.
_LOAD_TYPES = {
    "game_id": T.LongType(), "peak_ccu": T.LongType(), "required_age": T.LongType(),
    "discount": T.LongType(), "dlc_count": T.LongType(),
}
LOAD_TARGET_SCHEMA = T.StructType(
    [T.StructField(f.name, _LOAD_TYPES.get(f.name, f.dataType), True) for f in GAMES.schema.fields]
)


def append_by_name(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append ``df`` to the table at ``path``, matching columns by name."""
    df.to(schema).write.mode("append").parquet(path)


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty typed table, append the built games to it by column name
    and read it back."""
    path = f"{scratch_dir(spark, 'table_load')}/games"
    spark.createDataFrame([], LOAD_TARGET_SCHEMA).write.parquet(path)
    append_by_name(build_games(read_export_table(spark, data_dir)), path, LOAD_TARGET_SCHEMA)
    return spark.read.schema(LOAD_TARGET_SCHEMA).parquet(path)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published games as headerless CSV and read the files back."""
    games = read_table(spark, data_dir, "live_games")
    path = f"{scratch_dir(spark, 'csv_export')}/games"
    export_csv(games, path)
    return read_csv_export(spark, path, games.schema)


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five reports with one as-of date, write each to its own output
    (concurrently) and count the rows written."""
    layer = read_live_layer(spark, data_dir)
    as_of = spark.range(1).select(F.current_date()).first()[0]
    outputs = {
        name: report(layer, **({"as_of": as_of} if name in reports.DATED_REPORTS else {}))
        for name, report in reports.REPORTS.items()
    }
    root, run_id = scratch_dir(spark, "report_suite"), new_run_id()
    write_run(outputs, root, run_id)
    schemas = {name: df.schema for name, df in outputs.items()}
    written = row_counts(spark, read_run(spark, root, run_id, list(outputs), schemas))
    return spark.createDataFrame(
        [(name, written[name]) for name in outputs], "report string, row_count bigint"
    )


# --- SQL statements of the results that are fixed by the stored tables ----------------

CSV_EXPORT_SQL = "SELECT * FROM live_games"

TABLE_LOAD_SQL = f"""
SELECT game_id, name, {release_date_sql('release_date')} AS release_date, estimated_owners, peak_ccu,
       required_age, price, discount, dlc_count, about_the_game, reviews, header_image, website,
       support_url, support_email, notes, windows, mac, linux
FROM game_export
"""

NORMALIZE_MANY_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.source}' AS dimension,
           CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS member_id, name, games
    FROM (SELECT name, COUNT(DISTINCT game_id) AS games FROM ({names_sql(spec.source, 'game_id')}) GROUP BY name)"""
    for spec in LIST_COLUMNS
)


def _silver_tables_sql() -> str:
    """``WITH`` clause defining the 16 built tables in DuckDB's dialect."""
    ctes = {"games": export_jobs.BUILD_GAMES_SQL, "metrics": export_jobs.BUILD_METRICS_SQL}
    for spec in LIST_COLUMNS:
        ctes[spec.dimension] = f"SELECT member_id AS {spec.id_column}, name FROM ({dimension_sql(spec.source)})"
        if spec.bridge == "game_language":
            ctes[spec.bridge] = export_jobs.BRIDGE_MEMBERSHIP_FLAG_SQL
        else:
            ctes[spec.bridge] = f"SELECT game_id, member_id AS {spec.id_column} FROM ({bridge_sql(spec.source)})"
    ctes["screenshots"] = export_jobs.BUILD_SCREENSHOTS_SQL
    ctes["movies"] = export_jobs.BUILD_MOVIES_SQL
    ordered = {name: ctes[name] for name in SILVER}
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ordered.items())


def _rule_sql(name: str, rule: str, columns: str, count_sql: str) -> str:
    return f"SELECT '{name}' AS table_name, '{rule}' AS rule, '{columns}' AS columns, CAST(({count_sql}) AS BIGINT) AS violations"


def _domain_sql(column: str, kind: str) -> str:
    if kind == INT16:
        return f"{column} IS NOT NULL AND ({column} < -32768 OR {column} > 32767)"
    if kind == INT32:
        return f"{column} IS NOT NULL AND ({column} < -2147483648 OR {column} > 2147483647)"
    return f"length({column}) > 255"


def _rules_sql(rules, tables=tuple(SILVER), labels=None) -> str:
    """One SELECT per rule of the specs of ``tables`` whose tables are all
    among them, unioned; rows are named by ``labels`` when given."""
    labels = labels or {}
    parts = []
    for name, c in SILVER.items():
        if name not in tables:
            continue
        label = labels.get(name, name)
        if quality.NOT_NULL in rules:
            parts += [
                _rule_sql(label, quality.NOT_NULL, col, f"SELECT count(*) FROM {name} WHERE {col} IS NULL")
                for col in c.required
            ]
        if quality.DOMAIN in rules:
            parts += [
                _rule_sql(label, quality.DOMAIN, col, f"SELECT count(*) FROM {name} WHERE {_domain_sql(col, kind)}")
                for col, kind in c.domains
            ]
        if quality.UNIQUE in rules:
            for key in c.keys:
                filled = " AND ".join(f"{k} IS NOT NULL" for k in key)
                repeated = f"SELECT count(*) FROM (SELECT 1 FROM {name} WHERE {filled} GROUP BY {', '.join(key)} HAVING count(*) > 1)"
                parts.append(_rule_sql(label, quality.UNIQUE, ",".join(key), repeated))
        if quality.FOREIGN_KEY in rules:
            for fk in c.foreign_keys:
                if fk.parent not in tables:
                    continue
                orphans = (
                    f"SELECT count(*) FROM {name} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
                    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
                )
                parts.append(_rule_sql(label, quality.FOREIGN_KEY, fk.column, orphans))
    return "\nUNION ALL\n".join(parts)


_ALL_RULES = (quality.NOT_NULL, quality.DOMAIN, quality.UNIQUE, quality.FOREIGN_KEY)
_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in SILVER
)

SILVER_QUALITY_REPORT_SQL = f"{_silver_tables_sql()}\n{_rules_sql(_ALL_RULES)}"
CHECK_NOT_NULL_SQL = f"{_silver_tables_sql()}\n{_rules_sql((quality.NOT_NULL,))}"
CHECK_UNIQUE_SQL = f"{_silver_tables_sql()}\n{_rules_sql((quality.UNIQUE,))}"
CHECK_FOREIGN_KEY_SQL = f"{_silver_tables_sql()}\n{_rules_sql((quality.FOREIGN_KEY,))}"
CHECK_DOMAIN_SQL = f"{_silver_tables_sql()}\n{_rules_sql((quality.DOMAIN,))}"
LAYER_REFRESH_SQL = f"{_silver_tables_sql()}\n{_ROW_COUNTS_SQL}"
BRONZE_TO_SILVER_SQL = f"""{_silver_tables_sql()},
rules AS ({_rules_sql(_ALL_RULES)}),
counts AS ({_ROW_COUNTS_SQL}),
per_table AS (SELECT table_name, sum(violations) AS violations FROM rules GROUP BY table_name)
SELECT c.table_name, c.row_count, CAST(coalesce(p.violations, 0) AS BIGINT) AS violations,
       (SELECT sum(violations) FROM rules) = 0 AS published
FROM counts c LEFT JOIN per_table p ON c.table_name = p.table_name
"""

_LIVE_LABELS = {silver_name: live_name for live_name, silver_name in LIVE_TABLES.items()}
VALIDATED_PUBLISH_SQL = f"""WITH {', '.join(f'{silver_name} AS (SELECT * FROM {live_name})' for live_name, silver_name in LIVE_TABLES.items())},
rules AS ({_rules_sql(_ALL_RULES, tuple(_LIVE_LABELS), _LIVE_LABELS)}),
counts AS ({chr(10).join(('UNION ALL ' if i else '') + f"SELECT '{live_name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {live_name}" for i, live_name in enumerate(LIVE_TABLES))}),
per_table AS (SELECT table_name, sum(violations) AS violations FROM rules GROUP BY table_name)
SELECT c.table_name, c.row_count, CAST(coalesce(p.violations, 0) AS BIGINT) AS violations,
       (SELECT sum(violations) FROM rules) = 0 AS published
FROM counts c LEFT JOIN per_table p ON c.table_name = p.table_name
"""
