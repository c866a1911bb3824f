"""A published layer of tables that changes all at once.

Spark has no multi-table transaction, so a layer is stored as runs:

    <root>/runs/<run_id>/<table>/         one parquet dataset per table
    <root>/_commits/version=<n>/          a one-row marker that names a run

A run becomes current only when its marker exists, and readers take the highest
version. Until then its files are invisible, so a refused or interrupted run leaves
the previous layer current and whole, and a rerun simply writes a new run. Nothing is
deleted: old runs stay readable until an operator prunes them.

A marker is written aside and renamed, which fails where its version exists. A run that
was built from version n can thus ask to become version n + 1, and is refused if another
run was committed meanwhile.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverloom.operators.conform import conform, in_spec_order
from silverloom.operators.quality import (
    check_foreign_key,
    check_unique,
    column_rule_metrics,
    key_rules_report,
)
from silverloom.schema import SILVER, TableSpec
from silverloom.sources.storage import new_run_id

WRITE_THREADS = 8

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("violations", T.LongType()),
        T.StructField("published", T.BooleanType()),
    ]
)


def run_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def _commits_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def write_run(tables: Mapping[str, DataFrame], root: str, run_id: str) -> dict[str, str]:
    """Write every table of a run; tables are written concurrently, each by
    one writer per partition. Returns table -> path."""
    base = run_dir(root, run_id)
    paths = {name: f"{base}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        list(pool.map(write, list(tables)))
    return paths


class LayerConflict(RuntimeError):
    """Another run was committed since the version that a run builds on."""


def _rename_if_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder unless the target exists; atomic where the file system's own
    rename is."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target = hadoop.Path(source), hadoop.Path(target)
    files = hadoop.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    files.mkdir(target.getParent(), hadoop.permission.FsPermission.getDirDefault(), True)
    try:
        files.rename(source, target, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        return False
    return True


def commit_run(spark: SparkSession, root: str, run_id: str, tables, base: int | None = None) -> int:
    """Make a written run the current layer and return its version. With ``base``, the
    version that the run builds on (0: none), raise LayerConflict if it isn't current any
    more; without, the run replaces whatever is current."""
    marker = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), list(tables))],
        "run_id string, committed_at timestamp, tables array<string>",
    )
    aside = f"{root.rstrip('/')}/_waiting/{run_id}"
    marker.coalesce(1).write.mode("errorifexists").parquet(aside)
    while True:
        version = (current_version(spark, root)[0] if base is None else base) + 1
        if _rename_if_new(spark, aside, f"{_commits_dir(root)}/version={version}"):
            return version
        if base is not None:
            raise LayerConflict(f"version {version} of {root} was committed by another run")


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_commits_dir(root))
    except AnalysisException as error:
        # A folder that another run has just made may still be empty.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """The newest version and its run, or 0 and None when nothing was ever published."""
    commits = _commits(spark, root)
    newest = None if commits is None else commits.agg(F.max(F.struct("version", "run_id")).alias("newest")).first()["newest"]
    return (0, None) if newest is None else (int(newest["version"]), newest["run_id"])


def current_run_id(spark: SparkSession, root: str) -> str | None:
    """The run committed last, or None when nothing was ever published."""
    return current_version(spark, root)[1]


def all_runs(spark: SparkSession, root: str) -> list[str]:
    """The committed runs, oldest version first."""
    commits = _commits(spark, root)
    return [] if commits is None else [r["run_id"] for r in commits.select("version", "run_id").orderBy("version").collect()]


def read_run(spark: SparkSession, root: str, run_id: str, names, schemas: Mapping | None = None) -> dict[str, DataFrame]:
    """The tables of a run; with known ``schemas`` no file footer is read to plan them."""
    base = run_dir(root, run_id)
    out = {}
    for name in names:
        reader = spark.read.schema(schemas[name]) if schemas and name in schemas else spark.read
        out[name] = reader.parquet(f"{base}/{name}")
    return out


def read_layer(
    spark: SparkSession,
    root: str,
    specs: Mapping[str, TableSpec] = SILVER,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """The current (or a given) committed layer, conformed to the specs.

    A validated layer always fits its published types, so the cast is exact.
    """
    run_id = run_id or current_run_id(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed layer under {root}")
    commits = _commits(spark, root)
    marker = None if commits is None else commits.where(F.col("run_id") == run_id).select("tables").first()
    if marker is None:
        raise FileNotFoundError(f"run {run_id} under {root} was never committed")
    stored = read_run(spark, root, run_id, list(marker["tables"]))
    return {n: conform(df, specs[n]) if n in specs else df for n, df in stored.items()}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    level = list(frames)
    while len(level) > 1:
        level = [
            level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
            for i in range(0, len(level), 2)
        ]
    return level[0]


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row count of every table in one job."""
    frames = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    return {r["t"]: r["n"] for r in _union_all(frames).collect()}


def refresh_layer(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    specs: Mapping[str, TableSpec] = SILVER,
    base: int | None = None,
) -> str:
    """Replace the whole layer without validation (``base`` as in ``commit_run``): every table is written in its
    declared column order into a new run, which is then committed. Values keep the
    types they were built with, so all of them fit; read the layer back with
    ``specs={}`` to see them unchanged."""
    run_id = new_run_id()
    conformed = {n: in_spec_order(df, specs[n]) if n in specs else df for n, df in tables.items()}
    write_run(conformed, root, run_id)
    commit_run(spark, root, run_id, list(tables), base)
    return run_id


RULE_ROW_SCHEMA = "table_name string, rule string, columns string, violations bigint"


def stage_checked(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    specs: Mapping[str, TableSpec] = SILVER,
) -> tuple[str, dict[str, DataFrame], dict[str, int], list[tuple[str, str, str, int]]]:
    """Write ``tables`` as a new, uncommitted run and observe, in the same pass,
    each table's row count and its per-column rule counts.

    Returns the run id, the staged tables read back, the row counts and the
    per-column rule rows ``(table_name, rule, columns, violations)``.
    """
    run_id = new_run_id()
    observed, observations = {}, {}
    for name, df in tables.items():
        metrics = column_rule_metrics(specs[name]) if name in specs else []
        observation = Observation(f"checks-{name}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [F.expr(m).alias(f"v{i}") for i, (_, _, m) in enumerate(metrics)]
        observed[name] = df.observe(observation, *exprs)
        observations[name] = (observation, metrics)
    write_run(observed, root, run_id)
    counts, rule_rows = {}, []
    for name, (observation, metrics) in observations.items():
        values = observation.get
        counts[name] = int(values["rows"])
        rule_rows += [(name, rule, col, int(values[f"v{i}"])) for i, (rule, col, _) in enumerate(metrics)]
    schemas = {name: df.schema for name, df in tables.items()}
    return run_id, read_run(spark, root, run_id, list(tables), schemas), counts, rule_rows


def checked_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    specs: Mapping[str, TableSpec] = SILVER,
    rules=("not_null", "domain", "unique", "foreign_key"),
) -> DataFrame:
    """Stage ``tables`` unpublished and report the chosen rules: per-column
    counts observed while writing, key and reference counts from the files."""
    _, staged, _, rule_rows = stage_checked(spark, tables, root, specs)
    present = {n: c for n, c in specs.items() if n in staged}
    frames = [spark.createDataFrame([r for r in rule_rows if r[1] in rules], RULE_ROW_SCHEMA)]
    if "unique" in rules:
        frames.append(check_unique(staged, present))
    if "foreign_key" in rules:
        frames.append(check_foreign_key(staged, present))
    return _union_all(frames)


def publish_validated(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    specs: Mapping[str, TableSpec] = SILVER,
    labels: Mapping[str, str] | None = None,
) -> tuple[DataFrame, str, bool]:
    """Stage, check and publish a candidate layer all-or-nothing.

    The candidate tables are written to a new run (not yet visible) while their
    row counts and per-column rules are observed in the same pass; the staged
    files are then checked for repeated keys and orphan references. Every rule
    of ``specs`` whose tables are all present is applied. The run is
    committed only when every count is zero. Returns the summary
    (``table_name, row_count, violations, published`` per table, named by
    ``labels`` when given), the run id and whether it was published.
    """
    present = {n: c for n, c in specs.items() if n in tables}
    run_id, staged, counts, rule_rows = stage_checked(spark, tables, root, present)
    violations = {name: 0 for name in tables}
    for name, _, _, n in rule_rows:
        violations[name] += n
    for row in key_rules_report(staged, present).groupBy("table_name").agg(F.sum("violations").alias("n")).collect():
        violations[row["table_name"]] += int(row["n"])
    ok = all(v == 0 for v in violations.values())
    if ok:
        commit_run(spark, root, run_id, list(tables))
    label = labels or {}
    rows = [(label.get(n, n), counts[n], violations[n], ok) for n in tables]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA), run_id, ok
