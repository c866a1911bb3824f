"""Data-quality checks of a silver layer, driven by the table specs.

Each check returns rows ``(table_name, rule, columns, violations)`` with one row
per rule, zero counts included, so the row set depends only on the specs.

* not_null -- NULLs in a required column;
* unique -- key values held by more than one row (rows with a NULL key skipped);
* foreign_key -- non-NULL references that match no parent value;
* domain -- values that do not fit the published type (16-bit, 32-bit, or more
  than 255 characters).

The per-column rules of one table are computed in a single aggregation pass.
All key rules share one aggregation and all references one anti-join; values
are counted per key first, so a hot key is combined map-side before anything
is shuffled. Expressions are written as SQL text so that building the plan for
dozens of rules takes a handful of calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverloom.schema import INT16, INT32, SILVER, VARCHAR255, TableSpec

NOT_NULL = "not_null"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
DOMAIN = "domain"

REPORT_COLUMNS = ("table_name", "rule", "columns", "violations")

_RANGES = {INT16: (-(2**15), 2**15 - 1), INT32: (-(2**31), 2**31 - 1)}
MAX_NAME_CHARS = 255


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _s(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _domain_violation(column: str, kind: str) -> str:
    c = _q(column)
    if kind in _RANGES:
        lo, hi = _RANGES[kind]
        return f"{c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})"
    if kind == VARCHAR255:
        return f"char_length({c}) > {MAX_NAME_CHARS}"
    raise ValueError(f"unknown domain {kind}")


def _column_rules(spec: TableSpec, rules) -> list[tuple[str, str, str]]:
    out = []
    if NOT_NULL in rules:
        out += [(NOT_NULL, c, f"{_q(c)} IS NULL") for c in spec.required]
    if DOMAIN in rules:
        out += [(DOMAIN, c, _domain_violation(c, kind)) for c, kind in spec.domains]
    return out


def column_rule_metrics(spec: TableSpec, rules=(NOT_NULL, DOMAIN)) -> list[tuple[str, str, str]]:
    """``(rule, column, metric SQL)`` for the per-column rules of a table, as
    aggregate expressions that can be observed while the table is written."""
    return [(rule, col, f"count_if({cond})") for rule, col, cond in _column_rules(spec, rules)]


def key_rules_report(tables: Mapping[str, DataFrame], specs=SILVER, names=None) -> DataFrame:
    """The uniqueness and reference rules only."""
    frames = [check_unique(tables, specs, names), check_foreign_key(tables, specs, names)]
    return _union(frames)


def column_rule_counts(
    df: DataFrame, spec: TableSpec, rules=(NOT_NULL, DOMAIN), table_name: str | None = None
) -> DataFrame | None:
    """Not-null and domain counts of one table in one pass over it."""
    checks = _column_rules(spec, rules)
    if not checks:
        return None
    name = table_name or spec.name
    counts = df.selectExpr(*[f"count_if({cond}) AS __v{i}" for i, (_, _, cond) in enumerate(checks)])
    rows = ", ".join(
        f"struct({_s(name)} AS table_name, {_s(rule)} AS rule, {_s(col)} AS columns, "
        f"CAST(__v{i} AS BIGINT) AS violations)"
        for i, (rule, col, _) in enumerate(checks)
    )
    return counts.selectExpr(f"inline(array({rows}))")


def broken_rules(spec: TableSpec, present: Collection[str]) -> Column:
    """The not-null and domain rules that a row of the table breaks, as an array of
    (table_name, rule, columns) with a NULL for each rule that holds; rules on columns
    that aren't ``present`` are left out."""
    checks = [check for check in _column_rules(spec, (NOT_NULL, DOMAIN)) if check[1] in present]
    broken = ", ".join(
        f"CASE WHEN {cond} THEN struct({_s(spec.name)} AS table_name, {_s(rule)} AS rule, {_s(col)} AS columns) END"
        for rule, col, cond in checks
    )
    return F.expr(f"array({broken})")


def _union(frames: list[DataFrame]) -> DataFrame:
    """Union by name as a balanced tree."""
    level = [f for f in frames if f is not None]
    while len(level) > 1:
        level = [
            level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
            for i in range(0, len(level), 2)
        ]
    return level[0]


def _specs_for(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]):
    return [(n, specs[n]) for n in specs if n in tables]


def _label(name: str, names: Mapping[str, str] | None) -> str:
    return names.get(name, name) if names else name


def check_not_null(tables, specs=SILVER, names: Mapping[str, str] | None = None) -> DataFrame:
    return _union(
        [column_rule_counts(tables[n], c, (NOT_NULL,), _label(n, names)) for n, c in _specs_for(tables, specs)]
    )


def check_domain(tables, specs=SILVER, names=None) -> DataFrame:
    return _union(
        [column_rule_counts(tables[n], c, (DOMAIN,), _label(n, names)) for n, c in _specs_for(tables, specs)]
    )


def _with_all_rules(spark, rules: list[tuple[str, str]], counts: DataFrame, rule: str) -> DataFrame:
    """One row per rule, zero when ``counts`` has none for it."""
    listed = spark.createDataFrame(rules, "table_name string, columns string")
    return listed.join(counts, ["table_name", "columns"], "left").selectExpr(
        "table_name", f"{_s(rule)} AS rule", "columns", "CAST(coalesce(violations, 0) AS BIGINT) AS violations"
    )


def _not_null_sql(cols) -> str:
    return " AND ".join(f"{_q(c)} IS NOT NULL" for c in cols)


def check_unique(tables, specs=SILVER, names=None) -> DataFrame:
    """Repeated key values of every key, in one aggregation over all keys.

    Keys are integer ids; each key row carries its rule and up to two key
    columns, so all keys share one shuffle, combined map-side per value.
    """
    rules, frames = [], []
    for n, c in _specs_for(tables, specs):
        for key in c.keys:
            label, cols = _label(n, names), ",".join(key)
            rules.append((label, cols))
            second = f"CAST({_q(key[1])} AS BIGINT)" if len(key) > 1 else "CAST(NULL AS BIGINT)"
            frames.append(
                tables[n]
                .where(_not_null_sql(key))
                .selectExpr(
                    f"{_s(label)} AS table_name",
                    f"{_s(cols)} AS columns",
                    f"CAST({_q(key[0])} AS BIGINT) AS __k1",
                    f"{second} AS __k2",
                )
            )
    repeated = (
        _union(frames)
        .groupBy("table_name", "columns", "__k1", "__k2")
        .count()
        .where("count > 1")
        .groupBy("table_name", "columns")
        .count()
        .withColumnRenamed("count", "violations")
    )
    return _with_all_rules(frames[0].sparkSession, rules, repeated, UNIQUE)


def check_foreign_key(tables, specs=SILVER, names=None) -> DataFrame | None:
    """Orphan references of every foreign key, with one anti-join for all.

    References are counted per (rule, value) first, so a value referenced by
    many rows (one studio, one tag) is a single row before the join.
    """
    rules, refs, parents = [], [], {}
    for n, c in _specs_for(tables, specs):
        for fk in c.foreign_keys:
            if fk.parent not in tables:
                continue
            label = _label(n, names)
            parent = f"{fk.parent}.{fk.parent_column}"
            rules.append((label, fk.column))
            refs.append(
                tables[n]
                .where(f"{_q(fk.column)} IS NOT NULL")
                .selectExpr(
                    f"{_s(label)} AS table_name",
                    f"{_s(fk.column)} AS columns",
                    f"{_s(parent)} AS __parent",
                    f"CAST({_q(fk.column)} AS BIGINT) AS __k",
                )
            )
            if parent not in parents:
                parents[parent] = tables[fk.parent].selectExpr(
                    f"{_s(parent)} AS __parent", f"CAST({_q(fk.parent_column)} AS BIGINT) AS __k"
                )
    if not refs:
        return None
    counted = _union(refs).groupBy("table_name", "columns", "__parent", "__k").count()
    orphans = (
        counted.join(_union(list(parents.values())), ["__parent", "__k"], "left_anti")
        .groupBy("table_name", "columns")
        .sum("count")
        .withColumnRenamed("sum(count)", "violations")
    )
    return _with_all_rules(refs[0].sparkSession, rules, orphans, FOREIGN_KEY)


def quality_report(tables: Mapping[str, DataFrame], specs=SILVER, names=None) -> DataFrame:
    """Every rule of every table present: not-null and domain counts in one pass
    per table, then uniqueness and references."""
    frames = [
        column_rule_counts(tables[n], c, (NOT_NULL, DOMAIN), _label(n, names))
        for n, c in _specs_for(tables, specs)
    ]
    frames.append(check_unique(tables, specs, names))
    frames.append(check_foreign_key(tables, specs, names))
    return _union(frames)
