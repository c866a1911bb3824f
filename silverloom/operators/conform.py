"""Conforming frames to a published table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.schema import TableSpec


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each spec column that is absent from ``df`` with its declared
    default (NULL when it has none). Present columns keep their values, NULLs
    included: a default never replaces an explicit NULL."""
    present = set(df.columns)
    missing = {
        f.name: F.lit(spec.defaults.get(f.name)).cast(f.dataType)
        for f in spec.schema.fields
        if f.name not in present
    }
    return df.withColumns(missing) if missing else df


def in_spec_order(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns in the spec's order, by name, with the types and values they have."""
    return apply_defaults(df, spec).select(*spec.schema.fieldNames())


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns in the spec's order and types, matched by name.

    Defaults fill absent columns. A value that does not fit its published type
    fails the job; the domain check refuses such values before they are published.
    """
    return apply_defaults(df, spec).to(spec.schema)
