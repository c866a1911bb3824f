"""Connected components of a graph given as edges, without gathering any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.sources.storage import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """From edges (a, b): each node's ``component``, the smallest node it reaches.

    Every round, a node's larger neighbours are tied to its smallest one, then the
    smaller ones likewise. Edges never grow in number, and only stars are left after
    about a logarithmic number of rounds."""
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").selectExpr("b AS a", "low AS b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        tied = large.join(lowest, "a").selectExpr("b AS a", "low AS b").where("a <> b").union(lowest)
        edges = stored(tied.distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.selectExpr("a AS node", "b AS component").union(edges.selectExpr("b", "b").distinct())
        before = state
