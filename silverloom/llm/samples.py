"""Bounded samples of labelled texts, for fitting classifiers on the driver.

Only narrow rows (ids, text hashes and sizes) are joined and shuffled. The texts of the
chosen rows alone, at most FIT_ROWS a class, are then fetched.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Different labelled texts of each class, at most.
FIT_ROWS = 2000
#: Bytes of text in one class's sample, at most.
FIT_BYTES = 24 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: Column | None = None) -> pd.DataFrame:
    """The ``text`` and ``label`` (0 or 1) of at most FIT_ROWS different texts of each
    class, chosen by their hash whatever the order of rows or the number of copies. A
    text that would pass FIT_BYTES is left out and the next ones are tried.

    ``labels`` has ``doc_id`` and the column ``label``; where labels repeat the higher one
    counts, and ``rows`` chooses among them. Rows without an id or a label are left out.
    A text that occurs under both labels stands in both classes."""
    chosen = labels if rows is None else labels.where(rows)
    known = chosen.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("order"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    narrow = (
        sizes.where(F.col("size") <= FIT_BYTES)
        .hint("merge")
        .join(known, "doc_id")
        .groupBy("label", "order")
        .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"))
        .persist()
    )
    try:
        picked = [row for value in (0, 1) for row in _first_texts(narrow.where(F.col("label") == value))]
    finally:
        narrow.unpersist()
    wanted = docs.sparkSession.createDataFrame(picked, "doc_id long, order long, label int")
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(wanted), "doc_id")
        .where(F.xxhash64("text") == F.col("order"))
        .select("label", "order", "text")
        .toPandas()
    )
    return texts.drop_duplicates(["label", "order"]).sort_values(["label", "order"], ignore_index=True)[["text", "label"]]


def _first_texts(rows: DataFrame) -> list[tuple[int, int, int]]:
    """Ids, hashes and labels of the first texts by hash that fit both bounds."""
    found = rows.count()
    if found > 2 * FIT_ROWS:
        # Hashes are even, so about twice the rows needed lie below this one; the driver
        # then gets no more from many partitions than from one.
        rows = rows.where(F.col("order") < int(-(1 << 63) + (1 << 64) * (2 * FIT_ROWS / found)))
    picked, total = [], 0
    for row in rows.orderBy("order").limit(FIT_ROWS).collect():
        if total + row["size"] <= FIT_BYTES:
            picked.append((row["doc_id"], row["order"], row["label"]))
            total += row["size"]
    return picked
