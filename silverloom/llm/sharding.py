"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Rows are numbered in the order of their ids and contents. A keyed permutation of
``0..rows-1`` sends each number to a position, from which shard and slot follow by
division. Anyone who knows the seed and the number of rows can compute where a row is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverloom.llm.words import mix
from silverloom.operators.keys import with_dense_id

ROUNDS = 6


def _feistel(x: np.ndarray, half: int, seed: int) -> np.ndarray:
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    left, right = x >> bits, x & mask
    for k in range(ROUNDS):
        key = np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        left, right = right, left ^ (mix(right + key) & mask)
    return (left << bits) | right


def permute(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """A permutation of ``0..rows-1``. Numbers that land outside walk on along their
    cycle until they are inside."""
    half = max(1, ((max(rows, 2) - 1).bit_length() + 1) // 2)
    out = _feistel(numbers.astype(np.uint64), half, seed)
    while (outside := out >= np.uint64(rows)).any():
        out[outside] = _feistel(out[outside], half, seed)
    return out.astype(np.int64)


def position(number: Column, rows: int, seed: int) -> Column:
    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, seed))

    return permuted(number)


def assign_shards(docs: DataFrame, shards: int, order_by: list[Column], seed: int = 17) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard;
    row counts differ by one at most. Rows that tie in ``order_by`` may swap places
    between runs, so it should end with a hash of all that tells rows apart."""
    numbered = with_dense_id(docs, order_by, "__number", id_type="long")
    rows = numbered.count()
    if not rows:
        return numbered.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long")).drop("__number")
    placed = numbered.withColumn("__place", position(F.col("__number") - 1, rows, seed))
    return (
        placed.withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / shards).cast("long"))
        .drop("__number", "__place")
    )
