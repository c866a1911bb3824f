"""Gapless surrogate keys in a total order, computed without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. The
numbering here stays distributed:

1. range-partition on the order and sort each partition, so partition ``p``
   holds a contiguous, sorted slice of the order;
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are the
   partition index and lower 33 bits the row's place inside the partition;
3. write the tagged rows once to the shared folder and read them back, because
   range bounds are sampled and a re-evaluation could cut the slices
   differently (the written rows also survive a lost executor);
4. count rows per partition slice -- one small row per slice -- and turn the
   counts into running offsets;
5. join the offsets back and add each row's place inside its slice.

The order must be total (no ties) for the ids to be independent of partitioning;
every caller orders by a unique key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverloom.functions.numeric import cast_strict
from silverloom.sources.storage import scratch_dir

_LOCAL_BITS = 33


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_dense_id(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_column: str,
    *,
    restart_by: Sequence[str] = (),
    num_partitions: int | None = None,
    id_type: str = "int",
    range_by: Sequence[str | Column] | None = None,
    after_partition: Callable[[DataFrame], DataFrame] | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Append ``id_column`` = 1..N following ``order_by`` (ascending unless a
    column says otherwise).

    With ``restart_by`` (a few groups, such as the six dimensions), numbering
    restarts at 1 for each value of those columns, which then lead the order.

    ``range_by`` (a leading part of the order) and ``after_partition`` let a
    caller range-partition parent rows and derive the numbered rows inside each
    partition, e.g. partition records by file position and only then explode
    their lists: the sampling pass of the range partitioner then sees the cheap
    parent rows, and the derivation runs once. ``after_partition`` must keep
    rows in their partition (projections, filters, explodes), never repartition.

    The tagged rows are written once as parquet to ``stage_dir`` (default: a new
    folder in the session's shared checkpoint folder) and read back, which cuts
    the lineage; the per-slice counts then read only the two tag columns.
    """
    group = list(restart_by)
    order = [F.col(c).asc() for c in group] + _order_columns(order_by)
    # With ``range_by`` the partitions follow that prefix of the order alone; each
    # restart group is then contiguous inside a partition (it leads the local
    # sort) and in partition order across partitions, which is all the offsets need.
    bounds = _order_columns(range_by) if range_by else order
    ranged = (
        df.repartitionByRange(num_partitions, *bounds)
        if num_partitions
        else df.repartitionByRange(*bounds)
    )
    if after_partition is not None:
        ranged = after_partition(ranged)
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("__seq", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__seq"), _LOCAL_BITS))
    )
    # Materialise the tags once: the range bounds are sampled, so a second
    # evaluation could cut the partitions differently.
    path = stage_dir or scratch_dir(df.sparkSession, "ids")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)

    # One row per (group, partition) slice: its size and its first tag.
    slices = tagged.groupBy(*group, "__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__start")
    )
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = slices.select(
        *group, "__part", "__start", (F.sum("__n").over(before) - F.col("__n")).alias("__offset")
    )
    # At most one row per partition and group, and callers have few groups, so the
    # numbered rows are not shuffled again.
    offsets = F.broadcast(offsets)
    ident = F.col("__offset") + (F.col("__seq") - F.col("__start")) + F.lit(1)
    return (
        tagged.join(offsets, [*group, "__part"], "inner")
        .withColumn(id_column, cast_strict(ident, id_type, id_column) if id_type == "int" else ident.cast(id_type))
        .drop("__seq", "__part", "__start", "__offset")
    )
