"""Mixing sources to target weights by weighted sampling without replacement.

A document's exponential key is ``-ln(u) / weight``, with ``u`` drawn from its own
contents, so that reruns agree. A source gives as many complete epochs as fit into its
target; the documents of lowest key fill the rest of its budget. Sizes are summed by
(source, range of keys) first, so no source needs to fit into one task.
A document without a size counts as empty; a missing source is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverloom.llm.components import stored

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3
#: Rows that one range of keys holds on average.
RANGE_ROWS = 2000
#: Sources whose figures, about a kilobyte each, are sent to every task. More sources than
#: these are joined by a shuffle.
SENT_SOURCES = 50_000
#: Quantiles of a source's keys, between which its ranges are spread evenly.
QUANTILES = 64


def n_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, " +"))).otherwise(0).cast("long")


def quality_weight(text: str = "text") -> Column:
    """1 for ordinary prose, down to a quarter where few characters are letters of
    words: digits, signs and markup lower it."""
    length = F.length(text)
    signs = length - F.length(F.translate(text, "0123456789#*$%&|<>{}[]=_~^@\\!", ""))
    share = F.when(length > 0, signs / length).otherwise(0.0)
    return F.greatest(F.lit(0.25), 1 - 3 * share)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """From rows (source, source_size): each source's ``target``. Sources in code point
    order, null last, weigh ``weights`` in turn and share the sum of all sizes; none
    gets over ``most`` times its size, and the excess goes to the others by weight.

    With sources ordered by size against weight, those before some place are at their
    ceiling, and the rest share what remains in proportion to their weights."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ratio = F.col("source_size") * most / F.col("weight")
    by_ratio = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    on = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.col("total") - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))) / F.sum("weight").over(on)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("total", F.sum("source_size").over(every))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= ratio, F.col("level"))).over(every))
        .select(
            "source",
            "source_size",
            F.least(F.col("source_size") * float(most), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"),
        )
    )


def in_ranges(rows: DataFrame, size: str, quality: str, tie: str) -> DataFrame:
    """``rows`` with their source's size and target, their key, and the range of keys that
    each falls into; a range holds about RANGE_ROWS rows of one source."""
    drawn = (F.pmod(F.xxhash64(tie, F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = rows.withColumn("__key", -F.log(drawn) / F.col(quality))
    totals = keyed.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        F.count(F.lit(1)).alias("__rows"),
        F.percentile_approx("__key", [k / QUANTILES for k in range(QUANTILES)], 100 * QUANTILES).alias("__cuts"),
    )
    totals = stored(totals, "sources")
    targets = source_targets(totals.select("source", "source_size"))
    sources = targets.alias("t").join(totals.alias("n"), F.expr("t.source <=> n.source")).select(
        F.col("t.source").alias("__source"), "t.source_size", "t.target", "__cuts",
        F.ceil(F.col("n.__rows") / (RANGE_ROWS * QUANTILES)).alias("__ranges"),
    )
    # Between two cuts keys are nearly even. Beyond the last one they thin out by half with
    # every step as long as the one before it, which halved them, too.
    sources = F.broadcast(sources) if totals.count() <= SENT_SOURCES else sources
    placed = keyed.join(sources, F.expr("source <=> __source"))
    placed = placed.withColumn("__cut", F.greatest(F.size(F.filter("__cuts", lambda c: c <= F.col("__key"))), F.lit(1)))
    low, high = F.get("__cuts", F.col("__cut") - 1), F.get("__cuts", F.col("__cut"))
    step = F.greatest(low - F.get("__cuts", F.col("__cut") - 2), F.lit(1e-9))
    thinned = 1 - F.pow(F.lit(0.5), (F.col("__key") - low) / step)
    within = F.when(high > low, (F.col("__key") - low) / (high - low)).when(high.isNull(), thinned).otherwise(0.0)
    within = F.least(F.floor(F.greatest(F.coalesce(within, F.lit(0.0)), F.lit(0.0)) * F.col("__ranges")), F.col("__ranges") - 1)
    return placed.withColumn("__part", F.col("__cut") * F.col("__ranges") + within)


def mix(rows: DataFrame, size: str = "size", quality: str = "quality", tie: str = "tie") -> DataFrame:
    """``rows`` has a ``source``, a size, a positive weight, and a 64-bit ``tie`` that
    tells documents apart. Adds ``source_size``, ``target`` and ``copies``: how often
    the mix takes the document."""
    rows = stored(rows, "sizes")  # texts are measured once, not for every total
    placed = in_ranges(rows, size, quality, tie)
    of_part = placed.groupBy("__source", "__part").agg(F.sum(size).alias("__sum"))
    earlier = Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = of_part.select(
        F.col("__source").alias("__s"), F.col("__part").alias("__p"), F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset")
    )
    inside = Window.partitionBy("__source", "__part").orderBy("__key", tie).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("__offset") + F.coalesce(F.sum(size).over(inside), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    rest = F.col("target") - F.col("__epochs") * F.col("source_size")
    return (
        placed.join(offsets, F.expr("__source <=> __s AND __part = __p"))
        .withColumn("__before", before)
        .withColumn("__epochs", epochs)
        .withColumn("copies", F.col("__epochs") + F.when(F.col("__before") + F.col(size) / 2 <= rest, 1).otherwise(0))
        .withColumn("copies", F.least(F.col("copies"), F.lit(MOST_EPOCHS)))
        .drop("__key", "__source", "__ranges", "__cuts", "__cut", "__part", "__s", "__p", "__offset", "__before", "__epochs")
    )
