"""Global positions without gathering all rows in one task.

``row_number()`` over a window with no partition moves every row to a single
task. Here rows are range-partitioned on the sort order and sorted inside each
range; ``monotonically_increasing_id`` then numbers them per range (range
index in the upper bits, position in the lower ones) without another
shuffle, and each position is shifted by the number of rows in the ranges
before it. Only the per-range counts (one row per range) meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "position",
                      ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order)."""
    s = _ranged(df, order, ranges)
    counts = s.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n"))
                            .alias("_off"))
    # ``ranges`` rows at most: a broadcast with a proven size bound.
    return s.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_off") + F.col("_r")).cast("int")).drop("_range", "_r", "_off")


def _ranged(df: DataFrame, order: Sequence[Column], ranges: int | None) -> DataFrame:
    """Range-partition and sort ``df``; add ``_range`` and 1-based ``_r`` within it.

    Range borders are sampled anew each time a plan runs, so the placed rows are
    written to the checkpoint folder: every use then sees the same ranges.
    """
    n = ranges or df.sparkSession.sparkContext.defaultParallelism
    s = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_mid", F.monotonically_increasing_id())
    return s.withColumn("_range", F.shiftright("_mid", 33)) \
        .withColumn("_r", F.col("_mid") - F.shiftleft(F.col("_range"), 33) + 1).drop("_mid").checkpoint()


def global_rank(df: DataFrame, by: str, name: str = "rank", descending: bool = True,
                ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly better ``by`` (ties share)."""
    o = F.col(by).desc() if descending else F.col(by).asc()
    values = df.groupBy(by).agg(F.count(F.lit(1)).alias("_k"))
    pos = global_row_number(values, [o], "_pos", ranges)
    # Rows before a value = sum of the counts of the better values.
    better = pos.select(by, "_k", "_pos")
    cum = global_cumsum(better, "_pos", "_k", "_before")
    return df.join(cum.select(by, (F.col("_before") + 1).cast("int").alias(name)), by)


def global_cumsum(df: DataFrame, pos: str, value: str, name: str,
                  ranges: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows with a smaller ``pos``."""
    s = _ranged(df, [F.col(pos)], ranges)
    # Running sum inside a range: a window over the range's own rows only.
    w = Window.partitionBy("_range").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_in", F.coalesce(F.sum(value).over(w), F.lit(0)))
    tot = s.groupBy("_range").agg(F.sum(value).alias("_t"))
    offsets = tot.select("_range", (F.sum("_t").over(Window.orderBy("_range")) - F.col("_t"))
                         .alias("_off"))
    return s.join(F.broadcast(offsets), "_range").withColumn(
        name, F.col("_off") + F.col("_in")).drop("_range", "_r", "_in", "_off")
