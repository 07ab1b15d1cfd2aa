"""Join time intervals that overlap within a key.

An interval is put into a bucket about as long as itself, so it touches two
buckets of its length at most, however long it is. A later interval looks for
those that are running when it starts: one bucket of each length. A busy
key is thereby spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The shortest bucket, how much longer each next length is, and the number of
#: lengths, in microseconds: from an hour to 120,000 years.
SHORTEST, GROWTH, LENGTHS = 3_600_000_000, 8, 11


def overlapping_pairs(intervals: DataFrame, key: str, item: str) -> DataFrame:
    """(key, first, second, overlap) for all pairs of different items of a key whose
    intervals overlap, each pair once.

    ``intervals`` holds one row for each ``item``, with ``start`` and ``end`` in
    microseconds, the end exclusive and after the start. ``first`` began no
    later than ``second``; ``overlap`` is in microseconds.
    """
    length = F.col("end") - F.col("start")
    level = sum((F.when(length > SHORTEST * GROWTH ** k, 1).otherwise(0) for k in range(LENGTHS - 1)), F.lit(0))
    width = F.element_at(F.array(*[F.lit(SHORTEST * GROWTH ** k) for k in range(LENGTHS)]), F.col("_level") + 1)
    placed = intervals.select(key, item, "start", "end", level.alias("_level"))

    def bucket(moment):
        return F.floor((moment - F.pmod(moment, width)) / width)

    running = placed.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("start")), bucket(F.col("end") - 1)))).select(
        key, "_level", "_bucket", F.col(item).alias("first"), F.col("start").alias("_start"), F.col("end").alias("_end"))
    # Only lengths that occur are looked up; there are LENGTHS at most.
    used = F.array_sort(F.collect_set("_level"))
    levels = [r["levels"] for r in placed.agg(used.alias("levels")).collect()][0]
    starting = placed.drop("_level").withColumn("_level", F.explode(F.lit(levels).cast("array<int>"))) \
        .withColumn("_bucket", bucket(F.col("start"))).withColumnRenamed(item, "second")
    earlier = (F.col("_start") < F.col("start")) | (F.col("_start") == F.col("start")) & (F.col("first") < F.col("second"))
    return running.join(starting, [key, "_level", "_bucket"]).where(earlier & (F.col("start") < F.col("_end"))).select(
        key, "first", "second", (F.least("end", "_end") - F.col("start")).alias("overlap"))
