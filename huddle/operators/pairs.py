"""Pairs of items that share a bag, without letting one bag sink a task.

Counting how often two items occur together (groups sharing members, topics
sharing groups, near-duplicate candidates sharing a hash bucket) is a self
join on the bag. A bag with ``k`` items yields ``k*(k-1)/2`` pairs; done as a
plain join, all of them are produced by the one task that receives the bag.

Here every bag is cut into ``b = ceil(k / block_items)`` blocks by a hash of
the item, and each row is sent to the ``b`` block pairs it takes part in. The
join key becomes (bag, block i, block j), so a large bag is spread over about
``b*b/2`` tasks of at most ``block_items**2`` pairs each, while a small bag
(``b = 1``) is exactly the plain self join. Every unordered pair is produced
exactly once. The pair output itself is the result the caller asked for;
callers aggregate it straight away, with partial aggregation in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(df: DataFrame, bag: str | list[str], item: str, block_items: int = 1000,
               item_types_match: bool = True) -> DataFrame:
    """Distinct (bag..., item_1, item_2) with item_1 < item_2 for items of one bag.

    ``df`` holds (bag, item) rows; repeats and NULLs are dropped first.
    """
    bags = [bag] if isinstance(bag, str) else list(bag)
    cond = F.col(item).isNotNull()
    for b in bags:
        cond = cond & F.col(b).isNotNull()
    d = df.select(*bags, item).where(cond).distinct()
    sizes = d.groupBy(*bags).agg(F.count(F.lit(1)).alias("_k"))
    d = d.join(sizes, bags).withColumn(
        "_nb", F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(block_items))).cast("int"))
    d = d.withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_nb")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    # As the left side a row joins block pairs (its block, other >= it);
    # as the right side, pairs (other <= its block, its block).
    left = d.select(*bags, F.col(item).alias("_i1"), F.col("_blk").alias("_b1"),
                    others.alias("_b2")).where(F.col("_b1") <= F.col("_b2"))
    right = d.select(*bags, F.col(item).alias("_i2"), others.alias("_b1"),
                     F.col("_blk").alias("_b2")).where(F.col("_b1") <= F.col("_b2"))
    j = left.join(right, bags + ["_b1", "_b2"])
    j = j.where((F.col("_b1") < F.col("_b2")) | (F.col("_i1") < F.col("_i2")))
    return j.select(*bags,
                    F.least("_i1", "_i2").alias(f"{item}_1"),
                    F.greatest("_i1", "_i2").alias(f"{item}_2"))


def co_occurrence_counts(df: DataFrame, bag: str, item: str, min_count: int = 1,
                         block_items: int = 1000) -> DataFrame:
    """(item_1, item_2, n): the number of bags holding both items, n >= min_count."""
    p = item_pairs(df, bag, item, block_items)
    c = p.groupBy(f"{item}_1", f"{item}_2").agg(F.count(F.lit(1)).alias("n"))
    return c.where(F.col("n") >= min_count) if min_count > 1 else c


def salted_join(big: DataFrame, small: DataFrame, key: str | list[str], spread: str,
                hot_share: float = 0.001) -> DataFrame:
    """Inner join on ``key`` (one or more columns) that splits hot keys over many tasks.

    A key holding at least ``hot_share`` of ``big``'s rows is hot. There are
    at most 1/``hot_share`` hot keys, so their list is broadcast with a proven
    size bound. Rows of ``big`` with a hot key are spread over
    ``ceil(rows / (hot_share * total))`` salts by a
    hash of ``spread``; the matching rows of ``small`` are copied once per
    salt. Each task then joins a bounded slice of the hot key, whatever share
    of the data it holds; other keys join as usual with salt 0.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.where(F.col("_n") >= F.lit(hot_share) * total).select(
        *keys, F.ceil(F.col("_n") / (F.lit(hot_share) * total)).cast("int").alias("_salts"))
    hot = F.broadcast(hot)
    b = big.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNotNull(),
                        F.pmod(F.xxhash64(F.col(spread)), F.col("_salts")).cast("int"))
        .otherwise(F.lit(0))).drop("_salts")
    s = small.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))) \
        .drop("_salts")
    return b.join(s, keys + ["_salt"]).drop("_salt")
