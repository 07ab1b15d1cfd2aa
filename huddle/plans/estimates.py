"""Cheap estimates for dashboards: distinct counts, percentiles, heavy hitters,
and near-duplicate detection.

All of them run as mergeable per-task summaries (HyperLogLog++, quantile
summaries, partial counts, MinHash signatures), so memory per task is
bounded and no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.operators.pairs import item_pairs
from huddle.plans import marts as M


def approx_distinct_members_per_city(members: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per normalised city.

    ``rsd`` is the relative standard deviation; 0.01 keeps a 5% error bound at
    five standard deviations while each sketch stays a few kilobytes.
    """
    m = members.select(X.normalise_city("city").alias("city"), "member_id") \
        .where(F.col("city").isNotNull())
    return m.groupBy("city").agg(
        F.approx_count_distinct("member_id", rsd).cast("bigint").alias("approx_members"))


def approx_rsvp_percentiles_by_category(events: DataFrame, groups: DataFrame,
                                        venues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of maybe-RSVPs per category (values from the data).

    ``percentile_approx`` keeps a quantile summary per task whose rank error is
    at most n / ``accuracy``.
    """
    b = M.events_analytics(events, groups, venues).where(F.col("maybe_rsvp_count").isNotNull())
    return b.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("maybe_rsvp_count", [0.5, 0.9], accuracy).alias("p"),
    ).select("category_name", "n", F.col("p")[0].cast("bigint").alias("p50"),
             F.col("p")[1].cast("bigint").alias("p90"))


def heavy_hitter_topics(member_topics: DataFrame, share: float = 0.01) -> DataFrame:
    """Topics holding at least ``share`` of all interest rows, with their row count.

    One scan with partial counts per task (memory bounded by the distinct
    topics a task sees, spilling if needed); the total is a scalar subquery
    over the per-topic counts, so no second pass over the rows is needed.
    """
    counts = member_topics.where(F.col("topic_id").isNotNull()) \
        .groupBy("topic_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def shingle_sets(docs: DataFrame, text: str, words: int = 5) -> DataFrame:
    """Add ``shingles``: the distinct ``words``-word sequences of the lower-cased
    text split on white space (empty for shorter texts).

    Tokenising and n-gram building use Spark ML's JVM transformers, so no row
    leaves the JVM.
    """
    low = docs.withColumn("_low", F.lower(F.col(text)))
    tok = RegexTokenizer(inputCol="_low", outputCol="_words", pattern=r"\s+", gaps=True,
                         toLowercase=False, minTokenLength=1)
    ng = NGram(n=words, inputCol="_words", outputCol="_grams")
    out = ng.transform(tok.transform(low))
    return out.withColumn("shingles", F.array_distinct("_grams")).drop("_low", "_words", "_grams")


def minhash_signatures(shingled: DataFrame, doc: str, k: int) -> DataFrame:
    """``k`` MinHash values per document: the minimum over its shingles of ``k``
    seeded 64-bit hashes, as one grouped aggregation (partial minima per task)."""
    ex = shingled.select(doc, F.explode("shingles").alias("_s")) \
        .select(doc, F.xxhash64("_s").alias("_h"))
    return ex.groupBy(doc).agg(*[F.min(F.xxhash64("_h", F.lit(i))).alias(f"_m{i}")
                                 for i in range(k)])


def near_duplicate_group_descriptions(groups: DataFrame, threshold: float = 0.8,
                                      bands: int = 16, rows: int = 4) -> DataFrame:
    """Pairs of groups whose descriptions have shingle Jaccard >= ``threshold``.

    Candidates come from MinHash locality-sensitive hashing: ``bands`` bands
    of ``rows`` hash minima each; two descriptions are candidates when one
    band agrees, which happens with probability 1-(1-s^rows)^bands (about 1.0
    at s = 0.9 and 0.9998 at 0.8). Every candidate is then scored exactly on
    its shingle sets, so the reported similarity is exact and nothing under
    the threshold is reported. Bucket pairing uses the blocked pair operator,
    so a large cluster of clones is spread over many tasks.
    """
    d = groups.where(F.col("group_id").isNotNull() & F.col("description").isNotNull()) \
        .select("group_id", "description").distinct()
    d = shingle_sets(d, "description").where(F.size("shingles") > 0) \
        .select("group_id", "shingles",
                F.xxhash64(F.col("group_id"), F.col("description")).alias("doc"))
    sig = minhash_signatures(d, "doc", bands * rows)
    band_keys = F.array(*[F.struct(F.lit(b).alias("band"), F.xxhash64(
        *[F.col(f"_m{b * rows + r}") for r in range(rows)]).alias("key")) for b in range(bands)])
    buckets = sig.select("doc", F.explode(band_keys).alias("bk")) \
        .select("doc", F.col("bk.band").alias("band"), F.col("bk.key").alias("key"))
    cand = item_pairs(buckets, ["band", "key"], "doc").select("doc_1", "doc_2").distinct()
    a = d.select(F.col("doc").alias("doc_1"), F.col("group_id").alias("ga"),
                 F.col("shingles").alias("sa"))
    b = d.select(F.col("doc").alias("doc_2"), F.col("group_id").alias("gb"),
                 F.col("shingles").alias("sb"))
    # Shingles take many times the room of the stored text that Spark judges size by;
    # without the hints it would send all of them through its driver.
    scored = cand.join(a.hint("merge"), "doc_1").join(b.hint("merge"), "doc_2").where(F.col("ga") != F.col("gb")).select(
        F.least("ga", "gb").alias("g1"), F.greatest("ga", "gb").alias("g2"),
        (F.size(F.array_intersect("sa", "sb")).cast("double") /
         F.size(F.array_union("sa", "sb"))).alias("similarity"))
    return scored.groupBy("g1", "g2").agg(F.max("similarity").alias("similarity")) \
        .where(F.col("similarity") >= threshold)
