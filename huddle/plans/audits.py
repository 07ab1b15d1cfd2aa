"""Checks of the raw layer: per-table profiles and orphaned references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.plans.reports import row_fingerprint

# The natural key of each raw table.
PROFILE_KEYS: dict[str, list[str]] = {
    "categories_raw": ["category_id"],
    "cities_raw": ["city_id"],
    "topics_raw": ["topic_id"],
    "groups_raw": ["group_id"],
    "venues_raw": ["venue_id"],
    "events_raw": ["event_id"],
    "members_raw": ["member_id", "group_id"],
    "groups_topics_raw": ["group_id", "topic_id"],
    "members_topics_raw": ["member_id", "topic_id"],
}


def profile(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """rows, NULL-key rows, distinct keys, repeated rows and conflicting keys.

    Whole rows are reduced to a 160-bit fingerprint of their values and of
    which columns are NULL before they are counted, so the shuffle moves a few
    bytes per row instead of the row (long descriptions included).
    """
    fp = row_fingerprint(df)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # Distinct full rows per key: NULLs compare equal in grouping.
    per_row = df.select(*keys, fp.alias("fp")).groupBy(*keys, "fp").agg(
        F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.select(
        F.sum("rows").alias("rows"),
        F.sum(F.when(any_null, F.col("rows")).otherwise(0)).alias("null_key_rows"),
        F.count(F.when(~any_null, 1)).alias("distinct_keys"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count(F.when(~any_null & (F.col("distinct_rows") > 1), 1)).alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
                 "rows", "null_key_rows", "distinct_keys", "repeated_rows", "conflicting_keys")])


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [profile(df, name, PROFILE_KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Child column -> parent table and column, as the marts' joins use them.
REFERENCES = [
    ("events_raw", "group_id", "groups_raw", "group_id"),
    ("events_raw", "venue_id", "venues_raw", "venue_id"),
    ("members_raw", "group_id", "groups_raw", "group_id"),
    ("groups_topics_raw", "group_id", "groups_raw", "group_id"),
    ("groups_topics_raw", "topic_id", "topics_raw", "topic_id"),
    ("members_topics_raw", "topic_id", "topics_raw", "topic_id"),
]


def orphan_reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relationship: child rows, NULL references, orphan rows and ids.

    Children are first counted per reference value, so the anti join against
    the parent keys moves one row per distinct reference.
    """
    parts = []
    for child, col, parent, pcol in REFERENCES:
        refs = tables[child].groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        keys = tables[parent].where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("ref")) \
            .distinct()
        orphans = refs.where(F.col("ref").isNotNull()).join(keys, "ref", "left_anti")
        orphan_rows = orphans.agg(F.sum("n")).scalar()
        orphan_ids = orphans.agg(F.count(F.lit(1))).scalar()
        tot = refs.agg(F.sum("n").alias("child_rows"),
                       F.sum(F.when(F.col("ref").isNull(), F.col("n"))).alias("null_refs"))
        rel = f"{child}.{col}->{parent}"
        parts.append(tot.select(
            "*", orphan_rows.alias("orphan_rows"), orphan_ids.alias("orphan_ids")).select(
            F.lit(rel).alias("relationship"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
                "child_rows", "null_refs", "orphan_rows", "orphan_ids")]))
    return reduce(DataFrame.unionByName, parts)
