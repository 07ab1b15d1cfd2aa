"""Reports over the raw tables for dashboards and planning.

Each report is a plain aggregation plan. Distinct counts are computed as two
grouped aggregations (distinct pairs first, then counts), which Spark runs
with partial aggregation on both levels, so a city or group holding a large
share of the rows is combined inside each task before anything is shuffled.
Top-k per group filters ``row_number() <= k``, which Spark turns into a
partial group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.operators.dedup import dedup, dedup_latest
from huddle.operators.ranking import global_rank
from huddle.plans import marts as M


def city_activity_ranking(members: DataFrame) -> DataFrame:
    """Member cities by distinct members, memberships and groups; ties share a rank."""
    m = members.where(F.col("member_id").isNotNull()).select(
        X.normalise_city("city").alias("city"), "member_id", "group_id"
    ).where(F.col("city").isNotNull())
    per_pair = m.distinct()
    per_city = per_pair.groupBy("city").agg(
        F.count_distinct("member_id").alias("members"),
        F.count(F.when(F.col("group_id").isNotNull(), 1)).alias("memberships"),
        F.count_distinct("group_id").alias("groups"),
    )
    # Ranked without gathering the cities in one task: positions come from a
    # range-partitioned sort of the distinct member counts.
    return global_rank(per_city, "members", "activity_rank").select(
        "city", "members", "memberships", "groups", "activity_rank")


BIO_BANDS = [(0, 0, "0"), (1, 49, "1-49"), (50, 199, "50-199"), (200, 999, "200-999"),
             (1000, None, "1000+")]


def bio_length_vs_groups(members: DataFrame) -> DataFrame:
    """Average groups per member by the length band of the member's longest bio."""
    per_member = members.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.max(F.coalesce(F.length(X.trim_spaces("bio")), F.lit(0))).alias("bio_chars"),
        F.count_distinct("group_id").alias("groups"),
    )
    band = None
    for lo, hi, label in BIO_BANDS:
        cond = F.col("bio_chars") >= lo if hi is None else F.col("bio_chars").between(lo, hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return per_member.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("groups").cast("double")).alias("avg_groups"),
        F.avg(F.when(F.col("groups") >= 2, 1.0).otherwise(0.0)).alias("share_multi_group"),
    )


def category_event_summary(events: DataFrame, groups: DataFrame, venues: DataFrame) -> DataFrame:
    """Per group category: events, premium events, potential revenue (exact) and
    mean engagement rate, over the event analytics batch."""
    b = M.events_analytics(events, groups, venues)
    return b.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_premium_event"), 1)).alias("premium_events"),
        F.sum("estimated_potential_revenue").cast("decimal(20,2)").alias("potential_revenue"),
        F.avg(F.col("group_engagement_rate").cast("double")).alias("avg_engagement_rate"),
    )


def topic_popularity_members(interests: DataFrame, topics: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` topics with most distinct interested members."""
    counts = (interests.where(F.col("member_id").isNotNull() & F.col("topic_id").isNotNull())
              .select("topic_id", "member_id").distinct()
              .groupBy("topic_id").agg(F.count(F.lit(1)).alias("members")))
    names = topics.where(F.col("topic_id").isNotNull()).groupBy("topic_id").agg(
        F.min("topic_name").alias("topic_name"))
    j = counts.join(names, "topic_id")
    # Global top-k: Spark plans orderBy + limit as TakeOrderedAndProject, a
    # per-partition top-k merged on one task, never a full sort.
    top = j.orderBy(F.col("members").desc(), F.col("topic_id").asc()).limit(k)
    return top.select(
        "topic_id", "topic_name", "members",
        F.row_number().over(Window.orderBy(F.col("members").desc(), F.col("topic_id")))
        .cast("int").alias("position"))


def group_sizes(groups: DataFrame) -> DataFrame:
    """Per non-NULL group_id, the largest ``members`` over its rows (NULL if none)."""
    return groups.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.max("members").alias("size"))


def topic_popularity_groups(links: DataFrame, groups: DataFrame, topics: DataFrame) -> DataFrame:
    pairs = M.topics_bridge(links, groups, topics).select("topic_id", "group_id")
    sizes = group_sizes(groups)
    cities = (groups.where(F.col("group_id").isNotNull())
              .select("group_id", X.normalise_city("city").alias("ncity"))
              .where(F.col("ncity").isNotNull()).distinct())
    tg = pairs.join(sizes, "group_id", "left").groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.coalesce("size", F.lit(0))).cast("bigint").alias("total_members"))
    tc = pairs.join(cities, "group_id").select("topic_id", "ncity").distinct() \
        .groupBy("topic_id").agg(F.count(F.lit(1)).alias("cities"))
    return tg.join(tc, "topic_id", "left").select(
        "topic_id", "groups", "total_members",
        F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"))


def top_groups_per_city(groups: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest groups (largest ``members`` over their rows) in each
    normalised city; a group listed under several spellings counts in each city."""
    g = groups.where(F.col("group_id").isNotNull())
    sizes = g.where(F.col("members").isNotNull()).groupBy("group_id").agg(
        F.max("members").alias("size"))
    cities = g.select("group_id", X.normalise_city("city").alias("city")) \
        .where(F.col("city").isNotNull()).distinct()
    j = cities.join(sizes, "group_id")
    w = Window.partitionBy("city").orderBy(F.col("size").desc(), F.col("group_id"))
    return (j.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("city", "position", "group_id", F.col("size").cast("bigint")))


def latest_event_rows(events: DataFrame) -> DataFrame:
    """Per non-NULL event_id, the row with the latest ``updated`` (NULL lowest),
    then the largest maybe_rsvp_count (NULL lowest)."""
    e = events.where(F.col("event_id").isNotNull())
    return dedup(e, ["event_id"], [F.col("updated").desc_nulls_last(),
                                   F.col("maybe_rsvp_count").desc_nulls_last()])


def monthly_events_by_category(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Events and maybe-RSVPs per calendar month and category, from each
    event's newest version, for trend charts."""
    e = events.where(F.col("event_id").isNotNull()).select(
        "event_id", "updated", "maybe_rsvp_count", "event_time", "group_id")
    latest = dedup(e, ["event_id"], [F.col("updated").desc_nulls_last(),
                                     F.col("maybe_rsvp_count").desc_nulls_last()])
    latest = latest.where(F.col("event_time").isNotNull())
    cats = groups.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.min("category_name").alias("category_name"))
    j = latest.join(cats, "group_id")
    return j.groupBy(F.trunc(F.to_date("event_time"), "month").alias("month"),
                     "category_name").agg(
        F.count_distinct("event_id").alias("events"),
        F.sum(F.coalesce("maybe_rsvp_count", F.lit(0))).cast("bigint").alias("maybe_rsvps"))


def member_group_count_histogram(members: DataFrame) -> DataFrame:
    """How many members belong to 0, 1, 2, ... distinct groups."""
    per_member = members.where(F.col("member_id").isNotNull()).select(
        "member_id", "group_id").distinct().groupBy("member_id").agg(
        F.count("group_id").alias("n_groups"))
    return per_member.groupBy(F.col("n_groups").cast("bigint").alias("n_groups")).agg(
        F.count(F.lit(1)).alias("members"))


def organizer_portfolio(groups: DataFrame) -> DataFrame:
    """Per organizer: groups run, their combined size and the categories covered."""
    g = groups.where(F.col("group_id").isNotNull())
    sizes = group_sizes(groups)
    runs = g.where(F.col("organizer_member_id").isNotNull())
    per_org_group = runs.select("organizer_member_id", "group_id").distinct() \
        .join(sizes, "group_id", "left")
    a = per_org_group.groupBy("organizer_member_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.coalesce("size", F.lit(0))).cast("bigint").alias("total_members"))
    c = runs.where(F.col("category_id").isNotNull()).select(
        "organizer_member_id", "category_id").distinct().groupBy("organizer_member_id").agg(
        F.count(F.lit(1)).alias("categories"))
    return a.join(c, "organizer_member_id", "left").select(
        "organizer_member_id", "groups", "total_members",
        F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"))


def stale_event_copies(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Events whose copied group name matches none of the group's stored names."""
    e = events.where(F.col("event_id").isNotNull() & F.col("group_id").isNotNull()).select(
        "event_id", "group_id", F.col("group_name").alias("copied_name")).distinct()
    known = groups.where(F.col("group_id").isNotNull()).select("group_id").distinct()
    names = groups.where(F.col("group_id").isNotNull() & F.col("group_name").isNotNull()) \
        .select("group_id", F.col("group_name").alias("copied_name")).distinct()
    matched = e.join(known, "group_id", "left_semi")
    # A NULL copy never equals a name, so the anti join keeps it.
    return matched.join(names, ["group_id", "copied_name"], "left_anti").select(
        "event_id", "group_id", "copied_name")


def city_name_variants(members: DataFrame, groups: DataFrame, venues: DataFrame) -> DataFrame:
    """Per normalised city: distinct raw spellings, raw rows and the tables it
    appears in, to plan name normalisation."""
    def spellings(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("city").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(source).alias("source"), "city", "rows")
    u = spellings(members, "members").unionByName(spellings(groups, "groups")) \
        .unionByName(spellings(venues, "venues"))
    u = u.select("source", "city", "rows", X.normalise_city("city").alias("normalised")) \
        .where(F.col("normalised").isNotNull())
    return u.groupBy("normalised").agg(
        F.count_distinct("city").alias("spellings"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("source").cast("int").alias("sources"))


def row_fingerprint(df: DataFrame):
    """A 160-bit fingerprint of a whole row: its values and which are NULL.

    Counting distinct fingerprints instead of distinct rows shuffles a few
    bytes per row instead of the row, long descriptions included.
    """
    cols = [F.col(c) for c in df.columns]
    mask = F.array(*[c.isNull() for c in cols])
    return F.struct(F.xxhash64(mask, *cols).alias("a"), F.hash(mask, *cols).alias("b"),
                    F.xxhash64(F.lit(1), mask, *cols).alias("c"))


def latest_event_version(events: DataFrame) -> DataFrame:
    """Each event's newest row by update time (then most maybe-RSVPs) and the
    number of distinct versions received for it."""
    e = events.where(F.col("event_id").isNotNull())
    versions = e.select("event_id", row_fingerprint(e).alias("fp")).distinct() \
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("versions"))
    latest = latest_event_rows(e.select("event_id", "updated", "maybe_rsvp_count",
                                        "event_status"))
    return latest.join(versions, "event_id").select(
        "event_id", "updated", "maybe_rsvp_count", "event_status", "versions")


def member_retention_cohorts(members: DataFrame) -> DataFrame:
    """Members by the month they first joined, and how many of them were last seen at
    least 30, 90 and 365 days after that day, over all their memberships."""
    seen = members.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.to_date(F.min("joined")).alias("first"), F.to_date(F.max("visited")).alias("last")).where(F.col("first").isNotNull())
    days = F.datediff("last", "first")
    return seen.groupBy(F.trunc("first", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("members"), *[F.count_if(days >= n).alias(f"kept_{n}") for n in (30, 90, 365)])


def event_status_summary(events: DataFrame) -> DataFrame:
    """Events and raw rows per status, trimmed and lower-cased so that spellings
    of one status count together."""
    s = events.select(F.lower(X.trim_spaces("event_status")).alias("status"), "event_id")
    per = s.groupBy("status", "event_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("status").agg(
        F.count("event_id").alias("events"),
        F.sum("n").cast("bigint").alias("event_rows"))


def group_member_recency(members: DataFrame) -> DataFrame:
    """Per group: memberships (latest row per member), exactly-active ones, and
    the mean number of days from joining to the last visit."""
    m = members.where(F.col("group_id").isNotNull() & F.col("member_id").isNotNull()).select(
        "member_id", "group_id", "joined", "visited", "member_status")
    pairs = dedup_latest(m, ["member_id", "group_id"], "joined")
    days = F.datediff(F.to_date("visited"), F.to_date("joined"))
    return pairs.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(X.is_exactly("member_status", "active"), 1)).alias("active_members"),
        F.avg(days.cast("double")).alias("avg_days_to_visit"))


def venue_concentration_by_city(events: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue city: events, venues used and the busiest venue's share of the
    events, to show where a few venues carry a city."""
    pairs = events.where(F.col("event_id").isNotNull() & F.col("venue_id").isNotNull()) \
        .select("event_id", "venue_id").distinct()
    vc = venues.where(F.col("venue_id").isNotNull()).select(
        "venue_id", X.normalise_city("city").alias("city")).where(
        F.col("city").isNotNull()).distinct()
    j = pairs.join(vc, "venue_id")
    # Counted before the join, so the busiest venue is summed up in every task.
    per_venue = pairs.groupBy("venue_id").agg(F.count(F.lit(1)).alias("n")).join(vc, "venue_id")
    per_city = j.select("city", "event_id").distinct().groupBy("city").agg(
        F.count(F.lit(1)).alias("events"))
    top = per_venue.groupBy("city").agg(F.count(F.lit(1)).alias("venues"),
                                        F.max("n").alias("top_n"))
    return per_city.join(top, "city").select(
        "city", "events", "venues",
        (F.col("top_n").cast("double") / F.col("events")).alias("top_venue_share"))


def premium_revenue_by_group(events: DataFrame) -> DataFrame:
    """Per group: paid events, potential revenue and mean fee, from each
    event's newest version (exact decimals)."""
    latest = latest_event_rows(events.select(
        "event_id", "updated", "maybe_rsvp_count", "group_id", "fee_amount"))
    paid = latest.where(F.col("group_id").isNotNull() & (F.col("fee_amount") > 0))
    return paid.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("paid_events"),
        F.sum(F.coalesce("maybe_rsvp_count", F.lit(0)).cast("decimal(20,0)") * F.col("fee_amount"))
        .cast("decimal(20,2)").alias("potential_revenue"),
        F.round(F.sum("fee_amount") / F.count(F.lit(1)).cast("decimal(20,0)"), 2)
        .cast("decimal(10,2)").alias("avg_fee"))
