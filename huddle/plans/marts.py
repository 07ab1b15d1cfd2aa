"""The six mart batches, each built from raw tables only.

Every function returns the full, unsampled batch for one refresh. Lookup
tables (groups, venues, topics) are reduced to one row per key before they
are joined, so a group crawled twice cannot multiply the fact rows, and the
joins are many-to-one. No join is forced to broadcast: adaptive execution
turns a lookup into a broadcast only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.operators.conform import conform
from huddle.operators.dedup import dedup, dedup_latest
from huddle.schemas import EVENTS_ANALYTICS


def group_lookup(groups: DataFrame, *cols: str) -> DataFrame:
    """One whole groups_raw row per non-NULL group_id, projected to ``cols``."""
    g = groups.select("group_id", *cols).where(F.col("group_id").isNotNull())
    return dedup(g, ["group_id"])


def dim_groups(groups: DataFrame) -> DataFrame:
    """Group dimension: one row per group_id (NULL included), copied as stored."""
    g = groups.select(
        "group_id", "group_name", "category_name",
        F.col("city").alias("city_name"),
        F.col("country").alias("country_code"),
        F.col("members").alias("total_members"),
        F.col("rating").alias("group_rating"),
        X.or_default("organizer_name", X.UNASSIGNED_ORGANIZER).alias("organizer_name"),
    )
    return dedup(g, ["group_id"])


def dim_members(members: DataFrame) -> DataFrame:
    """Member dimension from each member's latest row (NULL ``joined`` is latest)."""
    m = members.where(F.col("member_id").isNotNull()).select(
        "member_id",
        X.or_default(X.trim_spaces("member_name"), X.ANONYMOUS_MEMBER).alias("member_name"),
        F.upper(X.trim_spaces("city")).alias("city"),
        F.lower(X.trim_spaces("country")).alias("country"),
        X.or_default(F.lower("member_status"), X.UNKNOWN_STATUS).alias("member_status"),
        F.to_date("joined").alias("joined_date"),
        X.has_text("bio").alias("has_bio"),
        "joined",
    )
    return dedup_latest(m, ["member_id"], "joined").drop("joined")


def event_measures(e: DataFrame) -> DataFrame:
    """Add the five derived measures to rows carrying the raw event columns and
    the group's ``members``; exact decimals, not yet cast to the mart types."""
    return e.select(
        "*",
        X.minutes_from_seconds("duration").alias("duration_minutes"),
        X.potential_revenue("maybe_rsvp_count", "fee_amount").alias("estimated_potential_revenue"),
        X.exact_percent("maybe_rsvp_count", "members").alias("group_engagement_rate"),
        X.is_positive("fee_amount").alias("is_premium_event"),
        X.exact_percent("maybe_rsvp_count", "rsvp_limit").alias("rsvp_occupancy_rate"),
    )


EVENT_COLUMNS = [
    "event_id", "event_name", "event_status", "group_name", "category_name", "venue_name",
    "venue_city", "venue_state", "fee_amount", "maybe_rsvp_count", "duration_minutes",
    "estimated_potential_revenue", "group_engagement_rate", "is_premium_event",
    "rsvp_occupancy_rate",
]


def events_joined(events: DataFrame, groups: DataFrame, venues: DataFrame) -> DataFrame:
    """Named events with their group (inner) and venue (left) attached.

    The event's own copies of group and venue columns are never read.
    """
    e = events.where(F.col("event_name").isNotNull()).select(
        "event_id", "event_name", "event_status", "group_id", "venue_id", "fee_amount",
        "maybe_rsvp_count", "duration", "rsvp_limit")
    g = group_lookup(groups, "group_name", "category_name", "members")
    v = dedup(venues.where(F.col("venue_id").isNotNull()).select(
        "venue_id", "venue_name", F.col("city").alias("venue_city"),
        F.col("state").alias("venue_state")), ["venue_id"])
    return e.join(g, "group_id", "inner").join(v, "venue_id", "left")


def events_analytics_exact(events: DataFrame, groups: DataFrame, venues: DataFrame) -> DataFrame:
    """Event batch with measures in exact decimals, one row per event_id."""
    j = event_measures(events_joined(events, groups, venues)).select(*EVENT_COLUMNS)
    return dedup(j, ["event_id"])


def events_analytics(events: DataFrame, groups: DataFrame, venues: DataFrame) -> DataFrame:
    """Event analytics batch in the mart's declared types.

    A rate of 1000 or more, or revenue of 10^8 or more, fails the job rather
    than being clamped.
    """
    return conform(events_analytics_exact(events, groups, venues), EVENTS_ANALYTICS.table.schema,
                   check_lengths=False)


def membership_facts(members: DataFrame, groups: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """One row per (member_id, group_id) with tenure at ``as_of`` and an active flag."""
    as_of_c = as_of if isinstance(as_of, Column) else X.date_literal(as_of)
    g = group_lookup(groups, "group_name")
    m = members.select("member_id", "group_id", "member_name", "city", "member_status", "joined")
    facts = m.select(
        "member_id", "group_id",
        X.or_default("member_name", X.ANONYMOUS).alias("member_name"),
        F.upper("city").alias("city_name"),
        X.calendar_days("joined", as_of_c).alias("days_since_joined"),
        X.is_exactly("member_status", "active").alias("is_active_member"),
        "joined",
    )
    # One row per membership before the join: a group with very many members
    # then only meets its name, which adaptive execution may split over tasks.
    latest = dedup_latest(facts, ["member_id", "group_id"], "joined").drop("joined")
    return latest.join(g, "group_id").select(
        "member_id", "group_id", "member_name", "group_name", "city_name", "days_since_joined", "is_active_member")


def topics_bridge(links: DataFrame, groups: DataFrame, topics: DataFrame) -> DataFrame:
    """Group-to-topic pairs with names from the group and topic tables."""
    g = group_lookup(groups, "group_name", "category_name")
    t = dedup(topics.where(F.col("topic_id").isNotNull()).select("topic_id", "topic_name"),
              ["topic_id"])
    pairs = links.select("group_id", "topic_id").where(
        F.col("group_id").isNotNull() & F.col("topic_id").isNotNull()).distinct()
    return pairs.join(g, "group_id").join(t, "topic_id").select(
        "group_id", "topic_id", "group_name", "topic_name", "category_name")


def event_totals() -> list[Column]:
    """What the venue summary needs to know about the events of a venue."""
    return [F.count(F.lit(1)).alias("n_rows"), F.count("event_id").alias("n_events"),
            F.sum(F.coalesce("maybe_rsvp_count", F.lit(0))).alias("rsvps")]


def venue_event_totals(events: DataFrame) -> DataFrame:
    """Per venue_id: event rows, those with an event id, and maybe-RSVPs (NULL as 0)."""
    return (events.where(F.col("venue_id").isNotNull())
            .groupBy("venue_id")
            .agg(*event_totals()))


def venue_summary(venues: DataFrame, events: DataFrame) -> DataFrame:
    """Events held, the venue's own rating and RSVPs hosted, per venue.

    Neither input is deduplicated: a venue row loaded twice doubles its counts,
    as the raw tables are the record of what was delivered. Events are reduced
    to per-venue partial sums before the join, which gives the same totals as
    joining every event row (each venue row meets every event row of its id)
    while shuffling one row per venue instead of one per event, so a venue
    hosting a large share of all events costs nothing extra.
    """
    return venue_summary_from_totals(venues, venue_event_totals(events), keep_unmatched=True)


def venue_summary_from_totals(venues: DataFrame, totals: DataFrame,
                              keep_unmatched: bool = False) -> DataFrame:
    """The venue summary from per-venue totals (venue_id, n_rows, n_events, rsvps).

    A row without an event id is no event held, but its RSVPs count and it weighs
    in the rating.

    With ``keep_unmatched`` every venue appears (0 events when it has no
    totals); otherwise only venues present in ``totals``.
    """
    v = venues.where(F.col("venue_id").isNotNull()).select(
        "venue_id", "venue_name", "city", "state", "rating")
    j = v.join(totals, "venue_id", "left" if keep_unmatched else "inner").select(
        "venue_id", "venue_name", "city", "state", "rating",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_events", F.lit(0)).alias("n_events"),
        F.coalesce("rsvps", F.lit(0)).alias("rsvps"),
    )
    # A venue row with no events still contributes its rating once (left join
    # yields one row), so its weight is max(n_rows, 1).
    w = F.greatest(F.col("n_rows"), F.lit(1))
    agg = j.groupBy("venue_id", "venue_name", "city", "state").agg(
        F.sum("n_events").alias("total_events_held"),
        F.sum(F.when(F.col("rating").isNotNull(), F.col("rating") * w)).alias("_rating_sum"),
        F.sum(F.when(F.col("rating").isNotNull(), w)).alias("_rating_n"),
        F.sum(F.col("rsvps")).alias("total_rsvps_hosted"),
    )
    avg = F.round(F.col("_rating_sum") / F.col("_rating_n").cast("decimal(20,0)"), 2)
    return agg.select(
        "venue_id",
        X.or_default("venue_name", X.PRIVATE_OR_VIRTUAL_VENUE).alias("venue_name"),
        F.col("city").alias("city_name"),
        F.col("state").alias("state_code"),
        F.col("total_events_held").cast("bigint").alias("total_events_held"),
        avg.cast("decimal(3,2)").alias("avg_venue_rating"),
        F.col("total_rsvps_hosted").cast("bigint").alias("total_rsvps_hosted"),
    )
