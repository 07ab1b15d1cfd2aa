"""Reports about where members, venues and events are."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.operators.intervals import overlapping_pairs
from huddle.operators.spatial import Homes, Owners, has_place, nearby_blocks
from huddle.plans.reports import latest_event_rows

#: Rows per degree of latitude and longitude at each zoom level of a heat map.
ZOOMS = [1, 10, 100]
#: No event lasts longer, whatever its duration says: a thousand years in seconds.
LONGEST = 31_557_600_000
AUDIENCE_SQL = "_venue long, _group long, nearby_members long, interested_members long, new_members long"


def places_of(rows: DataFrame, key: str) -> DataFrame:
    """The distinct places (``key``, lat, lon) of rows that have a key and a place."""
    return rows.where(F.col(key).isNotNull() & has_place()).select(key, "lat", "lon").distinct()


def upcoming_events(events: DataFrame, *columns: str) -> DataFrame:
    """event_id, venue_id, group_id and ``columns`` of events whose newest version is upcoming."""
    newest = latest_event_rows(events.select("event_id", "updated", "maybe_rsvp_count", "event_status", "venue_id", "group_id", *columns))
    return newest.where(F.lower(X.trim_spaces("event_status")) == "upcoming").select("event_id", "venue_id", "group_id", *columns)


def _counter(km: float):
    def count(members: pa.Table, hosts: pa.Table) -> pa.Table:
        """The audience of each venue and group among one block of members."""
        homes, liked, joined = (kind(members[name].combine_chunks()) for kind, name in (
            (Homes, "places"), (Owners, "liked"), (Owners, "joined")))
        found, venue, near = [], None, None
        for host in hosts.sort_by("venue_id").select(["venue_id", "group_id", "places", "wanted"]).to_pylist():
            if host["venue_id"] != venue:
                venue, near = host["venue_id"], homes.near(host["places"], km)[0]
            interested = near[liked.counts(host["wanted"] or [])[near] > 0]
            new = interested[joined.counts([host["group_id"]])[interested] == 0] if len(interested) else interested
            found.append((venue, host["group_id"], len(near), len(interested), len(new)))
        return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 5,
                        [field.split()[0] for field in AUDIENCE_SQL.split(", ")])
    return count


def event_local_audience(events: DataFrame, venues: DataFrame, members: DataFrame, member_topics: DataFrame,
                         group_topics: DataFrame, km: float = 25) -> DataFrame:
    """For each upcoming event at a venue with a place: the members living within
    ``km`` of it, those who share a topic with its group, and those of them who
    are not in the group yet.

    A member or venue may have several places; one pair of them being near is
    enough. Events of one group at one venue have the same audience, which is
    worked out once.
    """
    upcoming = upcoming_events(events)
    sites = places_of(venues, "venue_id").join(upcoming, "venue_id", "left_semi")
    shows = upcoming.join(sites, "venue_id", "left_semi")
    wanted = group_topics.where("topic_id is not null").groupBy("group_id").agg(F.collect_set("topic_id").alias("wanted"))
    liked = member_topics.groupBy("member_id").agg(F.collect_set("topic_id").alias("liked"))
    joined = members.groupBy("member_id").agg(F.collect_set("group_id").alias("joined"))
    homes, places = nearby_blocks(places_of(members, "member_id"), sites, "member_id", "venue_id", km)
    homes = homes.join(liked, "member_id", "left").join(joined, "member_id").select("tile", "block", "places", "liked", "joined")
    hosts = shows.select("venue_id", "group_id").distinct().join(wanted, "group_id", "left")
    places = places.join(hosts, "venue_id").select("tile", "block", "venue_id", "places", "group_id", "wanted")
    audience = homes.groupBy("tile", "block").cogroup(places.groupBy("tile", "block")).applyInArrow(_counter(km), AUDIENCE_SQL) \
        .groupBy("_venue", "_group").agg(*[F.sum(c).alias(c) for c in ("nearby_members", "interested_members", "new_members")])
    same = (F.col("venue_id") == F.col("_venue")) & F.col("group_id").eqNullSafe(F.col("_group"))
    return shows.join(audience, same, "left").select("event_id", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("nearby_members", "interested_members", "new_members")])


def venue_double_bookings(events: DataFrame, past_events: DataFrame) -> DataFrame:
    """Pairs of events that occupy the same venue at the same time, and for how many
    whole seconds.

    Events count in their newest version, archived ones if they are not among the
    current. An event without venue, time or positive duration occupies
    nothing, and neither does a cancelled one.
    """
    columns = ["event_id", "venue_id", "event_time", "duration", "event_status"]
    current = latest_event_rows(events.select("updated", "maybe_rsvp_count", *columns)).select(columns)
    archived = past_events.select(columns).join(events, "event_id", "left_anti")
    start = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', event_time)")
    cancelled = F.coalesce(F.lower(X.trim_spaces("event_status")) == "cancelled", F.lit(False))
    taken = current.unionByName(archived).where(
        F.col("venue_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("duration") > 0) & ~cancelled) \
        .select("venue_id", "event_id", start.alias("start"),
                (start + F.least(F.col("duration"), F.lit(LONGEST)) * 1_000_000).alias("end"))
    return overlapping_pairs(taken, "venue_id", "event_id").select(
        "venue_id", F.least("first", "second").alias("event_a"), F.greatest("first", "second").alias("event_b"),
        F.floor(F.col("overlap") / 1_000_000).alias("overlap_seconds"))


def venue_heatmap_cells(venues: DataFrame, events: DataFrame) -> DataFrame:
    """Venues, their events, RSVPs and mean rating for each square of a map at three
    zoom levels.

    A venue with several places lies at the smallest; its largest rating counts.
    Each venue is summed up once and then counted at every level, so the levels
    have the same totals.
    """
    place = F.when(has_place(), F.struct("lat", "lon"))
    known = venues.where(F.col("venue_id").isNotNull()).groupBy("venue_id").agg(
        F.min(place).alias("place"), F.max("rating").cast("double").alias("rating")).where(F.col("place").isNotNull())
    held = latest_event_rows(events.select("event_id", "updated", "maybe_rsvp_count", "venue_id")).groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.coalesce("maybe_rsvp_count", F.lit(0))).alias("rsvps"))
    cells = known.join(held, "venue_id", "left").withColumn("zoom", F.explode(F.lit(ZOOMS)))
    return cells.groupBy(F.col("zoom").cast("int").alias("zoom"), F.floor(F.col("place.lat") * F.col("zoom")).alias("cell_lat"),
                         F.floor(F.col("place.lon") * F.col("zoom")).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("venues"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("rsvps"), F.lit(0)).alias("rsvps"), F.avg("rating").alias("avg_rating"))
