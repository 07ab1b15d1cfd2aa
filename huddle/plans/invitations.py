"""Decide which members to invite to which upcoming events."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.spatial import Homes, Owners, nearby_blocks
from huddle.plans.places import places_of, upcoming_events

#: Tasks that an event wanted by very many members is first ranked in.
SPREAD = 64
#: Invitations that a member may get.
PER_MEMBER = 3
#: New pairs that a block collects before it drops those out of reach.
PENDING = 1_000_000
MOST_SHARED = (1 << 20) - 1
PAIRS_SQL = "event_id string, member_id long, shared long, km int, limit long"


def candidates(events: DataFrame, venues: DataFrame, members: DataFrame, member_topics: DataFrame,
               group_topics: DataFrame, km: float = 25, per_member: int | None = None) -> DataFrame:
    """Members living within ``km`` of an upcoming event who share a topic with its
    group: event_id, member_id, shared topics, whole km between them, and the
    event's limit (NULL: none).

    With ``per_member``, pairs that cannot be reached are left out: an event without a
    limit turns nobody away, so a member who may get that many invitations needs
    nothing after as many of them. In a large city that is nearly everything.
    """
    upcoming = upcoming_events(events, "rsvp_limit").where(F.col("group_id").isNotNull())
    sites = places_of(venues, "venue_id").join(upcoming, "venue_id", "left_semi")
    wanted = group_topics.where("topic_id is not null").groupBy("group_id").agg(F.collect_set("topic_id").alias("wanted"))
    liked = member_topics.where("topic_id is not null").groupBy("member_id").agg(F.collect_set("topic_id").alias("liked"))
    limit = F.when(F.col("rsvp_limit") > 0, F.col("rsvp_limit").cast("long"))
    # Events of one group at one venue have the same candidates, matched once.
    shows = upcoming.groupBy("venue_id", "group_id").agg(F.collect_list(F.struct("event_id", limit.alias("limit"))).alias("shows")) \
        .join(wanted, "group_id")
    homes, places = nearby_blocks(places_of(members, "member_id"), sites, "member_id", "venue_id", km)
    homes = homes.join(liked, "member_id").select("tile", "block", "member_id", "places", "liked")
    places = places.join(shows, "venue_id").select("tile", "block", "venue_id", "places", "wanted", "shows")
    return homes.groupBy("tile", "block").cogroup(places.groupBy("tile", "block")).applyInArrow(_finder(km, per_member), PAIRS_SQL)


def _finder(km: float, per_member: int | None):
    def find(members: pa.Table, hosts: pa.Table) -> pa.Table:
        """The candidates in one block of members and venues."""
        homes, liked = Homes(members["places"].combine_chunks()), Owners(members["liked"].combine_chunks())
        hosts = hosts.sort_by("venue_id").select(["venue_id", "places", "wanted", "shows"]).to_pylist()
        shows = sorted((show["event_id"], show["limit"]) for host in hosts for show in host["shows"])
        number = {event: k for k, (event, _) in enumerate(shows)}
        best = _Best(homes.size, np.array([limit is None for _, limit in shows], bool), per_member)
        venue, near, far = None, None, None
        for host in hosts:
            if host["venue_id"] != venue:
                venue, (near, far) = host["venue_id"], homes.near(host["places"], km)
            shared = liked.counts(host["wanted"])[near]
            some = shared > 0
            for show in host["shows"]:
                best.add(near[some], shared[some], far[some], number[show["event_id"]])
        rows, shared, far, event = best.result()
        return pa.table({
            "event_id": pa.array([event_id for event_id, _ in shows], pa.string()).take(pa.array(event)),
            "member_id": members["member_id"].combine_chunks().take(pa.array(rows)),
            "shared": pa.array(shared, pa.int64()), "km": pa.array(far, pa.int32()),
            "limit": pa.array([limit for _, limit in shows], pa.int64()).take(pa.array(event))})
    return find


class _Best:
    """Pairs of members and events that can be reached, collected event by event.

    A pair's key puts a member's pairs in order: more shared topics, fewer km, smaller event.
    """

    def __init__(self, members: int, is_open: np.ndarray, per_member: int | None):
        self.is_open, self.per_member = is_open, per_member
        self.last = np.full(members, np.iinfo(np.int64).max)
        self.rows, self.keys, self.fresh = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

    def add(self, rows: np.ndarray, shared: np.ndarray, far: np.ndarray, event: int) -> None:
        keys = (MOST_SHARED - shared) << 43 | far.astype(np.int64) << 28 | event
        within = keys <= self.last[rows]
        self.rows.append(rows[within])
        self.keys.append(keys[within])
        self.fresh += len(self.rows[-1])
        if self.per_member is not None and self.fresh > PENDING:
            self._prune()

    def _prune(self) -> None:
        rows, keys = np.concatenate(self.rows), np.concatenate(self.keys)
        order = np.lexsort((keys, rows))
        rows, keys = rows[order], keys[order]
        is_open = self.is_open[keys & (1 << 28) - 1]
        before = np.cumsum(is_open) - is_open
        before -= before[np.searchsorted(rows, rows)]
        last = is_open & (before == self.per_member - 1)
        self.last[rows[last]] = keys[last]
        within = before < self.per_member
        self.rows, self.keys, self.fresh = [rows[within]], [keys[within]], 0

    def result(self) -> tuple[np.ndarray, ...]:
        if self.per_member is not None:
            self._prune()
        rows, keys = np.concatenate(self.rows), np.concatenate(self.keys)
        return rows, MOST_SHARED - (keys >> 43), keys >> 28 & (1 << 15) - 1, keys & (1 << 28) - 1


def invite(pairs: DataFrame, per_member: int = PER_MEMBER) -> DataFrame:
    """Invite the best pairs first, at most ``per_member`` times a member and ``limit``
    times an event; returns event_id, member_id, shared, km.

    The best pair has the most shared topics, then the fewest km, then the smaller
    event and member. The result is that of going through all pairs in this order,
    reached without one long queue: every member asks for their best events, a full
    event turns away all but its best, and those turned away ask further on. What an
    event turns away is out for good, as it only ever gets better pairs, so one
    bar per event is all that passes from turn to turn.
    """
    order = [F.desc("shared"), F.asc("km"), F.asc("event_id"), F.asc("member_id")]
    by_member = Window.partitionBy("member_id").orderBy(*order)
    # An event without a limit turns nobody away: after as many of them as a member
    # may get invitations, nothing further down can be reached.
    open_before = F.count_if(F.col("limit").isNull()).over(by_member.rowsBetween(Window.unboundedPreceding, -1))
    pairs = pairs.withColumn("_open", F.coalesce(open_before, F.lit(0))).where(F.col("_open") < per_member).drop("_open").checkpoint()
    bars = None
    while True:
        left = pairs
        if bars is not None:
            key = F.struct(-F.col("shared"), F.col("km"), F.col("member_id"))
            left = pairs.join(bars, F.col("event_id") == F.col("_event"), "left") \
                .where(F.col("_bar").isNull() | (key <= F.col("_bar"))).select(pairs.columns)
        asked = left.withColumn("_place", F.row_number().over(by_member)).where(F.col("_place") <= per_member).drop("_place").checkpoint()
        raised = _bars(asked)
        if raised.isEmpty():
            return asked.select("event_id", "member_id", "shared", "km")
        if bars is not None:
            raised = raised.unionByName(bars.join(raised.select("_event"), "_event", "left_anti"))
        bars = raised.checkpoint()


def _bars(asked: DataFrame) -> DataFrame:
    """The last pair that fits, for each event asked for more often than its limit."""
    order = [F.desc("shared"), F.asc("km"), F.asc("member_id")]
    part = F.pmod(F.xxhash64("member_id"), F.lit(SPREAD))
    crowded = asked.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"), F.first("limit").alias("_limit")).where("_n > _limit")
    # Only the best of each part can be among the best of the whole event.
    best = asked.join(crowded.select("event_id"), "event_id", "left_semi").withColumn("_part", part) \
        .withColumn("_place", F.row_number().over(Window.partitionBy("event_id", "_part").orderBy(*order))).where("_place <= limit")
    last = best.withColumn("_place", F.row_number().over(Window.partitionBy("event_id").orderBy(*order))).where("_place = limit")
    return last.select(F.col("event_id").alias("_event"), F.struct(-F.col("shared"), F.col("km"), F.col("member_id")).alias("_bar"))
