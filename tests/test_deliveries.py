"""Deliveries that change what is stored: event histories, touched mart keys and
invitations, against plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.plans import invitations
from huddle.plans.deliveries import touched_keys, update_marts
from huddle.plans.history import STATE, EventHistory
from huddle.plans.places import event_local_audience, upcoming_events
from huddle.plans.refresh import RawTables
from huddle.sources.tables import read_raw

START = dt.datetime(2016, 1, 1)


def test_late_versions_split_stored_periods(spark, scratch):
    """Made-up versions, delivered in random order, some of them repeatedly."""
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", "c", None]), draw.choice([None, *range(12)]), draw.choice([None, "x", "y"]), draw.choice([None, 1]))
            for _ in range(160)]
    rows = [(e, None if u is None else START + dt.timedelta(days=u), n, r) for e, u, n, r in rows]
    events = spark.createDataFrame(rows, "event_id string, updated timestamp_ntz, event_name string, rsvp_limit long")
    types = {"event_time": "timestamp_ntz", "venue_id": "long", "fee_amount": "decimal(10,2)", "maybe_rsvp_count": "long", "event_status": "string"}
    events = events.select("*", *[F.lit(None).cast(t).alias(c) for c, t in types.items()]).withColumn("_run", F.monotonically_increasing_id() % 3)
    history = EventHistory(spark, scratch)
    for run in (0, 1, 2, 2):
        history.add(events.where(F.col("_run") == run), f"run-{run}", X.timestamp_literal(START))
    rank = lambda state: [(v is not None, v or 0) if i else (v is not None, v or "") for i, v in enumerate(state)]
    want = []
    for event in "abc":
        states = {}
        for e, updated, *state in rows:
            if e == event and updated is not None:
                states[updated] = max(states.get(updated, state), state, key=rank)
        times = sorted(states)
        starts = [t for i, t in enumerate(times) if i == 0 or states[t] != states[times[i - 1]]]
        want += [(event, t, end, *states[t]) for t, end in zip(starts, [*starts[1:], None])]
    found = history.periods()
    assert found.columns == ["event_id", "valid_from", "valid_to", *STATE]
    assert sorted(tuple(r) for r in found.select("event_id", "valid_from", "valid_to", "event_name", "rsvp_limit").collect()) == sorted(want)
    when = START + dt.timedelta(days=5, hours=1)
    then = {r["event_id"]: (r["event_name"], r["rsvp_limit"]) for r in history.as_of(X.timestamp_literal(when)).collect()}
    assert then == {e: tuple(state) for e, since, end, *state in want if since <= when and (end is None or end > when)}


@pytest.mark.parametrize("spread", [1, 40])
def test_invitations_are_those_of_one_long_queue(spark, spread):
    draw = random.Random(spread)
    limits = {f"e{k}": draw.choice([None, 1, 2, 5]) for k in range(12)}
    pairs = [(e, m, draw.randint(1, 1 + spread), draw.randint(0, spread), limit)
             for e, limit in limits.items() for m in range(60) if draw.random() < 0.6]
    found = invitations.invite(spark.createDataFrame(pairs, "event_id string, member_id long, shared long, km int, limit long"))
    invited, per_member, per_event = set(), {}, {}
    for e, m, shared, km, limit in sorted(pairs, key=lambda p: (-p[2], p[3], p[0], p[1])):
        if per_member.get(m, 0) < 3 and (limit is None or per_event.get(e, 0) < limit):
            invited.add((e, m, shared, km))
            per_member[m], per_event[e] = per_member.get(m, 0) + 1, per_event.get(e, 0) + 1
    assert sorted(tuple(r) for r in found.collect()) == sorted(invited)
    assert invitations.invite(spark.createDataFrame([], "event_id string, member_id long, shared long, km int, limit long")).isEmpty()


def test_new_rows_touch_their_mart_keys(spark, data_dir, scratch):
    """A new venue, group and topic row reach the events, memberships and links that wait for them."""
    raw = RawTables.load(spark, f"{data_dir}/sf0.001")
    events = [r for r in raw.events.select("event_id", "event_name", "group_id", "venue_id").distinct().collect()]
    groups = {r[0] for r in raw.groups.select("group_id").collect()} - {None}
    members = {tuple(r) for r in raw.members.select("member_id", "group_id").collect()}
    links = {tuple(r) for r in raw.links.select("group_id", "topic_id").collect()}
    topics = {r[0] for r in raw.topics.select("topic_id").collect()}
    busy = next(e for e in events if e["event_name"] and e["group_id"] in groups and e["venue_id"])
    group, venue = busy["group_id"], busy["venue_id"]
    topic = next(t for g, t in sorted(links, key=str) if g != group and t in topics)
    new = RawTables(**{name: table.where("false") for name, table in vars(raw).items()} | {
        "groups": raw.groups.where(F.col("group_id") == group), "venues": raw.venues.where(F.col("venue_id") == venue),
        "topics": raw.topics.where(F.col("topic_id") == topic)})
    venues = {r[0] for r in new.venues.select("venue_id").collect()}
    found = {name: {tuple(r) for r in keys.collect()} for name, keys in touched_keys(raw, new).items()}
    assert found == {
        "dim_groups": {(group,)}, "dim_members": set(), "agg_venue_geomarketing": {(v,) for v in venues},
        "events_analytics": {(e["event_id"],) for e in events if e["event_id"] and e["event_name"] and e["group_id"] in groups
                             and (e["group_id"] == group or e["venue_id"] in venues)},
        "fact_membership_engagement": {(m, g) for m, g in members if m is not None and g == group},
        "dim_topics_bridge": {(g, t) for g, t in links if g in groups and t in topics and (g == group or t == topic)},
    }
    early, late = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
    update_marts(spark, raw, scratch, "run-1", early)
    marts = update_marts(spark, raw, scratch, "run-2", late, new)
    for name, mart in marts.items():
        keys = mart.columns[:len(next(iter(found[name]), (0,)))]
        assert {tuple(r) for r in mart.where(F.col("processed_at") == late).select(keys).collect()} == found[name], name


def test_candidates_are_the_interested_local_audience(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tables = [read_raw(spark, folder, n) for n in ("events_raw", "venues_raw", "members_raw", "members_topics_raw", "groups_topics_raw")]
    pairs = invitations.candidates(*tables).collect()
    assert len({(r["event_id"], r["member_id"]) for r in pairs}) == len(pairs)
    wanted, liked = ({}, {})
    for topics, table, key in ((wanted, tables[4], "group_id"), (liked, tables[3], "member_id")):
        for k, t in table.select(key, "topic_id").where("topic_id is not null").collect():
            topics.setdefault(k, set()).add(t)
    group = {r["event_id"]: r["group_id"] for r in upcoming_events(tables[0]).collect()}
    assert all(r["shared"] == len(wanted[group[r["event_id"]]] & liked[r["member_id"]]) and 0 <= r["km"] <= 25 for r in pairs)
    audience = {r["event_id"]: r["interested_members"] for r in event_local_audience(*tables).collect() if r["interested_members"]}
    assert Counter(r["event_id"] for r in pairs) == audience
