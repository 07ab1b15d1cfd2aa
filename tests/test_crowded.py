"""Matches in crowded places and on popular topics, without a row for every pair."""

import random

from huddle.operators import spatial
from huddle.plans import invitations


def test_what_is_near_shares_one_block_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(spatial, "BLOCK", 50)
    draw = random.Random(3)
    homes = [(k, 89.9 + draw.random() / 5, draw.uniform(-180, 180)) for k in range(60)] + [(k, 10.0, 180.0) for k in range(60, 300)]
    # The last one has a place in each of the two crowds.
    sites = [(1, 89.95, 0.0), (2, 10.0, -179.95), (3, 89.95, 90.0), (3, 10.01, 179.99)]
    many, few = (spark.createDataFrame(rows, f"{name} long, lat double, lon double") for rows, name in ((homes, "a"), (sites, "b")))
    near = {(r["a"], r["b"]) for r in spatial.within_km(many, few, 25).collect()}
    left, right = spatial.nearby_blocks(many, few, "a", "b", 25)
    left, right = left.collect(), right.collect()
    blocks = {}
    for r in left:
        blocks.setdefault((r["tile"], r["block"]), []).append(r["a"])
    assert max(map(len, blocks.values())) < 100
    shared = [(a, r["b"]) for r in right for a in blocks.get((r["tile"], r["block"]), [])]
    assert near and near <= set(shared) and len(shared) == len(set(shared))


def _crowd(spark, n_events: int, n_members: int) -> list:
    """Many events and members in one place, all with the same interest; every second event has a limit."""
    tables = {
        "event_id string, updated timestamp, maybe_rsvp_count long, event_status string, venue_id long, group_id long, rsvp_limit long":
            [(f"e{k}", None, 0, "upcoming", k % 3, k % 5, 2 if k % 2 else None) for k in range(n_events)],
        "venue_id long, lat double, lon double": [(k, 50.0, 10.0 + k / 10) for k in range(3)],
        "member_id long, group_id long, lat double, lon double": [(k, k % 7, 50.0, 10.0) for k in range(n_members)],
        "member_id long, topic_id long": [(k, 1 + k % 2) for k in range(n_members)],
        "group_id long, topic_id long": [(g, t) for g in range(5) for t in (1, 2)]}
    return [spark.createDataFrame(rows, schema) for schema, rows in tables.items()]


def test_invitations_leave_out_pairs_that_cannot_be_reached(spark, monkeypatch):
    monkeypatch.setattr(invitations, "PENDING", 100)
    tables = _crowd(spark, 60, 40)
    every, reachable = invitations.candidates(*tables), invitations.candidates(*tables, per_member=3)
    assert every.count() == 60 * 40
    assert reachable.count() <= 40 * 30
    assert sorted(invitations.invite(reachable).collect()) == sorted(invitations.invite(every).collect())
