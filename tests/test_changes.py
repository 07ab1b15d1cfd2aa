"""Changes between mart versions, held-back keys and erasure, on made-up rows."""

import datetime as dt

import pytest

from huddle import jobs
from huddle.sources.tables import read_raw


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_venue_delivery_keeps_ambiguous_venues_as_they_were(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    rows = {r["venue_id"]: r for r in jobs.venue_delivery_refresh(spark, folder).collect()}
    old, events = read_raw(spark, folder, "venues_raw"), read_raw(spark, folder, "events_raw")
    whole = old.unionByName(jobs.parse_landing_csv(spark, folder).drop("file_name", "line_no"))
    want = {}
    for stamp, venues in ((jobs.T1, old), (jobs.T2, whole)):
        summary = jobs.M.venue_summary(venues, events).collect()
        ids = [r["venue_id"] for r in summary]
        once = {i for i in ids if ids.count(i) == 1}
        want |= {r["venue_id"]: (*r, stamp) for r in summary if r["venue_id"] in once}
    assert {k: tuple(r) for k, r in rows.items()} == want


def test_two_refreshes_touch_what_they_sample(spark, data_dir):
    found = jobs.refresh_marts_two_runs(spark, f"{data_dir}/sf0.001").groupBy("tabla").pivot("processed_at").count().collect()
    counts = {r["tabla"]: tuple(r)[1:] for r in found}
    assert counts["AGG_VENUE_GEOMARKETING"][0] is None
    full = jobs.fact_membership_engagement_batch(spark, f"{data_dir}/sf0.001").where("member_id is not null").count()
    older, newer = counts["FACT_MEMBERSHIP_ENGAGEMENT"]
    assert abs(newer - 0.1 * full) <= 4 * (0.09 * full) ** 0.5 + 1 and abs(older - 0.09 * full) <= 4 * (0.09 * full) ** 0.5 + 1


def test_rsvp_model_learns_from_past_events(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    past = read_raw(spark, folder, "past_events_raw")
    scored = {r["event_id"]: r for r in jobs.event_rsvp_model(spark, folder).collect()}
    counts = {r["event_id"]: r["maybe_rsvp_count"] for r in past.select("event_id", "maybe_rsvp_count").collect()}
    assert {r["held_out"] for k, r in scored.items() if k not in counts} == {None}
    assert all(r["held_out"] == (k[-1] in "05aku") and r["predicted"] >= 0 for k, r in scored.items() if k in counts)
    known = [(r["predicted"], counts[k], r["held_out"]) for k, r in scored.items() if counts.get(k) is not None]
    training = [c for _, c, held_out in known if not held_out]
    mean = sum(training) / len(training)
    squares = [((p - c) ** 2, (mean - c) ** 2) for p, c, held_out in known if held_out]
    model, baseline = map(sum, zip(*squares))
    assert model <= 0.95 ** 2 * baseline
