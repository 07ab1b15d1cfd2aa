"""Laws of the mart batches and estimates on the driver's tables (no fixed rows)."""

import itertools
import math
import os
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from huddle import jobs
from huddle.plans import marts
from tests.compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_dir):
    return os.path.join(data_dir, request.param)


def _count(sf_dir, sql):
    return duckdb_rows(sf_dir, sql)[1][0][0]


def test_dim_groups_one_row_per_group_and_whole_rows(spark, sf):
    rows = jobs.dim_groups_batch(spark, sf).collect()
    n = _count(sf, "SELECT count(DISTINCT coalesce(CAST(group_id AS VARCHAR), 'null')) "
                   "FROM groups_raw")
    assert len(rows) == n
    _, raw = duckdb_rows(sf, "SELECT group_id, group_name, category_name, city, country, members, "
                             "rating, coalesce(organizer_name, 'Sin asignar') FROM groups_raw")
    allowed = {tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in raw}
    for r in rows:
        t = tuple(float(v) if hasattr(v, "as_tuple") else v for v in r)
        assert t in allowed


def test_dim_members_keys_and_cleaning(spark, sf):
    rows = jobs.dim_members_batch(spark, sf).collect()
    n = _count(sf, "SELECT count(DISTINCT member_id) FROM members_raw")
    assert len(rows) == n == len({r["member_id"] for r in rows})
    for r in rows:
        assert r["member_name"] == r["member_name"].strip(" ")
        assert r["member_status"] is not None and r["has_bio"] is not None
        if r["city"] is not None:
            assert r["city"] == r["city"].upper()


def test_membership_facts_keys(spark, sf):
    got = {(r[0], r[1]) for r in jobs.fact_membership_engagement_batch(spark, sf)
           .select("member_id", "group_id").collect()}
    _, want = duckdb_rows(sf, "SELECT DISTINCT m.member_id, m.group_id FROM members_raw m "
                              "JOIN groups_raw g ON m.group_id = g.group_id")
    assert got == set(want)


def test_events_batch_keys(spark, sf):
    got = [r[0] for r in jobs.events_analytics_batch(spark, sf).select("event_id").collect()]
    _, want = duckdb_rows(sf, "SELECT DISTINCT e.event_id FROM events_raw e JOIN groups_raw g "
                              "ON e.group_id = g.group_id WHERE e.event_name IS NOT NULL")
    assert len(got) == len(set(got)) and set(got) == {w[0] for w in want}


def test_bridge_keys(spark, sf):
    got = {tuple(r) for r in jobs.dim_topics_bridge_batch(spark, sf)
           .select("group_id", "topic_id").collect()}
    _, want = duckdb_rows(sf, "SELECT DISTINCT l.group_id, l.topic_id FROM groups_topics_raw l "
                              "JOIN groups_raw g ON l.group_id = g.group_id "
                              "JOIN topics_raw t ON l.topic_id = t.topic_id")
    assert got == set(want)


def test_approx_distinct_within_bounds(spark, sf):
    got = {r[0]: r[1] for r in jobs.approx_distinct_members_per_city(spark, sf).collect()}
    _, exact = duckdb_rows(sf, r"""
        SELECT upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) c, count(DISTINCT member_id)
        FROM members_raw GROUP BY 1 HAVING c IS NOT NULL AND c <> ''""")
    assert set(got) == {c for c, _ in exact}
    for c, n in exact:
        assert abs(got[c] - n) <= max(0.05 * n, 10 if n < 1000 else 0)


def test_percentiles_rank_bounds(spark, sf):
    got = {r[0]: r for r in jobs.approx_rsvp_percentiles_by_category(spark, sf).collect()}
    b = jobs.events_analytics_batch(spark, sf).where("maybe_rsvp_count IS NOT NULL") \
        .select("category_name", "maybe_rsvp_count").collect()
    vals = defaultdict(list)
    for c, v in b:
        vals[c].append(v)
    assert set(got) == set(vals)
    for c, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[c]["n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[c][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_components_match_union_find(spark, sf):
    got = {r[0]: (r[1], r[2]) for r in jobs.group_member_components(spark, sf).collect()}
    con = duckdb.connect()
    edges = con.execute(f"SELECT DISTINCT member_id, group_id FROM "
                        f"read_parquet('{sf}/members_raw.parquet') "
                        f"WHERE member_id IS NOT NULL AND group_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for m, g in edges:
        a, b = find(("m", m)), find(("g", g))
        if a != b:
            parent[a] = b
    comp = defaultdict(list)
    for _, g in edges:
        comp[find(("g", g))].append(g)
    want = {}
    for gs in comp.values():
        gs = sorted(set(gs))
        for g in gs:
            want[g] = (gs[0], len(gs))
    assert got == want


def test_near_duplicates_match_brute_force(spark, sf):
    got = {(r[0], r[1]): r[2] for r in jobs.near_duplicate_group_descriptions(spark, sf).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT group_id, description FROM "
                       f"read_parquet('{sf}/groups_raw.parquet') WHERE group_id IS NOT NULL "
                       f"AND description IS NOT NULL").fetchall()

    def sh(t):
        w = t.lower().split()
        return frozenset(" ".join(w[i:i + 5]) for i in range(len(w) - 4))
    docs = [(g, sh(t)) for g, t in rows]
    idx = defaultdict(set)
    for i, (_, s) in enumerate(docs):
        for x in s:
            idx[x].add(i)
    cand = {p for ids in idx.values() for p in itertools.combinations(sorted(ids), 2)}
    want = {}
    for a, b in cand:
        (ga, sa), (gb, sb) = docs[a], docs[b]
        if ga != gb:
            j = len(sa & sb) / len(sa | sb)
            k = (min(ga, gb), max(ga, gb))
            if j >= 0.8:
                want[k] = max(want.get(k, 0), j)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_pagerank_matches_power_iteration(spark, sf):
    import numpy as np
    got = {r[0]: (r[1], r[2]) for r in jobs.group_influence_rank(spark, sf).collect()}
    con = duckdb.connect()
    m = con.execute(f"SELECT DISTINCT member_id, group_id FROM "
                    f"read_parquet('{sf}/members_raw.parquet') "
                    f"WHERE member_id IS NOT NULL AND group_id IS NOT NULL").fetchall()
    nodes = sorted({g for _, g in m})
    idx = {g: i for i, g in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_member = defaultdict(list)
    for mid, g in m:
        by_member[mid].append(idx[g])
    for gs in by_member.values():
        for a, b in itertools.permutations(gs, 2):
            w[a, b] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    for g in nodes:
        assert abs(got[g][0] - r[idx[g]]) < 1e-9
    ordered = sorted(got.items(), key=lambda kv: kv[1][1])
    assert [pos for _, (_, pos) in ordered] == list(range(1, n + 1))
    for (ga, (ra, _)), (gb, (rb, _)) in zip(ordered, ordered[1:]):
        assert ra > rb or (ra == rb and ga < gb)


def test_venue_summary_by_hand(spark):
    # Made-up venues: 1 was loaded twice, 2 has no events, 3 has no name.
    venues = spark.createDataFrame(
        [(1, "Hall", "Rome", "RM", Decimal("4.00")), (1, "Hall", "Rome", "RM", Decimal("2.00")), (2, "Bar", "Oslo", None, None),
         (3, None, "Bonn", None, Decimal("1.50"))],
        "venue_id long, venue_name string, city string, state string, rating decimal(3,2)")
    events = spark.createDataFrame(
        [("a", 1, 5), ("b", 1, None), ("c", 3, 7), ("d", None, 9)], "event_id string, venue_id long, maybe_rsvp_count long")
    found = {r["venue_id"]: tuple(r)[4:] for r in marts.venue_summary(venues, events).collect()}
    assert found == {1: (4, Decimal("3.00"), 10), 2: (0, None, 0), 3: (1, Decimal("1.50"), 7)}
