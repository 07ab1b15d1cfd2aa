"""Models and communities on small made-up inputs with known answers."""

import datetime as dt

import pytest

from huddle.plans import models, network


def test_growth_forecast_extends_a_linear_trend(spark):
    # Made-up joins: group 1 gains 2 more members each month, Jan..Jun 2017.
    rows = []
    mid = 0
    for month in range(1, 7):
        for _ in range(2 * month):
            mid += 1
            rows.append((mid, 1, dt.datetime(2017, month, 3)))
    df = spark.createDataFrame(rows, "member_id bigint, group_id bigint, joined timestamp_ntz")
    # A mistyped date far in the future changes nothing.
    mistyped = spark.createDataFrame([(9999, 1, dt.datetime(2099, 1, 1))], df.schema)
    for members in (df, df.union(mistyped)):
        got = {r["month"]: r["forecast_joins"] for r in models.group_growth_forecast(members).collect()}
        assert got == pytest.approx({dt.date(2017, 7, 1): 14.0, dt.date(2017, 8, 1): 16.0,
                                     dt.date(2017, 9, 1): 18.0})


def test_topic_communities_split_two_cliques(spark):
    # Made-up links: groups 1-3 carry topics 10-12, groups 4-6 carry 20-22.
    links = [(g, t) for g in (1, 2, 3) for t in (10, 11, 12)] + \
            [(g, t) for g in (4, 5, 6) for t in (20, 21, 22)] + [(7, 30)]
    df = spark.createDataFrame(links, "group_id bigint, topic_id bigint")
    got = {r["topic_id"]: (r["community"], r["community_topics"])
           for r in network.topic_communities(df).collect()}
    assert got == {10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 3), 21: (20, 3),
                   22: (20, 3), 30: (30, 1)}


def test_topic_recommendations_are_unseen(spark):
    rows = [(m, t) for m in range(1, 41) for t in range(1, 6) if (m + t) % 3 != 0]
    df = spark.createDataFrame(rows, "member_id bigint, topic_id bigint")
    recs = models.topic_interest_factorization(df, rank=4, k=2).collect()
    seen = set(rows)
    assert recs and all((r["member_id"], r["topic_id"]) not in seen for r in recs)
    per = {}
    for r in recs:
        per.setdefault(r["member_id"], []).append(r["position"])
    assert all(sorted(p) == list(range(1, len(p) + 1)) and len(p) <= 2 for p in per.values())


def test_blocks_do_not_change_the_recommended_topics(spark, monkeypatch):
    rows = [(m, t) for m in range(1, 41) for t in range(1, 13) if (m * t) % 5 < 2] + [(99, t) for t in range(1, 13)]
    df = spark.createDataFrame(rows, "member_id bigint, topic_id bigint")

    def found():
        return sorted(map(tuple, models.topic_interest_factorization(df, rank=3, k=4).collect()))

    whole = found()
    assert {r[0] for r in whole} == set(range(1, 41)) - {m for m in range(1, 41) if m % 5 == 0}
    for m in {r[0] for r in whole}:
        assert sum(r[0] == m for r in whole) == min(4, 12 - sum(x == m for x, _ in rows))
    monkeypatch.setattr(models, "MEMBER_BLOCK", 7)
    monkeypatch.setattr(models, "TOPIC_BLOCK", 3)
    assert found() == whole


def test_backtest_scores_a_perfect_trend(spark):
    from huddle.plans import evaluation
    # Made-up joins growing by exactly 2 per month for a year.
    rows, mid = [], 0
    for month in range(1, 13):
        for _ in range(2 * month):
            mid += 1
            rows.append((mid, 7, dt.datetime(2017, month, 9)))
    df = spark.createDataFrame(rows, "member_id bigint, group_id bigint, joined timestamp_ntz")
    r = evaluation.growth_backtest_report(df).first()
    assert r["group_months"] == 3
    assert abs(r["trend_mae"]) < 1e-9 and abs(r["last_value_mae"] - 4.0) < 1e-9


def test_modularity_of_two_equal_cliques(spark):
    from huddle.plans import evaluation
    # Made-up links: two separate, equal cliques of topics.
    links = [(g, t) for g in (1, 2, 3) for t in (10, 11, 12)] + \
            [(g, t) for g in (4, 5, 6) for t in (20, 21, 22)]
    df = spark.createDataFrame(links, "group_id bigint, topic_id bigint")
    r = evaluation.topic_communities_modularity(df).first()
    assert r["communities_with_links"] == 2 and abs(r["modularity"] - 0.5) < 1e-12


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_members_of_a_segment_share_interests(spark, data_dir, sf):
    from collections import Counter

    from huddle import jobs

    def shared(rows: list[set]) -> tuple[int, float]:
        """Pairs of members, and the topics that all pairs share in total."""
        holders = Counter(t for topics in rows for t in topics)
        return len(rows) * (len(rows) - 1) // 2, sum(n * (n - 1) // 2 for n in holders.values())

    interests = {}
    for r in spark.read.parquet(f"{data_dir}/{sf}/past_interests_raw.parquet").collect():
        interests.setdefault(r["member_id"], set()).add(r["topic_id"])
    segment = dict(map(tuple, jobs.member_interest_segments(spark, f"{data_dir}/{sf}").collect()))
    assert segment.keys() == interests.keys()
    groups = {}
    for member, topics in interests.items():
        groups.setdefault(segment[member], []).append(topics)
    assert len(groups) <= 20 and max(map(len, groups.values())) <= 0.3 * len(interests)
    assert len({(frozenset(t), segment[m]) for m, t in interests.items()}) == len({frozenset(t) for t in interests.values()})
    pairs, topics = map(sum, zip(*map(shared, groups.values())))
    every_pair, every_topic = shared(list(interests.values()))
    assert topics / pairs >= 1.5 * every_topic / every_pair
