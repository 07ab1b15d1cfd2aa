"""Group suggestions on popular topics, against plain Python."""

import random

from pyspark.sql import functions as F

from huddle.plans.network import likely_groups, member_group_suggestions


def test_suggestions_where_many_groups_share_many_topics(spark):
    draw = random.Random(5)
    topics = range(9)
    liked = {m: set(draw.sample(topics, draw.randint(1, 8))) for m in range(40)}
    carried = {g: set(draw.sample(topics, draw.randint(1, 8))) for g in range(150)}
    joined = {(m, draw.randrange(150)) for m in liked for _ in range(m % 6)}
    likes, carries = (spark.createDataFrame([(k, t) for k, own in sets.items() for t in own], f"{name} long, topic_id long")
                      for sets, name in ((liked, "member_id"), (carried, "group_id")))
    found = member_group_suggestions(likes, carries, spark.createDataFrame(sorted(joined), "member_id long, group_id long"))
    want = set()
    for m, own in liked.items():
        order = sorted((-len(own & other), g) for g, other in carried.items() if len(own & other) >= 2 and (m, g) not in joined)
        want |= {(m, k, g, -n) for k, (n, g) in enumerate(order[:3], 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_groups_of_a_popular_topic_are_not_listed_for_each_member(spark):
    likes = spark.range(50).select(F.col("id").alias("member_id"), F.explode(F.sequence(F.lit(1), F.lit(3))).alias("topic_id"))
    carries = spark.range(400).select(F.col("id").alias("group_id"), F.explode(F.sequence(F.lit(1), F.lit(3))).alias("topic_id"))
    wanted = likes.select("member_id", F.lit(3).cast("long").alias("wanted")).distinct()
    pairs = {tuple(r) for r in likely_groups(likes, carries, wanted).collect()}
    assert {(m, g) for m in range(50) for g in range(3)} <= pairs and len(pairs) <= 50 * 4 * 4
