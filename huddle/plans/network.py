"""Jobs over the member-group-topic network: overlaps, co-occurrence,
suggestions, components, influence and topic communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators import graph
from huddle.operators.pairs import co_occurrence_counts, item_pairs, salted_join
from huddle.operators.ranking import global_row_number


def memberships(members: DataFrame) -> DataFrame:
    """Distinct (member_id, group_id) with both non-NULL."""
    return members.where(F.col("member_id").isNotNull() & F.col("group_id").isNotNull()) \
        .select("member_id", "group_id").distinct()


def group_overlap_shared_members(members: DataFrame, min_shared: int = 20) -> DataFrame:
    """Pairs of groups with at least ``min_shared`` common members, with Jaccard."""
    m = memberships(members)
    sizes = m.groupBy("group_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_shared)
    # A smaller group cannot share that many members.
    shared = co_occurrence_counts(m.join(sizes, "group_id", "left_semi"), "member_id", "group_id", min_count=min_shared) \
        .select(F.col("group_id_1").alias("g1"), F.col("group_id_2").alias("g2"),
                F.col("n").alias("shared"))
    s1 = sizes.select(F.col("group_id").alias("g1"), F.col("size").alias("n1"))
    s2 = sizes.select(F.col("group_id").alias("g2"), F.col("size").alias("n2"))
    return shared.join(s1, "g1").join(s2, "g2").select(
        "g1", "g2", "shared",
        (F.col("shared") / (F.col("n1") + F.col("n2") - F.col("shared"))).cast("double")
        .alias("jaccard"))


def group_topics(links: DataFrame) -> DataFrame:
    return links.where(F.col("group_id").isNotNull() & F.col("topic_id").isNotNull()) \
        .select("group_id", "topic_id").distinct()


def topic_cooccurrence(links: DataFrame, min_groups: int = 3) -> DataFrame:
    """Topic pairs carried together by at least ``min_groups`` groups, with lift."""
    gt = group_topics(links)
    per_topic = gt.groupBy("topic_id").agg(F.count(F.lit(1)).alias("ng"))
    frequent = gt.join(per_topic.where(F.col("ng") >= min_groups), "topic_id", "left_semi")
    pairs = co_occurrence_counts(frequent, "group_id", "topic_id", min_count=min_groups) \
        .select(F.col("topic_id_1").alias("t1"), F.col("topic_id_2").alias("t2"),
                F.col("n").alias("groups"))
    total = gt.select("group_id").distinct().agg(F.count(F.lit(1))).scalar()
    a = per_topic.select(F.col("topic_id").alias("t1"), F.col("ng").alias("n1"))
    b = per_topic.select(F.col("topic_id").alias("t2"), F.col("ng").alias("n2"))
    return pairs.join(a, "t1").join(b, "t2").select(
        "t1", "t2", "groups",
        (F.col("groups").cast("double") * total / (F.col("n1") * F.col("n2"))).alias("lift"))


def interests(member_topics: DataFrame) -> DataFrame:
    return member_topics.where(F.col("member_id").isNotNull() & F.col("topic_id").isNotNull()) \
        .select("member_id", "topic_id").distinct()


def _longer(sets: DataFrame, own: DataFrame, key: str) -> DataFrame:
    """Every topic set of a ``key`` with one more of its topics, of those after the last."""
    more = own.select(key, F.col("place").alias("_next"))
    return sets.join(more, key).where(F.col("_next") > F.col("last")).withColumn("topics", F.concat("topics", F.array("_next.topic_id"))) \
        .withColumn("last", F.col("_next")).drop("_next")


def likely_groups(liked: DataFrame, carried: DataFrame, wanted: DataFrame) -> DataFrame:
    """(member_id, group_id) pairs that hold, for each member, the first ``wanted``
    groups by shared topics (two or more), then by smaller id.

    ``liked`` and ``carried`` are the distinct topics of members and groups. Of the
    groups that carry a given set of a member's topics, those with smaller ids come
    first, whatever else they share; so the first ``wanted`` of them are enough. Sets
    start with two topics, and grow only while more groups carry them than that, rare
    topics first. The groups of a popular topic are thus never listed for each member.
    """
    spread = carried.groupBy("topic_id").agg(F.count(F.lit(1)).alias("_spread"))
    place = F.struct("_spread", "topic_id").alias("place")
    liked = liked.join(spread, "topic_id").select("member_id", place).checkpoint()
    carried = carried.join(spread, "topic_id").select("group_id", place).checkpoint()
    # Needs are rounded up to powers of two, so that members share lists.
    need = wanted.select("member_id", F.expr("shiftleft(1L, length(bin(wanted - 1)))").alias("need"))
    start = [F.array("place.topic_id").alias("topics"), F.col("place").alias("last")]
    asking, offered, found = liked.join(need, "member_id").select("member_id", "need", *start), carried.select("group_id", *start), None
    while True:
        asking = _longer(asking, liked, "member_id").checkpoint()
        if asking.isEmpty():
            return found.distinct() if found is not None else asking.select("member_id", F.lit(None).cast("long").alias("group_id"))
        asked = asking.select("topics", "need").distinct()
        offered = _longer(offered, carried, "group_id").join(asked.select("topics").distinct(), "topics", "left_semi").checkpoint()
        asked = asked.join(offered.groupBy("topics").agg(F.count(F.lit(1)).alias("_n")), "topics").checkpoint()
        first = offered.select("topics", "group_id", F.row_number().over(Window.partitionBy("topics").orderBy("group_id")).alias("_no"))
        lists = first.join(asked, "topics").where("_no <= need").groupBy("topics", "need").agg(F.collect_list("group_id").alias("_groups"))
        pairs = asking.join(lists, ["topics", "need"]).select("member_id", F.explode("_groups").alias("group_id"))
        found = pairs if found is None else found.union(pairs)
        cut = asked.where("_n > need")
        asking = asking.join(cut.select("topics", "need"), ["topics", "need"], "left_semi")
        offered = offered.join(cut.select("topics").distinct(), "topics", "left_semi")


def member_group_suggestions(member_topics: DataFrame, links: DataFrame, members: DataFrame,
                             k: int = 3, min_shared: int = 2) -> DataFrame:
    """Up to ``k`` unjoined groups per member, by shared topics (at least ``min_shared``, two or more).

    Only the groups that can be among a member's first ones are compared with the
    member; joined groups may be among these, so there is one more for each of them.
    """
    gt = group_topics(links)
    # Interests in topics that no group carries lead to no group.
    it = interests(member_topics).join(gt, "topic_id", "left_semi")
    joined = memberships(members)
    wanted = it.select("member_id").distinct().join(joined.groupBy("member_id").agg(F.count(F.lit(1)).alias("_joined")), "member_id", "left") \
        .select("member_id", (F.coalesce("_joined", F.lit(0)) + k).alias("wanted"))
    cand = likely_groups(it, gt, wanted).join(joined, ["member_id", "group_id"], "left_anti")
    liked = it.groupBy("member_id").agg(F.collect_set("topic_id").alias("_liked"))
    carried = gt.groupBy("group_id").agg(F.collect_set("topic_id").alias("_carried"))
    shared = cand.join(liked, "member_id").join(carried, "group_id").select(
        "member_id", "group_id", F.size(F.array_intersect("_liked", "_carried")).cast("bigint").alias("shared")).where(F.col("shared") >= min_shared)
    w = Window.partitionBy("member_id").orderBy(F.col("shared").desc(), F.col("group_id"))
    return shared.withColumn("position", F.row_number().over(w).cast("int")) \
        .where(F.col("position") <= k) \
        .select("member_id", "position", "group_id", "shared")


def interest_alignment(member_topics: DataFrame, links: DataFrame, members: DataFrame) -> DataFrame:
    """Share of each member's interests covered by the topics of their groups."""
    it = interests(member_topics)
    gt = group_topics(links)
    mg = members.where(F.col("member_id").isNotNull() & F.col("group_id").isNotNull()) \
        .select("member_id", "group_id").distinct()
    # Only (member, topic) pairs that are interests matter: join the member's
    # interests to their groups' topics on both keys, never expanding all of
    # a group's topics for every member. A member with very many interests
    # and groups is spread over tasks by the salted join.
    covered = salted_join(it, mg, "member_id", "topic_id") \
        .join(gt, ["group_id", "topic_id"], "left_semi") \
        .select("member_id", "topic_id").distinct() \
        .groupBy("member_id").agg(F.count(F.lit(1)).alias("covered"))
    total = it.groupBy("member_id").agg(F.count(F.lit(1)).alias("interests"))
    return total.join(covered, "member_id", "left").select(
        "member_id", "interests",
        F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
        (F.coalesce("covered", F.lit(0)).cast("double") / F.col("interests")).alias("share"))


def group_member_components(members: DataFrame) -> DataFrame:
    """Groups labelled by the smallest group id reachable through shared members.

    Members and groups become vertices of one graph (group ``g`` as ``2g``,
    member ``m`` as ``2m + 1``, so the two id spaces cannot collide), whose
    components come from the star-contraction algorithm; each component is
    then labelled by its smallest group.
    """
    m = memberships(members)
    edges = m.select((F.col("group_id") * 2).alias("src"), (F.col("member_id") * 2 + 1).alias("dst"))
    comp = graph.star_components(edges)
    groups = comp.where(F.col("id") % 2 == 0).select(
        (F.col("id") / 2).cast("bigint").alias("group_id"), F.col("component").alias("_c"))
    label = groups.groupBy("_c").agg(F.min("group_id").alias("component"),
                                     F.count(F.lit(1)).alias("component_groups"))
    return groups.join(label, "_c").select("group_id", "component", "component_groups")


def group_influence_rank(members: DataFrame) -> DataFrame:
    """PageRank over groups linked by shared members (weight: shared count)."""
    r = graph.shared_bag_pagerank(memberships(members), "member_id", "group_id")
    r = global_row_number(r, [F.col("rank").desc(), F.col("id").asc()], "position")
    return r.select(F.col("id").alias("group_id"), "rank", "position")


def topic_communities(links: DataFrame) -> DataFrame:
    """Communities of topics by label propagation over topic co-occurrence.

    Topics are linked when a group carries both, weighted by the number of
    such groups. Returns topic_id, community (the label, a topic id) and
    community_topics (its size). Topics carried by no group with another
    topic form their own community.
    """
    gt = group_topics(links)
    c = co_occurrence_counts(gt, "group_id", "topic_id")
    edges = c.select(F.col("topic_id_1").alias("src"), F.col("topic_id_2").alias("dst"),
                     F.col("n").alias("w")) \
        .unionByName(c.select(F.col("topic_id_2").alias("src"),
                              F.col("topic_id_1").alias("dst"), F.col("n").alias("w")))
    labels = graph.label_propagation(edges)
    topics = gt.select(F.col("topic_id").alias("id")).distinct()
    lab = topics.join(labels, "id", "left").select(
        F.col("id").alias("topic_id"), F.coalesce("label", "id").alias("community"))
    size = lab.groupBy("community").agg(F.count(F.lit(1)).alias("community_topics"))
    return lab.join(size, "community").select("topic_id", "community", "community_topics")
