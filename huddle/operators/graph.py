"""Iterative graph algorithms as repeated DataFrame joins and aggregations.

Each iteration is a join of the edge list with the current vertex values and
a grouped aggregation (partial aggregation first, so a vertex with a huge
degree is combined inside each task). Every few iterations the vertex table
is checkpointed to the shared checkpoint folder: this cuts the lineage, so
the plan does not grow with the iteration count and a lost executor costs at
most a few iterations, not the whole computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rounds in which label propagation may move a vertex to any label.
FREE_ROUNDS = 10
#: Bags of an item that stay together when its value is handed to them.
CHUNK = 100_000


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def star_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph by alternating large-star
    and small-star steps (Kiveris et al., 2014).

    ``edges`` holds (src, dst) pairs of comparable vertex ids. Each step is one
    grouped minimum (partially aggregated, so a vertex of huge degree is
    combined inside each task), one join and one distinct; the number of
    rounds grows with the logarithm of the graph size rather than with its
    diameter, so long chains do not mean long runs. Returns (id, component)
    where component is the smallest vertex id of the component.
    """
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")) \
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    e = _cut(e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    changed = 1
    while changed:
        # Large star: every larger neighbour of u is linked to u's smallest
        # neighbourhood member.
        m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = e.where(F.col("v") > F.col("u")).join(m, "u") \
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(large.select(F.col("v").alias("u"), F.col("u").alias("v"))) \
            .where(F.col("u") != F.col("v")).distinct()
        # Small star: u and its smaller neighbours are linked to the smallest
        # of them.
        sm = large.where(F.col("v") <= F.col("u")).groupBy("u").agg(F.min("v").alias("m"))
        small = large.where(F.col("v") <= F.col("u")).join(sm, "u") \
            .select(F.col("v").alias("a"), F.col("m").alias("b")) \
            .union(sm.select(F.col("u").alias("a"), F.col("m").alias("b")))
        small = small.where(F.col("a") != F.col("b"))
        nxt = small.select(F.col("a").alias("u"), F.col("b").alias("v")) \
            .union(small.select(F.col("b").alias("u"), F.col("a").alias("v"))).distinct()
        nxt = _cut(nxt)
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
    labels = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return labels.select(F.col("u").alias("id"), "component")


def shared_bag_pagerank(links: DataFrame, bag: str, item: str, damping: float = 0.85,
                        tol: float = 1e-10) -> DataFrame:
    """PageRank over items that are linked by the bags they share.

    ``links`` holds distinct (bag, item) rows; the weight between two items is
    their number of common bags. The pairs are never built: an item hands its
    value to its bags, every bag hands the sum to its items, and each item takes
    off what it sent itself. A step thus costs as much as there are links. Rank
    of items that share no bag is spread evenly over all items.

    Weights are the same in both directions, so the ranks solve a symmetric
    positive definite system. Conjugate gradients need far fewer steps for it
    than handing ranks on until they settle. Iterates until one more round of
    handing on would change the rank vector by less than ``tol`` (L1).
    The links are kept by bag and by item, so that a step shuffles them once.
    Returns (id, rank).
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = links.groupBy(bag).agg((F.count(F.lit(1)) - 1).alias("_others"))
    items = _cut(links.join(others, bag).groupBy(F.col(item).alias("id")).agg(
        F.sum("_others").alias("weight"), F.count_if(F.col("_others") > 0).alias("bags")))
    n, n_idle, total = items.agg(F.count(F.lit(1)), F.count_if(F.col("weight") == 0), F.sum("weight")).first()
    # What every item gets whatever its links: the ranks of idle items are exactly this.
    base = (1 - damping) / max(n - damping * n_idle, 1)
    idle = items.where("weight = 0").select("id", F.lit(base).alias("rank"))
    if n == n_idle:
        return idle
    # An item with very many bags is spread over several chunks.
    chunk = F.pmod(F.xxhash64("bag"), F.floor(F.col("bags") / CHUNK) + 1)
    by_bag = links.join(others.where("_others > 0"), bag).select(F.col(bag).alias("bag"), F.col(item).alias("id")) \
        .repartition(parts, "bag").persist()
    by_item = by_bag.join(items.select("id", "bags"), "id").select("bag", "id", chunk.alias("chunk")) \
        .repartition(parts, "id", "chunk").persist()

    # x is the rank per unit of weight, left what the ranks still lack, p the direction of the next step.
    start = (1 - base * n_idle) / total
    state = items.where("weight > 0").select(
        "id", "weight", "bags", F.lit(start).alias("x"), (base - (1 - damping) * start * F.col("weight")).alias("left"))
    state = state.withColumn("p", F.col("left") / F.col("weight"))
    size = F.sum(F.col("left") * F.col("left") / F.col("weight"))
    before, lacks = state.agg(size, F.sum(F.abs("left"))).first()
    while lacks >= tol:
        sent = state.select("id", "p", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("bags") / CHUNK))).alias("chunk"))
        pools = by_item.join(sent, ["id", "chunk"]).groupBy("bag").agg(F.sum("p").alias("pool"))
        got = by_bag.join(pools, "bag").groupBy("id").agg(F.sum("pool").alias("got"))
        moved = _cut(state.join(got, "id").withColumn(
            "q", F.col("weight") * F.col("p") - damping * (F.col("got") - F.col("bags") * F.col("p"))))
        step = before / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = moved.select("id", "weight", "bags", "p", (F.col("x") + step * F.col("p")).alias("x"),
                             (F.col("left") - step * F.col("q")).alias("left"))
        after, lacks = state.agg(size, F.sum(F.abs("left"))).first()
        state = state.withColumn("p", F.col("left") / F.col("weight") + after / before * F.col("p"))
        before = after
    ranks = _cut(state.select("id", (F.col("x") * F.col("weight")).alias("rank")).union(idle))
    by_item.unpersist()
    by_bag.unpersist()
    return ranks


def label_propagation(edges: DataFrame) -> DataFrame:
    """Community labels by weighted label propagation.

    ``edges`` has (src, dst, w) in both directions. Every vertex starts with
    its own id as label and moves to the label with the largest total edge
    weight among its neighbours (ties: the smaller label) if that beats its
    present one. All move at once, so neighbours could swap labels for ever;
    after ``FREE_ROUNDS`` rounds a vertex therefore only moves to a smaller
    label, which must come to an end. Returns (id, label) once nothing moves.
    """
    verts = edges.select(F.col("src").alias("id")).distinct()
    labels = _cut(verts.withColumn("label", F.col("id")))
    turn = 0
    while True:
        votes = edges.join(labels.withColumnRenamed("id", "dst"), "dst") \
            .groupBy(F.col("src").alias("id"), F.col("label").alias("new")).agg(F.sum("w").alias("score"))
        judged = votes.join(labels, "id").groupBy("id", "label").agg(
            F.max(F.struct("score", (-F.col("new")).alias("neg"))).alias("best"),
            F.coalesce(F.max(F.when(F.col("new") == F.col("label"), F.col("score"))), F.lit(0)).alias("own"))
        new = -F.col("best.neg")
        may_move = F.lit(True) if turn < FREE_ROUNDS else new < F.col("label")
        moves = _cut(judged.where((F.col("best.score") > F.col("own")) & may_move).select("id", new.alias("new")))
        if moves.isEmpty():
            return labels
        turn += 1
        labels = _cut(labels.join(moves, "id", "left").select("id", F.coalesce("new", "label").alias("label")))
