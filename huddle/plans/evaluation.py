"""Held-out evaluation of the learned models against simple baselines.

Each report is one small DataFrame computed on the executors: the model is
fitted on training rows only and scored on rows it never saw, next to a
baseline that needs no learning, so a reader can tell whether the model earns
its cost on the data at hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.pairs import co_occurrence_counts
from huddle.operators.ranking import global_row_number
from huddle.operators.sampling import unit_hash
from huddle.plans import models, network


def member_status_report(members: DataFrame, groups: DataFrame,
                         as_of: dt.date | str = "2018-01-01") -> DataFrame:
    """Held-out AUC and accuracy of the activity classifier, with the accuracy
    of always predicting the majority class."""
    scored = models.member_status_classifier(members, groups, as_of, with_label=True)
    ho = scored.where(F.col("held_out") & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability_active") \
        .evaluate(ho)
    return ho.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg((F.col("predicted_active").cast("double") == F.col("label")).cast("double"))
        .alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_accuracy"),
    ).select("held_out_rows", F.lit(auc).alias("auc"), "accuracy", "majority_accuracy")


def topic_recall_report(member_topics: DataFrame, k: int = 10, **als) -> DataFrame:
    """Recall at ``k`` of topic recommendations on one held-out interest per member.

    Members with at least three interests lose one, chosen by a hash; the
    factorisation is fitted on the rest. The baseline recommends the most
    popular topics the member has not shown interest in; whether a held-out
    topic is in that list is decided from global popularity positions and the
    member's own interests, without listing every member's candidates.
    """
    it = models.distinct_interests(member_topics)
    # Per member: the interest count and the interest with the smallest hash,
    # both partial aggregates, so a member with very many interests is
    # combined inside each task.
    per = it.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(unit_hash("topic-holdout", ["member_id", "topic_id"]).alias("h"),
                       F.col("topic_id").alias("t"))).alias("_pick"))
    test = per.where(F.col("_n") >= 3).select("member_id", F.col("_pick.t").alias("topic_id"))
    train = it.join(test, ["member_id", "topic_id"], "left_anti")
    recs = models.topic_interest_factorization(train, k=k, **als)
    hits = test.join(recs.select("member_id", "topic_id"), ["member_id", "topic_id"], "left_semi")
    # Popularity baseline: topic positions by training members, best first.
    pop = train.groupBy("topic_id").agg(F.count(F.lit(1)).alias("_m"))
    pos = global_row_number(pop, [F.col("_m").desc(), F.col("topic_id")], "_p") \
        .select("topic_id", "_p")
    tpos = test.join(pos, "topic_id")
    seen_before = train.join(pos, "topic_id").select("member_id", F.col("_p").alias("_sp"))
    ahead = tpos.join(seen_before, "member_id", "left") \
        .groupBy("member_id", "topic_id", "_p").agg(
            F.count(F.when(F.col("_sp") < F.col("_p"), 1)).alias("_seen_ahead"))
    base_hits = ahead.where(F.col("_p") - F.col("_seen_ahead") <= k)
    total = test.agg(F.count(F.lit(1))).scalar()
    return test.sparkSession.range(1).select(
        total.alias("held_out_interests"),
        (hits.agg(F.count(F.lit(1))).scalar() / total).alias("recall"),
        (base_hits.agg(F.count(F.lit(1))).scalar() / total).alias("popularity_recall"),
        F.lit(k).alias("k"))


def growth_backtest_report(members: DataFrame, horizon: int = 3, as_of: dt.date | None = None) -> DataFrame:
    """Forecast error on the last ``horizon`` months, fitted on the months before.

    Returns the mean absolute error of the trend forecast and of repeating the
    last fitted month, over every (group, month) of the held-out window.
    """
    joins = models.monthly_joins_per_group(members)
    last = models.latest_month(joins, as_of)
    cut = F.add_months(last, -horizon)
    fitted = models.trend_forecast(joins.where(F.col("month") <= cut), cut, horizon)
    actual = models.dense_monthly(joins, F.add_months(cut, 1), last)
    naive = models.dense_monthly(joins, cut, cut).select("group_id", F.col("y").alias("last_y"))
    j = fitted.join(actual, ["group_id", "month"]).join(naive, "group_id")
    return j.agg(
        F.count(F.lit(1)).alias("group_months"),
        F.avg(F.abs(F.col("forecast_joins") - F.col("y"))).alias("trend_mae"),
        F.avg(F.abs(F.col("last_y") - F.col("y"))).alias("last_value_mae"))


def topic_communities_modularity(links: DataFrame) -> DataFrame:
    """Weighted modularity of the label-propagation topic communities.

    Q = sum over communities of (inner weight / total weight) minus (community
    degree / twice the total weight) squared; one community for everything
    scores 0, so a positive Q means the communities follow the co-occurrence
    structure. Computed from grouped sums over the edge list.
    """
    gt = network.group_topics(links)
    c = co_occurrence_counts(gt, "group_id", "topic_id")
    comm = network.topic_communities(links).select("topic_id", "community")
    a = comm.select(F.col("topic_id").alias("topic_id_1"), F.col("community").alias("c1"))
    b = comm.select(F.col("topic_id").alias("topic_id_2"), F.col("community").alias("c2"))
    e = c.join(a, "topic_id_1").join(b, "topic_id_2")
    m = e.agg(F.sum("n")).scalar()
    inner = e.where(F.col("c1") == F.col("c2")).groupBy(F.col("c1").alias("community")) \
        .agg(F.sum("n").alias("inner"))
    ends = e.select(F.col("c1").alias("community"), "n") \
        .unionByName(e.select(F.col("c2").alias("community"), "n"))
    degree = ends.groupBy("community").agg(F.sum("n").alias("degree"))
    per = degree.join(inner, "community", "left").select(
        (F.coalesce("inner", F.lit(0)) / m - (F.col("degree") / (2 * m)) ** 2).alias("q"))
    return per.agg(F.count(F.lit(1)).alias("communities_with_links"),
                   F.sum("q").alias("modularity"))
