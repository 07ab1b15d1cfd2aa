"""Learned models over the marts: RSVP regression, activity classifier,
topic factorisation and group growth forecasts.

Training and scoring use Spark ML estimators, which fit on the executors
(tree ensembles by distributed histogram aggregation, logistic regression
by distributed gradients, ALS by blocked factor updates). The forecast is a
per-group least-squares trend solved in closed form from grouped sums.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.operators.dedup import dedup, dedup_latest
from huddle.operators.sampling import unit_hash
from huddle.plans import marts as M
from huddle.session import work_folder

#: Members and topics that are scored together.
MEMBER_BLOCK, TOPIC_BLOCK = 1024, 4096
# Last characters of an event id whose events are held out from training.
HELD_OUT_ENDINGS = ["0", "5", "a", "k", "u"]


def _num(c: Column | str, name: str) -> list[Column]:
    """A numeric feature with NULL as -1, plus a NULL indicator."""
    c = F.col(c) if isinstance(c, str) else c
    return [F.coalesce(c.cast("double"), F.lit(-1.0)).alias(name),
            c.isNull().cast("double").alias(f"{name}_missing")]


def event_features(events: DataFrame, groups: DataFrame, venues: DataFrame) -> DataFrame:
    """One row per named event with a known group: label and model inputs."""
    e = events.where(F.col("event_name").isNotNull()).select(
        "event_id", "group_id", "venue_id", "fee_amount", "rsvp_limit", "duration",
        "event_time", "maybe_rsvp_count")
    g = M.group_lookup(groups, "members", "category_name", "rating")
    v = dedup(venues.where(F.col("venue_id").isNotNull()).select(
        "venue_id", F.col("rating").alias("venue_rating"), X.normalise_city("city").alias("venue_city")), ["venue_id"])
    j = e.join(g, "group_id").join(v, "venue_id", "left")
    j = dedup(j, ["event_id"])
    t = F.col("event_time")
    return j.select(
        "event_id", "maybe_rsvp_count",
        F.coalesce("category_name", F.lit("")).alias("category"), F.coalesce("venue_city", F.lit("")).alias("venue_city"),
        *_num("members", "group_members"), *_num("rating", "group_rating"),
        *_num("venue_rating", "venue_rating"), *_num("fee_amount", "fee"),
        *_num("rsvp_limit", "rsvp_limit"), *_num("duration", "duration"),
        *_num(F.hour(t), "hour"), *_num(F.dayofweek(t), "weekday"),
        *_num(F.month(t), "month"), *_num(F.year(t), "year"),
    )


def is_held_out(event_id: Column) -> Column:
    return F.substring(event_id, -1, 1).isin(*HELD_OUT_ENDINGS)


#: A city's mean count is drawn towards that of all events as by this many events.
CITY_PRIOR = 20


def event_rsvp_model(past_events: DataFrame, events: DataFrame, groups: DataFrame, venues: DataFrame,
                     model_path: str | None = None, max_iter: int = 40,
                     max_depth: int = 4) -> DataFrame:
    """Fit gradient-boosted trees for maybe-RSVPs on past events; score these and the new ones.

    New events are those of ``events`` that are not among the past ones; their own
    counts are never used. Past events whose id ends in one of ``HELD_OUT_ENDINGS`` are held out and never
    trained on. A hash of the event id splits the remaining labelled events
    into a fitting part (80%) and a validation part; the trees are fitted on
    the first, and the prediction is ``a * trees + (1 - a) * mean`` with the
    weight ``a`` in 0, 0.25, ..., 1 that gives the lowest validation error,
    kept only if it beats the mean clearly; a feature set that carries no
    signal thus falls back to the training mean instead of fitting noise. A venue's
    city enters by its mean count in the fitting part. With ``model_path`` the fitted pipeline is saved there and ``metrics`` beside it reports held-out RMSE next to the
    training-mean baseline. Returns event_id, predicted (>= 0) and held_out, which is
    null for new events.
    """
    past = event_features(past_events, groups, venues).withColumn("held_out", is_held_out(F.col("event_id")))
    new = event_features(events, groups, venues).join(past, "event_id", "left_anti") \
        .withColumns({"maybe_rsvp_count": F.lit(None).cast("bigint"), "held_out": F.lit(None).cast("boolean")})
    f = past.unionByName(new)
    feats = [c for c in f.columns if c not in ("event_id", "maybe_rsvp_count", "category", "venue_city",
                                                 "held_out")] + ["city_mean"]
    labelled = f.where(~F.col("held_out") & F.col("maybe_rsvp_count").isNotNull()) \
        .withColumn("label", F.col("maybe_rsvp_count").cast("double")) \
        .withColumn("_val", unit_hash("rsvp-validation", ["event_id"]) < F.lit(0.2))
    fit = labelled.where(~F.col("_val"))
    mean = fit.agg(F.avg("label")).first()[0] or 0.0
    cities = fit.groupBy("venue_city").agg(
        ((F.sum("label") + CITY_PRIOR * mean) / (F.count(F.lit(1)) + CITY_PRIOR)).alias("city_mean"))

    def with_city(rows: DataFrame) -> DataFrame:
        return rows.join(cities, "venue_city", "left").fillna(mean, ["city_mean"])

    f, labelled, fit = with_city(f), with_city(labelled), with_city(fit)
    # A split on the category needs a bin for each value, and one for unseen ones.
    categories = fit.select("category").distinct().count() + 1
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=feats + ["category_idx"], outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=max_iter,
                     maxDepth=max_depth, maxBins=max(64, categories + 1), seed=7, lossType="squared",
                     stepSize=0.05, minInstancesPerNode=20, subsamplingRate=0.8),
    ])
    model = pipe.fit(fit)
    weights = [0.0, 0.25, 0.5, 0.75, 1.0]
    val = model.transform(labelled.where(F.col("_val")))
    errs = val.agg(*[F.avg((F.lit(w) * F.col("prediction") + F.lit((1 - w) * mean)
                            - F.col("label")) ** 2).alias(f"e{i}")
                     for i, w in enumerate(weights)]).first()
    best = min(range(len(weights)),
               key=lambda i: (errs[f"e{i}"] if errs[f"e{i}"] is not None else 0.0, -i))
    # Trust the trees only on a clear validation gain (10% lower squared error
    # than the mean); a small validation set would otherwise pick noise.
    base_err = errs["e0"] or 0.0
    a = weights[best] if (errs[f"e{best}"] or 0.0) < 0.9 * base_err else 0.0
    pred = F.greatest(F.lit(a) * F.col("prediction") + F.lit((1 - a) * mean), F.lit(0.0))
    scored = model.transform(f).select("event_id", pred.alias("predicted"), "held_out",
                                       "maybe_rsvp_count")
    if model_path:
        model.write().overwrite().save(f"{model_path}/pipeline")
        ho = scored.where(F.col("held_out") & F.col("maybe_rsvp_count").isNotNull())
        err = ho.agg(
            F.sqrt(F.avg((F.col("predicted") - F.col("maybe_rsvp_count")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((F.lit(mean) - F.col("maybe_rsvp_count")) ** 2)).alias("baseline"),
            F.count(F.lit(1)).alias("n")).first()
        report = {"held_out_rmse": err["rmse"], "baseline_rmse": err["baseline"],
                  "held_out_events": err["n"], "training_mean": mean, "tree_weight": a}
        f.sparkSession.createDataFrame([(json.dumps(report),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(f"{model_path}/metrics")
    return scored.drop("maybe_rsvp_count")


def membership_features(members: DataFrame, groups: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per (member_id, group_id): activity label and model inputs."""
    asof = X.date_literal(as_of)
    m = members.where(F.col("member_id").isNotNull() & F.col("group_id").isNotNull()).select(
        "member_id", "group_id", "joined", "visited", "bio", "member_status")
    m = dedup_latest(m, ["member_id", "group_id"], "joined")
    size = groups.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.max("members").alias("group_size"))
    status = F.lower(X.trim_spaces("member_status"))
    return m.join(size, "group_id", "left").select(
        "member_id", "group_id",
        F.when(status.isNotNull(), (status == "active").cast("double")).alias("label"),
        *_num(F.datediff(asof, F.to_date("joined")), "tenure_days"),
        *_num(F.datediff(F.to_date("visited"), F.to_date("joined")), "days_to_visit"),
        *_num(F.datediff(asof, F.to_date("visited")), "days_since_visit"),
        X.has_text("bio").cast("double").alias("has_bio"),
        *_num(F.log1p(F.length(X.trim_spaces("bio"))), "log_bio_chars"),
        *_num(F.log1p("group_size"), "log_group_size"),
    )


def member_status_classifier(members: DataFrame, groups: DataFrame,
                             as_of: dt.date | str = "2018-01-01", holdout: float = 0.2,
                             model_path: str | None = None,
                             with_label: bool = False) -> DataFrame:
    """Logistic regression for "is this membership active".

    A membership counts as active when its status, trimmed and lower-cased, is
    ``active``; rows without a status are scored but not trained on. A hash
    of the pair holds out ``holdout`` of them. Returns member_id, group_id,
    probability_active, predicted_active, held_out.
    """
    f = membership_features(members, groups, as_of)
    f = f.withColumn("held_out", unit_hash("status-holdout", ["member_id", "group_id"])
                     < F.lit(holdout))
    feats = [c for c in f.columns if c not in ("member_id", "group_id", "label", "held_out")]
    asm = VectorAssembler(inputCols=feats, outputCol="features")
    train = asm.transform(f.where(~F.col("held_out") & F.col("label").isNotNull()))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=0.001, standardization=True)
    model = lr.fit(train)
    scored = model.transform(asm.transform(f))
    if model_path:
        model.write().overwrite().save(f"{model_path}/model")
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(
            scored.where(F.col("held_out") & F.col("label").isNotNull()))
        f.sparkSession.createDataFrame([(json.dumps({"held_out_auc": auc}),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(f"{model_path}/metrics")
    return scored.select(
        "member_id", "group_id",
        vector_to_array("probability")[1].alias("probability_active"),
        (F.col("prediction") == 1.0).alias("predicted_active"), "held_out",
        *(["label"] if with_label else []))


def dense_index(ids: DataFrame, col: str, buckets: int = 1024) -> DataFrame:
    """Map distinct values of ``col`` to dense integers 0..n-1, in parallel.

    Values are spread over ``buckets`` hash buckets, numbered within each
    bucket, and shifted by the bucket's offset; only the per-bucket counts
    (``buckets`` rows) meet in one place.
    """
    d = ids.select(col).where(F.col(col).isNotNull()).distinct() \
        .withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    d = d.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    counts = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n"))
                            .alias("_off"))
    return d.join(F.broadcast(offsets), "_b").select(
        col, (F.col("_off") + F.col("_r") - 1).cast("int").alias(f"{col}_idx"))


def distinct_interests(member_topics: DataFrame) -> DataFrame:
    return member_topics.where(F.col("member_id").isNotNull() & F.col("topic_id").isNotNull()) \
        .select("member_id", "topic_id").distinct()


def _blocks(factors: DataFrame, ids: DataFrame, name: str, size: int) -> DataFrame:
    """``factors`` of ALS with their rows of ``ids``, about ``size`` in each list ``<name>_block``."""
    i = f"{name}_idx"
    rows = factors.withColumnRenamed("id", i).join(ids, i)
    return rows.groupBy(F.floor(F.col(i) / size).alias("_block")).agg(
        F.sort_array(F.collect_list(F.struct(i, *[c for c in rows.columns if c != i]))).alias(f"{name}_block")).drop("_block")


def _best_unseen(k: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """For each pair of a member block and a topic block, the ``k`` topics with the
    highest scores among those that a member has not shown interest in."""
    def factors(block: pa.StructArray) -> np.ndarray:
        return block.field("features").flatten().to_numpy().reshape(len(block), -1)

    def find(members: pa.Array, topics: pa.Array) -> pa.Array:
        out, ends = [], [0]
        for member, topic in zip(members, topics):
            member, topic = member.values, topic.values
            idx, seen = topic.field("topic_id_idx").to_numpy(), member.field("seen")
            # Summed in single precision, factor by factor, as Spark's own recommendations are.
            scores = sum(np.multiply.outer(a, b) for a, b in zip(factors(member).T, factors(topic).T))
            owner, known = np.repeat(np.arange(len(member)), seen.value_lengths().to_numpy()), seen.flatten().to_numpy()
            at = np.minimum(np.searchsorted(idx, known), len(idx) - 1)
            here = idx[at] == known
            scores[owner[here], at[here]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k, None] if len(idx) > k else -np.inf
            row, column = np.nonzero((scores >= least) & (scores > -np.inf))
            order = np.lexsort((column, -scores[row, column], row))
            row, column = row[order], column[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, column = row[best], column[best]
            out.append(pa.StructArray.from_arrays(
                [member.field("member_id").take(pa.array(row)), pa.array(idx[column]), topic.field("topic_id").take(pa.array(column)),
                 pa.array(scores[row, column].astype(np.float64))], ["member_id", "topic_id_idx", "topic_id", "score"]))
            ends.append(ends[-1] + len(row))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(out))
    return find


def topic_interest_factorization(member_topics: DataFrame, rank: int = 2, k: int = 10,
                                 model_path: str | None = None, reg: float = 1.0,
                                 alpha: float = 200.0, max_iter: int = 10) -> DataFrame:
    """Implicit-feedback ALS on member interests; top ``k`` unseen topics per member.

    The defaults (few factors, strong regularisation, high confidence weight)
    gave the best held-out recall on the interest tables; see
    ``evaluation.topic_recall_report``. Ids are mapped to dense integers for
    ALS and back. Members and topics are scored block by block, and a block
    passes on only the ``k`` best unseen topics of each member. Returns
    member_id, position, topic_id, score; equal scores rank by the dense integer.
    """
    it = distinct_interests(member_topics)
    mi = dense_index(it, "member_id")
    ti = dense_index(it, "topic_id")
    r = it.join(mi, "member_id").join(ti, "topic_id").select(
        "member_id", "member_id_idx", "topic_id_idx", F.lit(1.0).alias("rating"))
    als = ALS(userCol="member_id_idx", itemCol="topic_id_idx", ratingCol="rating",
              implicitPrefs=True, rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha,
              coldStartStrategy="drop", seed=11)
    model = als.fit(r)
    if model_path:
        model.write().overwrite().save(f"{model_path}/als")
    own = r.groupBy("member_id_idx").agg(F.any_value("member_id").alias("member_id"), F.collect_list("topic_id_idx").alias("seen"))
    members = _blocks(model.userFactors, own, "member_id", MEMBER_BLOCK)
    # Stored, so that the size of this side is known when it meets the members.
    folder = work_folder(it.sparkSession, "topic-factors")
    _blocks(model.itemFactors, ti, "topic_id", TOPIC_BLOCK).write.parquet(folder)
    topics = it.sparkSession.read.parquet(folder)
    found = F.arrow_udf(_best_unseen(k), "array<struct<member_id:long,topic_id_idx:int,topic_id:long,score:double>>")
    w = Window.partitionBy("member_id").orderBy(F.col("score").desc(), "topic_id_idx")
    return members.crossJoin(topics).select(F.inline(found("member_id_block", "topic_id_block"))) \
        .withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k) \
        .select("member_id", "position", "topic_id", "score")


def monthly_joins_per_group(members: DataFrame) -> DataFrame:
    """(group_id, month, joins): distinct memberships by the month of their
    earliest ``joined``."""
    pairs = members.where(F.col("member_id").isNotNull() & F.col("group_id").isNotNull()
                          & F.col("joined").isNotNull()) \
        .groupBy("member_id", "group_id").agg(F.min("joined").alias("joined"))
    return pairs.groupBy("group_id", F.trunc(F.to_date("joined"), "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("joins"))


def dense_monthly(joins: DataFrame, start: Column, end: Column) -> DataFrame:
    """(group_id, month, y) for every month from ``start`` (or the group's first
    month, if later) to ``end``, missing months as 0."""
    first = joins.groupBy("group_id").agg(F.min("month").alias("first")) \
        .where(F.col("first") <= end)
    grid = first.select("group_id", F.explode(F.sequence(
        F.greatest(F.col("first"), start), end, F.expr("interval 1 month"))).alias("month"))
    return grid.join(joins, ["group_id", "month"], "left").select(
        "group_id", "month", F.coalesce("joins", F.lit(0)).cast("double").alias("y"))


def latest_month(joins: DataFrame, as_of: dt.date | None = None) -> Column:
    """The last month with joins up to ``as_of`` (default: today). Later dates are
    errors in the data and must not move the forecast."""
    end = F.lit(as_of or dt.date.today())
    return joins.where(F.col("month") <= end).agg(F.max("month")).scalar()


def trend_forecast(joins: DataFrame, last: Column, horizon: int = 3, half_life: float = 6.0) -> DataFrame:
    """A least-squares line over each group's months up to ``last``, extended
    ``horizon`` months and clipped at 0. A month weighs half as much as the one
    ``half_life`` months after it."""
    start = joins.agg(F.min("month")).scalar()
    series = dense_monthly(joins, start, last).withColumn("x", F.months_between("month", last).cast("double")) \
        .withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life))
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    s = series.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"))
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("n") > 1, (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = s.select("group_id", "n", slope.alias("b"),
                   ((F.col("sy") - slope * F.col("sx")) / F.col("sw")).alias("a"))
    ahead = fit.select("group_id", "n", "a", "b",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "group_id", F.add_months(last, F.col("h")).alias("month"),
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * F.col("h")).alias("forecast_joins"),
        F.col("n").cast("int").alias("fitted_months"))


def group_growth_forecast(members: DataFrame, horizon: int = 3, as_of: dt.date | None = None) -> DataFrame:
    """Forecast each group's new memberships for the next ``horizon`` months.

    A membership is a distinct (member, group) pair, counted in the month of
    its earliest ``joined``. Each group's whole history up to ``as_of`` (default:
    today; missing months as 0) is fitted with a line that follows recent months
    more closely, computed from grouped sums; forecasts are clipped at 0.
    Returns group_id, month, forecast_joins, fitted_months.
    """
    joins = monthly_joins_per_group(members)
    return trend_forecast(joins, latest_month(joins, as_of), horizon)
