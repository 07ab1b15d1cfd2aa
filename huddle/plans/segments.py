"""Segments of members with like interests."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _split(sets: DataFrame, parts: int) -> DataFrame:
    """``sets`` with ``part``: clusters by the angle between their vectors, each set
    weighing as much as it has members."""
    means = KMeans(k=parts, featuresCol="vector", predictionCol="part", distanceMeasure="cosine", weightCol="members", seed=17)
    return means.fit(sets).transform(sets)


def member_interest_segments(interests: DataFrame, segments: int = 12, most_segments: int = 20,
                             most_share: float = 0.3) -> DataFrame:
    """Divide members into at most ``most_segments`` segments by their topics.

    Returns member_id and segment, a number without a meaning. Members with the
    same topics are one point, so they always share a segment. Rare topics say more
    about a member than popular ones and weigh more. A segment with over
    ``most_share`` of all members is divided again, unless all of them have the
    same topics. Rows without a member or topic are ignored.
    """
    topics = F.array_sort(F.collect_set("topic_id")).cast("array<string>")
    members = interests.where(F.col("member_id").isNotNull() & F.col("topic_id").isNotNull()) \
        .groupBy("member_id").agg(topics.alias("topics")).withColumn("set", F.sha2(F.array_join("topics", ","), 256)).checkpoint()
    sets = members.groupBy("set").agg(F.first("topics").alias("topics"), F.count(F.lit(1)).cast("double").alias("members"))
    total = members.count()
    if not total:
        return members.select("member_id", F.lit(0).alias("segment"))
    vectors = Pipeline(stages=[CountVectorizer(inputCol="topics", outputCol="counts"), IDF(inputCol="counts", outputCol="weighed"),
                               Normalizer(inputCol="weighed", outputCol="vector")])
    # A topic that everyone has weighs nothing, and a set of such topics has no angle.
    sets = vectors.fit(sets).transform(sets).select("set", "members", "vector").checkpoint()
    told = F.exists(vector_to_array("vector"), lambda x: x != 0)
    found, todo, number = [sets.where(~told).select("set", F.lit(0).alias("segment"))], [(sets.where(told), segments)], 1
    while todo:
        part, wanted = todo.pop(0)
        split = _split(part, wanted).checkpoint()
        sizes = {r["part"]: (r["n"], r["sets"]) for r in split.groupBy("part").agg(
            F.sum("members").alias("n"), F.count(F.lit(1)).alias("sets")).collect()}
        for k, (n, different) in sizes.items():
            own = split.where(F.col("part") == k)
            room = most_segments - number - len(sizes) - sum(w for _, w in todo)
            if n > most_share * total and different > 1 and room > 1 and len(sizes) > 1:
                todo.append((own.drop("part"), min(4, room)))
            else:
                found.append(own.select("set", F.lit(number).alias("segment")))
                number += 1
    return members.join(reduce(DataFrame.unionByName, found), "set").select("member_id", "segment")
