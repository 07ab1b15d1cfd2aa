"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.texts import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                           F.bit_xor(F.xxhash64("low", "high"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label every vertex of ``links`` (a, b) with the smallest vertex it reaches.

    Returns (vertex, component), without vertices that have no link to another.
    Each edge is kept once, as (high, low). The large-star step hangs the higher
    neighbours of a vertex on its lowest neighbour, the small-star step does the
    same with the lower neighbours (Kiveris et al., 2014). Both are a grouped
    minimum and a join, so no vertex's neighbours are ever gathered. The steps
    repeat until every edge points at its component's lowest vertex; long
    chains need a number of rounds that grows with the logarithm of their length.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "components")
    state = _state(edges)
    while state[0]:
        lowest = edges.select(F.col("low").alias("vertex"), F.col("low").alias("near")).union(
            edges.select("high", "low")).groupBy("vertex").agg(F.min("near").alias("lowest"))
        large = edges.join(lowest, F.col("low") == F.col("vertex")).select("high", F.col("lowest").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(small.union(least).distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("vertex"), F.col("low").alias("component")).union(roots)
