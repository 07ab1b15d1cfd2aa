"""Tie rows to the cities of the city table and compare the cities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.expressions import normalise_city
from huddle.operators.snapshots import VersionedTable
from huddle.operators.spatial import distance_km, has_place


def with_city_id(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``rows`` (city, lat, lon, ...) with the ``city_id`` of their city, however it is spelled.

    Case and surrounding white space don't matter. Where cities share a name, the
    nearest one counts, and the smaller id if two are equally near; a row or city
    without a place can't be near. Rows of no known city get NULL. A name meets
    one row that holds all its cities, so no row is ever multiplied.
    """
    place = F.when(has_place("latitude", "longitude"), F.struct("latitude", "longitude"))
    by_name = cities.where(F.col("city_id").isNotNull()).select(normalise_city("city").alias("_name"), "city_id", place.alias("place")) \
        .where(F.col("_name").isNotNull()).groupBy("_name").agg(
            F.min("city_id").alias("_first"), F.max("city_id").alias("_last"),
            F.collect_set(F.when(F.col("place").isNotNull(), F.struct("city_id", "place"))).alias("_placed"))
    nearest = F.array_min(F.transform("_placed", lambda c: F.struct(
        distance_km(F.col("lat"), F.col("lon"), c["place"]["latitude"], c["place"]["longitude"]).alias("km"), c["city_id"].alias("city_id"))))
    city_id = F.when(F.col("_first") == F.col("_last"), F.col("_first")).when(has_place(), nearest["city_id"])
    return rows.join(by_name, normalise_city("city") == F.col("_name"), "left").select(*rows.columns, city_id.alias("city_id"))


def link_cities(cities: DataFrame, groups: DataFrame, members: DataFrame, venues: DataFrame) -> DataFrame:
    """The city of every group, member and venue row: source, id, city_id.

    Groups name their city by its id, which counts if the city table has it.
    """
    known = cities.select(F.col("city_id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    parts = [groups.join(known, F.col("city_id") == F.col("_known"), "left").select(
        F.lit("groups").alias("source"), F.col("group_id").alias("id"), F.col("_known").alias("city_id"))]
    for source, rows, key in (("members", members, "member_id"), ("venues", venues, "venue_id")):
        parts.append(with_city_id(rows.select(F.col(key).alias("id"), "city", "lat", "lon"), cities).select(
            F.lit(source).alias("source"), "id", "city_id"))
    return reduce(DataFrame.unionByName, parts)


def city_scorecard(cities: DataFrame, groups: DataFrame, members: DataFrame, venues: DataFrame, events: DataFrame,
                   links: VersionedTable, run_id: str) -> DataFrame:
    """Groups, members, venues and events of every city, and of the rows without one (NULL).

    The city of every row is first stored in ``links`` as run ``run_id``. An id
    counts once in each city that its rows belong to.
    """
    links.commit(link_cities(cities, groups, members, venues), run_id)
    linked = links.current().where(F.col("id").isNotNull())
    sites = linked.where("source = 'venues'").select(F.col("id").alias("venue_id"), "city_id").distinct()
    held = events.select("event_id", "venue_id").where("event_id is not null and venue_id is not null").distinct().join(sites, "venue_id")
    ids = linked.select("city_id", "source", F.col("id").cast("string").alias("id")).unionByName(
        held.select("city_id", F.lit("events").alias("source"), F.col("event_id").alias("id"))).distinct()
    sources = ("groups", "members", "venues", "events")
    counts = ids.groupBy(F.col("city_id").alias("_city")).agg(*[F.count_if(F.col("source") == s).alias(s) for s in sources])
    all_cities = cities.select("city_id").unionByName(cities.sparkSession.createDataFrame([(None,)], "city_id long")).distinct()
    return all_cities.join(counts, F.col("city_id").eqNullSafe(F.col("_city")), "left").select(
        "city_id", *[F.coalesce(s, F.lit(0)).alias(s) for s in sources])
