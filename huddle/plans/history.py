"""Every state an event has been in, and when it held.

The stored history has one row per event and update time, also for updates that
changed nothing: a version that arrives late can then split a period in two. Rows
that start a period say when it ended. A delivery rewrites the rows of the events
that it brings versions of, and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.operators.snapshots import KeyedTable

#: What makes up the state of an event, in the order that settles between
#: versions with the same update time.
STATE = ["event_name", "event_status", "event_time", "venue_id", "fee_amount", "rsvp_limit", "maybe_rsvp_count"]


def _periods(versions: DataFrame) -> DataFrame:
    """One row per event and update time from any number of versions (event_id,
    valid_from, state): the greatest state counts, NULL lowest."""
    one = versions.groupBy("event_id", "valid_from").agg(F.max("state").alias("state"))
    by_time = Window.partitionBy("event_id").orderBy("valid_from")
    before = F.lag("state").over(by_time)
    marked = one.withColumn("starts", before.isNull() | ~F.col("state").eqNullSafe(before))
    backwards = Window.partitionBy("event_id").orderBy(F.desc("valid_from")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(F.col("starts"), F.col("valid_from")), ignorenulls=True).over(backwards)
    return marked.withColumn("valid_to", F.when(F.col("starts"), following))


class EventHistory:
    """The stored history below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, "event_history", ["event_id", "valid_from"])

    def add(self, events: DataFrame, run_id: str, now: Column) -> None:
        """Add the versions in ``events`` that have an id and an update time.

        They may be repeated, arrive in any order and be older than what is
        stored. A run id that was added before is skipped.
        """
        new = events.where("event_id is not null and updated is not null").select(
            "event_id", F.col("updated").alias("valid_from"), F.struct(*STATE).alias("state"))
        versions = new
        if self.table.exists():
            stored = self.table.current().select("event_id", "valid_from", "state")
            versions = new.unionByName(stored.join(new.select("event_id").distinct(), "event_id", "left_semi"))
        self.table.upsert(_periods(versions), run_id, None, now)

    def periods(self) -> DataFrame:
        """One row per period in which an event's state stayed the same;
        ``valid_to`` is NULL for the last."""
        return self.table.current().where("starts").select("event_id", "valid_from", "valid_to", "state.*")

    def as_of(self, when: Column) -> DataFrame:
        """The events as they were at ``when``: those known by then, in their state of that time."""
        held = (F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))
        return self.periods().where(held).select("event_id", *STATE)
