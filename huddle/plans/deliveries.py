"""Bring the marts up to date with exactly the rows that new raw rows touch.

A scheduled refresh upserts random samples of its batches. Where it is known which
raw rows are new, this module finds the mart keys they have a part in, also through
joins: a late group brings in its waiting events, memberships and topics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.operators.snapshots import MartStore
from huddle.plans.changes import hold_back
from huddle.plans.refresh import RawTables, build_batches, drop_null_keys, upsert_into
from huddle.schemas import MARTS
from huddle.sources.files import export_csv


def _touched(keys: Sequence[str], rows: DataFrame, new_rows: DataFrame,
             parents: Sequence[tuple[str, DataFrame, DataFrame, bool]] = ()) -> DataFrame:
    """Keys of ``rows`` whose joined rows hold a new one.

    ``parents`` are (column, all parent rows, new parent rows, required): a row
    without a required parent never reaches the mart.
    """
    found = []
    for changed in range(-1, len(parents)):
        part = new_rows if changed < 0 else rows
        for n, (column, every, new, required) in enumerate(parents):
            if n == changed:
                part = part.join(new.select(column), column, "left_semi")
            elif required:
                part = part.join(every.select(column), column, "left_semi")
        found.append(part.select(*keys))
    return drop_null_keys(reduce(DataFrame.unionByName, found), keys).distinct()


def touched_keys(raw: RawTables, new: RawTables) -> dict[str, DataFrame]:
    """Per mart, the keys for which its batch over ``raw`` finds a row of ``new``.

    ``raw`` holds all rows, the new ones included; a table without new rows is
    an empty one in ``new``.
    """
    group, topic = ("group_id", raw.groups, new.groups, True), ("topic_id", raw.topics, new.topics, True)
    named = F.col("event_name").isNotNull()
    return {
        "dim_groups": _touched(["group_id"], raw.groups, new.groups),
        "dim_members": _touched(["member_id"], raw.members, new.members),
        "events_analytics": _touched(["event_id"], raw.events.where(named), new.events.where(named),
                                     [group, ("venue_id", raw.venues, new.venues, False)]),
        "fact_membership_engagement": _touched(["member_id", "group_id"], raw.members, new.members, [group]),
        "dim_topics_bridge": _touched(["group_id", "topic_id"], raw.links, new.links, [group, topic]),
        "agg_venue_geomarketing": _touched(["venue_id"], raw.venues, new.venues, [("venue_id", raw.events, new.events, False)]),
    }


def update_marts(spark: SparkSession, raw: RawTables, root: str, run_id: str, as_of: dt.datetime,
                 new: RawTables | None = None, export_to: str | None = None) -> dict[str, DataFrame]:
    """Upsert what the rows in ``new`` touch, or the full batches without it, into
    the six marts; returns the marts afterwards.

    Keys with a NULL part are dropped. Venues with several summary rows are held
    back: what the mart knows of them stays as it is. Each mart commits on its own,
    and a retried run id redoes only those that did not.
    """
    today, now = X.run_clock(as_of)
    batches = build_batches(raw, today)
    if new is not None:
        touched = touched_keys(raw, new)
        batches = {name: batch.join(touched[name], list(MARTS[name].key), "left_semi") for name, batch in batches.items()}

    def one(name: str) -> DataFrame:
        batch = batches[name]
        if name == "agg_venue_geomarketing":
            batch, _ = hold_back(batch, MARTS[name].key, name)
        return upsert_into(MartStore(spark, root, MARTS[name]), batch, run_id, now, drop_nulls=True)

    with ThreadPoolExecutor(max_workers=len(batches)) as pool:
        marts = dict(zip(batches, pool.map(one, batches)))
    if export_to is not None:
        export_csv(marts["dim_topics_bridge"], f"{export_to.rstrip('/')}/dim_topics_bridge", run_id=run_id)
    return marts
