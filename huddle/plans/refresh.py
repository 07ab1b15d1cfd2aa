"""One scheduled refresh of the six marts, and the freshness report.

A refresh builds the six batches from the raw tables, samples five of them
with the run id as salt (so a retry draws the same rows and the next run draws
new ones), upserts each into its mart with one clock value for the whole run,
and exports the topic bridge. Every mart reads only raw tables, so the six
upserts are independent; each is committed on its own and skipped on replay.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.operators.conform import conform
from huddle.operators.sampling import sample_percent
from huddle.operators.snapshots import MartStore
from huddle.operators.stage import freeze
from huddle.operators.upsert import key_text
from huddle.plans import marts as M
from huddle.schemas import MARTS, MartSpec
from huddle.sources.files import export_csv
from huddle.sources.tables import read_raw


@dataclass(frozen=True)
class RawTables:
    groups: DataFrame
    members: DataFrame
    events: DataFrame
    venues: DataFrame
    links: DataFrame
    topics: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> RawTables:
        return cls(*(read_raw(spark, root, n) for n in (
            "groups_raw", "members_raw", "events_raw", "venues_raw", "groups_topics_raw",
            "topics_raw")))


def build_batches(raw: RawTables, as_of) -> dict[str, DataFrame]:
    """The six full batches, keyed by mart name."""
    return {
        "dim_groups": M.dim_groups(raw.groups),
        "dim_members": M.dim_members(raw.members),
        "events_analytics": M.events_analytics(raw.events, raw.groups, raw.venues),
        "fact_membership_engagement": M.membership_facts(raw.members, raw.groups, as_of),
        "dim_topics_bridge": M.topics_bridge(raw.links, raw.groups, raw.topics),
        "agg_venue_geomarketing": M.venue_summary(raw.venues, raw.events),
    }


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        t = F.col(k).isNotNull()
        cond = t if cond is None else cond & t
    return df.where(cond)


def upsert_into(store: MartStore, batch: DataFrame, run_id: str, now: Column,
                drop_nulls: bool = False) -> DataFrame:
    """Upsert ``batch`` into the mart of ``store`` as run ``run_id``.

    A run id already committed is skipped. Returns the mart afterwards.
    """
    spec: MartSpec = store.spec
    if drop_nulls:
        batch = drop_null_keys(batch, spec.key)
    batch = conform(batch, spec.batch_schema, spec.table.length_limits())
    return store.upsert(batch, run_id, spec.update_cols, now)


def refresh(spark: SparkSession, raw: RawTables, root: str, run_id: str,
            as_of: dt.datetime | None = None, export_to: str | None = None,
            keyed_sample: bool = True) -> dict[str, DataFrame]:
    """One incremental run over all six marts; returns the marts afterwards.

    NULL keys are dropped from the group, event and membership batches, since
    they could never match a stored row; the venue summary keeps the strict
    check and fails on a venue id that yields two rows. The clock is read
    once (``as_of``, default UTC now) for every mart. With
    ``keyed_sample=False`` batches are Bernoulli samples instead, frozen in
    the checkpoint folder so the upsert's passes all see the same rows.

    Each mart commits on its own. If one upsert fails, the others still
    commit and the error is raised; retrying the same run id skips the marts
    already done and redoes only the failed one, drawing the same keyed
    sample.
    """
    as_of = as_of or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    today, now = X.run_clock(as_of)
    batches = build_batches(raw, today)

    def one(name: str) -> DataFrame:
        spec = MARTS[name]
        batch = batches[name]
        if spec.sample_percent is not None and keyed_sample:
            batch = sample_percent(batch, spec.sample_percent, keys=list(spec.key),
                                   salt=f"{run_id}/{name}")
        elif spec.sample_percent is not None:
            batch = freeze(sample_percent(batch, spec.sample_percent))
        return upsert_into(MartStore(spark, root, spec), batch, run_id, now,
                           drop_nulls=name != "agg_venue_geomarketing")

    # The six marts are independent: submit their jobs side by side so small
    # marts do not wait for large ones and the cluster stays busy.
    with ThreadPoolExecutor(max_workers=len(batches)) as pool:
        out = dict(zip(batches, pool.map(one, list(batches))))
    if export_to is not None:
        export_csv(out["dim_topics_bridge"], f"{export_to.rstrip('/')}/dim_topics_bridge",
                   run_id=run_id)
    return out


def freshness(marts: dict[str, DataFrame]) -> DataFrame:
    """Every distinct write stamp of every mart, tagged with its upper-case
    name, newest first (NULL first).

    Each mart contributes its distinct stamps (partial aggregation keeps that
    to a handful of rows per partition), the union is deduplicated once and
    sorted; the sort sees only the distinct stamps.
    """
    parts = [df.select(F.lit(name.upper()).alias("tabla"), "processed_at")
             for name, df in marts.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.distinct().orderBy(F.col("processed_at").desc_nulls_first(), "tabla")


def stamped_keys(marts: dict[str, DataFrame]) -> DataFrame:
    """Every row of every mart by its key: tabla, key_text, processed_at."""
    parts = [df.select(F.lit(name.upper()).alias("tabla"), key_text(MARTS[name].key).alias("key_text"), "processed_at")
             for name, df in marts.items()]
    return reduce(DataFrame.unionByName, parts)


def read_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: MartStore(spark, root, spec).current() for name, spec in MARTS.items()}
