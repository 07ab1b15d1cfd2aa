"""Ready-to-run jobs: each takes a session and the folder of raw Parquet
tables and returns its result as a DataFrame.

Each job reads only the raw tables it needs (Catalyst then prunes their
columns and pushes filters into the scans) and hands them to the function of
the same name in ``huddle.plans``, whose docstring states what it computes.

Jobs that write (upserts, refreshes, models) put their output in a fresh
folder below the shared checkpoint folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions import expressions as X
from huddle.operators.conform import type_violations
from huddle.operators.sampling import sample_percent
from huddle.operators.snapshots import MartStore, VersionedTable
from huddle.operators.upsert import source_key_violations
from huddle.plans import (audits, cities, estimates, evaluation, invitations, marts as M, models, network, places, reports,
                          segments)
from huddle.plans.changes import hold_back
from huddle.plans.history import EventHistory
from huddle.plans.refresh import RawTables, freshness, refresh, stamped_keys, upsert_into
from huddle.schemas import AGG_VENUE_GEOMARKETING, DIM_MEMBERS, EVENTS_ANALYTICS, VENUES_RAW, TableSpec
from huddle.session import work_folder
from huddle.sources.landing import parse_lines, quarantine_lines
from huddle.sources.tables import read_raw

AS_OF = dt.date(2018, 1, 1)
T1 = dt.datetime(2018, 1, 1, 0, 0, 0)
T2 = dt.datetime(2018, 1, 1, 0, 15, 0)


def _r(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_raw(spark, root, n) for n in names]


# Mart batches ---------------------------------------------------------------

def dim_groups_batch(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_groups(*_r(spark, root, "groups_raw"))


def dim_members_batch(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_members(*_r(spark, root, "members_raw"))


def events_analytics_batch(spark: SparkSession, root: str) -> DataFrame:
    return M.events_analytics(*_r(spark, root, "events_raw", "groups_raw", "venues_raw"))


def fact_membership_engagement_batch(spark: SparkSession, root: str) -> DataFrame:
    return M.membership_facts(*_r(spark, root, "members_raw", "groups_raw"), AS_OF)


def dim_topics_bridge_batch(spark: SparkSession, root: str) -> DataFrame:
    return M.topics_bridge(*_r(spark, root, "groups_topics_raw", "groups_raw", "topics_raw"))


def venue_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.venue_summary(*_r(spark, root, "venues_raw", "events_raw"))


def agg_venue_geomarketing(spark: SparkSession, root: str) -> DataFrame:
    """The venue summary, upserted into a fresh venue mart and read back.

    The upsert fails if one venue id yields two summary rows.
    """
    store = MartStore(spark, work_folder(spark, "venue-summary"), AGG_VENUE_GEOMARKETING)
    mart = upsert_into(store, venue_summary(spark, root), "run-1", X.timestamp_literal(T1))
    return mart.drop("processed_at")


# Sampled batches ------------------------------------------------------------

def _sample(df: DataFrame, percent: float, keys, salt: str) -> DataFrame:
    return sample_percent(df, percent, keys=list(keys), salt=salt)


def sample_groups_batch(spark: SparkSession, root: str) -> DataFrame:
    return _sample(dim_groups_batch(spark, root), 20, ["group_id"], "run-1/dim_groups")


def sample_members_batch(spark: SparkSession, root: str) -> DataFrame:
    return _sample(dim_members_batch(spark, root), 15, ["member_id"], "run-1/dim_members")


def sample_events_batch(spark: SparkSession, root: str) -> DataFrame:
    return _sample(events_analytics_batch(spark, root), 10, ["event_id"],
                   "run-1/events_analytics")


def sample_membership_batch(spark: SparkSession, root: str) -> DataFrame:
    return _sample(fact_membership_engagement_batch(spark, root), 10,
                   ["member_id", "group_id"], "run-1/fact_membership_engagement")


def sample_bridge_batch(spark: SparkSession, root: str) -> DataFrame:
    return _sample(dim_topics_bridge_batch(spark, root), 20, ["group_id", "topic_id"],
                   "run-1/dim_topics_bridge")


def keyed_sample_repeatable(spark: SparkSession, root: str) -> DataFrame:
    """Event ids kept at 10% under salts 'run1' and 'run2'."""
    ids = events_analytics_batch(spark, root).select("event_id")
    parts = [sample_percent(ids, 10, keys=["event_id"], salt=s).select(
        "event_id", F.lit(s).alias("salt")) for s in ("run1", "run2")]
    return parts[0].unionByName(parts[1])


# Refresh, upserts and monitoring -------------------------------------------

def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """One refresh into fresh marts; returns the freshness report afterwards."""
    out = work_folder(spark, "refresh")
    raw = RawTables.load(spark, root)
    marts = refresh(spark, raw, f"{out}/marts", "run-1", T1, export_to=f"{out}/export")
    return freshness(marts)


def refresh_marts_two_runs(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes with run ids of their own, a quarter of an hour apart; returns
    every row of the six marts by its key, with the stamp of the run that last wrote it."""
    out = work_folder(spark, "two-refreshes")
    raw = RawTables.load(spark, root)
    for run_id, now in (("r1", T1), ("r2", T2)):
        marts = refresh(spark, raw, f"{out}/marts", run_id, now, export_to=f"{out}/export")
    return stamped_keys(marts)


def venue_delivery_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Take delivered venue lines into the venue table and bring the venue mart up to date.

    Good lines are appended to the table, bad ones go to quarantine with their
    reasons. Venues with conflicting rows are listed and held back: what the mart
    knows of them stays as it is. Returns the mart.
    """
    out = work_folder(spark, "venue-delivery")
    venues, events = _r(spark, root, "venues_raw", "events_raw")
    table = VersionedTable(spark, out, "venues_raw", VENUES_RAW.schema)
    store = MartStore(spark, out, AGG_VENUE_GEOMARKETING)
    held_back = VersionedTable(spark, out, "held_back")
    lines = spark.read.parquet(f"{root}/landing_csv_lines.parquet")

    def bring_up_to_date(run_id: str, now: dt.datetime) -> DataFrame:
        batch, held = hold_back(M.venue_summary(table.current(), events), ["venue_id"], store.name)
        held_back.commit(held, run_id)
        return upsert_into(store, batch, run_id, X.timestamp_literal(now))

    table.commit(venues, "stored")
    bring_up_to_date("before", T1)
    table.commit(parse_lines(lines).drop("file_name", "line_no"), "delivery", "append")
    VersionedTable(spark, out, "venues_raw_rejects").commit(quarantine_lines(lines), "delivery")
    return bring_up_to_date("after", T2)


def upsert_first_run(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the venue summary into a mart that does not exist yet, then
    apply an empty batch; returns the mart."""
    store = MartStore(spark, work_folder(spark, "first-run"), AGG_VENUE_GEOMARKETING)
    store.ensure_exists()
    now = X.timestamp_literal(T1)
    upsert_into(store, venue_summary(spark, root), "run-1", now)
    empty = spark.createDataFrame([], AGG_VENUE_GEOMARKETING.batch_schema)
    return upsert_into(store, empty, "run-2", X.timestamp_literal(dt.datetime(2018, 1, 1, 0, 15)))


def upsert_replay_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Apply run 1 of the member dimension twice; the second is skipped."""
    store = MartStore(spark, work_folder(spark, "replay"), DIM_MEMBERS)
    batch = dim_members_batch(spark, root)
    now = X.timestamp_literal(T1)
    upsert_into(store, batch, "run-1", now)
    return upsert_into(store, batch, "run-1", now)


def upsert_source_key_guard(spark: SparkSession, root: str) -> DataFrame:
    v = source_key_violations(venue_summary(spark, root), ["venue_id"], "AGG_VENUE_GEOMARKETING")
    f = source_key_violations(fact_membership_engagement_batch(spark, root),
                              ["member_id", "group_id"], "FACT_MEMBERSHIP_ENGAGEMENT")
    return v.unionByName(f)


def mart_type_violations(spark: SparkSession, root: str) -> DataFrame:
    exact = M.events_analytics_exact(*_r(spark, root, "events_raw", "groups_raw", "venues_raw"))
    spec: TableSpec = EVENTS_ANALYTICS.table
    return type_violations(exact, "event_id", spec.schema, spec.length_limits())


# Delivered CSV lines --------------------------------------------------------

def parse_landing_csv(spark: SparkSession, root: str) -> DataFrame:
    """Append the good lines to the venue raw table and return what it holds."""
    lines = spark.read.parquet(f"{root}/landing_csv_lines.parquet")
    return _loaded(spark, "venues_raw", parse_lines(lines))


def quarantine_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the bad lines with their reasons to the quarantine table and return it."""
    lines = spark.read.parquet(f"{root}/landing_csv_lines.parquet")
    return _loaded(spark, "venues_raw_rejects", quarantine_lines(lines))


def _loaded(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    table = VersionedTable(spark, work_folder(spark, "landing"), name, rows.schema)
    table.commit(rows, "landing", "append")
    return table.current()


# Audits and reports ---------------------------------------------------------

def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.raw_table_profile({n: read_raw(spark, root, n) for n in audits.PROFILE_KEYS})


def orphan_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_reference_audit({n: read_raw(spark, root, n) for n in (
        "events_raw", "members_raw", "groups_topics_raw", "members_topics_raw", "groups_raw",
        "venues_raw", "topics_raw")})


def city_activity_ranking(spark, root):
    return reports.city_activity_ranking(*_r(spark, root, "members_raw"))


def bio_length_vs_groups(spark, root):
    return reports.bio_length_vs_groups(*_r(spark, root, "members_raw"))


def category_event_summary(spark, root):
    return reports.category_event_summary(*_r(spark, root, "events_raw", "groups_raw",
                                              "venues_raw"))


def topic_popularity_members(spark, root):
    return reports.topic_popularity_members(*_r(spark, root, "members_topics_raw", "topics_raw"))


def topic_popularity_groups(spark, root):
    return reports.topic_popularity_groups(*_r(spark, root, "groups_topics_raw", "groups_raw",
                                               "topics_raw"))


def top_groups_per_city(spark, root):
    return reports.top_groups_per_city(*_r(spark, root, "groups_raw"))


def monthly_events_by_category(spark, root):
    return reports.monthly_events_by_category(*_r(spark, root, "events_raw", "groups_raw"))


def member_group_count_histogram(spark, root):
    return reports.member_group_count_histogram(*_r(spark, root, "members_raw"))


def organizer_portfolio(spark, root):
    return reports.organizer_portfolio(*_r(spark, root, "groups_raw"))


def stale_event_copies(spark, root):
    return reports.stale_event_copies(*_r(spark, root, "events_raw", "groups_raw"))


def city_name_variants(spark, root):
    return reports.city_name_variants(*_r(spark, root, "members_raw", "groups_raw", "venues_raw"))


def latest_event_version(spark, root):
    return reports.latest_event_version(*_r(spark, root, "events_raw"))


def event_status_summary(spark, root):
    return reports.event_status_summary(*_r(spark, root, "events_raw"))


def group_member_recency(spark, root):
    return reports.group_member_recency(*_r(spark, root, "members_raw"))


def venue_concentration_by_city(spark, root):
    return reports.venue_concentration_by_city(*_r(spark, root, "events_raw", "venues_raw"))


def premium_revenue_by_group(spark, root):
    return reports.premium_revenue_by_group(*_r(spark, root, "events_raw"))


def member_retention_cohorts(spark, root):
    return reports.member_retention_cohorts(*_r(spark, root, "members_raw"))


def event_local_audience(spark, root):
    return places.event_local_audience(*_r(spark, root, "events_raw", "venues_raw", "members_raw", "members_topics_raw",
                                           "groups_topics_raw"))


def event_invitation_plan(spark, root):
    return invitations.invite(invitations.candidates(*_r(spark, root, "events_raw", "venues_raw", "members_raw", "members_topics_raw",
                                                         "groups_topics_raw"), per_member=invitations.PER_MEMBER))


def city_scorecard(spark, root):
    links = VersionedTable(spark, work_folder(spark, "cities"), "city_links")
    return cities.city_scorecard(*_r(spark, root, "cities_raw", "groups_raw", "members_raw", "venues_raw", "events_raw"), links, "run-1")


def event_history(spark, root):
    """Every state each event has been in, from a fresh history of all event rows."""
    history = EventHistory(spark, work_folder(spark, "event-history"))
    history.add(*_r(spark, root, "events_raw"), "run-1", X.timestamp_literal(T1))
    return history.periods()


def venue_double_bookings(spark, root):
    return places.venue_double_bookings(*_r(spark, root, "events_raw", "past_events_raw"))


def venue_heatmap_cells(spark, root):
    return places.venue_heatmap_cells(*_r(spark, root, "venues_raw", "events_raw"))


# Network ------------------------------------------------------------------

def group_overlap_shared_members(spark, root):
    return network.group_overlap_shared_members(*_r(spark, root, "members_raw"))


def topic_cooccurrence(spark, root):
    return network.topic_cooccurrence(*_r(spark, root, "groups_topics_raw"))


def member_group_suggestions(spark, root):
    return network.member_group_suggestions(*_r(spark, root, "members_topics_raw",
                                                "groups_topics_raw", "members_raw"))


def interest_alignment(spark, root):
    return network.interest_alignment(*_r(spark, root, "members_topics_raw", "groups_topics_raw",
                                          "members_raw"))


def group_member_components(spark, root):
    return network.group_member_components(*_r(spark, root, "members_raw"))


def group_influence_rank(spark, root):
    return network.group_influence_rank(*_r(spark, root, "members_raw"))


def topic_communities(spark, root):
    return network.topic_communities(*_r(spark, root, "groups_topics_raw"))


# Estimates ----------------------------------------------------------------

def approx_distinct_members_per_city(spark, root):
    return estimates.approx_distinct_members_per_city(*_r(spark, root, "members_raw"))


def approx_rsvp_percentiles_by_category(spark, root):
    return estimates.approx_rsvp_percentiles_by_category(*_r(spark, root, "events_raw",
                                                             "groups_raw", "venues_raw"))


def heavy_hitter_topics(spark, root):
    return estimates.heavy_hitter_topics(*_r(spark, root, "members_topics_raw"))


def near_duplicate_group_descriptions(spark, root):
    return estimates.near_duplicate_group_descriptions(*_r(spark, root, "groups_raw"))


# Models -------------------------------------------------------------------

def event_rsvp_model(spark, root):
    return models.event_rsvp_model(*_r(spark, root, "past_events_raw", "events_raw", "groups_raw", "venues_raw"),
                                   model_path=work_folder(spark, "event-rsvp-model"))


def member_status_classifier(spark, root):
    return models.member_status_classifier(*_r(spark, root, "members_raw", "groups_raw"),
                                           as_of=AS_OF,
                                           model_path=work_folder(spark, "status-model"))


def member_interest_segments(spark, root):
    return segments.member_interest_segments(*_r(spark, root, "past_interests_raw"))


def topic_interest_factorization(spark, root):
    return models.topic_interest_factorization(*_r(spark, root, "members_topics_raw"),
                                               model_path=work_folder(spark, "topic-als"))


def group_growth_forecast(spark, root):
    return models.group_growth_forecast(*_r(spark, root, "members_raw"))



# Held-out evaluation ------------------------------------------------------

def event_rsvp_model_report(spark, root):
    """Held-out RMSE of the RSVP model next to the training-mean baseline."""
    path = work_folder(spark, "event-rsvp-report")
    models.event_rsvp_model(*_r(spark, root, "past_events_raw", "events_raw", "groups_raw", "venues_raw"),
                            model_path=path).count()
    return spark.read.json(f"{path}/metrics")


def member_status_classifier_report(spark, root):
    return evaluation.member_status_report(*_r(spark, root, "members_raw", "groups_raw"), AS_OF)


def topic_interest_factorization_recall(spark, root):
    return evaluation.topic_recall_report(*_r(spark, root, "members_topics_raw"))


def group_growth_forecast_backtest(spark, root):
    return evaluation.growth_backtest_report(*_r(spark, root, "members_raw"))


def topic_communities_modularity(spark, root):
    return evaluation.topic_communities_modularity(*_r(spark, root, "groups_topics_raw"))
