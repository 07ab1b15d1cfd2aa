"""Physical plans: pruned scans, pushed filters, partial group limits, no Python."""

import contextlib
import io
import os

import pytest

from huddle import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", [
    "dim_groups_batch", "dim_members_batch", "events_analytics_batch",
    "fact_membership_engagement_batch", "dim_topics_bridge_batch", "venue_summary",
    "city_activity_ranking", "latest_event_version", "member_group_suggestions",
    "parse_landing_csv", "near_duplicate_group_descriptions", "raw_table_profile",
])
def test_no_python_in_plans(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_dedup_cut_before_the_shuffle(spark, sf):
    plan = _plan(jobs.dim_members_batch(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_event_scan_reads_few_columns_and_pushes_filters(spark, sf):
    plan = _plan(jobs.events_analytics_batch(spark, sf))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<")]
    widest = max(s.count(":") - 1 for s in scans)
    assert widest <= 10, scans
    assert "PushedFilters: [IsNotNull(event_name), IsNotNull(group_id)]" in plan


@pytest.mark.parametrize("name", ["fact_membership_engagement_batch", "dim_topics_bridge_batch"])
def test_rows_of_a_large_group_are_spread_before_the_key_check(spark, sf, name):
    """Joined by group or topic, the batch is dealt anew by its whole key."""
    from huddle.operators.upsert import guard_source_keys
    from huddle.schemas import DIM_TOPICS_BRIDGE, FACT_MEMBERSHIP_ENGAGEMENT

    spec = {s.name: s for s in (DIM_TOPICS_BRIDGE, FACT_MEMBERSHIP_ENGAGEMENT)}[name.removesuffix("_batch")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            guard_source_keys(getattr(jobs, name)(spark, sf), spec.key).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above_join = buf.getvalue().split("SortMergeJoin")[0]
    assert "Exchange hashpartitioning(" in above_join[above_join.rindex("Window ["):]
