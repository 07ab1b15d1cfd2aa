"""Keyed upsert semantics and versioned commits on small hand-built marts.

All rows here are made up for the tests.
"""

import pytest


from huddle.functions import expressions as X
from huddle.operators.snapshots import MERGE_AFTER, KeyedTable, MartStore
from huddle.operators.upsert import source_key_violations, upsert
from huddle.plans.refresh import upsert_into
from huddle.schemas import AGG_VENUE_GEOMARKETING, DIM_GROUPS, DIM_TOPICS_BRIDGE

def T1():
    return X.timestamp_literal("2018-01-01 00:00:00")


def T2():
    return X.timestamp_literal("2018-01-01 00:15:00")
TARGET = "k bigint, a string, b string, processed_at timestamp_ntz"


def _target(spark, rows):
    return spark.createDataFrame(rows, TARGET)


def _ts(s):
    import datetime as dt
    return dt.datetime.fromisoformat(s)


def test_matched_null_overwrites_and_kept_column_stays(spark):
    t = _target(spark, [(1, "a1", "b1", _ts("2018-01-01 00:00:00")),
                        (2, "a2", "b2", _ts("2018-01-01 00:00:00"))])
    s = spark.createDataFrame([(1, None, "B1"), (3, "a3", "b3")], "k bigint, a string, b string")
    out = {r["k"]: r for r in upsert(t, s, ["k"], ["a"], T2()).collect()}
    assert out[1]["a"] is None and out[1]["b"] == "b1"
    assert out[1]["processed_at"] == _ts("2018-01-01 00:15:00")
    assert out[2]["a"] == "a2" and out[2]["processed_at"] == _ts("2018-01-01 00:00:00")
    assert out[3]["a"] == "a3" and out[3]["b"] == "b3"


def test_touch_only_keeps_names(spark):
    t = _target(spark, [(1, "old", "x", _ts("2018-01-01 00:00:00"))])
    s = spark.createDataFrame([(1, "new", "y")], "k bigint, a string, b string")
    r = upsert(t, s, ["k"], [], T2()).collect()[0]
    assert (r["a"], r["b"], r["processed_at"]) == ("old", "x", _ts("2018-01-01 00:15:00"))


def test_repeated_or_null_source_key_fails(spark):
    t = _target(spark, [])
    s = spark.createDataFrame([(1, "x", "y"), (1, "z", "w")], "k bigint, a string, b string")
    with pytest.raises(Exception, match="repeated key"):
        upsert(t, s, ["k"], None, T1()).collect()
    s = spark.createDataFrame([(None, "x", "y")], "k bigint, a string, b string")
    with pytest.raises(Exception, match="NULL key"):
        upsert(t, s, ["k"], None, T1()).collect()


def test_source_key_violations(spark):
    s = spark.createDataFrame([(1, 2), (1, 2), (None, 3), (4, 5)], "a bigint, b bigint")
    got = sorted(tuple(r) for r in source_key_violations(s, ["a", "b"], "M").collect())
    assert got == [("M", "1|2", 2), ("M", "NULL|3", 1)]


def _groups_batch(spark, rows):
    return spark.createDataFrame(rows, DIM_GROUPS.batch_schema)


def test_first_run_replay_and_kept_columns(spark, scratch):
    store = MartStore(spark, scratch, DIM_GROUPS)
    store.ensure_exists()
    assert store.current().count() == 0 and store.current().schema == DIM_GROUPS.schema
    b1 = _groups_batch(spark, [(1, "Name", "Cat", "City", "us", 10, None, "Org")])
    upsert_into(store, b1, "run-1", T1())
    b2 = _groups_batch(spark, [(1, "New", "Cat2", "City2", "fr", 12, None, "Org2")])
    upsert_into(store, b2, "run-2", T2())
    # Replaying a committed run changes nothing.
    upsert_into(store, _groups_batch(spark, [(1, "X", "X", "X", "x", 0, None, "X")]), "run-2", T2())
    r = store.current().collect()[0]
    assert (r["group_name"], r["total_members"]) == ("New", 12)
    assert (r["category_name"], r["city_name"], r["organizer_name"]) == ("Cat", "City", "Org")


def test_failed_write_keeps_previous_version(spark, scratch):
    store = MartStore(spark, scratch, AGG_VENUE_GEOMARKETING)
    ok = spark.createDataFrame([(1, "V", "c", "s", 0, None, 0)], AGG_VENUE_GEOMARKETING.batch_schema)
    upsert_into(store, ok, "run-1", T1())
    dup = spark.createDataFrame([(2, "V", "c", "s", 0, None, 0), (2, "W", "c", "s", 0, None, 0)],
                                AGG_VENUE_GEOMARKETING.batch_schema)
    with pytest.raises(Exception):
        upsert_into(store, dup, "run-2", T2())
    assert [r["venue_id"] for r in store.current().collect()] == [1]
    assert not store.is_committed("run-2")


def test_bridge_touch_only_mart(spark, scratch):
    store = MartStore(spark, scratch, DIM_TOPICS_BRIDGE)
    b = spark.createDataFrame([(1, 2, "G", "T", "C")], DIM_TOPICS_BRIDGE.batch_schema)
    upsert_into(store, b, "run-1", T1())
    b2 = spark.createDataFrame([(1, 2, "g", "t", "c"), (3, 4, "g3", "t4", "c")],
                               DIM_TOPICS_BRIDGE.batch_schema)
    out = {(r[0], r[1]): r for r in upsert_into(store, b2, "run-2", T2()).collect()}
    assert out[(1, 2)]["group_name"] == "G" and out[(3, 4)]["group_name"] == "g3"


def test_upsert_writes_only_touched_rows(spark, scratch):
    store = MartStore(spark, scratch, DIM_TOPICS_BRIDGE)
    many = spark.range(5000).selectExpr("id group_id", "id topic_id", "'G' group_name", "'T' topic_name", "'C' category_name")
    upsert_into(store, many, "run-1", T1())
    after = upsert_into(store, many.where("group_id >= 4995").union(many.selectExpr(
        "group_id + 5000", "topic_id", "group_name", "topic_name", "category_name").limit(5)), "run-2", T2())
    assert spark.read.parquet(store.current_path()).count() == 10
    assert after.count() == store.current().count() == 5005
    assert store.current().where(f"processed_at = timestamp_ntz'{_ts('2018-01-01 00:15:00')}'").count() == 10


def test_many_upserts_match_a_dictionary(spark, scratch):
    table = KeyedTable(spark, scratch, "t", ["k"])
    wanted = {}
    for run in range(MERGE_AFTER + 3):
        rows = {run % 4: f"a{run}", 10 + run: None}
        for k, a in rows.items():
            wanted[k] = (a, wanted[k][1] if k in wanted else f"b{run}")
        batch = spark.createDataFrame([(k, a, f"b{run}") for k, a in rows.items()], "k bigint, a string, b string")
        table.upsert(batch, f"run-{run}", ["a"], T1())
    assert {r["k"]: (r["a"], r["b"]) for r in table.current().collect()} == wanted
    assert len(table.current_paths()) < MERGE_AFTER
