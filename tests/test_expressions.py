"""Measures and cleaning rules on small hand-built rows, NULLs included."""

import datetime as dt
from decimal import Decimal

import pytest

from huddle.functions import expressions as X
from huddle.operators.conform import conform, type_violations
from huddle.schemas import EVENTS_ANALYTICS


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_has_text(spark):
    got = _one(spark, "bio string", [(None,), ("   ",), ("x",), ("\tx",)], X.has_text("bio"))
    assert got == [False, False, True, True]


def test_minutes_round_half_away_from_zero(spark):
    got = _one(spark, "d bigint", [(89,), (90,), (None,), (150,), (-90,)],
               X.minutes_from_seconds("d"))
    assert got == [1, 2, None, 3, -2]


def test_potential_revenue(spark):
    rows = [(3, Decimal("2.50")), (3, None), (None, Decimal("2.50")), (4, Decimal("0.00"))]
    got = _one(spark, "n bigint, fee decimal(10,2)", rows, X.potential_revenue("n", "fee"))
    assert [None if v is None else float(v) for v in got] == [7.5, 0.0, None, 0.0]


def test_exact_percent_rounds_exactly(spark):
    rows = [(23, 160), (5, 0), (5, None), (None, 10), (3, 2), (1, 3), (2, 3)]
    got = _one(spark, "n bigint, d bigint", rows, X.exact_percent("n", "d"))
    # 23 of 160 is 14.375 exactly: a double would give 14.37.
    assert [None if v is None else float(v) for v in got] == [
        14.38, 0.0, 0.0, None, 150.0, 33.33, 66.67]


def test_tenure_days_calendar_boundaries(spark):
    as_of = X.date_literal("2018-01-01")
    rows = [(dt.datetime(2017, 12, 31, 23, 59),), (None,), (dt.datetime(2018, 1, 5),)]
    got = _one(spark, "joined timestamp_ntz", rows, X.calendar_days("joined", as_of))
    assert got == [1, None, -4]


def test_active_flag_is_exact(spark):
    rows = [("active",), ("Active",), (None,), ("active ",)]
    got = _one(spark, "s string", rows, X.is_exactly("s", "active"))
    assert got == [True, False, False, False]


def test_normalise_city(spark):
    rows = [(" Bogotá\t",), ("BOGOTÁ",), ("   ",), (None,)]
    got = _one(spark, "c string", rows, X.normalise_city("c"))
    assert got == ["BOGOTÁ", "BOGOTÁ", None, None]


def test_conform_raises_on_overflow(spark):
    df = spark.createDataFrame([(Decimal("1000.00"),)], "r decimal(20,2)")
    schema = spark.createDataFrame([], "r decimal(5,2)").schema
    with pytest.raises(Exception, match="does not fit"):
        conform(df, schema).collect()


def test_conform_keeps_fitting_values(spark):
    df = spark.createDataFrame([(Decimal("999.99"),), (None,)], "r decimal(20,2)")
    schema = spark.createDataFrame([], "r decimal(5,2)").schema
    assert [r[0] for r in conform(df, schema).collect()] == [Decimal("999.99"), None]


def test_type_violations_lists_offenders(spark):
    spec = EVENTS_ANALYTICS.table
    cols = ["event_id", "event_name", "group_engagement_rate"]
    schema = spark.createDataFrame(
        [], "event_id string, event_name string, group_engagement_rate decimal(5,2)").schema
    df = spark.createDataFrame(
        [("e1", "x" * 256, Decimal("1000.00")), ("e2", "ok", Decimal("999.99")),
         ("e3", None, None)],
        "event_id string, event_name string, group_engagement_rate decimal(20,2)")
    lengths = {k: v for k, v in spec.length_limits().items() if k in cols}
    got = sorted(tuple(r) for r in type_violations(df, "event_id", schema, lengths).collect())
    assert [g[:2] for g in got] == [("e1", "event_name"), ("e1", "group_engagement_rate")]
