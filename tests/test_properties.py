"""Properties: upsert against a plain-Python model, and results that do not
depend on how the data is partitioned."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from huddle import jobs
from huddle.functions import expressions as X
from huddle.operators.upsert import upsert

T0 = dt.datetime(2018, 1, 1, 0, 0)
T1 = dt.datetime(2018, 1, 1, 0, 15)
keys = st.integers(min_value=0, max_value=12)
vals = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(keys, st.tuples(vals, vals), max_size=8),
       source=st.dictionaries(keys, st.tuples(vals, vals), max_size=8),
       update=st.sampled_from([None, ["a"], []]))
def test_upsert_matches_model(spark, target, source, update):
    t = spark.createDataFrame([(k, a, b, T0) for k, (a, b) in target.items()],
                              "k bigint, a string, b string, processed_at timestamp_ntz")
    s = spark.createDataFrame([(k, a, b) for k, (a, b) in source.items()],
                              "k bigint, a string, b string")
    got = {r["k"]: (r["a"], r["b"], r["processed_at"])
           for r in upsert(t, s, ["k"], update, X.timestamp_literal(T1)).collect()}
    cols = ["a", "b"] if update is None else update
    want = {k: (a, b, T0) for k, (a, b) in target.items()}
    for k, (a, b) in source.items():
        if k in want:
            old = want[k]
            want[k] = (a if "a" in cols else old[0], b if "b" in cols else old[1], T1)
        else:
            want[k] = (a, b, T1)
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    names = ["dim_groups_batch", "dim_members_batch", "events_analytics_batch",
             "fact_membership_engagement_batch", "sample_events_batch", "latest_event_version",
             "city_activity_ranking", "member_group_suggestions"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            runs.append({n: sorted(map(repr, getattr(jobs, n)(spark, sf).collect()))
                         for n in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]
