"""Two scheduled refreshes, a replay, and the freshness report."""

import datetime as dt
import os

from huddle.plans.refresh import RawTables, build_batches, freshness, read_marts, refresh
from huddle.schemas import MARTS

T1 = dt.datetime(2018, 1, 1, 0, 0)
T2 = dt.datetime(2018, 1, 1, 0, 15)


def _keys(df, spec):
    return sorted(tuple(r) for r in df.select(*spec.key).collect())


def test_two_runs_and_replay(spark, data_dir, scratch):
    raw = RawTables.load(spark, os.path.join(data_dir, "sf0.01"))
    root = os.path.join(scratch, "marts")
    full = build_batches(raw, T1.date())
    refresh(spark, raw, root, "r1", T1, export_to=os.path.join(scratch, "export"))
    after2 = refresh(spark, raw, root, "r2", T2)
    snapshot = {n: sorted(map(tuple, df.collect())) for n, df in after2.items()}
    for name, df in after2.items():
        spec = MARTS[name]
        keys = _keys(df, spec)
        assert len(keys) == len(set(keys))
        assert set(keys) <= set(_keys(full[name].dropna(subset=list(spec.key)), spec))
    # The venue summary is not sampled: every venue, restamped by each run.
    assert _keys(after2["agg_venue_geomarketing"], MARTS["agg_venue_geomarketing"]) == \
        _keys(full["agg_venue_geomarketing"], MARTS["agg_venue_geomarketing"])
    report = {(r[0], r[1]) for r in freshness(after2).collect()}
    assert ("AGG_VENUE_GEOMARKETING", T2) in report
    assert ("AGG_VENUE_GEOMARKETING", T1) not in report
    assert ("DIM_GROUPS", T1) in report and ("DIM_GROUPS", T2) in report
    # Replaying run 2 (a retry after a failure) changes nothing.
    refresh(spark, raw, root, "r2", T2)
    again = read_marts(spark, root)
    assert {n: sorted(map(tuple, df.collect())) for n, df in again.items()} == snapshot


def test_random_sampling_refresh(spark, data_dir, scratch):
    raw = RawTables.load(spark, os.path.join(data_dir, "sf0.01"))
    out = refresh(spark, raw, os.path.join(scratch, "m"), "r1", T1, keyed_sample=False)
    n = out["dim_members"].count()
    full = build_batches(raw, T1.date())["dim_members"].count()
    assert 0 < n < full


def test_failed_mart_does_not_block_the_others(spark, data_dir, scratch):
    import pytest

    from huddle.operators.snapshots import MartStore
    # The odd tables hold venue ids with two summary rows, which the venue
    # mart refuses; the other five marts still commit, and a retry of the
    # same run skips them.
    raw = RawTables.load(spark, os.path.join(data_dir, "odd"))
    root = os.path.join(scratch, "marts")
    with pytest.raises(Exception, match="repeated key"):
        refresh(spark, raw, root, "r1", T1)
    stores = {n: MartStore(spark, root, s) for n, s in MARTS.items()}
    assert not stores["agg_venue_geomarketing"].exists()
    done = {n: st.state("r1") for n, st in stores.items() if n != "agg_venue_geomarketing"}
    assert all(d[2] for d in done.values())
    with pytest.raises(Exception, match="repeated key"):
        refresh(spark, raw, root, "r1", T1)
    again = {n: stores[n].state("r1") for n in done}
    assert again == done
