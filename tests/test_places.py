"""Nearby places and overlapping intervals against plain Python, on made-up rows."""

import math
import random

from huddle.operators.intervals import overlapping_pairs
from huddle.operators.spatial import within_km


def _km(a, b):
    x, y = ([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])),
             math.sin(math.radians(p[0]))] for p in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


def test_nearby_places_at_the_poles_and_the_date_line(spark):
    draw = random.Random(1)
    centres = [(89.99, 10.0), (-90.0, 0.0), (0.0, 180.0), (51.5, -179.99), (40.0, -3.7), (0.0, 0.0)]
    places = [(draw.gauss(lat, 0.15), draw.gauss(lon, 0.15 if abs(lat) < 80 else 90)) for lat, lon in centres for _ in range(60)]
    places += [(10.0, 370.0), (10.0, 10.0)]
    left = spark.createDataFrame([(k, *p) for k, p in enumerate(places)], "a long, lat double, lon double")
    right = left.withColumnRenamed("a", "b")
    for km in (25.0, 3000.0):
        found = {(r["a"], r["b"]): r["km"] for r in within_km(left, right, km).collect()}
        want = {(i, j): d for i, p in enumerate(places) for j, q in enumerate(places) if (d := _km(p, q)) <= km}
        assert found.keys() == want.keys()
        assert all(math.isclose(found[k], want[k], abs_tol=1e-4) for k in want)


def test_overlapping_intervals(spark):
    draw = random.Random(2)
    rows = []
    for k in range(400):
        start = draw.randrange(-10 ** 11, 10 ** 12)
        rows.append((draw.choice([1, 1, 1, 2]), k, start, start + draw.choice([1, 10 ** 6, 3_600_000_000, 10 ** 10, 10 ** 12, 10 ** 17])))
    rows += [(3, 900, 0, 10), (3, 901, 10, 20), (3, 902, 0, 10)]
    found = overlapping_pairs(spark.createDataFrame(rows, "room int, item long, start long, end long"), "room", "item").collect()
    want = {(r, min(a, b), max(a, b), min(e, f) - max(s, t)) for r, a, s, e in rows for q, b, t, f in rows
            if r == q and a < b and s < f and t < e}
    assert len(found) == len(want)
    assert {(r["room"], min(r["first"], r["second"]), max(r["first"], r["second"]), r["overlap"]) for r in found} == want
    assert overlapping_pairs(spark.createDataFrame([], "room int, item long, start long, end long"), "room", "item").collect() == []
