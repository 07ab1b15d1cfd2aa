"""Hard negatives against scores worked out in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from huddle.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows: list[tuple], positives: int, wanted: int) -> list[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor in {i: (label, v) for i, label, v in sorted(usable, reverse=True) if i % 10 == 0}.items():
        own, (own_label, own_vector) = anchor
        scored = sorted((-sum(a * b for a, b in zip(own_vector, v)), i, label) for i, label, v in usable)
        for best, positive, _ in [s for s in scored if s[2] == own_label and s[1] != own][:positives]:
            near = [(-s, i) for s, i, label in scored if label != own_label and 30 * -best <= 100 * -s <= 90 * -best][:wanted]
            out += [(own, positive, rank + 1, i, -best, s) for rank, (s, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 512), (16, 3)])
def test_matches_a_plain_ranking(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ROWS", blocks[0])
    monkeypatch.setattr(negatives, "ANCHORS", blocks[1])
    draw = random.Random(5)
    rows = [(k, [draw.gauss(0.2, 1) for _ in range(4)], k % 3) for k in range(200)]
    same = [0.5, 0.5, 0.0, 0.0]
    # Rows made up for the test: ties, repeats, zeros, short, null and infinite vectors.
    rows += [(k, same, k % 2) for k in range(300, 340)] + [(10, rows[10][1], 1), (20, rows[20][1], rows[20][2])] * 2
    rows += [(400, [0.0] * 4, 1), (401, [0.0] * 4, 1), (402, [1.0], 2), (410, [], 0), (420, None, 1), (430, same, None), (None, same, 1),
             (440, [1.0, None, 0.0, 0.0], 1), (441, [float("inf"), 0.0, 0.0, 0.0], 1), (442, [float("nan")] * 4, 1), (450, [3e4] * 4, 1)]
    given = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x"))
    found = negatives.hard_negatives(given, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == by_hand(spark.createDataFrame(rows, SCHEMA).collect(), 3, 4)


def test_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
