"""Pair, graph and similarity operators against brute force on small inputs."""

import itertools
import random

import numpy as np

from huddle.operators import graph
from huddle.operators.pairs import item_pairs
from huddle.plans import estimates, network


def _members(spark, rows):
    return spark.createDataFrame(rows, "member_id bigint, group_id bigint")


def test_item_pairs_blocks_match_plain_pairs(spark):
    rng = random.Random(3)
    rows = [(b, rng.randrange(60)) for b in range(5) for _ in range(rng.randrange(1, 80))]
    rows += [(None, 1), (1, None), (2, 3), (2, 3)]
    df = spark.createDataFrame(rows, "bag bigint, item bigint")
    want = set()
    bags = {}
    for b, i in rows:
        if b is not None and i is not None:
            bags.setdefault(b, set()).add(i)
    for b, items in bags.items():
        for x, y in itertools.combinations(sorted(items), 2):
            want.add((b, x, y))
    for block in (1000, 7, 1):
        got = [tuple(r) for r in item_pairs(df, "bag", "item", block_items=block).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_components_match_union_find(spark):
    rows = [(1, 10), (1, 11), (2, 11), (3, 12), (4, 13), (4, 12), (5, 14), (None, 15), (6, None)]
    got = {r["group_id"]: (r["component"], r["component_groups"])
           for r in network.group_member_components(_members(spark, rows)).collect()}
    assert got == {10: (10, 2), 11: (10, 2), 12: (12, 2), 13: (12, 2), 14: (14, 1)}


def test_pagerank_matches_power_iteration(spark):
    rows = [(m, g) for m, gs in {1: [1, 2], 2: [1, 2, 3], 3: [3, 4], 4: [5], 5: [1, 3]}.items()
            for g in gs]
    got = {r["group_id"]: r["rank"] for r in
           network.group_influence_rank(_members(spark, rows)).collect()}
    nodes = sorted({g for _, g in rows})
    idx = {g: i for i, g in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_m = {}
    for m, g in rows:
        by_m.setdefault(m, []).append(g)
    for gs in by_m.values():
        for a, b in itertools.permutations(gs, 2):
            w[idx[a], idx[b]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        dang = r[out == 0].sum()
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = 0.15 / n + 0.85 * (r @ p + dang / n)
    for g in nodes:
        assert abs(got[g] - r[idx[g]]) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_of_a_long_chain_takes_few_steps(spark, monkeypatch):
    n, tables, cut = 60, [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: tables.append(1) or cut(df))
    monkeypatch.setattr(graph, "CHUNK", 1)
    rows = [(k, g) for k in range(n - 1) for g in (k, k + 1)] + [(n, n)]
    got = {r["id"]: r["rank"] for r in graph.shared_bag_pagerank(_members(spark, rows), "member_id", "group_id").collect()}
    w = np.diag(np.ones(n - 1), 1) + np.diag(np.ones(n - 1), -1)
    step = np.full((n + 1, n + 1), 1 / (n + 1))
    step[:n] = np.column_stack([w / w.sum(axis=1, keepdims=True), np.zeros(n)])
    want = np.linalg.solve(np.eye(n + 1) - 0.85 * step.T, np.full(n + 1, 0.15 / (n + 1)))
    assert sorted(got) == list(range(n + 1))
    assert max(abs(got[g] - want[g]) for g in got) < 1e-9
    # Handing ranks on until they settle takes over a hundred.
    assert len(tables) < 60


def test_near_duplicates_match_exact_jaccard(spark):
    base = "we meet every week to walk talk and share food with friends in the park"
    rows = [(1, base), (2, base + " today"), (3, "completely different words that share "
            "nothing at all with the other text here"), (4, base), (5, "too short"), (None, base)]
    df = spark.createDataFrame(rows, "group_id bigint, description string")
    got = {(r["g1"], r["g2"]): r["similarity"]
           for r in estimates.near_duplicate_group_descriptions(df).collect()}

    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    want = {}
    for (a, ta), (b, tb) in itertools.combinations([r for r in rows if r[0]], 2):
        s1, s2 = sh(ta), sh(tb)
        if s1 and s2:
            j = len(s1 & s2) / len(s1 | s2)
            if j >= 0.8:
                want[(min(a, b), max(a, b))] = j
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_global_positions_and_ranks(spark):
    from pyspark.sql import functions as F

    from huddle.operators.ranking import global_rank, global_row_number
    rng = random.Random(5)
    vals = [(i, rng.randrange(20)) for i in range(500)]
    df = spark.createDataFrame(vals, "id bigint, v bigint")
    pos = {r["id"]: r["position"] for r in
           global_row_number(df, [F.col("v").desc(), F.col("id")], ranges=7).collect()}
    want = sorted(vals, key=lambda t: (-t[1], t[0]))
    assert pos == {i: k + 1 for k, (i, _) in enumerate(want)}
    ranks = {r["id"]: r["rank"] for r in global_rank(df, "v", ranges=5).collect()}
    for i, v in vals:
        assert ranks[i] == 1 + sum(1 for _, w in vals if w > v)


def test_star_components_on_a_long_chain(spark):
    from huddle.operators.graph import star_components
    # A made-up path of 200 vertices plus a separate pair: rounds must not
    # grow with the path length for the labels to come out right.
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r[0]: r[1] for r in star_components(df).collect()}
    assert got == {**{i: 0 for i in range(201)}, 1000: 1000, 1001: 1000}


def test_shingles_are_not_sent_through_the_driver(spark, tmp_path, capsys):
    path = str(tmp_path / "groups")
    spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "group_id long, description string").write.parquet(path)
    found = estimates.near_duplicate_group_descriptions(spark.read.parquet(path))
    found.explain()
    assert "BroadcastHashJoin [doc_" not in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1.0)]
