"""The manifest against a tree built in plain Python, with blocks of four leaves."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from huddle.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def way(levels: list[list[str]], place: int) -> list[tuple[int, str] | None]:
    found = []
    for level in levels[:-1]:
        other = place ^ 1
        found.append((other, level[other]) if other < len(level) else None)
        place //= 2
    return found


def by_hand(rows: list[tuple]) -> set[tuple]:
    """(id, leaf, subroot, root, proof, folded root, verified) of (tree, id, leaf, present)."""
    def first_null(value):
        return value is not None, value
    names = sorted({r[0] for r in rows}, key=first_null)
    groups = {n: sorted((r for r in rows if r[0] == n), key=lambda r: (*first_null(r[1]), r[2])) for n in names}
    trees = {n: tree([r[2] for r in own]) for n, own in groups.items()}
    top, out = tree([trees[n][-1][0] for n in names]), set()
    for number, name in enumerate(names):
        for place, (_, key, leaf, node) in enumerate(groups[name]):
            steps = way(trees[name], place) + way(top, number)
            at = [place >> k for k in range(len(trees[name]) - 1)] + [number >> k for k in range(len(top) - 1)]
            for here, step in zip(at, steps):
                node = digest(node) if step is None else digest(*[d for _, d in sorted([(here, node), step])])
            root = top[-1][0]
            out.add((key, leaf, trees[name][-1][0], root, digest(*[s[1] for s in steps if s]), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 70, "b": 16, None: 5, "c": 1, "d": 4, "é": 17}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    # Rows made up for the test: repeated ids, a null id, every third row altered.
    rows = [(name, None if name == "b" and k == 3 else k - k % 9 // 8, digest(f"{name}{k}"), digest(f"{name}{k}{'!' * (k % 3 == 0)}"))
            for name, n in sizes.items() for k in range(n)]
    given = spark.createDataFrame(rows, "kind string, id long, was string, now string").withColumn("root", F.lit(1))
    found = merkle.manifest(given, F.col("was"), F.col("now"), "kind", "id", height=2)
    assert found.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = list(map(tuple, found.collect()))
    assert len(got) == len(rows) and set(got) == by_hand(rows)


def test_row_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("é", "")], "x string, y string")
    found = [r[0] for r in rows.select(merkle.row_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [digest(s) for s in ("1:a2:bc", "2:ab1:c", "-1:-", "1:--", "2:é0:")]
