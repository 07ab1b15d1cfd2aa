"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are the leaves of a tree for each value of a column, and the roots of these
trees are the leaves of one tree above them. The trees are stored as blocks of
neighbouring leaves, each a subtree of its own, so every level of blocks is
built and read by many tasks.

Whether a row is still what the manifest says is told by a version of the tree
with the row's present digest as leaf. Such a version copies only the nodes on
the way from the leaf to the root: first those in the leaf's block, then those
above it. All other nodes are shared with the stored tree, which stays as it is.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.texts import by_block, stored

#: A block has up to 2 ** HEIGHT leaves.
HEIGHT = 12
#: A step towards the root: the sibling's digest after the side it is on, or
#: ``ALONE`` where a node has none.
LEFT, RIGHT, ALONE = "<", ">", ""


def row_digest(*fields: Column) -> Column:
    """Hexadecimal SHA-256 of a row: each field as text after its length in bytes
    and a colon, and a dash for null, so that no two rows read the same."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of a subtree from the leaves up to its apex at ``height``."""
    out = [leaves]
    for _ in range(height):
        below = out[-1]
        out.append([digest(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return out


def siblings(tree: list[list[str]], leaf: int) -> list[str]:
    """The steps from a leaf to the apex."""
    steps = []
    for level in tree[:-1]:
        other = leaf ^ 1
        steps.append(ALONE if other >= len(level) else (RIGHT if leaf < other else LEFT) + level[other])
        leaf >>= 1
    return steps


def copied_path(node: str, steps: list[str]) -> str:
    """The root of the version in which ``node`` stands at the foot of ``steps``."""
    for step in steps:
        node = digest(step[1:], node) if step.startswith(LEFT) else digest(node, step[1:])
    return node


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, counted from 0 in the order of ``order``, and ``size`` for each
    value of ``tree``, null included.

    Rows are sorted in ranges, and a row's place is its place in the range plus
    the rows of its tree in earlier ranges. Nothing but the number of rows for each
    range and tree is brought together, so one tree may hold most of the rows.
    """
    ordered = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("_id", F.monotonically_increasing_id()), "merkle").withColumn("_range", F.shiftright("_id", 33))
    before = Window.partitionBy(tree).orderBy("_range")
    parts = ordered.groupBy(tree, "_range").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .withColumn("_before", F.sum("_n").over(before) - F.col("_n")).withColumn("size", F.sum("_n").over(Window.partitionBy(tree)))
    parts = parts.select(F.col(tree).alias("_tree"), F.col("_range").alias("_part"), "_first", "_before", "size")
    same = (ordered["_range"] == parts["_part"]) & ordered[tree].eqNullSafe(parts["_tree"])
    return ordered.join(parts, same).select(*rows.columns, (F.col("_id") - F.col("_first") + F.col("_before")).alias("place"), "size")


def _height(size: int, height: int) -> int:
    """The levels of a subtree: all, or as many as a tree of one block needs."""
    return height if size > 1 << height else (size - 1).bit_length()


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` (tree, place, size, node, ...) as rows (tree, block, size, nodes)."""
    members = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "size")])
    return nodes.groupBy("tree", F.shiftright("place", height).alias("block"), "size") \
        .agg(F.array_sort(F.collect_list(members)).alias("nodes"))


def _climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every level over ``nodes``, the lowest first, and the roots (tree, node)."""
    def make():
        return lambda nodes, sizes: pa.array(
            [levels(own, _height(size, height))[-1][0] for own, (size,) in zip(nodes.to_pylist(), sizes.to_pylist())], pa.string())

    found, apex = [], by_block(make, "string")("nodes.node", F.array("size"))
    while True:
        found.append(stored(_in_blocks(nodes, height), "merkle"))
        above = F.ceil(F.col("size") / (1 << height)).alias("size")
        nodes = stored(found[-1].select("tree", F.col("block").alias("place"), above, apex.alias("node")), "merkle")
        if nodes.where("size > 1").isEmpty():
            return found, nodes.select("tree", "node")


def _each_node(blocks: DataFrame, height: int) -> DataFrame:
    """(tree, nodes, steps) for every node of ``blocks``, given the steps from each
    block's apex to the final root."""
    def make():
        def apply(nodes: pa.Array, sizes: pa.Array, above: pa.Array) -> pa.Array:
            out = []
            for own, (size,), rest in zip(nodes.to_pylist(), sizes.to_pylist(), above.to_pylist()):
                tree = levels(own, _height(size, height))
                out.append([siblings(tree, k) + rest for k in range(len(own))])
            return pa.array(out, pa.list_(pa.list_(pa.string())))
        return apply

    each = by_block(make, "array<array<string>>")("nodes.node", F.array("size"), "steps")
    return blocks.withColumn("_each", each).select("tree", F.inline(F.arrays_zip("nodes", F.col("_each").alias("steps"))))


def _descend(found: list[DataFrame], steps: DataFrame, height: int) -> DataFrame:
    """The lowest blocks of ``found`` with the steps from each block's apex to the
    final root, given those (tree, block, steps) of the highest."""
    for blocks in reversed(found):
        given = steps.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), "steps")
        here = blocks.join(given, blocks["tree"].eqNullSafe(given["_tree"]) & (blocks["block"] == given["_block"])).drop("_tree", "_block")
        if blocks is not found[0]:
            steps = _each_node(here, height).select("tree", F.col("nodes.place").alias("block"), "steps")
    return here


def _versions(height: int, nodes: pa.Array, present: pa.Array, sizes: pa.Array, above: pa.Array) -> pa.Array:
    """For each leaf the digest of its siblings and the root of the version with its present digest."""
    out = []
    for own, now, (size,), rest in zip(*(c.to_pylist() for c in (nodes, present, sizes, above))):
        tree = levels(own, _height(size, height))
        stored_root = copied_path(tree[-1][0], rest)
        rows = []
        for k, (leaf, node) in enumerate(zip(own, now)):
            steps = siblings(tree, k) + rest
            # An unchanged leaf needs no version of its own.
            rows.append((digest(*[s[1:] for s in steps]), stored_root if node == leaf else copied_path(node, steps)))
        out.append([{"proof_sha256": proof, "folded_root": root} for proof, root in rows])
    return pa.array(out, pa.list_(pa.struct([("proof_sha256", pa.string()), ("folded_root", pa.string())])))


def manifest(rows: DataFrame, leaf: Column, present: Column, tree: str = "lang", key: str = "doc_id",
             height: int = HEIGHT) -> DataFrame:
    """The manifest of ``rows`` and whether each row still agrees with it.

    ``leaf`` is the digest that a row had when the manifest was made, ``present``
    the one it has now. There is a tree for each value of ``tree``, its leaves in
    the order of ``key``; every two neighbours become the digest of both, a last
    one without neighbour the digest of itself, until one is left. The trees'
    roots, in the order of ``tree``, are joined in the same way.

    Returns ``key``, leaf, subroot (of its tree), root (over all trees),
    proof_sha256 (the digest of all siblings on the way to the root), folded_root
    (the root of the version with the present digest) and verified (whether that is
    the root). Null comes first in both orders. Every repeated row is a leaf; rows
    of one key are ordered by their digests. Blocks have up to 2 ** ``height``
    leaves; that changes no digest. An empty table has no result; other
    columns are ignored.
    """
    leaves = stored(rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), leaf.alias("node"), present.alias("present")), "merkle")
    found, subroots = _climb(numbered(leaves, "tree", ["key", "node", "present"]), height)
    trees = numbered(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("of"), "node"), "tree", ["of"])
    above, root = _climb(trees, height)
    top = above[-1].select("tree", "block", F.array().cast("array<string>").alias("steps"))
    steps = _each_node(_descend(above, top, height), height).select(F.col("nodes.of").alias("tree"), F.lit(0).alias("block"), "steps")
    roots = subroots.select(F.col("tree").alias("_tree"), F.col("node").alias("subroot"))
    blocks = _descend(found, steps, height)
    blocks = blocks.join(roots, blocks["tree"].eqNullSafe(roots["_tree"]))
    versions = by_block(lambda: partial(_versions, height), "array<struct<proof_sha256:string,folded_root:string>>")(
        "nodes.node", "nodes.present", F.array("size"), "steps")
    checked = blocks.withColumn("_versions", versions).select("subroot", F.inline(F.arrays_zip("nodes", F.col("_versions").alias("version"))))
    # A table without rows has no root.
    whole = F.lit(next((r["node"] for r in root.take(1)), None)).cast("string")
    return checked.select(
        F.col("nodes.key").alias(key), F.col("nodes.node").alias("leaf"), "subroot", whole.alias("root"), "version.*",
        (F.col("version.folded_root") == whole).alias("verified"))
