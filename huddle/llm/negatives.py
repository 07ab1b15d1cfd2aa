"""Hard negatives: rows of another label that score nearly as high as a true match.

For an anchor, its most similar rows of the same label are positives. A row of
another label is a hard negative of a positive if its similarity lies within a
window below the positive's. All scores of an anchor in descending order, dealt
and sorted by the shuffle, pass an iterator that opens the window of each
positive and emits the negatives that fall into it; it holds one anchor's few
windows, never its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.texts import by_block, stored

#: Rows and anchors that are scored together.
ROWS = 8192
ANCHORS = 512
#: Scores of a positive that an anchor lacks; their window is empty.
NONE = -1
BLOCK_SQL = "ids array<long>, labels array<long>, vectors array<array<long>>, positives array<array<long>>"
RESULT_SQL = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows of a task side by side in one row."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), c) for c in part.columns],
                    ["ids", "labels", "vectors", "positives"])

    return rows.mapInArrow(pack, BLOCK_SQL)


def _matrix(lists: pa.ListArray, filler: int) -> np.ndarray:
    """Lists as the rows of a matrix, short ones filled up."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.full((len(lists), lengths.max(initial=0)), filler, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    if largest < 2 ** 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def leading(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores in each row; ties go to the lower id."""
    if scores.shape[1] > k:
        least = np.partition(np.where(allowed, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k]
        allowed = allowed & (scores >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _scored(rows: DataFrame, anchors: DataFrame, find) -> DataFrame:
    """(anchor, score, id) of the pairs that ``find`` picks from every block of
    rows and every block of anchors."""
    def make():
        def apply(*columns: pa.Array) -> pa.Array:
            found, ends = [np.zeros((3, 0), np.int64)], [0]
            for pair in zip(*columns):
                ids, labels, vectors, own, own_labels, own_vectors, positives = (c.values for c in pair)
                ids, labels, own, own_labels = (c.to_numpy(zero_copy_only=False) for c in (ids, labels, own, own_labels))
                scores = _products(_matrix(own_vectors, 0), _matrix(vectors, 0))
                row, column = find(scores, ids, own, labels == own_labels[:, None], _matrix(positives, NONE))
                found.append(np.stack([own[row], scores[row, column], ids[column]]))
                ends.append(ends[-1] + len(row))
            fields = [pa.array(c) for c in np.concatenate(found, axis=1)]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["anchor", "score", "id"]))
        return apply

    # The anchors are a stated query set; both sides meet in blocks, not row by row.
    pairs = rows.crossJoin(anchors.select(*[F.col(c).alias(f"own_{c}") for c in anchors.columns]))
    picked = by_block(make, "array<struct<anchor:long,score:long,id:long>>")
    return pairs.select(picked("ids", "labels", "vectors", "own_ids", "own_labels", "own_vectors", "own_positives").alias("found")) \
        .select(F.inline("found"))


def _windows(keys: Iterable[tuple], positives: int, negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Emit the negatives of each positive from keys sorted by anchor, descending
    score, positives before negatives, and id."""
    anchor, windows = None, []
    for (own, falling, is_negative, other), _ in keys:
        if own != anchor:
            anchor, windows = own, []
        score = -falling
        if not is_negative:
            if len(windows) < positives:
                windows.append([other, score, 0])
            continue
        for window in windows:
            positive, best, rank = window
            if rank < negatives and low * best <= 100 * score <= high * best:
                window[2] = rank + 1
                yield anchor, positive, rank + 1, other, best, score


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The hardest ``negatives`` for each of the ``positives`` best matches of each anchor.

    ``vectors`` holds (vec_id, embedding, label). Components are floored to steps
    of 1 / ``scale``, so that scores, their inner products, are exact whole
    numbers whatever the order of summation; they must fit a long. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score, where the negative score lies between ``low`` and ``high``
    (at most 100) percent of the positive one. Higher scores come first, ties by id.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part. Of vectors of different length the shorter counts as ending in
    zeros. Repeated rows are candidates each time, but an anchor once, and no
    row with the anchor's id is its positive. An empty table has no result; other
    columns are ignored.

    Only candidates that can be in the result are shuffled: a block of rows passes
    on its best matches of each anchor, then its best negatives in each window.
    """
    x = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() \
        & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    none = F.array().cast("array<long>")
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("vector"), none.alias("positives"))
    blocks = stored(_blocks(rows, ROWS), "negatives")
    chosen = vectors.where(is_anchor).select(F.col("vec_id").cast("long").alias("id")).distinct()
    anchors = stored(rows.join(chosen, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row"))
                     .select("id", "_row.*"), "negatives")

    def matches(scores, ids, own, alike, _):
        return leading(scores, alike & (ids != own[:, None]), ids, positives)

    def near_misses(scores, ids, own, alike, best):
        found = [np.zeros((2, 0), np.int64)]
        for score in best.T[:, :, None]:
            inside = ~alike & (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
            found.append(np.stack(leading(scores, inside, ids, negatives)))
        return np.unique(np.concatenate(found, axis=1), axis=1)

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = stored(_scored(blocks, _blocks(anchors.withColumn("positives", none), ANCHORS), matches)
                  .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= positives).drop("_place"), "negatives")
    scores = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    others = _scored(blocks, _blocks(anchors.join(scores, "id"), ANCHORS), near_misses)
    keys = best.withColumn("is_negative", F.lit(False)).unionByName(others.withColumn("is_negative", F.lit(True))) \
        .rdd.map(lambda r: ((r["anchor"], -r["score"], r["is_negative"], r["id"]), None))
    mined = keys.repartitionAndSortWithinPartitions(partitionFunc=lambda key: hash((key[0],))) \
        .mapPartitions(lambda part: _windows(part, positives, negatives, low, high))
    return vectors.sparkSession.createDataFrame(mined, RESULT_SQL, verifySchema=False)
