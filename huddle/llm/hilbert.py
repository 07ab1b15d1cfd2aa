"""Shards ordered along a Hilbert curve through the metadata.

A reader that filters on source, language or length can skip a file whose
minimum and maximum exclude the wanted values. Sorting by one column helps only
filters on that column. A Hilbert curve visits the cells of a grid over all
columns so that neighbours on the curve are neighbours in every column; cutting
the curve into runs gives files with narrow ranges in each of them.

Everything is a DataFrame expression. The rows are dealt out by ranges of
(curve index, tie columns), so one crowded cell is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.llm.texts import stored

def _text_borders(df: DataFrame, name: str, cells: int) -> list[str]:
    """The values at which about equal shares of the rows begin, compared as a whole.

    Distinct values are sorted in ranges, of which only the first value and the
    number of rows are brought together.
    """
    values = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    ranges = values.repartitionByRange(8 * cells, name).groupBy(F.spark_partition_id()).agg(F.min(name).alias("low"), F.sum("_n").alias("n"))
    found = sorted(((r["low"], r["n"]) for r in ranges.collect()), key=lambda r: r[0].encode())
    total, before, borders = sum(n for _, n in found), 0, []
    for low, n in found:
        # A range opens a cell if a border between equal shares lies in it.
        if before and (before + n / 2) * cells // total > len(borders):
            borders.append(low)
        before += n
    return borders


def quantised(df: DataFrame, dims: Sequence[str], bits: int) -> list[Column]:
    """Each dimension as a cell number from 0 to 2**bits - 1.

    The cell borders are quantiles over all rows, so that skewed values still
    fill the grid. Null comes first, with the smallest values.
    """
    texts = [d for d in dims if isinstance(df.schema[d].dataType, T.StringType)]
    shares = [k / 2 ** bits for k in range(1, 2 ** bits)]
    numbers = {d: F.col(d).cast("double") for d in dims if d not in texts}
    found = df.agg(F.count(F.lit(1)), *[F.percentile_approx(n, shares, 10_000).alias(d) for d, n in numbers.items()]).first()
    cells = []
    for d in dims:
        if d in texts:
            above = [F.col(d) >= b for b in _text_borders(df, d, 2 ** bits)]
        else:
            above = [numbers[d] > b for b in sorted(set(found[d] or []))]
        cells.append(sum((F.when(a, 1).otherwise(0) for a in above), F.lit(0)).cast("long"))
    return cells


def with_curve_index(df: DataFrame, cells: Sequence[Column], bits: int, name: str) -> DataFrame:
    """Add ``name``, the position on the Hilbert curve of the grid cell ``cells``.

    Bit by bit from the top, the coordinates are reflected and exchanged into
    the frame of the sub-cube that holds the point (Skilling, 2004); a Gray
    code then turns the interleaved bits into the index.
    """
    axes = [f"_axis{i}" for i in range(len(cells))]
    df = df.withColumns(dict(zip(axes, cells)))
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            first, own = F.col(axes[0]), F.col(axis)
            inside = own.bitwiseAND(F.lit(1 << bit)) != 0
            swap = first.bitwiseXOR(own).bitwiseAND(F.lit(low))
            turned = {axes[0]: F.when(inside, first.bitwiseXOR(F.lit(low))).otherwise(first.bitwiseXOR(swap))}
            if i:
                turned[axis] = F.when(inside, own).otherwise(own.bitwiseXOR(swap))
            df = df.withColumns(turned)
    for before, axis in zip(axes, axes[1:]):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    parity = F.lit(0).cast("long")
    for bit in range(bits - 1, 0, -1):
        flip = F.col(axes[-1]).bitwiseAND(F.lit(1 << bit)) != 0
        parity = parity.bitwiseXOR(F.when(flip, F.lit((1 << bit) - 1)).otherwise(F.lit(0)))
    df = df.withColumn("_parity", parity)
    index = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            digit = F.shiftright(F.col(axis).bitwiseXOR(F.col("_parity")), bit).bitwiseAND(F.lit(1))
            index = index * 2 + digit
    return df.withColumn(name, index).drop("_parity", *axes)


def hilbert_shards(df: DataFrame, dims: Sequence[str], ties: Sequence[str], shards: int,
                   bits: int = 5) -> DataFrame:
    """Cut ``df`` into ``shards`` runs of a Hilbert curve over ``dims``.

    Adds ``curve`` (the curve index), ``shard`` (0 to ``shards`` - 1) and
    ``slot`` (0, 1, ... within the shard). Shard sizes differ by one row at
    most. ``ties`` order the rows of one cell; rows equal in all of them are
    interchangeable. With fewer rows than shards, the last shards are empty, and
    an empty table stays empty. Other columns pass unchanged, but for those named
    like an added one, which are replaced. Null is the smallest value of a dimension.
    """
    laid = with_curve_index(df, quantised(df, dims, bits), bits, "curve")
    order = ["curve", *ties]
    # The row's place is fixed when it is written: its range in the upper bits
    # and its position within the range in the lower 33.
    laid = stored(laid.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_place", F.monotonically_increasing_id()), "hilbert")
    part = F.shiftright("_place", 33)
    # One row for each range, so at most as many as there are partitions.
    sizes = {r["part"]: r["n"] for r in laid.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before, total = {}, 0
    for p in sorted(sizes):
        before[p], total = total, total + sizes[p]
    offsets = df.sparkSession.createDataFrame(list(before.items()), "_part long, _before long")
    size, longer = max(1, total // shards), total % shards
    if total < shards:
        longer = 0
    head = longer * (size + 1)
    position = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    laid = laid.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("_position", position)
    rest = F.col("_position") - head
    return laid.withColumns({
        "shard": F.when(rest < 0, F.floor(F.col("_position") / (size + 1))).otherwise(longer + F.floor(rest / size)).cast("int"),
        "slot": F.when(rest < 0, F.col("_position") % (size + 1)).otherwise(rest % size),
    }).drop("_part", "_place", "_before", "_position")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard to files of its own below ``path``, in folders ``shard=0``, ...

    A large shard has several files, each a run of its slots. Each file thus has
    narrow ranges in all dimensions, and a reader that filters on any of them
    skips the files whose minimum and maximum exclude the wanted values.
    """
    order = ["shard", "slot"]
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)
