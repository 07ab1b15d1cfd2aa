"""Near-duplicate texts: MinHash banding, exact confirmation, components.

A unit is a text or a part of one. Each unit gets many universal hash minima of
its word shingles, joined into bands; units that agree in a band are candidates.
Candidates are confirmed on their full shingle sets, and confirmed links are
joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.components import components
from huddle.llm.texts import as_bytes, by_block, stored

SHINGLE = 5
SIMILARITY = 75
#: Hubs of a bucket, comparisons of a unit with hubs in each turn, and turns.
HUBS = 8
TRIES = 8
TURNS = 2
SIGNED_SQL = "n_shingles:long,fingerprint:binary,bands:array<long>"


def bands_for(rows: int, recall: float, similarity: float = SIMILARITY / 100) -> int:
    """The fewest bands of ``rows`` minima that bring two units of exactly
    ``similarity`` together with a probability of ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def _distinct(units: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each word list, one list after the
    other, and how many each has. Fewer than ``SHINGLE`` words are one shingle."""
    n_words = np.fromiter(map(len, units), np.int64, len(units))
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(units)), np.uint64, n_words.sum())
    words = np.append(words, np.zeros(SHINGLE, np.uint64))
    n = np.maximum(n_words - SHINGLE + 1, np.minimum(n_words, 1))
    unit = np.repeat(np.arange(len(units)), n)
    place = np.arange(len(unit)) + np.repeat(np.cumsum(n_words - n) - (n_words - n), n)
    joined = np.zeros(len(unit), np.uint64)
    for k in range(SHINGLE):
        mixed = (joined ^ words[place + k]) * np.uint64(0x9E3779B97F4A7C15)
        joined = np.where(n_words[unit] > k, mixed ^ (mixed >> np.uint64(29)), joined)
    joined = joined[np.lexsort((joined, unit))]
    fresh = np.append(True, (joined[1:] != joined[:-1]) | (unit[1:] != unit[:-1]))[:len(unit)]
    return joined[fresh], np.bincount(unit[fresh], minlength=len(units))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.view(np.int64)))


class Signer:
    """Signatures of word lists, alike in every process."""

    def __init__(self, bands: int, rows: int):
        draw = np.random.default_rng(20_040_229)
        self.factors = draw.integers(0, 2 ** 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.shifts = draw.integers(0, 2 ** 63, bands * rows, np.uint64)
        self.mix = draw.integers(0, 2 ** 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
        self.salts = draw.integers(0, 2 ** 63, bands, np.uint64)

    def sign(self, units: list[list[bytes]]) -> pa.StructArray:
        """For each word list the number of distinct shingles, a digest of the
        whole set, and a hash for each band."""
        shingles, sizes = _distinct(units)
        some = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[some]
        least = np.full((len(units), len(self.factors)), np.iinfo(np.uint64).max, np.uint64)
        digest = np.zeros((len(units), 2), np.uint64)
        if len(starts):
            for k, (factor, shift) in enumerate(zip(self.factors, self.shifts)):
                least[some, k] = np.minimum.reduceat(shingles * factor + shift, starts)
            for k in range(2):
                # Sums of well-mixed members do not depend on their order.
                mixed = (shingles ^ (shingles >> np.uint64(32))) * self.factors[k]
                mixed = (mixed ^ (mixed >> np.uint64(29))) * self.factors[k + 1]
                digest[some, k] = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
        bands = ((least.reshape(-1, *self.mix.shape) >> np.uint64(7)) * self.mix).sum(axis=2) ^ self.salts
        columns = [pa.array(sizes, pa.int64()), pa.array([d.tobytes() for d in digest], pa.binary()),
                   _lists(bands.ravel(), np.full(len(units), len(self.salts)))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "fingerprint", "bands"])


def _shingle_set(words: list[bytes]) -> frozenset:
    return frozenset(zip(*(words[k:] for k in range(SHINGLE)))) if len(words) >= SHINGLE else frozenset([tuple(words)])


def _comparer():
    @lru_cache(maxsize=16)
    def shingles(text: bytes) -> frozenset:
        return _shingle_set(text.lower().split())

    def apply(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(as_bytes(left), as_bytes(right)):
            x, y = shingles(a), shingles(b)
            both = len(x & y)
            out.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())
    return apply


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough on their full shingle sets."""
    similar = by_block(_comparer, "boolean")
    both = pairs.join(texts.select(F.col("unit").alias("a"), F.col("text").alias("_left")), "a") \
        .join(texts.select(F.col("unit").alias("b"), F.col("text").alias("_right")), "b")
    return both.withColumn("_similar", similar("_left", "_right")).where("_similar").select("a", "b")


def _hub_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of each unit with ``TRIES`` of the ``HUBS`` members that every one of
    its buckets names as hubs; another ``turn`` names others."""
    draw = F.xxhash64("unit", "bucket", F.lit(turn))
    hubs = members.groupBy("bucket", F.pmod(draw, F.lit(HUBS))).agg(
        F.min_by("unit", draw).alias("hub"), F.min_by("component", draw).alias("_of"))
    order = Window.partitionBy("unit").orderBy(F.desc("n"), F.xxhash64("hub"))
    best = members.join(hubs.select("bucket", "hub", "_of"), "bucket").where("component != _of") \
        .groupBy("unit", "hub").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= TRIES)
    return best.select(F.greatest("unit", "hub").alias("a"), F.least("unit", "hub").alias("b")).distinct()


def _rare_pairs(units: DataFrame, texts: DataFrame) -> DataFrame:
    """Every pair of ``units`` (unit, component) that may be similar enough and
    lies in two components.

    Two sets with a large overlap must share one of their rarest shingles: with
    an overlap of at least t out of n, not all common shingles fit into the last
    t - 1 places by rarity. Texts that have only a widespread passage in common
    therefore never meet.
    """
    def make():
        return lambda column: _lists(*_distinct([t.lower().split() for t in as_bytes(column)]))

    own = stored(texts.join(units.select("unit"), "unit").withColumn("_own", by_block(make, "array<long>")("text"))
                 .select("unit", F.size("_own").alias("n"), F.explode("_own").alias("shingle")), "minhash")
    spread = own.groupBy("shingle").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
    per_unit = Window.partitionBy("unit")
    # Shingles without a second owner come first; they need no row of their own.
    place = F.col("n") - F.count(F.lit(1)).over(per_unit) + F.row_number().over(per_unit.orderBy("spread", "shingle"))
    rare = stored(own.join(spread, "shingle").withColumn("place", place)
                  .where(f"place <= n - ceil({SIMILARITY} * n / 100) + 1")
                  .join(units, "unit").select("shingle", "unit", "n", "component", "place"), "minhash")
    left, right = (rare.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("unit", "n", "component", "place")])
                   for side in "ab")
    overlap = f"ceil({SIMILARITY} * (n_a + n_b) / {100 + SIMILARITY})"
    return left.join(right, "shingle").where(
        "unit_a < unit_b and component_a != component_b"
        f" and place_a <= n_a - {overlap} + 1 and place_b <= n_b - {overlap} + 1") \
        .select(F.col("unit_a").alias("a"), F.col("unit_b").alias("b")).distinct()


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the buckets that still hold units of several components."""
    labelled = members.select("unit", "bucket").join(groups.withColumnRenamed("vertex", "unit"), "unit", "left") \
        .withColumn("component", F.coalesce("component", "unit"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high")) \
        .where("_low != _high").select("bucket")
    return stored(labelled.join(split, "bucket"), "minhash")


def similar_groups(units: DataFrame, texts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of units linked by a Jaccard similarity of ``SIMILARITY`` % or more.

    ``units`` is a stored table of (unit, fingerprint, bands, n_shingles) with
    distinct longs as units; ``texts_of`` returns (unit, text) for given units.
    Returns (fingerprint, component) for the shingle sets that occur in a
    component of several units; the component is its lowest unit.

    Units with equal sets go on as one. Comparing all members of a bucket with
    each other would cost the square of its size, so units are first compared
    with a few hubs, in ``TURNS`` turns; that joins nearly all of a large group
    of near copies. What then still shares a bucket across components is
    compared completely, by its rarest shingles.
    """
    sets = units.where("n_shingles > 0").groupBy("fingerprint").agg(
        F.min("unit").alias("first"), F.max("unit").alias("last"))
    firsts = units.select("unit", "fingerprint", "bands").join(
        sets.select("fingerprint", F.col("first").alias("unit")), ["fingerprint", "unit"])
    buckets = firsts.select("unit", F.explode("bands").alias("bucket"))
    # Bands are salted, so a unit is in no bucket twice; counts take less room in the shuffle than units.
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("bucket")
    rest = stored(buckets.join(crowded, "bucket").withColumn("component", F.col("unit")), "minhash")
    members, texts = rest, stored(texts_of(rest.select("unit").distinct()), "minhash")

    links = None
    for turn in range(TURNS):
        found = stored(_confirmed(_hub_pairs(rest, turn), texts), "minhash")
        links = found if links is None else links.union(found)
        groups = components(links)
        rest = _apart(members, groups)
    found = stored(_confirmed(_rare_pairs(rest.select("unit", "component").distinct(), texts), texts), "minhash")
    if not found.isEmpty():
        groups = components(links.union(found))
    return sets.join(groups, F.col("first") == F.col("vertex"), "left").where("component is not null or first != last") \
        .select("fingerprint", F.coalesce("component", "first").alias("component"))
