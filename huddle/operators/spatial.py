"""Join places that lie within a distance of each other.

Points are looked up in a grid of cubes around the globe, not in squares of
latitude and longitude. Two places within the distance differ by no more than
the side of a cube in each direction, so only the 27 cubes around a place need
to be searched, at the poles and across the date line as anywhere else. What
shares a cube is then measured exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Rows of either table that one task compares at a time.
BLOCK = 20_000


def has_place(lat: str = "lat", lon: str = "lon") -> Column:
    """True where both coordinates are there and finite."""
    # NaN counts as larger than infinity.
    return F.coalesce((F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf")), F.lit(False))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere of radius ``EARTH_KM``."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), F.lit(2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def within_km(many: DataFrame, few: DataFrame, km: float) -> DataFrame:
    """All pairs of rows whose places (``lat``, ``lon``) are at most ``km`` apart,
    with their distance ``km``.

    Both tables must hold places only, and have no other column in common.
    Rows of ``few`` are copied to 27 cubes; a crowded cube is a skewed join key,
    which adaptive execution splits over tasks.
    """
    side = 2 * math.sin(min(km / EARTH_KM, math.pi) / 2) * (1 + 1e-9)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = [F.floor(a / side) for a in axes]
    names = ["_x", "_y", "_z"]
    near = F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(cube, shift, names)])
                     for shift in ((i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))])
    left = many.withColumns(dict(zip(names, cube)))
    right = few.withColumn("_near", F.explode(near)).select(
        *[c for c in few.columns if c not in ("lat", "lon")], F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "_near.*")
    measured = left.join(right, names).withColumn("km", distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")))
    return measured.where(F.col("km") <= km).drop(*names, "lat", "lon", "_lat", "_lon")


def _in_cubes(places: DataFrame, side: float, reach: float) -> DataFrame:
    """Each place once for every cube within ``reach`` of it."""
    lat, lon = F.radians("lat"), F.radians("lon")
    for name, axis in {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}.items():
        span = F.sequence(F.floor((axis - reach) / side), F.floor((axis + reach) / side))
        places = places.withColumn(name, F.explode(span))
    return places.withColumn("cube", F.concat_ws(",", *[F.col(c).cast("string") for c in ("_x", "_y", "_z")])).drop("_x", "_y", "_z")


def nearby_blocks(many: DataFrame, few: DataFrame, many_id: str, few_id: str, km: float) -> tuple[DataFrame, DataFrame]:
    """Deal two tables of places (id, ``lat``, ``lon``) into blocks, so that whatever
    lies within ``km`` of each other shares exactly one block.

    Returns (id, places, tile, block) for either table, to be grouped by tile and
    block. What has to be found out about a pair of ids can then be found, and
    counted, without a row for each pair. An id has all places that matter in one
    row; crowded tiles are split, so a block has about ``BLOCK`` rows a side at most.
    """
    reach = 2 * math.sin(min(km / EARTH_KM, math.pi) / 2) * (1 + 1e-9)
    place, side = F.struct(F.col("lat").cast("double"), F.col("lon").cast("double")), 4 * reach
    # Ids with places in several cubes have a tile for that set of cubes.
    right = _in_cubes(few, side, 0.0).groupBy(few_id).agg(
        F.collect_set(place).alias("places"), F.array_sort(F.collect_set("cube")).alias("_cubes")) \
        .withColumn("tile", F.array_join("_cubes", ";"))
    tiles = right.select("tile", F.explode("_cubes").alias("cube")).distinct()
    reached = _in_cubes(many, side, reach).join(tiles, "cube")
    blocks = reached.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_left")).join(
        right.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_right")), "tile")
    left = reached.groupBy(many_id, "tile").agg(F.collect_set(place).alias("places")).join(blocks, "tile")
    right = right.drop("_cubes").join(blocks, "tile")

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        rows = rows.withColumn(f"{own}_no", F.pmod(F.xxhash64(key), F.col(own)).cast("int")) \
            .withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select(key, "places", F.col("tile").alias("tile"), (F.col("_left_no") * F.col("_right") + F.col("_right_no")).alias("block"))
    return dealt(left, many_id, "_left", "_right"), dealt(right, few_id, "_right", "_left")


class Homes:
    """The places of a block's rows, for measuring how far each row is from others."""

    def __init__(self, places: pa.ListArray):
        self.owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
        self.lat, self.lon = (np.radians(part.to_numpy(zero_copy_only=False)) for part in places.flatten().flatten())
        self.points = self._points(self.lat, self.lon)
        self.size = len(places)

    @staticmethod
    def _points(lat, lon) -> np.ndarray:
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)

    def near(self, places: list[dict], km: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows within ``km`` of any of ``places``, and their whole km from the nearest."""
        least = np.full(self.size, np.iinfo(np.int32).max, np.int32)
        bound = math.cos(min(km / EARTH_KM, math.pi)) - 1e-12
        for place in places:
            lat, lon = (math.radians(value) for value in place.values())
            cosine = self.points @ self._points(lat, lon)
            found = np.flatnonzero(cosine >= bound)
            far = 2 * EARTH_KM * np.arcsin(np.sqrt(np.clip((1 - cosine[found]) / 2, 0, 1)))
            # Cosines are too coarse to tell on which side of a limit a distance lies.
            close = np.flatnonzero((np.abs(far - np.rint(far)) < 1e-4) | (np.abs(far - km) < 1e-4))
            a, b = self.lat[found[close]], self.lon[found[close]]
            half = np.sin((lat - a) / 2) ** 2 + np.cos(a) * math.cos(lat) * np.sin((lon - b) / 2) ** 2
            far[close] = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))
            found, far = found[far <= km], far[far <= km]
            np.minimum.at(least, self.owner[found], far.astype(np.int32))
        rows = np.flatnonzero(least < np.iinfo(np.int32).max)
        return rows, least[rows]


class Owners:
    """The rows of a block that hold a value in a list column."""

    def __init__(self, lists: pa.ListArray):
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        values = lists.flatten().to_numpy(zero_copy_only=False)
        order = np.argsort(values, kind="stable")
        self.values, self.owner, self.size = values[order], owner[order], len(lists)

    def counts(self, wanted: list[int]) -> np.ndarray:
        """For each row, how many of the distinct ``wanted`` values it holds."""
        held = np.zeros(self.size, np.int64)
        for a, b in zip(*(np.searchsorted(self.values, wanted, side) for side in ("left", "right"))):
            held[self.owner[a:b]] += 1
        return held
