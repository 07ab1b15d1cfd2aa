"""Keep one row per key.

Both operators filter ``row_number() == 1`` over a window partitioned by the
key. Spark plans this with a partial ``WindowGroupLimit`` before the shuffle,
so a key that holds a large share of all rows is cut down to one row per
input partition before it is moved, and the final sort per key stays small.
Ties are broken on the remaining columns, which makes the survivor
deterministic whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RN = "__huddle_rn"


def _orderable(df: DataFrame, names: Sequence[str]) -> list[Column]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for n in names:
        if isinstance(types[n], (T.MapType,)):
            continue
        out.append(F.col(n).asc_nulls_last())
    return out


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()) -> DataFrame:
    """One row per distinct key (NULL is a key value), the survivor chosen by
    ``order_by`` and then by the remaining columns in schema order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order_by, *_orderable(df, rest))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedup_latest(df: DataFrame, keys: Sequence[str], by: str,
                 nulls_first: bool = True) -> DataFrame:
    """One row per key, the one with the largest ``by``.

    A NULL ``by`` ranks as the latest when ``nulls_first`` is set (the load
    dialect's descending order) and as the earliest otherwise.
    """
    o = F.col(by).desc_nulls_first() if nulls_first else F.col(by).desc_nulls_last()
    return dedup(df, keys, [o])
