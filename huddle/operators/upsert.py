"""Keyed upsert of a batch into a mart.

Matched rows are updated unconditionally (a NULL in the batch overwrites the
stored value), new keys are inserted, other stored rows are kept as they are
and nothing is deleted. ``processed_at`` is set on every inserted or matched
row. The merge is one outer join on the key; presence markers decide
each column, so a stored NULL and a missing row are never confused.

A batch with a NULL or repeated key would make the merge ambiguous. The check
runs inside the same plan: a count per key over the batch, partitioned like
the join, raises before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_IN_T = "__huddle_in_target"
_IN_S = "__huddle_in_source"


def key_text(keys: Sequence[str]) -> Column:
    """Key values joined by '|' with NULL written as 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def source_key_violations(source: DataFrame, keys: Sequence[str], mart: str) -> DataFrame:
    """Keys that are NULL in any component or occur more than once."""
    keys = list(keys)
    any_null = None
    for k in keys:
        t = F.col(k).isNull()
        any_null = t if any_null is None else (any_null | t)
    return (source.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(any_null | (F.col("rows") > 1))
            .select(F.lit(mart).alias("mart"), key_text(keys).alias("key_text"), "rows"))


def guard_source_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass ``source`` through, raising at run time on a NULL or repeated key."""
    keys = list(keys)
    if len(keys) > 1:
        # A batch joined on a part of its key is still dealt by that part, and all
        # rows of, say, a very large group would be checked in one task.
        source = source.repartition(*keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    bad_null = None
    for k in keys:
        t = F.col(k).isNull()
        bad_null = t if bad_null is None else (bad_null | t)
    check = (F.when(bad_null, F.raise_error(F.concat(F.lit("NULL key in upsert source: "),
                                                      key_text(keys))))
             .when(n > 1, F.raise_error(F.concat(F.lit("repeated key in upsert source: "),
                                                 key_text(keys))))
             .otherwise(F.lit(True)))
    return source.withColumn("__huddle_key_ok", check).where(F.col("__huddle_key_ok")) \
        .drop("__huddle_key_ok")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None, now: Column, stamp: str = "processed_at",
           check_keys: bool = True, touched_only: bool = False) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    ``update_cols=None`` overwrites every data column on a match; a list
    overwrites only those, keeping the rest from the first insert; an empty
    list only refreshes the stamp. The result has the target's columns; with
    ``touched_only`` it leaves out the stored rows that the batch does not
    meet, and where a match overwrites everything the target is not even read.
    """
    keys = list(keys)
    data = [c for c in target.columns if c not in keys and c != stamp]
    upd = set(data if update_cols is None else update_cols)
    src = guard_source_keys(source, keys) if check_keys else source
    ttypes = dict(target.dtypes)
    if touched_only and upd.issuperset(data):
        return src.withColumn(stamp, now).select(*[F.col(c).cast(ttypes[c]).alias(c) for c in target.columns])
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in data + [stamp]],
                      F.lit(True).alias(_IN_T))
    s = src.select(*keys, *[F.col(c).alias(f"s_{c}") for c in data],
                   F.lit(True).alias(_IN_S))
    j = t.join(s, keys, "right" if touched_only else "full_outer")
    in_t, in_s = F.col(_IN_T).isNotNull(), F.col(_IN_S).isNotNull()
    out = [F.col(k) for k in keys]
    for c in data:
        if c in upd:
            v = F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            v = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        out.append(v.alias(c))
    out.append(F.when(in_s, now).otherwise(F.col(f"t_{stamp}")).alias(stamp))
    res = j.select(*out)
    return res.select(*[F.col(c).cast(ttypes[c]).alias(c) for c in target.columns])
