"""Coerce a batch to a mart's declared types, failing instead of clamping.

Decimal overflow and over-long text raise through ``raise_error`` inside the
plan, so the check costs no extra pass and does not depend on the session's
ANSI setting. ``type_violations`` lists the same problems as rows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _decimal_fits(c: Column, dtype: T.DecimalType) -> Column:
    # An integer literal keeps the comparison exact; a decimal(38,0) literal
    # would make Spark round the value to 0 places before comparing.
    lim = F.lit(10 ** (dtype.precision - dtype.scale))
    r = F.round(c, dtype.scale)
    return F.abs(r) < lim


def conform(df: DataFrame, schema: T.StructType, lengths: dict[str, int] | None = None,
            check_lengths: bool = True) -> DataFrame:
    """Round and cast every column to ``schema``; raise on a value that does not fit."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            bad = ~_decimal_fits(c, f.dataType)
            msg = F.concat(F.lit(f"value does not fit {f.name} {f.dataType.simpleString()}: "),
                           c.cast("string"))
            c = F.when(bad, F.raise_error(msg)).otherwise(F.round(c, f.dataType.scale)) \
                .cast(f.dataType)
        elif isinstance(f.dataType, T.LongType | T.IntegerType) and \
                dict(df.dtypes).get(f.name, "").startswith("decimal"):
            c = F.round(c).cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        if check_lengths and lengths and f.name in lengths:
            n = lengths[f.name]
            c = F.when(F.length(c) > n, F.raise_error(
                F.concat(F.lit(f"text longer than {n} in {f.name}: "), F.col(f.name)))
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def type_violations(df: DataFrame, key: str, schema: T.StructType,
                    lengths: dict[str, int]) -> DataFrame:
    """One row per (key, column) whose value would not fit the declared type.

    Returns ``key``, ``column_name`` and ``value`` (the offending value as text).
    """
    checks = []
    for f in schema.fields:
        c = F.col(f.name)
        bad = None
        if isinstance(f.dataType, T.DecimalType):
            bad = ~_decimal_fits(c, f.dataType)
        elif f.name in lengths:
            bad = F.length(c) > lengths[f.name]
        if bad is not None:
            checks.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"),
                                                c.cast("string").alias("value"))))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], f"{key} string, column_name string, value string")
    arr = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col(key), F.explode(arr).alias("v"))
            .select(F.col(key), "v.column_name", "v.value"))
