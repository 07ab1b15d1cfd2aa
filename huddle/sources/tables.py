"""Reading stored raw tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.schemas import RAW_TABLES, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet under ``root``.

    Columns are cast to the declared types, so a table written by another tool
    with a wider type still yields the declared schema; Catalyst prunes the
    unused columns and pushes filters into the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    spec = RAW_TABLES.get(name)
    return conform_columns(df, spec) if spec else df


def conform_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    have = dict(df.dtypes)
    cols = []
    for c in spec.columns:
        if c.name in have:
            col = F.col(c.name)
            if have[c.name] != c.dtype.simpleString():
                col = col.cast(c.dtype)
            cols.append(col.alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)
