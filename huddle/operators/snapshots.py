"""Versioned folders committed by run id: marts, raw tables and exports.

Files cannot be replaced or merged in place safely, so every new version of
a table is written to a folder of its own and then recorded by appending one
row to the table's commit log. Readers take the newest logged version, so a
run that dies while writing leaves the previous version current and
complete, and a run id already in the log is skipped, which makes a retried
or redelivered run a no-op. Nothing is ever overwritten or deleted; old
versions stay until an operator removes them. One writer per table is
assumed, as with a scheduled refresh that allows a single active run.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.operators.upsert import upsert
from huddle.schemas import MartSpec

#: Column of a keyed table that holds the number of the commit that wrote the row.
COMMIT = "_commit"
#: Commits of a keyed table that readers merge before one writes it whole again.
MERGE_AFTER = 16

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("mode", T.StringType()),
])


class VersionedTable:
    """A table whose versions are folders below ``root/name`` and whose
    current version is the last row of ``root/name/_commits``."""

    def __init__(self, spark: SparkSession, root: str, name: str,
                 schema: T.StructType | None = None):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.path = f"{root.rstrip('/')}/{name}"
        self.log_path = f"{self.path}/_commits"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def state(self, run_id: str | None = None):
        """(last seq, folders of the current version, whether ``run_id`` is
        committed), read from the log in one job.

        The current version is the last ``replace`` commit plus every
        ``append`` commit after it.
        """
        log = self.log()
        if log is None:
            return None, [], False
        is_replace = F.col("mode").isNull() | (F.col("mode") == "replace")
        last_replace = log.where(is_replace).agg(F.max("seq")).scalar()
        in_current = F.col("seq") >= F.coalesce(last_replace, F.lit(0))
        rows = log.where(in_current | (F.col("run_id") == F.lit(run_id))) \
            .select("seq", "run_id", "path", in_current.alias("current")).collect()
        if not rows:
            return None, [], False
        last = max(r["seq"] for r in rows)
        done = any(r["run_id"] == run_id for r in rows)
        paths = [r["path"] for r in sorted(rows, key=lambda r: r["seq"]) if r["current"]]
        return last, paths, done

    def exists(self) -> bool:
        return self.state()[0] is not None

    def current_paths(self) -> list[str]:
        return self.state()[1]

    def current_path(self) -> str | None:
        paths = self.current_paths()
        return paths[-1] if paths else None

    def is_committed(self, run_id: str) -> bool:
        return self.state(run_id)[2]

    def commit_with(self, run_id: str, write: Callable[[str], None],
                    mode: str = "replace", folder: str | None = None,
                    seq: int | None = None) -> str | None:
        """Call ``write(folder)`` for a fresh folder, then record it in the log.

        ``mode='replace'`` makes the folder the whole new version;
        ``mode='append'`` adds it to the current version, so appending never
        rewrites rows already stored. Returns False, writing nothing, if
        ``run_id`` is already committed. Returns the folder, or None when the
        run was already committed. A caller that has just read the log may
        pass the next ``seq`` to skip reading it again.
        """
        if seq is None:
            last_seq, _, done = self.state(run_id)
            if done:
                return None
            seq = 0 if last_seq is None else last_seq + 1
        out = folder or self.new_folder(run_id)
        write(out)
        entry = self.spark.createDataFrame(
            [(seq, run_id, out, dt.datetime.now(dt.UTC).replace(tzinfo=None), mode)],
            COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return out

    def new_folder(self, run_id: str) -> str:
        """A folder no earlier attempt can have used, for data of ``run_id``.

        Some file systems refuse colons and other signs, so these become ``_``.
        """
        return f"{self.path}/data/run={re.sub(r'[^A-Za-z0-9._-]', '_', run_id)}/attempt={uuid.uuid4().hex}"

    def record(self, run_id: str, folder: str, mode: str = "replace") -> str | None:
        """Log ``folder``, already written by this run, as a version."""
        return self.commit_with(run_id, lambda _: None, mode, folder=folder)

    def commit(self, df: DataFrame, run_id: str, mode: str = "replace",
               seq: int | None = None) -> str | None:
        """Write ``df`` as Parquet (cast to the declared schema, if any)."""
        if self.schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        return self.commit_with(run_id, lambda p: df.write.mode("errorifexists").parquet(p),
                                mode, seq=seq)

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def current(self, paths: list[str] | None = None) -> DataFrame:
        """The current version (or the given folders), or an empty typed table."""
        paths = paths if paths is not None else self.current_paths()
        if not paths:
            return self.empty()
        r = self.spark.read
        if self.schema is not None:
            r = r.schema(self.schema)
        return r.parquet(*paths)


class KeyedTable(VersionedTable):
    """A table with one row per key, whose upserts write only the rows they touch.

    Every stored row carries the number of its commit, and readers take the
    newest row of each key. Once ``MERGE_AFTER`` commits have piled up, the next
    one writes the whole table, which keeps reading cheap.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str],
                 schema: T.StructType | None = None):
        if schema is not None:
            schema = T.StructType([*schema.fields, T.StructField(COMMIT, T.LongType())])
        super().__init__(spark, root, name, schema)
        self.keys = list(keys)

    def current(self, paths: list[str] | None = None) -> DataFrame:
        paths = paths if paths is not None else self.current_paths()
        rows = super().current(paths)
        if len(paths) > 1:
            newest = Window.partitionBy(*self.keys).orderBy(F.desc_nulls_last(COMMIT))
            rows = rows.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")
        return rows.drop(COMMIT)

    def upsert(self, batch: DataFrame, run_id: str, update_cols: Sequence[str] | None, now: Column,
               stamp: str = "processed_at") -> DataFrame:
        """Merge ``batch`` as run ``run_id``, unless that is committed already.
        Returns the table afterwards."""
        last, paths, done = self.state(run_id)
        if done:
            return self.current(paths)
        seq = 0 if last is None else last + 1
        whole = not paths or len(paths) >= MERGE_AFTER
        target = self.current(paths) if paths or self.schema is not None else \
            batch.where("false").withColumn(stamp, F.lit(None).cast("timestamp_ntz"))
        rows = upsert(target, batch, self.keys, update_cols, now, stamp, touched_only=not whole)
        folder = self.commit(rows.withColumn(COMMIT, F.lit(seq).cast("long")), run_id,
                             "replace" if whole else "append", seq=seq)
        return self.current([folder] if whole else [*paths, folder])


class MartStore(KeyedTable):
    """The versions of one mart, typed by its spec."""

    def __init__(self, spark: SparkSession, root: str, spec: MartSpec):
        super().__init__(spark, root, spec.name, spec.key, spec.schema)
        self.spec = spec

    def ensure_exists(self) -> None:
        """Create the mart with its declared types, empty, if it has no version."""
        if not self.exists():
            self.commit(self.empty(), "create")
