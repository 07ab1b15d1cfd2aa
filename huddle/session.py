"""Session helpers: sensible defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "huddle",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with adaptive execution and UTC time.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide, and
    pass ``extra=sizing(input_bytes, cores)`` so that shuffle partitions stay
    near 256 MB at the target volume (adaptive execution coalesces the rest).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming state (running totals, distinct keys) in RocksDB, off-heap,
        # so large state does not press on executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def sizing(input_bytes: int, executors_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Settings for a job reading ``input_bytes`` on ``executors_cores`` cores.

    Shuffles start with about one partition per ``target_partition_bytes`` of
    input (at least two waves of the cores) and adaptive execution merges
    the small ones; a 100 TB input starts at about 400,000 partitions instead
    of Spark's default 200 partitions of 500 GB each. Scan splits follow the
    same size, and adaptive skew handling splits any shuffle partition five
    times over the median.
    """
    parts = max(2 * executors_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it, so they survive the
    loss of any executor. It must be set by whoever runs the job.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/huddle/{purpose}/{uuid.uuid4().hex}"
