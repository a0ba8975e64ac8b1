"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. Time zone matters for hour windows and month
#: buckets; AQE coalesces the many small shuffle partitions of the aggregates
#: and splits skewed join partitions (one film holds a tenth of all reviews).
#: Cached intermediate results (reused by two writers in the batch jobs) may be
#: coalesced too, so small results are not written as hundreds of tiny files.
#: Python call-site capture for error messages costs milliseconds per column
#: expression built, which adds up for the large parsing expressions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Running counts keep every key forever: keep that state in RocksDB on
    # local disk, with changelog checkpoints, rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "cinemetric", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and stored tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one already
    set on the context). Only a local-mode session may fall back to a fresh
    private folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinemetric-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before "
        "running iterative or streaming jobs")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder below the shared root and read back, to be used again."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
