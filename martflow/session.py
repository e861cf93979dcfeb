"""Session helpers: a session configured for these jobs and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (days and hours are UTC), adaptive
# execution for runtime join selection, partition coalescing toward 128 MB
# shuffle partitions and skew-join splitting, and streaming state (alert
# windows, device-days, join buffers) kept in RocksDB on local disk rather
# than on the executor heap, with changelog checkpoints for fast recovery.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "martflow",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Intermediate tables written by this process, so that it can remove exactly those.
_WRITTEN: list[str] = []


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh temporary folder, so that tests and laptops work; a
    cluster session without the setting is an error rather than a silent
    machine-local path.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return jsc.sc().getCheckpointDir().get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martflow-"))
    return jsc.sc().getCheckpointDir().get()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Used where one intermediate (typed launches, device-days, panes, ranked
    hits) feeds several branches of a job: each branch then reads the written
    rows instead of parsing the raw input again, the lineage is cut there, and
    a lost executor never forces a recomputation from the raw input.  Unlike
    ``checkpoint()`` on an uncached DataFrame, the rows are computed once.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    _WRITTEN.append(path)
    return spark.read.schema(df.schema).parquet(path)


def track_scratch(path: str) -> str:
    """Record a folder this process created in the work folder, for :func:`release_materialized`."""
    _WRITTEN.append(path)
    return path


def release_materialized(spark: SparkSession) -> int:
    """Remove the intermediate tables and scratch folders this process wrote in the work folder.

    Call it once the jobs that read them have written their output.  Only
    folders created by this process are removed; returns how many.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _WRITTEN:
        path = jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop())
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed
