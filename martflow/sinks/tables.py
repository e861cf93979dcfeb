"""Keyed tables on plain Parquet: upserts, versioned appends, compaction, partition replacement.

No table format with MERGE is assumed, so keyed writes are built from Spark's
dynamic partition overwrite:

* ``upsert`` merges a batch into the partitions it touches.  The merged
  partitions are first written to a staging folder named after the batch id;
  the publish step then replaces exactly those partitions.  A replay of the
  same batch after a failure finds the finished staging output and publishes
  it again, so a crash between the two steps loses nothing, and replaying a
  published batch changes nothing because the merge keeps one row per key.
* ``append_version`` + ``compact`` suit tables too large to rewrite a day per
  batch: each batch lands in its own folder (idempotent per batch id), readers
  take the latest row per key, and compaction folds the versions.

Where a key always falls into the same partition (a device-day falls into its
day), merging touched partitions is a complete merge.  Where it may move (an order
sent again with another creation day), ``upsert`` is told so with ``moving``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

STAGING = "_staging"
VERSIONS = "_versions"
COMPACTED = "_compacted"
SUCCESS = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created earlier in the same call."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def pick_one_per_key(df: DataFrame, keys, order_cols, latest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order_cols``."""
    keys, order_cols = list(keys), list(order_cols)
    payload = [c for c in df.columns if c not in keys]
    chooser = F.max_by if latest else F.min_by
    best = chooser(F.struct(*payload), F.struct(*order_cols))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def publish_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``; other partitions are untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the table at ``path``; none before the first write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _values(df: DataFrame, column: str) -> set:
    return {r[0] for r in df.select(column).distinct().collect()}


def _stage_path(spark: SparkSession, path: str, batch_id: int) -> str:
    """The staging folder of a batch; batches of another streaming query never share it."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"{path.rstrip('/')}/{STAGING}/{query}-{batch_id}"


def swap_partitions(rows: DataFrame, path: str, partition_col: str, days, batch_id: int) -> None:
    """Make ``rows`` the whole content of the partitions ``days``; days without rows become empty.

    ``rows`` may read the table itself: it is staged before anything is replaced, and
    a replay publishes a finished staging folder again.
    """
    spark, stage = rows.sparkSession, _stage_path(rows.sparkSession, path, batch_id)
    made_stage = not path_exists(spark, f"{stage}/{SUCCESS}")
    if made_stage:
        rows.write.mode("overwrite").partitionBy(partition_col).parquet(stage)
    staged = spark.read.schema(rows.schema).parquet(stage)
    publish_partitions(staged, path, partition_col)
    nothing = spark.createDataFrame([], staged.drop(partition_col).schema)
    for day in set(days) - _values(staged, partition_col):
        if day is not None and path_exists(spark, f"{path.rstrip('/')}/{partition_col}={day}"):
            nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={day}")
    if made_stage:
        _remove_own(spark, stage)


def upsert(batch: DataFrame, path: str, keys, order_cols, partition_col: str, batch_id: int,
           latest: bool = True, moving: bool = False) -> None:
    """Merge ``batch`` into the keyed table at ``path``, one row per key.

    ``order_cols`` rank the rows of a key; the largest wins when ``latest``,
    else the smallest (for example the earliest launch of a device-day).  With
    ``moving``, a key's rows may name different partitions: the partitions that
    hold the batch's keys are looked up by a scan of the key columns and merged too.
    """
    spark = batch.sparkSession
    days, current = _values(batch, partition_col), read_current(spark, path, batch.schema)
    if moving:
        days |= _values(current.join(batch.select(*keys).distinct(), list(keys), "left_semi"), partition_col)
    merged = current.where(F.col(partition_col).isin(list(days))).unionByName(batch)
    swap_partitions(pick_one_per_key(merged, keys, order_cols, latest), path, partition_col, days, batch_id)


def append_version(batch: DataFrame, path: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write one batch as its own version folder; writing the same batch id again replaces it."""
    target = f"{path.rstrip('/')}/{VERSIONS}/batch={batch_id}"
    writer = batch.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(target)


def compacted_through(spark: SparkSession, path: str) -> int | None:
    """The last batch id folded into the base table of a versioned table, if any."""
    marker = f"{path.rstrip('/')}/{COMPACTED}"
    if not path_exists(spark, marker):
        return None
    row = spark.read.parquet(marker).agg(F.max("through").alias("through")).first()
    return row["through"]


def _newer_versions(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the versions appended since the last compaction."""
    versions = f"{path.rstrip('/')}/{VERSIONS}"
    if not path_exists(spark, versions):
        return spark.createDataFrame([], schema)
    newer, through = spark.read.option("basePath", versions).parquet(versions), compacted_through(spark, path)
    return (newer if through is None else newer.where(F.col("batch") > F.lit(through))).select(*schema.fieldNames())


def read_latest(spark: SparkSession, path: str, schema, keys, order_cols) -> DataFrame:
    """The current rows of a versioned table: compacted base plus newer versions, latest per key.

    Versions already folded into the base (batch ids up to the compaction
    marker) are skipped by a partition filter on the batch id, so reads stay
    proportional to the base plus the versions since the last compaction.
    """
    base = read_current(spark, path, schema)
    return pick_one_per_key(base.unionByName(_newer_versions(spark, path, schema)), keys, order_cols, latest=True)


def compact(spark: SparkSession, path: str, schema, keys, order_cols, partition_col: str,
            batch_id: int) -> None:
    """Fold appended versions into the base table (latest row per key) through a staged upsert.

    Only partitions that hold a key of the new versions are rewritten.
    Afterwards the marker records ``batch_id``, so readers skip the folded
    versions.  A replay of the same batch repeats the same merge and marker.
    """
    upsert(_newer_versions(spark, path, schema), path, keys, order_cols, partition_col, batch_id, latest=True, moving=True)
    (spark.createDataFrame([(int(batch_id),)], "through bigint")
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/{COMPACTED}"))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_col: str | None = None,
                fmt: str = "parquet") -> None:
    """Write one micro-batch's output under ``batch=<id>``; a replay overwrites the same folder."""
    target = f"{path.rstrip('/')}/batch={batch_id}"
    writer = df.write.mode("overwrite").format(fmt)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.save(target)


def store_hours(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows by their ``hour``, apart from other batches'; a replay overwrites the same folders."""
    (df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", "batch").parquet(path))


def read_hours(spark: SparkSession, path: str, schema, hours) -> DataFrame:
    """The rows stored for ``hours`` (whole hours since the epoch), with their ``batch``; no other folder is listed."""
    stored = [f for f in (f"{path.rstrip('/')}/hour={h}" for h in sorted(hours)) if path_exists(spark, f)]
    whole = StructType([*(f for f in schema.fields if f.name != "hour"), StructField("hour", LongType()), StructField("batch", LongType())])
    if not stored:
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).option("basePath", path).parquet(*stored)


def append(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append rows as they are; repeated writes keep duplicates (no key)."""
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def write_topics(df: DataFrame, servers: str, checkpoint: str | None = None):
    """Publish ``df`` (columns ``topic`` and ``value``) to Kafka, each row to its own topic.

    A batch DataFrame is written once; a streaming one starts a query that
    keeps publishing, with its progress in ``checkpoint``.  Needs the Kafka
    connector on the classpath.
    """
    messages = df.select(F.col("topic").cast("string"), F.col("value").cast("string"))
    if df.isStreaming:
        return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("checkpointLocation", checkpoint).start())
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None
