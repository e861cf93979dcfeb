"""Readers for the stored input tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Readers return
lazy DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_LINES = "log_lines"
CHANGE_ENTRIES = "change_entries"
USER_INFO = "user_info"
SKU_INFO = "sku_info"
PROVINCE_INFO = "province_info"
SEARCH_REQUESTS = "search_requests"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def spread_small_input(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when it arrives in fewer splits than the session has cores.

    Raw log bodies and change images are parsed row by row, so an input held
    in one large row group would otherwise be parsed by a single task.  Inputs
    already split at least as finely as the cores are returned unchanged, so
    large scans never pay an extra shuffle of raw text.  Hashing on the copy
    key puts every copy of a line or entry in one partition, which lets the
    later removal of copies run without another shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Collected app log lines: line_id, host, received_at, body."""
    return spread_small_input(read_table(spark, base, LOG_LINES), "line_id")


def read_change_entries(spark: SparkSession, base: str) -> DataFrame:
    """Change-capture entries as delivered, one row per binlog entry."""
    return spread_small_input(read_table(spark, base, CHANGE_ENTRIES), "entry_id")


def read_users(spark: SparkSession, base: str, ids: DataFrame | None = None) -> DataFrame:
    """The user snapshot, optionally limited to the ids in ``ids`` (column ``id``).

    The limit is a semi-join, so only users that some order names are read
    into the join; it never collects the id list to the driver.
    """
    users = read_table(spark, base, USER_INFO)
    if ids is None:
        return users
    return users.join(ids.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull()),
                      "id", "left_semi")


def read_users_jdbc(spark: SparkSession, url: str, table: str = USER_INFO, properties: dict | None = None,
                    ids: DataFrame | None = None, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """The user snapshot straight from the shop database over JDBC.

    With ``partition_column`` and its bounds, the read is split into
    ``num_partitions`` range queries that run in parallel.  ``ids`` limits the
    users by a semi-join, as in :func:`read_users`; the ids are never gathered
    into an ``IN`` list on the driver.  The caller supplies the connection
    settings (user, password, driver) in ``properties``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    users = reader.load()
    if ids is None:
        return users
    return users.join(ids.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull()),
                      "id", "left_semi")


def read_skus(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SKU_INFO)


def read_provinces(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PROVINCE_INFO)


def read_search_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SEARCH_REQUESTS)


def read_archive(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Log lines back from the collector's daily text archive (one stamped JSON object per line).

    The archive is partitioned by ``dt``, so a day filter reads one folder.
    The receive time comes back from the stamped ``ts``; the line id is a
    hash of the text, which is stable across reads (two copies of the same
    text share it, which first-launch and distinct counts do not mind).
    """
    archive = spark.read.text(path)
    if day is not None:
        archive = archive.where(F.col("dt") == F.lit(day))
    ts = F.get_json_object("value", "$.ts").try_cast("bigint")
    return archive.select(F.xxhash64("value").alias("line_id"), F.lit(None).cast("string").alias("host"),
                          F.timestamp_millis(ts).alias("received_at"), F.col("value").alias("body"))
