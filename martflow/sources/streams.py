"""Stream readers: collected log lines and change entries, from files or from Kafka.

The file forms read Parquet folders as they fill up (new files become new
micro-batches, in file order); they are what tests and backfills use.  The
Kafka forms read the JSON messages the collectors and the change-capture
client publish; they need the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_VALUE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                       T.StructField("value", T.StringType())]))

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CHANGE_ENTRY_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("binlog_file", T.StringType()),
    T.StructField("binlog_pos", T.LongType()),
    T.StructField("database", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("rows", T.ArrayType(T.StructType([T.StructField("before", NAME_VALUE),
                                                    T.StructField("after", NAME_VALUE)]))),
])


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file becomes
    a glob matching only that file (the source lists folders, not files)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def stream_log_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Collected log lines from a Parquet folder, as a stream."""
    return _file_stream(spark, path, LOG_LINE_SCHEMA, max_files_per_trigger)


def stream_change_entries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change entries from a Parquet folder, as a stream."""
    return _file_stream(spark, path, CHANGE_ENTRY_SCHEMA, max_files_per_trigger)


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """One Kafka topic as a stream of ``value`` text with the broker timestamp as ``received_at``."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select(F.col("value").cast("string").alias("value"),
                    F.col("timestamp").alias("received_at"),
                    F.col("partition"), F.col("offset")))


def log_lines_from_topic(messages: DataFrame) -> DataFrame:
    """Collector messages as log lines: the Kafka (partition, offset) pair becomes a stable line id."""
    line_id = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")
    return messages.select(line_id.alias("line_id"), F.lit(None).cast("string").alias("host"),
                           "received_at", F.col("value").alias("body"))
