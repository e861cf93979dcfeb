"""Row numbers within groups, computed without gathering a group into one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task; a popular search keyword can hold a large share of a
day's sale rows.  Here the rows are range-partitioned by (group, order), so a
large group is split over many tasks.  Each task numbers its rows in order,
and a row's number is its position in its task plus the number of rows of the
same group in earlier tasks.  The per-(task, group) counts are small: a group
occupies a run of consecutive tasks.

The positioned rows are written once to the session's shared work folder
before they are counted, so both uses of them, and any task retried after a
lost executor, see the same positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.session import materialize


def partition_count(df: DataFrame) -> int:
    """Enough partitions for every core, however small the data."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def row_number_within(df: DataFrame, group_cols, order: list[Column], out: str = "rank") -> DataFrame:
    """``df`` with ``out``: 1, 2, ... within each group of ``group_cols`` in the order ``order``.

    ``order`` must break every tie inside a group (end it with a unique
    column), so that the numbering is deterministic.
    """
    group_cols = list(group_cols)
    keys = [F.col(c) for c in group_cols] + list(order)
    positioned = (df.repartitionByRange(partition_count(df), *keys)
                  .sortWithinPartitions(*keys)
                  .withColumn("_task", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()))
    positioned = materialize(positioned)
    pieces = positioned.groupBy("_task", *group_cols).agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_task", *group_cols, "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    p, o = positioned.alias("_p"), offsets.alias("_o")
    same = F.col("_p._task") == F.col("_o._task")
    for c in group_cols:
        same = same & F.col(f"_p.{c}").eqNullSafe(F.col(f"_o.{c}"))
    number = F.col("_o._offset") + F.col("_p._pos") - F.col("_o._first") + F.lit(1)
    kept = [F.col(f"_p.{c}") for c in df.columns]
    return p.join(o, same, "inner").select(*kept, number.cast("bigint").alias(out))
