"""Row numbers across tasks equal a window row_number, also when one group dominates."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martflow.operators.ranking import row_number_within


def test_matches_window_row_number_with_a_hot_group(spark):
    rng = random.Random(3)
    # Most rows fall in group "hot"; one group is null; scores repeat so ids break ties.
    rows = [("hot" if rng.random() < 0.7 else rng.choice(["a", "b", None]), rng.randrange(20), i)
            for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, score int, id int").repartition(5)
    order = [F.col("score").desc(), F.col("id")]
    got = row_number_within(df, ["g"], order).select("g", "id", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    assert got.count() == 5000
    assert got.exceptAll(want.select("g", "id", "rank")).count() == 0
    spread = (df.repartitionByRange(8, F.col("g"), *order).withColumn("t", F.spark_partition_id())
              .where(F.col("g") == "hot").select("t").distinct().count())
    assert spread > 1
