"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours, then its smaller ones, on its smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    links = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .where("u <> v").distinct())
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.withColumnRenamed("m", "v")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two columns of one type, in any direction, with repeats.  Links
    with a null end and links of a node to itself are ignored; nodes without any
    other link are not returned.  The rounds end when nothing changes, after about
    the logarithm of the longest chain.  Every round is written to the shared work
    folder, so a lost executor costs no earlier round.
    """
    links = links.toDF("u", "v").where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links, before = materialize(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        links, before = materialize(_stars(links)), state
