"""The dashboard's reads for one chosen day, over the stored tables.

These answer what the dashboard asks every few seconds: the day's headline
totals, one metric's hourly series against the day before, and one sale
search.  They take the stored tables (the daily-active-device table
partitioned by ``logDate``, the order table partitioned by ``create_date``,
the sale table partitioned by ``dt``), so the day filter prunes partitions
and only one or two days are read.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.text import query_tokens, tokenize
from martflow.operators.reports import HOURS, TOTAL_LABELS
from martflow.operators.search import (B, K1, SCORE_DECIMALS, page_rows, search_responses, signature_stats,
                                       stats_column)

METRICS = ("dau", "order_amount")
# The search index is partitioned by a copy of the day, so ``dt`` keeps its text form inside the files.
DAY_PARTITION = "_day"


def _resolve(day) -> str:
    """``day`` as ``yyyy-MM-dd`` text; None means today in UTC, the dashboard's default."""
    if day is None:
        return dt.datetime.now(dt.timezone.utc).date().isoformat()
    return str(day)


def _day_before(day) -> str:
    """The day before ``day`` (``yyyy-MM-dd`` text or a date) as text."""
    return (dt.date.fromisoformat(str(day)) - dt.timedelta(days=1)).isoformat()


def dau_total(dau: DataFrame, day: str | None = None) -> DataFrame:
    """Active devices of ``day`` (one row, ``dau``); 0 for a day without launches."""
    day = _resolve(day)
    return dau.where(F.col("logDate") == F.lit(day)).agg(F.count("*").alias("dau"))


def dau_by_hour(dau: DataFrame, day: str | None = None) -> DataFrame:
    """Devices by the hour of their first launch of ``day``; hours without any are absent."""
    day = _resolve(day)
    return (dau.where(F.col("logDate") == F.lit(day))
            .groupBy(F.col("logHour").alias("hour")).agg(F.count("*").alias("value")))


def new_devices(dau: DataFrame, day: str | None = None) -> DataFrame:
    """Devices whose first active day is ``day`` (one row, ``new_mid``)."""
    day = _resolve(day)
    firsts = dau.where(F.col("logDate") <= F.lit(day)).groupBy("mid").agg(F.min("logDate").alias("first"))
    return firsts.agg(F.count_if(F.col("first") == F.lit(day)).alias("new_mid"))


def order_amount_total(orders: DataFrame, day: str | None = None) -> DataFrame:
    """Amount ordered on ``day`` whatever the status (one row, decimal); 0 for an empty day."""
    day = _resolve(day)
    return (orders.where(F.col("create_date") == F.lit(day))
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_amount")))


def order_amount_by_hour(orders: DataFrame, day: str | None = None) -> DataFrame:
    """Amount ordered per creation hour of ``day``; hours without orders are absent."""
    day = _resolve(day)
    return (orders.where(F.col("create_date") == F.lit(day))
            .groupBy(F.col("create_hour").alias("hour"))
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("value")))


def totals_for_day(dau: DataFrame, orders: DataFrame, day: str | None = None) -> DataFrame:
    """The three headline rows of ``day`` (default today): id, name and value as text."""
    day = _resolve(day)
    names = dict(TOTAL_LABELS)
    parts = [dau_total(dau, day), new_devices(dau, day), order_amount_total(orders, day)]
    rows = [part.select(F.lit(key).alias("id"), F.lit(names[key]).alias("name"),
                        F.col(key).cast("string").alias("value"))
            for part, key in zip(parts, ("dau", "new_mid", "order_amount"))]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def today_vs_yesterday(metric: str, dau: DataFrame, orders: DataFrame, day: str | None = None) -> DataFrame:
    """All 24 hours of ``day`` with the metric's value and the same hour's value the day before.

    ``metric`` is ``dau`` (devices by hour of first launch) or
    ``order_amount``; any other name raises ``ValueError``.
    """
    day = _resolve(day)
    if metric == "dau":
        today, before, kind = dau_by_hour(dau, day), dau_by_hour(dau, _day_before(day)), "bigint"
    elif metric == "order_amount":
        today, before = order_amount_by_hour(orders, day), order_amount_by_hour(orders, _day_before(day))
        kind = "double"
    else:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    hours = dau.sparkSession.range(1).select(F.explode(F.array(*[F.lit(h) for h in HOURS])).alias("hour"))
    paired = (hours.join(today, "hour", "left")
              .join(before.withColumnRenamed("value", "value_prev"), "hour", "left"))
    return paired.select(F.lit(day).alias("dt"), "hour",
                         F.coalesce("value", F.lit(0)).cast(kind).alias("today"),
                         F.coalesce("value_prev", F.lit(0)).cast(kind).alias("yesterday"))


def search_sales(sales: DataFrame, day: str, keyword: str | None, page: int, size: int) -> DataFrame:
    """One sale search: total, gender and age breakdowns, the page's doc ids and the page's rows.

    Ranking statistics are taken over the whole sale table, as for the
    batch of searches; the request itself is a one-row DataFrame.
    """
    spark = sales.sparkSession
    request = spark.createDataFrame([(0, day, keyword, page, size)],
                                    "request_id bigint, dt string, keyword string, page int, size int")
    response = search_responses(request, sales)
    rows = page_rows(response, sales)
    details = rows.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ["position", *sales.columns]]))).alias("_d"))
    empty = F.array().cast(T.ArrayType(T.StructType(sales.schema.fields)))
    return (response.join(details, "request_id", "left")
            .select("total", "stats", "detail_ids",
                    F.coalesce(F.transform("_d", lambda d: d.dropFields("position")), empty).alias("detail")))


def _equal_to(token: str):
    """A one-argument predicate for array filters (a second argument would be the element index)."""
    return lambda x: x == F.lit(token)


def write_sale_index(sales: DataFrame, path: str) -> None:
    """Write the search index of the sale table under ``path``.

    ``docs``: the sale rows with their tokens, partitioned by day (a copy of
    ``dt``, so the sale column keeps its text type); ``terms``:
    the number of rows holding each token; ``corpus``: the row count and mean
    token count.  Together they hold everything a single search needs, so a
    search reads one day's partition and a few term rows instead of the
    whole sale table.
    """
    docs = sales.withColumn("tokens", tokenize("sku_name")).withColumn(DAY_PARTITION, F.col("dt"))
    docs.write.mode("overwrite").partitionBy(DAY_PARTITION).parquet(f"{path}/docs")
    indexed = docs.sparkSession.read.parquet(f"{path}/docs")
    (indexed.select(F.explode(F.array_distinct("tokens")).alias("token"))
     .groupBy("token").agg(F.count("*").alias("n_t"))
     .write.mode("overwrite").parquet(f"{path}/terms"))
    (indexed.agg(F.count("*").alias("n_docs"), F.avg(F.size("tokens")).alias("avgdl"))
     .write.mode("overwrite").parquet(f"{path}/corpus"))


def search_index(spark, path: str, day: str, keyword: str | None, page: int, size: int) -> DataFrame:
    """One sale search over an index written by :func:`write_sale_index`.

    Same answer as :func:`search_sales` (total, breakdowns, page ids and
    rows, BM25 ranks over the whole table), but it reads only the searched
    day, the keyword's own term counts and the corpus row; the page is a
    distributed top-k of the day's hits, so no task holds all hits of a
    popular keyword.
    """
    day = str(day)
    tokens = spark.range(1).select(query_tokens(F.lit(keyword).cast("string")).alias("q")).first()["q"]
    q = F.array(*[F.lit(t) for t in tokens]).cast("array<string>")
    docs = (spark.read.parquet(f"{path}/docs").where(F.col(DAY_PARTITION) == F.lit(day))
            .drop(DAY_PARTITION))
    sale_columns = [c for c in docs.columns if c != "tokens"]
    holds_all = F.forall(q, lambda t: F.array_contains(F.col("tokens"), t)) if tokens else F.lit(False)
    hits = docs.where(holds_all)

    corpus = spark.read.parquet(f"{path}/corpus").first()
    n_docs, avgdl = float(corpus["n_docs"]), float(corpus["avgdl"] or 1.0)
    counts = {r["token"]: r["n_t"] for r in
              spark.read.parquet(f"{path}/terms").where(F.col("token").isin(list(tokens))).collect()}
    dl = F.size("tokens").cast("double")
    score = F.lit(0.0)
    for t in tokens:
        n_t = counts.get(t, 0)
        idf = math.log(1.0 + (n_docs - n_t + 0.5) / (n_t + 0.5))
        tf = F.size(F.filter("tokens", _equal_to(t))).cast("double")
        score = score + F.lit(idf) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / F.lit(avgdl)))
    scored = hits.withColumn("_score", F.round(score, SCORE_DECIMALS)).withColumn("dt", F.lit(day)).withColumn("q", q)

    stats = signature_stats(scored)
    if page >= 1 and size >= 1:
        top = scored.orderBy(F.col("_score").desc(), F.col("doc_id")).offset((page - 1) * size).limit(size)
    else:
        top = scored.where(F.lit(False))
    row = F.struct((-F.col("_score")).alias("_key"), *[F.col(c) for c in sale_columns])
    listed = top.groupBy("dt", "q").agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    request = spark.range(1).select(F.lit(day).alias("dt"), q.alias("q"))
    answer = request.join(stats, ["dt", "q"], "left").join(listed, ["dt", "q"], "left")
    empty_rows = F.array().cast(T.ArrayType(T.StructType([docs.schema[c] for c in sale_columns])))
    return answer.select(
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        stats_column().alias("stats"),
        F.coalesce(F.transform("_rows", lambda r: r["doc_id"]), F.array().cast("array<string>")).alias("detail_ids"),
        F.coalesce(F.transform("_rows", lambda r: r.dropFields("_key")), empty_rows).alias("detail"))
