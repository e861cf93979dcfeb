"""Orders set against their lines and payments, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.values import to_amount
from martflow.operators.changes import insert_images
from martflow.session import materialize

PAYMENT_TABLE = "payment_info"
TOTAL = "decimal(28,2)"
WHOLE = r"^-?[0-9]+\z"


def typed_payments(changes: DataFrame) -> DataFrame:
    """Payment inserts with typed amounts."""
    payments = insert_images(changes, PAYMENT_TABLE, ("id", "order_id", "total_amount"))
    return payments.withColumn("total_amount", to_amount("total_amount")).drop("table_name")


def _named() -> Column:
    return F.coalesce((F.col("id") != "") & (F.col("order_id") != ""), F.lit(False))


def nameless(records: DataFrame) -> DataFrame:
    """The lines or payments without an id or an order id, which no order can be set against."""
    return records.where(~_named())


def _latest(records: DataFrame, amount: Column) -> DataFrame:
    """order_id and ``amount`` of each named record; of several with one id the last to arrive counts."""
    last = F.max_by(F.struct("order_id", amount.cast(TOTAL).alias("amount")), F.struct("arrived_at", "entry_id", "row_index"))
    return records.where(_named()).groupBy("id").agg(last.alias("r")).select("r.*")


def payment_audit(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order id that an order, a line or a payment names, with the amounts on all three sides and the gaps.

    All sides become one row format and are summed by order id in a single shuffle, so
    any side may be missing.
    """
    none = F.lit(None).cast(TOTAL)

    def side(rows: DataFrame, order_id: str, **amounts: Column) -> DataFrame:
        return rows.select(F.col(order_id).alias("order_id"), *[
            amounts.get(c, none).alias(c) for c in ("order_amount", "line", "payment")],
            *[F.lit(int(c in amounts)).alias(f"is_{c}") for c in ("order_amount", "line", "payment")])

    amount = F.col("amount")
    sides = (side(orders, "id", order_amount=F.col("total_amount").cast(TOTAL))
             .unionByName(side(_latest(lines, F.col("order_price") * F.col("sku_num")), "order_id", line=amount))
             .unionByName(side(_latest(payments, F.col("total_amount")), "order_id", payment=amount)))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)

    return (sides.groupBy("order_id").agg(
        (F.max("is_order_amount") == 1).alias("in_orders"), F.max("order_amount").cast("decimal(18,2)").alias("order_amount"),
        F.sum("is_line").alias("lines"), total("line").alias("lines_amount"),
        F.sum("is_payment").alias("payments"), total("payment").alias("paid_amount"))
        .withColumn("lines_gap", (F.col("order_amount") - F.col("lines_amount")).cast(TOTAL))
        .withColumn("open_amount", (F.col("order_amount") - F.col("paid_amount")).cast(TOTAL)))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with support, confidence both ways and lift.

    Each order's distinct products are collected first (at most the catalog), so
    repeated lines never multiply pairs.  Pairs are counted before they are shuffled.
    """
    products = (lines.where((F.col("order_id") != "") & F.col("sku_id").rlike(WHOLE))
                .select("order_id", F.col("sku_id").try_cast("bigint").alias("sku")).where("sku is not null"))
    baskets = materialize(products.groupBy("order_id").agg(F.array_sort(F.collect_set("sku")).alias("skus")))
    all_orders = baskets.agg(F.count("*")).scalar()
    single = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    pairs = (baskets.select("skus", F.posexplode("skus").alias("i", "sku_a"))
             .select("sku_a", F.explode(F.slice("skus", F.col("i") + 2, F.size("skus"))).alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders")))
    return (pairs.join(single.toDF("sku_a", "with_a"), "sku_a").join(single.toDF("sku_b", "with_b"), "sku_b")
            .withColumn("all", all_orders)
            .select("sku_a", "sku_b", "orders", (F.col("orders") / F.col("all")).alias("support"),
                    (F.col("orders") / F.col("with_a")).alias("confidence_ab"),
                    (F.col("orders") / F.col("with_b")).alias("confidence_ba"),
                    (F.col("orders") / F.col("with_a") / (F.col("with_b") / F.col("all"))).alias("lift")))
