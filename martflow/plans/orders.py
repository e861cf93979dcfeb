"""Jobs over captured change entries: order and line images, the order table, topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.changes import (change_messages, masked_orders, order_rejects, order_status_amounts,
                                        typed_lines)
from martflow.operators.published import published_orders
from martflow.sources.tables import read_change_entries, read_provinces


def typed_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order-line inserts with typed price and quantity and their arrival time."""
    return typed_lines(read_change_entries(spark, base))


def order_image_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Order inserts the order table cannot take: no id or an unusable creation time."""
    return order_rejects(read_change_entries(spark, base))


def masked_order_table(spark: SparkSession, base: str) -> DataFrame:
    """The order table: one masked row per order id, with order day and hour."""
    return masked_orders(read_change_entries(spark, base))


def change_rows_to_topics(spark: SparkSession, base: str) -> DataFrame:
    """One flat JSON message per inserted order or order-line row, with its topic."""
    return change_messages(read_change_entries(spark, base))


def published_order_records(spark: SparkSession, base: str) -> DataFrame:
    """The published order messages read back as typed, masked orders, one per message."""
    return published_orders(change_rows_to_topics(spark, base))


def hourly_order_totals(orders: DataFrame) -> DataFrame:
    """Per (create_date, create_hour): distinct orders and their exact amount as double."""
    return (orders.groupBy("create_date", "create_hour")
            .agg(F.count("*").alias("orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("order_amount")))


def hourly_order_amount(spark: SparkSession, base: str) -> DataFrame:
    """Hourly order counts and amounts of the order table (the batch form of the live view)."""
    return hourly_order_totals(masked_order_table(spark, base))


def order_amounts_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Per order day and current status (after later updates): orders and amount ordered."""
    return order_status_amounts(read_change_entries(spark, base))


def sales_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Per day and province: orders, amount and the amount's band of width 100.

    Orders whose province is missing or unknown form one group per day.
    """
    orders = masked_order_table(spark, base)
    provinces = read_provinces(spark, base).select(F.col("id").alias("province_key"),
                                                    F.col("name").alias("province_name"))
    keyed = orders.withColumn("province_key", F.col("province_id").try_cast("bigint"))
    joined = keyed.join(provinces, "province_key", "left")
    amount = F.coalesce(F.sum("total_amount"), F.lit(0))
    known_id = F.when(F.col("province_name").isNotNull(), F.col("province_key"))
    return (joined.groupBy(F.col("create_date").alias("dt"), known_id.alias("province_id"), "province_name")
            .agg(F.count("*").alias("orders"), amount.cast("double").alias("order_amount"),
                 (F.floor(amount / 100) * 100).cast("bigint").alias("band")))


# --- the same results in plain SQL (DuckDB) ---------------------------------

# Distinct entries (copies share entry_id) and every insert after-image of orders and lines.
IMAGES_SQL = """
entries AS (SELECT * FROM change_entries QUALIFY row_number() OVER (PARTITION BY entry_id) = 1),
inserts AS (
  SELECT e.entry_id, e.arrived_at, e.table_name, u.i AS row_index, e.rows[u.i + 1].after AS after
  FROM entries e CROSS JOIN unnest(range(len(e.rows))) AS u(i)
  WHERE e.database = 'shop' AND e.entry_type = 'ROWDATA' AND e.event_type = 'INSERT'
    AND e.table_name IN ('order_info', 'order_detail')),
order_imgs AS (
  SELECT entry_id, row_index, arrived_at,
""" + ",\n".join(f"    list_filter(after, lambda x: x.name = '{c}')[1].value AS {c}" for c in (
    "id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
    "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time", "operate_time",
    "expire_time", "tracking_no", "parent_order_id", "img_url", "province_id")) + """
  FROM inserts WHERE table_name = 'order_info'),
checked_orders AS (
  SELECT *, CASE WHEN id IS NULL OR id = '' THEN 'no_id'
                 WHEN NOT coalesce(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                   AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
                 THEN 'bad_create_time' END AS reason
  FROM order_imgs),
accepted AS (SELECT * EXCLUDE (reason) FROM checked_orders WHERE reason IS NULL),
line_imgs AS (
  SELECT entry_id, row_index, arrived_at,
""" + ",\n".join(f"    list_filter(after, lambda x: x.name = '{c}')[1].value AS {c}" for c in (
    "id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num")) + """
  FROM inserts WHERE table_name = 'order_detail'),
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, entry_id DESC, row_index DESC) = 1),
orders AS (
  SELECT id, substring(consignee, 1, 1) || '**' AS consignee,
         regexp_replace(consignee_tel, '([0-9]{3})[0-9]{4}([0-9]{4})', '\\1****\\2', 'g') AS consignee_tel,
         TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount, order_status, user_id, payment_way,
         delivery_address, order_comment, out_trade_no, trade_body, create_time, operate_time, expire_time,
         tracking_no, parent_order_id, img_url, province_id,
         substring(create_time, 1, 10) AS create_date, substring(create_time, 12, 2) AS create_hour
  FROM latest)
"""

TYPED_ORDER_LINES_SQL = "WITH " + IMAGES_SQL + """
SELECT entry_id, row_index::INT AS row_index, id, order_id, sku_id, sku_name, img_url,
       TRY_CAST(order_price AS DECIMAL(18,2)) AS order_price, TRY_CAST(sku_num AS INT) AS sku_num, arrived_at
FROM line_imgs
"""

ORDER_IMAGE_REJECTS_SQL = "WITH " + IMAGES_SQL + """
SELECT entry_id, row_index::INT AS row_index, id, create_time, reason FROM checked_orders WHERE reason IS NOT NULL
"""

PUBLISHED_ORDER_RECORDS_SQL = "WITH " + IMAGES_SQL + """
SELECT entry_id, row_index::INT AS row_index, arrived_at, id, substring(consignee, 1, 1) || '**' AS consignee,
       regexp_replace(consignee_tel, '([0-9]{3})[0-9]{4}([0-9]{4})', '\\1****\\2', 'g') AS consignee_tel,
       TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount, order_status, user_id, payment_way,
       delivery_address, order_comment, out_trade_no, trade_body, create_time, operate_time, expire_time,
       tracking_no, parent_order_id, img_url, province_id,
       substring(create_time, 1, 10) AS create_date, substring(create_time, 12, 2) AS create_hour
FROM accepted
"""

MASKED_ORDER_TABLE_SQL = "WITH " + IMAGES_SQL + "SELECT * FROM orders"

CHANGE_ROWS_TO_TOPICS_SQL = "WITH " + IMAGES_SQL + """
SELECT entry_id, row_index::INT AS row_index, table_name AS topic, arrived_at,
       to_json(map_from_entries(list_transform(after, lambda x: {'k': x.name, 'v': x.value})))::VARCHAR AS value
FROM inserts
"""

HOURLY_ORDER_AMOUNT_SQL = "WITH " + IMAGES_SQL + """
SELECT create_date, create_hour, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DOUBLE AS order_amount
FROM orders GROUP BY create_date, create_hour
"""

SALES_BY_PROVINCE_SQL = "WITH " + IMAGES_SQL + """,
keyed AS (
  SELECT o.*, p.id AS pid, p.name AS province_name
  FROM orders o LEFT JOIN province_info p ON TRY_CAST(o.province_id AS BIGINT) = p.id)
SELECT create_date AS dt, pid AS province_id, province_name, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DOUBLE AS order_amount,
       (floor(coalesce(sum(total_amount), 0) / 100) * 100)::BIGINT AS band
FROM keyed GROUP BY create_date, pid, province_name
"""

ORDER_AMOUNTS_BY_STATUS_SQL = "WITH " + IMAGES_SQL + """,
status_imgs AS (
  SELECT e.entry_id, e.arrived_at, u.i AS row_index,
         list_filter(e.rows[u.i + 1].after, lambda x: x.name = 'id')[1].value AS id,
         list_filter(e.rows[u.i + 1].after, lambda x: x.name = 'order_status')[1].value AS order_status
  FROM entries e CROSS JOIN unnest(range(len(e.rows))) AS u(i)
  WHERE e.database = 'shop' AND e.entry_type = 'ROWDATA' AND e.event_type IN ('INSERT', 'UPDATE')
    AND e.table_name = 'order_info'),
latest_status AS (
  SELECT id, order_status FROM status_imgs WHERE id IS NOT NULL AND id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, entry_id DESC, row_index DESC) = 1)
SELECT o.create_date AS dt, coalesce(s.order_status, o.order_status) AS order_status, count(*) AS orders,
       coalesce(sum(o.total_amount), 0)::DOUBLE AS order_amount
FROM orders o LEFT JOIN latest_status s ON s.id = o.id
GROUP BY 1, 2
"""
