"""Jobs over purchases: the audit of orders, lines and payments, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.changes import masked_orders, typed_lines
from martflow.operators.purchases import bought_together, payment_audit, typed_payments
from martflow.plans.orders import IMAGES_SQL
from martflow.sources.tables import read_change_entries


def order_payment_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every order's amount against its order lines and its payments."""
    changes = read_change_entries(spark, base)
    return payment_audit(masked_orders(changes), typed_lines(changes), typed_payments(changes))


def skus_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than chance."""
    return bought_together(typed_lines(read_change_entries(spark, base)))


# --- the same results in plain SQL (DuckDB) ---------------------------------

ORDER_PAYMENT_AUDIT_SQL = "WITH " + IMAGES_SQL + """,
pays AS (
  SELECT e.entry_id, e.arrived_at, u.i AS row_index,
         list_filter(e.rows[u.i + 1].after, lambda x: x.name = 'id')[-1].value AS id,
         list_filter(e.rows[u.i + 1].after, lambda x: x.name = 'order_id')[-1].value AS order_id,
         TRY_CAST(list_filter(e.rows[u.i + 1].after, lambda x: x.name = 'total_amount')[-1].value AS DECIMAL(18,2)) AS amount
  FROM entries e CROSS JOIN unnest(range(len(e.rows))) AS u(i)
  WHERE e.database = 'shop' AND e.entry_type = 'ROWDATA' AND e.event_type = 'INSERT' AND e.table_name = 'payment_info'),
last_lines AS (
  SELECT order_id, TRY_CAST(order_price AS DECIMAL(18,2)) * TRY_CAST(sku_num AS INT) AS amount
  FROM line_imgs WHERE id <> '' AND order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, entry_id DESC, row_index DESC) = 1),
last_pays AS (
  SELECT order_id, amount FROM pays WHERE id <> '' AND order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, entry_id DESC, row_index DESC) = 1),
by_line AS (SELECT order_id, count(*) AS n, coalesce(sum(amount), 0) AS total FROM last_lines GROUP BY order_id),
by_pay AS (SELECT order_id, count(*) AS n, coalesce(sum(amount), 0) AS total FROM last_pays GROUP BY order_id),
ids AS (SELECT id FROM orders UNION SELECT order_id FROM by_line UNION SELECT order_id FROM by_pay)
SELECT i.id AS order_id, o.id IS NOT NULL AS in_orders, o.total_amount AS order_amount,
       coalesce(l.n, 0) AS lines, coalesce(l.total, 0) AS lines_amount,
       coalesce(p.n, 0) AS payments, coalesce(p.total, 0) AS paid_amount,
       o.total_amount - coalesce(l.total, 0) AS lines_gap, o.total_amount - coalesce(p.total, 0) AS open_amount
FROM ids i LEFT JOIN orders o ON o.id = i.id LEFT JOIN by_line l ON l.order_id = i.id LEFT JOIN by_pay p ON p.order_id = i.id
"""

SKUS_BOUGHT_TOGETHER_SQL = "WITH " + IMAGES_SQL + """,
held AS (
  SELECT DISTINCT order_id, TRY_CAST(sku_id AS BIGINT) AS sku FROM line_imgs
  WHERE order_id <> '' AND regexp_full_match(sku_id, '-?[0-9]+')),
single AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
everything AS (SELECT count(DISTINCT order_id) AS n FROM held),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, orders, orders / e.n AS support, orders / x.n AS confidence_ab, orders / y.n AS confidence_ba,
       (orders / x.n) / (y.n / e.n) AS lift
FROM pairs JOIN single x ON x.sku = sku_a JOIN single y ON y.sku = sku_b, everything e
"""
