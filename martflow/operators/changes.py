"""Change-capture entries: order and order-line insert images, typed and checked.

An entry carries ``rows``, each with a ``before`` and an ``after`` image made
of (name, value) text pairs.  Only inserts into ``shop.order_info`` and
``shop.order_detail`` feed the jobs; updates and deletes are ignored, so the
order amount is the amount ordered whatever happens to the order later.

Entries delivered twice are whole-row copies with the same ``entry_id``; an
image is identified by (entry_id, row_index) and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.masking import mask_name, mask_phone
from martflow.functions.values import is_valid_datetime, to_amount

SHOP = "shop"
ORDER_TABLE = "order_info"
LINE_TABLE = "order_detail"

ORDER_COLUMNS = ("id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id",
                 "payment_way", "delivery_address", "order_comment", "out_trade_no", "trade_body",
                 "create_time", "operate_time", "expire_time", "tracking_no", "parent_order_id",
                 "img_url", "province_id")
LINE_COLUMNS = ("id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num")

NO_ID = "no_id"
BAD_CREATE_TIME = "bad_create_time"


def inserts_into(changes: DataFrame, tables) -> DataFrame:
    """Row-data INSERT entries of the shop schema for the given tables."""
    names = [tables] if isinstance(tables, str) else list(tables)
    return changes.where((F.col("database") == F.lit(SHOP)) & F.col("table_name").isin(names)
                         & (F.col("entry_type") == F.lit("ROWDATA"))
                         & (F.col("event_type") == F.lit("INSERT")))


def image_value(after, name: str) -> Column:
    """Value of column ``name`` in an after-image, the last if it is repeated; missing gives null."""
    a = F.col(after) if isinstance(after, str) else after
    return F.try_element_at(F.filter(a, lambda e: e["name"] == F.lit(name)), F.lit(-1))["value"]


def image_map(image: Column) -> Column:
    """An image as a map from column name to text; of a repeated name the last value counts."""
    names = F.transform(image, lambda e: e["name"])
    last = F.filter(image, lambda e, i: e["name"].isNotNull() & ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["name"]))
    plain = (F.size(F.array_distinct(names)) == F.size(names)) & ~F.exists(names, lambda n: n.isNull())
    return F.map_from_entries(F.when(plain, image).otherwise(last))


def insert_images(changes: DataFrame, table: str, columns, dedupe: bool = True) -> DataFrame:
    """One row per (entry_id, row_index) after-image of inserts into ``table``.

    Columns: entry_id, row_index, arrived_at, table_name and the image's
    values for ``columns`` as text.  Copies of an entry collapse unless
    ``dedupe`` is off (streams remove copies with a watermark instead).
    """
    exploded = (inserts_into(changes, table)
                .select("entry_id", "arrived_at", "table_name",
                        F.posexplode("rows").alias("row_index", "row")))
    images = exploded.select("entry_id", "row_index", "arrived_at", "table_name",
                             *[image_value(F.col("row.after"), c).alias(c) for c in columns])
    return images.distinct() if dedupe else images


def check_orders(images: DataFrame) -> DataFrame:
    """``images`` with a ``reason`` that is null for those the order table accepts."""
    no_id = F.col("id").isNull() | (F.col("id") == F.lit(""))
    reason = (F.when(no_id, F.lit(NO_ID))
              .when(~is_valid_datetime(F.col("create_time")), F.lit(BAD_CREATE_TIME)))
    return images.withColumn("reason", reason)


def order_images(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Order insert images, checked."""
    return check_orders(insert_images(changes, ORDER_TABLE, ORDER_COLUMNS, dedupe))


def accepted_orders(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every accepted order image, each with its entry's arrival time."""
    return order_images(changes, dedupe).where(F.col("reason").isNull()).drop("reason")


def order_rejects(changes: DataFrame) -> DataFrame:
    return (order_images(changes).where(F.col("reason").isNotNull())
            .select("entry_id", "row_index", "id", "create_time", "reason"))


def latest_per_order(orders: DataFrame) -> DataFrame:
    """One image per order id: latest arrival, then highest entry, then row position."""
    payload = [c for c in ORDER_COLUMNS if c != "id"]
    latest = F.max_by(F.struct(*payload), F.struct("arrived_at", "entry_id", "row_index"))
    return orders.groupBy("id").agg(latest.alias("o")).select("id", "o.*")


def mask_orders(orders: DataFrame, extra=()) -> DataFrame:
    """The order-table form: masked name and phone, money amount, order day and hour.

    Columns named in ``extra`` are passed through after the table columns.
    """
    return orders.select(
        "id",
        mask_name("consignee").alias("consignee"),
        mask_phone("consignee_tel").alias("consignee_tel"),
        to_amount("total_amount").alias("total_amount"),
        *[c for c in ORDER_COLUMNS if c not in ("id", "consignee", "consignee_tel", "total_amount")],
        F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
        *extra,
    )


def masked_orders(changes: DataFrame) -> DataFrame:
    """The order table: one masked row per order id."""
    return mask_orders(latest_per_order(accepted_orders(changes)))


def line_images(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every order-line insert image as text, with its arrival time."""
    return insert_images(changes, LINE_TABLE, LINE_COLUMNS, dedupe)


def type_lines(lines: DataFrame) -> DataFrame:
    """Order lines with typed price and quantity."""
    return lines.select(
        "entry_id", "row_index", "id", "order_id", "sku_id", "sku_name", "img_url",
        to_amount("order_price").alias("order_price"),
        F.col("sku_num").try_cast("int").alias("sku_num"),
        "arrived_at",
    )


def typed_lines(changes: DataFrame) -> DataFrame:
    """The captured order lines, typed."""
    return type_lines(line_images(changes))


def change_messages(changes: DataFrame) -> DataFrame:
    """One flat JSON message per inserted order or order-line row, with its topic.

    The message maps each column of the after-image to its text value (JSON
    null for SQL NULL).
    """
    exploded = (inserts_into(changes, (ORDER_TABLE, LINE_TABLE))
                .where(F.size("rows") > 0)
                .select("entry_id", "arrived_at", F.col("table_name").alias("topic"),
                        F.posexplode("rows").alias("row_index", "row")))
    value = F.to_json(image_map(F.col("row.after")), {"ignoreNullFields": "false"})
    return (exploded.select("entry_id", "row_index", "topic", "arrived_at", value.alias("value"))
            .distinct())


def status_images(changes: DataFrame) -> DataFrame:
    """Order id and status of every INSERT and UPDATE after-image of the order table, with its version.

    Copies of an entry need no removal: the latest image per order is the
    same whichever copy is kept.
    """
    changed = changes.where((F.col("database") == F.lit(SHOP)) & (F.col("table_name") == F.lit(ORDER_TABLE))
                            & (F.col("entry_type") == F.lit("ROWDATA"))
                            & F.col("event_type").isin("INSERT", "UPDATE"))
    exploded = changed.select("entry_id", "arrived_at", F.posexplode("rows").alias("row_index", "row"))
    images = exploded.select("entry_id", "row_index", "arrived_at",
                             image_value(F.col("row.after"), "id").alias("id"),
                             image_value(F.col("row.after"), "order_status").alias("order_status"))
    return images.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))


def order_status_amounts(changes: DataFrame) -> DataFrame:
    """Per order day and current status: orders and the amount ordered.

    The current status is that of the order's latest insert or update image
    (arrival, then entry, then row); the day and amount come from the order
    table.  Unlike the order table, which keeps the status at insert, this
    shows how much of a day's ordered amount was later paid or cancelled.
    """
    orders = masked_orders(changes).select("id", "create_date", "order_status", "total_amount")
    latest = (status_images(changes).groupBy("id")
              .agg(F.max_by("order_status", F.struct("arrived_at", "entry_id", "row_index")).alias("_status")))
    joined = orders.join(latest, "id", "left")
    status = F.coalesce(F.col("_status"), F.col("order_status"))
    return (joined.groupBy(F.col("create_date").alias("dt"), status.alias("order_status"))
            .agg(F.count("*").alias("orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("order_amount")))
