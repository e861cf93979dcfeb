"""Orders and order lines read back from the JSON messages published on their topics.

``messages`` has one row per message: ``value`` (a flat JSON object of texts) and where
and when it came from (``entry_id``, ``row_index``, ``arrived_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.changes import (LINE_COLUMNS, LINE_TABLE, ORDER_COLUMNS, ORDER_TABLE, check_orders, mask_orders,
                                        type_lines)

SOURCE = ("entry_id", "row_index", "arrived_at")


def _members(messages: DataFrame, topic: str, names) -> DataFrame:
    """The members ``names`` of the topic's messages as text, whatever their order in the JSON; missing ones are null."""
    schema = ", ".join(f"{n} string" for n in names)
    return messages.where(F.col("topic") == topic).select(*SOURCE, F.from_json("value", schema).alias("m")).select(*SOURCE, "m.*")


def published_orders(messages: DataFrame) -> DataFrame:
    """Masked, typed orders, one per message that the order table accepts."""
    accepted = check_orders(_members(messages, ORDER_TABLE, ORDER_COLUMNS)).where("reason is null")
    return mask_orders(accepted, extra=SOURCE).select("entry_id", "row_index", "arrived_at", *ORDER_COLUMNS, "create_date", "create_hour")


def published_order_rejects(messages: DataFrame) -> DataFrame:
    """Order messages without an order id or a valid creation time, with the reason."""
    return (check_orders(_members(messages, ORDER_TABLE, ORDER_COLUMNS)).where("reason is not null")
            .select(*SOURCE, "id", "create_time", "reason"))


def published_lines(messages: DataFrame) -> DataFrame:
    """Typed order lines, one per message."""
    return type_lines(_members(messages, LINE_TABLE, LINE_COLUMNS))
