"""From a click to the cart to an order, product by product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.logtime import day_text

CLICK, TO_CART = "clickItem", "addCart"


def product_funnel(events: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """item_id, clicked, added, ordered: the accounts that took each step, one after the other.

    An account's cart event counts from its first click of the product on, and an order from
    the day of the first such event.  So one number per account, product and step
    is enough: the first click, the first cart event after it and the last day of an order.
    """
    keys = ["item_id", "uid"]
    named = events.where("item_id <> '' and uid <> ''")
    clicks = named.where(F.col("event_id") == CLICK).groupBy(*keys).agg(F.min("ts").alias("first_click"))
    carts = named.where(F.col("event_id") == TO_CART).select(*keys, "ts").join(clicks, keys).where("ts >= first_click")
    added = carts.groupBy(*keys).agg(day_text(F.min("ts")).alias("cart_day"))
    bought = (lines.select("order_id", F.col("sku_id").alias("item_id"))
              .join(orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("uid"), "create_date"), "order_id")
              .groupBy(*keys).agg(F.max("create_date").alias("last_order")))
    steps = clicks.join(added, keys, "left").join(bought, keys, "left")
    return steps.groupBy("item_id").agg(F.count(F.lit(1)).alias("clicked"), F.count("cart_day").alias("added"),
                                        F.count_if(F.col("last_order") >= F.col("cart_day")).alias("ordered"))
