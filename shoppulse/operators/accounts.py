"""One profile per account from its registration, app activity and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.sales import join_lines_to_orders, product_attributes

COUPON = "coupon"


def account_profiles(user_info: DataFrame, launches: DataFrame, events: DataFrame, orders: DataFrame, lines: DataFrame,
                     sku_info: DataFrame, category_tree: DataFrame) -> DataFrame:
    """What is known of each account that is registered, in a log or in an order.

    Every source is reduced to one row per account before the accounts meet, so
    shared accounts cost no more than others.  Copies of a log change nothing.
    """
    orders = orders.where("user_id <> ''")
    # Only coupon events are told apart; all other logs of a device and day are one row.
    seen = ["uid", "mid", "log_date"]
    coupon = F.when(F.col("event_id") == COUPON, F.col("log_offset")).alias("coupon")
    days = (launches.select(*seen, F.lit(None).cast("long").alias("coupon")).unionByName(events.select(*seen, coupon))
            .where("uid <> ''").distinct())
    activity = days.groupBy(F.col("uid").alias("user_id")).agg(
        F.countDistinct("mid").alias("devices"), F.countDistinct("log_date").alias("active_days"),
        F.max("log_date").alias("last_active"), F.count("coupon").alias("coupons"))
    bought = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("order_amount"),
                                           F.max("create_date").alias("last_order"))
    products = product_attributes(sku_info, category_tree).where("sku_category1_id is not null")
    sold = join_lines_to_orders(lines, orders).join(products, F.col("sku_id") == F.col("sku_key"))
    liked = (sold.groupBy("user_id", "sku_category1_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("user_id").agg(F.max_by("sku_category1_id", F.struct("n", -F.col("sku_category1_id").cast("long"))).alias("top_category")))
    everyone = user_info.select(F.col("user_id").cast("string").alias("user_id"), F.lit(True).alias("registered"))
    for part in (activity, bought, liked):
        everyone = everyone.unionByName(part, allowMissingColumns=True)
    most = lambda column, otherwise: F.coalesce(F.max(column), F.lit(otherwise)).alias(column)
    return everyone.groupBy("user_id").agg(
        most("registered", False), most("devices", 0), most("active_days", 0), F.max("last_active").alias("last_active"),
        most("coupons", 0), most("orders", 0), F.coalesce(F.max("order_amount"), F.lit(0).cast("decimal(20,2)")).alias("order_amount"),
        F.max("last_order").alias("last_order"), F.max("top_category").alias("top_category"))
