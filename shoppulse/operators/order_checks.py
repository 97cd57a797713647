"""Orders against their lines and payments, and products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import numbers
from shoppulse.operators.orders import inserted_images, latest_images


def payments(change_log: DataFrame) -> DataFrame:
    """order_id, paid: inserted payments; an amount that is no plain decimal is null."""
    latest = latest_images(inserted_images(change_log, "payment_info")).where("id <> ''")
    return latest.select(F.get_json_object("image", "$.order_id").alias("order_id"),
                         numbers.money(F.get_json_object("image", "$.total_amount")).alias("paid"), F.lit(1).alias("payment"))


def differing_orders(orders: DataFrame, lines: DataFrame, paid: DataFrame) -> DataFrame:
    """Order ids whose amount differs from the sum of their lines or of their payments.

    Orders, lines and payments meet in one aggregation by order id, so ids that
    are missing on any side are found as well.
    """
    zero = F.lit(0)
    worth = F.coalesce("order_price", zero) * F.coalesce("sku_num", zero)
    rows = (orders.select(F.col("id").alias("order_id"), F.col("total_amount").alias("order_amount"))
            .unionByName(lines.select("order_id", worth.alias("line_amount")), allowMissingColumns=True)
            .unionByName(paid, allowMissingColumns=True).where("order_id <> ''"))
    unreadable = F.count_if(F.col("payment").isNotNull() & F.col("paid").isNull())
    sums = rows.groupBy("order_id").agg(
        F.max("order_amount").alias("order_amount"), F.sum("line_amount").cast("decimal(20,2)").alias("lines_amount"),
        F.count("payment").alias("payments"), F.when(unreadable == 0, F.sum("paid")).cast("decimal(20,2)").alias("paid_amount"))
    as_paid = F.coalesce(F.col("paid_amount") == F.col("order_amount"), F.lit(False))
    return sums.select("*", (~F.col("order_amount").eqNullSafe(F.col("lines_amount"))).alias("lines_differ"),
                       ((F.col("payments") > 0) & ~as_paid).alias("payment_differs")).where("lines_differ or payment_differs")


def products_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Ordered pairs of products that share orders, and how much more often than by chance.

    Pairs are made within an order's own list of products and counted before the
    shuffle, each once; the other direction is added to the counts.
    """
    baskets = (lines.where("sku_id <> ''").join(orders.select(F.col("id").alias("order_id")), "order_id")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("sku_id")).alias("skus")))
    # Each product is also paired with itself, which counts its orders.
    first = baskets.select("skus", F.posexplode("skus").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(skus, at + 1, size(skus))")).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    single = counts.where("a = b").select(F.col("a").alias("sku_id"), F.col("orders").alias("sku_orders"))
    other = single.select(F.col("sku_id").alias("other_sku_id"), F.col("sku_orders").alias("other_orders"))
    together = counts.where("a <> b").select(F.explode(F.array(
        F.struct(F.col("a").alias("sku_id"), F.col("b").alias("other_sku_id"), "orders"),
        F.struct(F.col("b").alias("sku_id"), F.col("a").alias("other_sku_id"), "orders"))).alias("p")).select("p.*")
    total = baskets.agg(F.count(F.lit(1)).alias("baskets"))
    lift = F.col("orders") * F.col("baskets") / (F.col("sku_orders").cast("double") * F.col("other_orders"))
    return (together.join(single, "sku_id").join(other, "other_sku_id").crossJoin(F.broadcast(total))
            .select("sku_id", "other_sku_id", "orders", "sku_orders", (F.col("orders") / F.col("sku_orders")).alias("share"), lift.alias("lift")))
