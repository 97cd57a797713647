"""Orders and order lines from inserted row images.

Only INSERTs of the live database count (updates and deletes are ignored, so
unpaid and later-cancelled orders count too).  Per order or line id, the image
of the greatest ``entry_id`` wins; within one entry a later position wins.
Duplicated entries need no separate dedupe pass: copies carry the same
``entry_id`` and image, so picking the winner per id collapses them.

An order is *valid* when ``total_amount`` is a plain decimal with at most two
decimals and ``create_time`` has 13 or more characters; its ``create_date``
and ``create_hour`` are sliced from ``create_time`` without parsing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.functions import numbers
from shoppulse.functions.masks import mask_name, mask_phone
from shoppulse.operators.changes import LIVE_DATABASE, inserted_rows_of

# Keys of an order image, in the order the order table stores them.
ORDER_KEYS = ["id", "province_id", "consignee", "consignee_tel", "order_status", "payment_way",
              "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
              "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
              "trade_body", "order_comment"]
# Keys of an order-line image.
LINE_KEYS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "create_time"]

ORDER_IMAGE_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in ORDER_KEYS])
LINE_IMAGE_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in LINE_KEYS])

ORDER_COLUMNS = ORDER_KEYS + ["create_date", "create_hour"]


def inserted_images(change_log: DataFrame, table: str, database: str = LIVE_DATABASE) -> DataFrame:
    """entry_id, row_no, commit_ts, image for every inserted row image of ``table``."""
    entries = change_log.where(inserted_rows_of((table,), database))
    return entries.select("entry_id", "commit_ts", F.posexplode("rows").alias("row_no", "image"))


def latest_images(images: DataFrame) -> DataFrame:
    """id, entry_id, commit_ts, image: the winning image per id.

    Only the id is read before the shuffle (``get_json_object`` stops at the
    key); the full parse happens once per winner afterwards.
    """
    keyed = images.select(F.get_json_object("image", "$.id").alias("id"), "entry_id", "row_no",
                          "commit_ts", "image").where(F.col("id").isNotNull())
    version = F.struct("entry_id", "row_no")
    won = (keyed.groupBy("id")
                .agg(F.max_by(F.struct("entry_id", "row_no", "commit_ts", "image"), version).alias("w")))
    return won.select("id", "w.entry_id", "w.row_no", "w.commit_ts", "w.image")


def decode_order_images(latest: DataFrame) -> DataFrame:
    """Decode order images (id, entry_id, row_no, commit_ts, image) into order
    columns plus ``valid``; ``total_amount`` is null unless it is a plain decimal."""
    img = F.from_json("image", ORDER_IMAGE_SCHEMA)
    parsed = latest.select("entry_id", "row_no", "commit_ts", "image", img.alias("o"))
    amount = numbers.money(F.col("o.total_amount"))
    created = F.col("o.create_time")
    return parsed.select(
        "entry_id", "row_no", "commit_ts", "image",
        *[F.col(f"o.{k}").alias(k) for k in ORDER_KEYS if k != "total_amount"],
        amount.alias("total_amount"),
        F.col("o.total_amount").alias("total_amount_text"),
        F.substring(created, 1, 10).alias("create_date"),
        F.substring(created, 12, 2).alias("create_hour"),
        (amount.isNotNull() & F.coalesce(F.length(created) >= 13, F.lit(False))).alias("valid"),
    )


def order_versions(change_log: DataFrame) -> DataFrame:
    """Winning order images, decoded, with ``valid``, ``entry_id`` and ``commit_ts``."""
    return decode_order_images(latest_images(inserted_images(change_log, "order_info")))


def valid_orders(change_log: DataFrame) -> DataFrame:
    """Decoded valid orders (contacts unmasked): the order table's 20 columns."""
    return order_versions(change_log).where("valid").select(*ORDER_COLUMNS)


def order_rejects(change_log: DataFrame) -> DataFrame:
    """id, reason, image for order ids whose winning image is not valid."""
    v = order_versions(change_log).where(~F.col("valid"))
    return v.select("id", reject_reason().alias("reason"), "image")


def reject_reason():
    """Why a decoded order image is not valid: bad_amount first, else bad_time."""
    return F.when(F.col("total_amount").isNull(), F.lit("bad_amount")).otherwise(F.lit("bad_time"))


def mask_contacts(orders: DataFrame) -> DataFrame:
    """Replace consignee and consignee_tel by their masked forms."""
    return (orders.withColumn("consignee", mask_name(F.col("consignee")))
                  .withColumn("consignee_tel", mask_phone(F.col("consignee_tel"))))


def line_versions(change_log: DataFrame) -> DataFrame:
    """Winning order-line images, decoded, with ``entry_id`` and ``commit_ts``."""
    latest = latest_images(inserted_images(change_log, "order_detail"))
    parsed = latest.select("entry_id", "commit_ts", F.from_json("image", LINE_IMAGE_SCHEMA).alias("l"))
    return parsed.select(
        F.col("l.id").alias("line_id"), F.col("l.order_id").alias("order_id"),
        F.col("l.sku_id").alias("sku_id"), F.col("l.sku_name").alias("sku_name"),
        numbers.money(F.col("l.order_price")).alias("order_price"),
        numbers.integer(F.col("l.sku_num")).alias("sku_num"),
        F.col("l.create_time").alias("create_time"),
        "entry_id", "commit_ts",
    )


def decode_lines(change_log: DataFrame) -> DataFrame:
    """line_id, order_id, sku_id, sku_name, order_price, sku_num, create_time."""
    return line_versions(change_log).select("line_id", "order_id", "sku_id", "sku_name",
                                            "order_price", "sku_num", "create_time")


def orphan_lines(change_log: DataFrame) -> DataFrame:
    """Lines whose order_id is not the id of a valid order: line_id, order_id, sku_id."""
    orders = valid_orders(change_log).select(F.col("id").alias("order_id"))
    return decode_lines(change_log).join(orders, "order_id", "left_anti").select("line_id", "order_id", "sku_id")


def orders_without_lines(change_log: DataFrame) -> DataFrame:
    """Valid orders that no line points at: id, create_date, total_amount."""
    lines = decode_lines(change_log).select(F.col("order_id").alias("id")).where(F.col("id").isNotNull())
    return (valid_orders(change_log).select("id", "create_date", "total_amount")
            .join(lines, "id", "left_anti"))


def _amount_sum(col: str = "total_amount"):
    return F.sum(col).cast("decimal(20,2)")


def revenue_by_day(orders: DataFrame) -> DataFrame:
    """create_date, orders, order_amount over valid orders."""
    return orders.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"),
                                             _amount_sum().alias("order_amount"))


def revenue_by_hour(orders: DataFrame) -> DataFrame:
    """create_date, create_hour, orders, order_amount over valid orders."""
    return orders.groupBy("create_date", "create_hour").agg(F.count(F.lit(1)).alias("orders"),
                                                            _amount_sum().alias("order_amount"))


def revenue_on(orders: DataFrame, day: str) -> DataFrame:
    """One row (create_date, order_amount) for ``day``; 0 when there are no orders."""
    total = orders.where(F.col("create_date") == F.lit(day)).agg(_amount_sum().alias("s"))
    return total.select(F.lit(day).alias("create_date"),
                        F.coalesce("s", F.lit(0).cast("decimal(20,2)")).alias("order_amount"))


def revenue_hourly_on(orders: DataFrame, day: str) -> DataFrame:
    """create_hour, order_amount for one day; hours without orders are absent."""
    return (orders.where(F.col("create_date") == F.lit(day))
                  .groupBy("create_hour").agg(_amount_sum().alias("order_amount")))


def province_sales(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """province_id, province_name, orders, order_amount over all days.

    Orders are reduced to one row per province before the join, so the join
    works on a handful of rows whatever the order volume.
    """
    per_province = orders.groupBy("province_id").agg(F.count(F.lit(1)).alias("orders"),
                                                     _amount_sum().alias("order_amount"))
    names = provinces.select(F.col("province_id").cast("string").alias("pid"), "province_name")
    joined = per_province.join(names, per_province["province_id"] == names["pid"], "left")
    return joined.select("province_id", "province_name", "orders", "order_amount")
