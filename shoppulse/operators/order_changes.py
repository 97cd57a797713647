"""The shop's order table as its change entries leave it.

Orders are inserted, updated and deleted.  A change is one row image of an entry;
its version is the entry's position in the log, then its place within the entry.  The
change with the greatest version decides, so entries can arrive in any order, and copies of an entry
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators import orders
from shoppulse.operators.changes import LIVE_DATABASE

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"

# Columns of the order table, those of an order's image.
MIRROR_COLUMNS = ["id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
                  "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time", "operate_time",
                  "expire_time", "tracking_no", "parent_order_id", "img_url", "province_id"]


def order_changes(change_log: DataFrame, database: str = LIVE_DATABASE) -> DataFrame:
    """Every change of an order: id, entry_id, row_no, commit_ts, event_type, image."""
    entries = change_log.where((F.col("database_name") == database) & (F.col("table_name") == "order_info")
                               & (F.col("entry_type") == "ROWDATA") & F.col("event_type").isin(INSERT, UPDATE, DELETE))
    rows = entries.select("entry_id", "commit_ts", "event_type", F.posexplode("rows").alias("row_no", "image"))
    return rows.select(F.get_json_object("image", "$.id").alias("id"), "entry_id", "row_no", "commit_ts", "event_type", "image")


def has_id():
    return F.coalesce(F.col("id") != "", F.lit(False))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The deciding change of each order.  An order that is gone keeps its DELETE as a marker."""
    columns = ["entry_id", "row_no", "event_type", "image"]
    last = F.max_by(F.struct(*columns), F.struct("entry_id", "row_no"))
    return changes.where(has_id()).groupBy("id").agg(last.alias("c")).select("id", *[F.col(f"c.{c}").alias(c) for c in columns])


def masked_images(changes: DataFrame) -> DataFrame:
    """The image columns of changes, contacts masked, with ``entry_id``, ``row_no`` and ``deleted``."""
    image = F.from_json("image", orders.ORDER_IMAGE_SCHEMA)
    parsed = changes.select("id", "entry_id", "row_no", (F.col("event_type") == DELETE).alias("deleted"), image.alias("o"))
    return orders.mask_contacts(parsed.select("id", *[F.col(f"o.{c}").alias(c) for c in MIRROR_COLUMNS if c != "id"],
                                              "entry_id", "row_no", "deleted"))


def status_by_day(change_log: DataFrame) -> DataFrame:
    """create_date, order_status, orders, order_amount, deleted: what became of each day's orders.

    Counted are the valid inserted orders with their amount at that time.  One
    aggregation by order finds its insert, its last status and its last change.
    """
    version = F.struct("entry_id", "row_no")
    kind = F.col("event_type")
    pick = lambda value, when: F.max_by(F.when(when, value), F.when(when, version))
    with_status = order_changes(change_log).where(F.col("id").isNotNull()).withColumn(
        "order_status", F.get_json_object("image", "$.order_status"))
    fate = with_status.groupBy("id").agg(
        pick(F.struct("entry_id", "row_no", "commit_ts", "image"), kind == INSERT).alias("inserted"),
        pick(F.struct("order_status"), kind != DELETE).alias("last_image"),
        (F.max_by(kind, version) == DELETE).alias("gone")).where(F.col("inserted").isNotNull())
    fates = fate.select(F.col("id").alias("order_id"), F.col("last_image.order_status").alias("status"), "gone")
    counted = orders.decode_order_images(fate.select("inserted.*")).where("valid")
    return (counted.join(fates, counted["id"] == fates["order_id"])
            .groupBy("create_date", F.col("status").alias("order_status"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("order_amount"),
                 F.count_if("gone").alias("deleted")))
