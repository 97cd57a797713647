"""Sale details from the order and order-line change streams.

Either side may arrive first, so the two image streams meet in a stream-stream
inner join bounded in time: a line image pairs with an image of its order
whose commit time is within ``max_gap`` either side.  Both sides carry a
watermark on their commit time, which lets Spark drop join state once no
partner can still arrive.  Pairs are enriched with account and product
attributes through stream-static joins and written by Spark's file sink
(exactly-once, partitioned by ``dt``).  A second query records every image
version, and the reader keeps pairs whose line and order images are the
winning ones (greatest ``entry_id``) and whose order is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions import numbers
from shoppulse.operators import orders, sales
from shoppulse.operators.changes import inserted_rows_of
from shoppulse.streaming.runner import BACKFILL_TRIGGER, run_to_end

VERSION_COLUMNS = ("l_entry", "l_row", "o_entry", "o_row", "o_valid")


def _images(changes: DataFrame, table: str) -> DataFrame:
    return (changes.where(inserted_rows_of((table,)))
                   .select("entry_id", "commit_ts", F.posexplode("rows").alias("row_no", "image")))


def order_side(changes: DataFrame) -> DataFrame:
    o = F.from_json("image", orders.ORDER_IMAGE_SCHEMA)
    imgs = _images(changes, "order_info").select("entry_id", "row_no", "commit_ts", o.alias("o"))
    amount_ok = numbers.money(F.col("o.total_amount")).isNotNull()
    time_ok = F.coalesce(F.length("o.create_time") >= 13, F.lit(False))
    return imgs.select(F.col("o.id").alias("o_id"), F.col("o.user_id").alias("user_id"),
                       F.substring("o.create_time", 1, 10).alias("dt"),
                       F.col("entry_id").alias("o_entry"), F.col("row_no").alias("o_row"),
                       F.col("commit_ts").alias("o_commit"), (amount_ok & time_ok).alias("o_valid"))


def line_side(changes: DataFrame) -> DataFrame:
    l = F.from_json("image", orders.LINE_IMAGE_SCHEMA)
    imgs = _images(changes, "order_detail").select("entry_id", "row_no", "commit_ts", l.alias("l"))
    return imgs.select(F.col("l.id").alias("line_id"), F.col("l.order_id").alias("order_id"),
                       F.col("l.sku_id").alias("sku_id"),
                       numbers.money(F.col("l.order_price")).alias("order_price"),
                       numbers.integer(F.col("l.sku_num")).alias("sku_num"),
                       F.col("entry_id").alias("l_entry"), F.col("row_no").alias("l_row"),
                       F.col("commit_ts").alias("l_commit"))


def image_versions(changes: DataFrame) -> DataFrame:
    """kind, id, entry_id, row_no of every inserted order and line image."""
    both = changes.where(inserted_rows_of(("order_info", "order_detail")))
    imgs = both.select("table_name", "entry_id", F.posexplode("rows").alias("row_no", "image"))
    return imgs.select(F.col("table_name").alias("kind"), F.get_json_object("image", "$.id").alias("id"),
                       "entry_id", "row_no")


class SaleDetailJob:
    def __init__(self, spark: SparkSession, root: str, user_info: DataFrame, sku_info: DataFrame,
                 category_tree: DataFrame, max_gap: str = "30 seconds", lateness: str = "30 seconds"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dims = (user_info, sku_info, category_tree)
        self.max_gap = max_gap
        self.lateness = lateness
        self.pairs_path = f"{self.root}/sale_detail_pairs"
        self.versions_path = f"{self.root}/image_versions"

    def pairs(self, changes: DataFrame) -> DataFrame:
        o = order_side(changes).withWatermark("o_commit", self.lateness)
        l = line_side(changes).withWatermark("l_commit", self.lateness)
        cond = ((l["order_id"] == o["o_id"])
                & (l["l_commit"] >= o["o_commit"] - F.expr(f"INTERVAL {self.max_gap}"))
                & (l["l_commit"] <= o["o_commit"] + F.expr(f"INTERVAL {self.max_gap}")))
        joined = l.join(o, cond).select("line_id", "order_id", "sku_id", "order_price", "sku_num",
                                        "user_id", "dt", *VERSION_COLUMNS)
        return sales.enrich(joined, *self.dims, keep=VERSION_COLUMNS)

    def start(self, changes: DataFrame, trigger: dict | None = None):
        trig = trigger or {"processingTime": "3 seconds"}
        q1 = (self.pairs(changes).writeStream.format("parquet").partitionBy("dt")
              .option("checkpointLocation", f"{self.root}/_checkpoint_pairs")
              .trigger(**trig).start(self.pairs_path))
        q2 = (image_versions(changes).writeStream.format("parquet").partitionBy("kind")
              .option("checkpointLocation", f"{self.root}/_checkpoint_versions")
              .trigger(**trig).start(self.versions_path))
        return q1, q2

    def run_available(self, changes: DataFrame) -> None:
        for q in self.start(changes, BACKFILL_TRIGGER):
            run_to_end(q)

    def table(self) -> DataFrame:
        """The sale-detail table: winning line and order images, valid orders only."""
        pairs = self.spark.read.parquet(self.pairs_path).withColumn("dt", F.col("dt").cast("string"))
        versions = self.spark.read.parquet(self.versions_path)
        latest = (versions.groupBy("kind", "id")
                  .agg(F.max(F.struct("entry_id", "row_no")).alias("v"))
                  .select("kind", "id", F.col("v.entry_id").alias("entry_id"), F.col("v.row_no").alias("row_no")))
        lines = latest.where(F.col("kind") == "order_detail").select(
            F.col("id").alias("line_id"), F.col("entry_id").alias("l_entry"), F.col("row_no").alias("l_row"))
        orders_ = latest.where(F.col("kind") == "order_info").select(
            F.col("id").alias("order_id"), F.col("entry_id").alias("o_entry"), F.col("row_no").alias("o_row"))
        won = (pairs.where("o_valid")
                    .join(lines, ["line_id", "l_entry", "l_row"], "left_semi")
                    .join(orders_, ["order_id", "o_entry", "o_row"], "left_semi"))
        return won.dropDuplicates(["line_id"]).select(*sales.SALE_DETAIL_COLUMNS)
