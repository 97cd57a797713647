"""Order job: inserted order images to a masked order table and live revenue.

Per micro-batch, the winning image of each order id is compared with the
stored current version of that id, by a semi-join of the version store with the
batch's ids, which reads the id column of all stored versions.
A newer image becomes the current version; its masked row is written to the
order table (partitioned by ``create_date``), an invalid one to the
quarantine, and revenue deltas retract the old version and add the new one,
so a re-inserted order replaces its amount instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import orders
from shoppulse.streaming.runner import BACKFILL_TRIGGER, run_to_end, start_batches
from shoppulse.streaming.store import BATCH_COLUMN, BatchStore

_S = T.StringType()
_AMOUNT = T.DecimalType(16, 2)

ORDER_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, _AMOUNT if c == "total_amount" else _S) for c in orders.ORDER_COLUMNS]
    + [T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
       T.StructField("valid", T.BooleanType())])
# Order versions: masked columns, validity, the raw image of
# quarantined versions only, and the version it replaced (for revenue deltas).
VERSION_SCHEMA = T.StructType(
    list(ORDER_TABLE_SCHEMA.fields)
    + [T.StructField("reason", _S), T.StructField("image", _S),
       T.StructField("old_valid", T.BooleanType()), T.StructField("old_date", _S),
       T.StructField("old_hour", _S), T.StructField("old_amount", _AMOUNT)])
REVENUE_DELTA_SCHEMA = T.StructType([
    T.StructField("create_date", _S), T.StructField("create_hour", _S),
    T.StructField("orders", T.LongType()), T.StructField("order_amount", T.DecimalType(20, 2))])


class OrderJob:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = BatchStore(spark, f"{self.root}/order_versions", VERSION_SCHEMA, (), ("id",))
        self.table_store = BatchStore(spark, f"{self.root}/orders", ORDER_TABLE_SCHEMA, ("create_date",))
        self.revenue = BatchStore(spark, f"{self.root}/revenue_deltas", REVENUE_DELTA_SCHEMA, ("create_date",))
        self.updates = BatchStore(spark, f"{self.root}/revenue_updates", REVENUE_DELTA_SCHEMA, ("create_date",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        won = orders.latest_images(orders.inserted_images(batch, "order_info"))
        decoded = orders.decode_order_images(won).persist()
        try:
            earlier = self.versions.read(before_batch=batch_id).join(decoded.select("id"), "id", "left_semi")
            stored = self.versions.resolve(["id"], ["entry_id", "row_no"], df=earlier)
            old = stored.select("id", F.col("entry_id").alias("old_entry"), F.col("row_no").alias("old_row"),
                                F.col("valid").alias("old_valid"), F.col("create_date").alias("old_date"),
                                F.col("create_hour").alias("old_hour"), F.col("total_amount").alias("old_amount"))
            newer = (decoded.join(old, "id", "left")
                     .where(F.col("old_entry").isNull()
                            | (F.col("entry_id") > F.col("old_entry"))
                            | ((F.col("entry_id") == F.col("old_entry")) & (F.col("row_no") > F.col("old_row")))))
            # Contacts are masked before anything is stored; the raw image is
            # kept only for quarantined versions.
            stored_cols = orders.mask_contacts(newer).select(
                "*", F.when(~F.col("valid"), orders.reject_reason()).alias("reason"),
                F.when(~F.col("valid"), F.col("image")).alias("image_kept")).drop("image")
            self.versions.write(stored_cols.withColumnRenamed("image_kept", "image"), batch_id)
        finally:
            decoded.unpersist()
        mine = self.versions.read(where=F.col(BATCH_COLUMN) == F.lit(batch_id))
        self.table_store.write(mine, batch_id)
        plus = mine.where("valid").select("create_date", "create_hour", F.lit(1).alias("n"),
                                          F.col("total_amount").alias("amount"))
        minus = mine.where(F.coalesce(F.col("old_valid"), F.lit(False))).select(
            F.col("old_date").alias("create_date"), F.col("old_hour").alias("create_hour"),
            F.lit(-1).alias("n"), (-F.col("old_amount")).alias("amount"))
        delta = (plus.unionByName(minus).groupBy("create_date", "create_hour")
                 .agg(F.sum("n").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("order_amount")))
        self.revenue.write(delta, batch_id)
        # New sums of the hours this batch changed, as an update-mode feed.
        hour = ["create_date", "create_hour"]
        changed = self.revenue.read(where=F.col(BATCH_COLUMN) == F.lit(batch_id)).select(*hour)
        so_far = self.revenue.read(where=F.col(BATCH_COLUMN) <= F.lit(batch_id)).join(changed, hour, "left_semi")
        self.updates.write(so_far.groupBy(*hour).agg(F.sum("orders").alias("orders"),
                                                     F.sum("order_amount").alias("order_amount")), batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start_batches(stream, self.process, checkpoint, trigger)

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(stream, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    def table(self) -> DataFrame:
        """The stored order table: current valid version per id, contacts masked."""
        current = self.table_store.resolve(["id"], ["entry_id", "row_no"])
        return current.where("valid").select(*orders.ORDER_COLUMNS)

    def table_on(self, day: str) -> DataFrame:
        """Stored orders created on one day; of the order table only that day's folder is read.

        An order is kept when its current version (over all folders) lies in
        this day, so an order whose latest image moved to another day is not
        counted twice.
        """
        current = self.versions.resolve(["id"], ["entry_id", "row_no"]).select("id", "entry_id", "row_no")
        one_day = self.table_store.read(where=F.col("create_date") == F.lit(day))
        return (one_day.where("valid").join(current, ["id", "entry_id", "row_no"], "left_semi")
                .select(*orders.ORDER_COLUMNS))

    def rejects(self) -> DataFrame:
        """Quarantine: order ids whose current version is not valid, with the reason and image."""
        current = self.versions.resolve(["id"], ["entry_id", "row_no"])
        return current.where(~F.col("valid")).select("id", "reason", "image")

    def hourly_revenue(self) -> DataFrame:
        """create_date, create_hour, orders, order_amount of the current valid orders."""
        return (self.revenue.read().groupBy("create_date", "create_hour")
                .agg(F.sum("orders").alias("orders"), F.sum("order_amount").cast("decimal(20,2)").alias("order_amount"))
                .where(F.col("orders") > 0))
