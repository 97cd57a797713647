"""A current copy of the shop's order table, kept from its change stream.

Each micro-batch adds the last change that it holds of every order it touches, a
deletion as a marker.  It doesn't look at what is stored, so its cost depends on
the batch alone.  Readers take the change with the greatest version of each
order, whatever order they arrived in.  ``compact`` leaves one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import order_changes as C
from shoppulse.streaming.runner import BACKFILL_TRIGGER, run_to_end, start_batches
from shoppulse.streaming.store import BATCH_COLUMN, BatchStore

_S = T.StringType()
MIRROR_SCHEMA = T.StructType([T.StructField(c, _S) for c in C.MIRROR_COLUMNS]
                             + [T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
                                T.StructField("deleted", T.BooleanType())])
NO_ID_SCHEMA = T.StructType([T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
                             T.StructField("event_type", _S), T.StructField("image", _S)])


class OrderMirrorJob:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.orders = BatchStore(spark, f"{self.root}/order_changes", MIRROR_SCHEMA, (), ("id",))
        self.quarantine = BatchStore(spark, f"{self.root}/quarantine", NO_ID_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = C.order_changes(batch).persist()
        try:
            self.quarantine.write(changes.where(~C.has_id()).select("entry_id", "row_no", "event_type", "image"), batch_id)
            self.orders.write(C.masked_images(C.latest_changes(changes)), batch_id)
        finally:
            changes.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start_batches(stream, self.process, checkpoint, trigger)

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(stream, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    def table(self) -> DataFrame:
        """One row per order that exists, contacts masked, with the entry that set it."""
        return (self.orders.resolve(["id"], ["entry_id", "row_no"]).where(~F.col("deleted"))
                .select(*C.MIRROR_COLUMNS, "entry_id"))

    def rejects(self) -> DataFrame:
        """Images without an id, each once."""
        return self.quarantine.resolve(["entry_id", "row_no"], [BATCH_COLUMN]).drop(BATCH_COLUMN)

    def compact(self, target: str) -> None:
        """Write the last change of each order to a new store, from which a job can go on."""
        self.orders.compact(["id"], ["entry_id", "row_no"], target)
