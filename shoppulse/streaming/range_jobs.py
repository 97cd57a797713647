"""Active devices over any range of days, from one small summary of each day.

A summary is a HyperLogLog sketch, which stays at some kilobytes however many devices it
has seen.  Each batch adds its own summary to every day it has launches of, so late
launches reach the day they belong to.  Summaries of several days merge into one
that counts a device once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import intake
from shoppulse.streaming.runner import BACKFILL_TRIGGER, run_to_end, start_batches
from shoppulse.streaming.store import BatchStore

SKETCH_BITS = 14  # 2^14 registers: a standard error of about 0.8%
SKETCH_SCHEMA = T.StructType([T.StructField("log_date", T.StringType()), T.StructField("devices", T.BinaryType())])


class DeviceSketchJob:
    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.sketches = BatchStore(spark, f"{self.root}/device_sketches", SKETCH_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        launches = intake.decode_launches(batch, dedupe=False)
        self.sketches.write(launches.groupBy("log_date").agg(F.hll_sketch_agg("mid", F.lit(SKETCH_BITS)).alias("devices")), batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start_batches(stream, self.process, checkpoint, trigger)

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(stream, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    def active_devices(self, ranges: tuple[int, ...] = (7, 30)) -> DataFrame:
        """log_date and ``active_<n>_days``: devices active in the n days that end with each day that has launches."""
        days = self.sketches.read().groupBy("log_date").agg(F.hll_union_agg("devices").alias("devices"))
        ends = days.select(F.col("log_date").alias("last"))
        reached = days.select(F.posexplode(F.sequence(F.to_date("log_date"), F.date_add(F.to_date("log_date"), max(ranges) - 1)))
                              .alias("age", "day"), "devices")
        joined = reached.join(ends, F.col("day").cast("string") == F.col("last"))
        estimate = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("devices")))).cast("double")
        return joined.groupBy(F.col("last").alias("log_date")).agg(*[estimate(n).alias(f"active_{n}_days") for n in ranges])
