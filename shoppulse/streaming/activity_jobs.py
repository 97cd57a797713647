"""Daily-active-device jobs on the launch stream.

:class:`FirstLaunchJob` keeps each device's first launch per day (the one
with the smallest ``log_offset``, however late it arrives) in a table
partitioned by ``log_date``.  The table itself is the dedupe state: each
micro-batch compares its candidates only with the stored rows of the days it
touches, which partition pruning reads cheaply, so no per-device state grows in
memory and launches days late are still placed correctly.  A candidate that
beats a stored row (possible only when input is not in offset order) is stored
as a new version and the reader keeps the smallest offset.

The same batches yield ``+1``/``-1`` deltas per (day, hour of first launch),
from which the live hourly counts are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import intake
from shoppulse.operators.activity import FIRST_LAUNCH_COLUMNS
from shoppulse.streaming.runner import BACKFILL_TRIGGER, run_to_end, start_batches
from shoppulse.streaming.store import BatchStore

_S = T.StringType()
FIRST_LAUNCH_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "ts" else _S) for c in FIRST_LAUNCH_COLUMNS]
    + [T.StructField("log_offset", T.LongType()), T.StructField("replaced_hour", _S)])
REJECT_SCHEMA = T.StructType([T.StructField("log_offset", T.LongType()), T.StructField("reason", _S),
                              T.StructField("body", _S), T.StructField("log_date", _S)])
HOURLY_DELTA_SCHEMA = T.StructType([T.StructField("log_date", _S), T.StructField("log_hour", _S),
                                    T.StructField("delta", T.LongType())])
HOURLY_COUNT_SCHEMA = T.StructType([T.StructField("log_date", _S), T.StructField("log_hour", _S),
                                    T.StructField("dau", T.LongType())])


class FirstLaunchJob:
    """First launch per device and day, stored by day, plus live hourly counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.firsts = BatchStore(spark, f"{self.root}/first_launches", FIRST_LAUNCH_SCHEMA, ("log_date",),
                                 ("mid",))
        self.rejects = BatchStore(spark, f"{self.root}/launch_rejects", REJECT_SCHEMA, ("log_date",))
        self.deltas = BatchStore(spark, f"{self.root}/hourly_deltas", HOURLY_DELTA_SCHEMA, ("log_date",))
        self.updates = BatchStore(spark, f"{self.root}/hourly_updates", HOURLY_COUNT_SCHEMA, ("log_date",))

    # -- one micro-batch -------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        logs = batch.where(intake.mentions_startup())
        c = intake.classify(intake.with_log_time(logs)).persist()
        try:
            bad = c.where(F.col("kind").isin(intake.BAD_JSON, intake.NO_DEVICE)).dropDuplicates(["log_offset"])
            self.rejects.write(bad.select("log_offset", F.col("kind").alias("reason"), "body", "log_date"), batch_id)
            launches = intake.typed_logs(c.where(F.col("kind") == intake.LAUNCH), intake.LAUNCH_FIELDS)
            payload = F.struct(*[F.col(x) for x in FIRST_LAUNCH_COLUMNS if x not in ("mid", "log_date")], "log_offset")
            firsts = (launches.groupBy("mid", "log_date")
                              .agg(F.min_by(payload, F.col("log_offset")).alias("f"))
                              .select("mid", "log_date", "f.*"))
            # Days touched by this batch: a handful, so the list is small.
            days = [r.log_date for r in firsts.select("log_date").distinct().collect()]
            if days:
                # Only stored rows of this batch's (device, day) keys are
                # resolved: the semi-join runs before any shuffle of the store.
                keys = firsts.select("mid", "log_date")
                earlier = (self.firsts.read(before_batch=batch_id, where=F.col("log_date").isin(*days))
                           .join(keys, ["mid", "log_date"], "left_semi"))
                stored = self.firsts.resolve(["mid", "log_date"], ["log_offset"], latest=False, df=earlier)
                stored = stored.select("mid", "log_date", F.col("log_offset").alias("stored_offset"),
                                       F.col("log_hour").alias("stored_hour"))
                winners = (firsts.join(stored, ["mid", "log_date"], "left")
                                 .where(F.col("stored_offset").isNull()
                                        | (F.col("log_offset") < F.col("stored_offset")))
                                 .withColumn("replaced_hour", F.col("stored_hour")))
            else:
                winners = firsts.withColumn("replaced_hour", F.lit(None).cast("string"))
            self.firsts.write(winners, batch_id)
            self._count_hours(batch_id, days)
        finally:
            c.unpersist()

    def _count_hours(self, batch_id: int, days: list[str]) -> None:
        mine = self.firsts.read(where=F.col("batch_id") == F.lit(batch_id))
        plus = mine.select("log_date", "log_hour", F.lit(1).alias("d"))
        minus = mine.where(F.col("replaced_hour").isNotNull()).select(
            "log_date", F.col("replaced_hour").alias("log_hour"), F.lit(-1).alias("d"))
        delta = plus.unionByName(minus).groupBy("log_date", "log_hour").agg(F.sum("d").alias("delta"))
        self.deltas.write(delta, batch_id)
        if days:
            # Updated totals of the hours this batch changed, as an update-mode feed.
            changed = self.deltas.read(where=F.col("batch_id") == F.lit(batch_id)).select("log_date", "log_hour")
            totals = (self.deltas.read(where=(F.col("batch_id") <= F.lit(batch_id)) & F.col("log_date").isin(*days))
                      .groupBy("log_date", "log_hour").agg(F.sum("delta").alias("dau")))
            self.updates.write(totals.join(changed, ["log_date", "log_hour"], "left_semi"), batch_id)

    # -- running ---------------------------------------------------------
    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start_batches(stream, self.process, checkpoint, trigger, name=None)

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(stream, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    # -- reading ---------------------------------------------------------
    def table(self) -> DataFrame:
        """The stored first launches: one row per (mid, log_date)."""
        resolved = self.firsts.resolve(["mid", "log_date"], ["log_offset"], latest=False)
        return resolved.select(*FIRST_LAUNCH_COLUMNS)

    def table_on(self, day: str) -> DataFrame:
        """First launches of one day; only that day's folder is read."""
        one_day = self.firsts.read(where=F.col("log_date") == F.lit(day))
        return self.firsts.resolve(["mid", "log_date"], ["log_offset"], latest=False, df=one_day).select(
            *FIRST_LAUNCH_COLUMNS)

    def launch_rejects(self) -> DataFrame:
        return self.rejects.resolve(["log_offset"], ["batch_id"], latest=False).select("log_offset", "reason", "body")

    def hourly_counts(self) -> DataFrame:
        """Current first launches per (log_date, log_hour), hours with none left out."""
        return (self.deltas.read().groupBy("log_date", "log_hour").agg(F.sum("delta").alias("dau"))
                .where(F.col("dau") > 0))
