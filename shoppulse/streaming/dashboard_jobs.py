"""The dashboard's totals of each day, kept current from the log and change streams.

Launches and inserted orders form one stream.  Its devices and orders are dealt to
groups by a hash, as handing over each one alone takes longer than the work itself.
Spark keeps a state for each group: the days on which its devices were active, or the
day and amount of the latest image of its orders.  What a batch changes there comes out
as differences of daily totals.  A late launch on an earlier day takes the device from
the new devices of the later day, and an order that is inserted again moves its amount.
State and differences are committed together, so a batch that runs again gives
the same differences and replaces its own files.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoppulse.operators import intake, orders
from shoppulse.streaming.runner import BACKFILL_TRIGGER, LIVE_TRIGGER, run_to_end
from shoppulse.streaming.store import BATCH_COLUMN, BatchStore

DEVICE, ORDER = "device", "order"
MEASURES = ["dau", "new_mid", "orders", "cents"]
DIFFERENCES = "day string, dau long, new_mid long, orders long, cents long"
STATE = "known string"  # a JSON object by device or order
GROUPS = 1 << 12
TOTALS_SCHEMA = T.StructType([T.StructField("day", T.StringType())] + [T.StructField(m, T.LongType()) for m in MEASURES])


def dashboard_changes(app_logs: DataFrame, change_log: DataFrame) -> DataFrame:
    """What both streams say about devices and orders: kind, key, day, entry_id, row_no, cents."""
    launches = intake.decode_launches(app_logs, dedupe=False).select(
        F.lit(DEVICE).alias("kind"), F.col("mid").alias("key"), F.col("log_date").alias("day"),
        F.lit(0).cast("long").alias("entry_id"), F.lit(0).alias("row_no"), F.lit(0).cast("long").alias("cents"))
    images = orders.decode_order_images(orders.inserted_images(change_log, "order_info"))
    placed = images.where(F.col("id").isNotNull()).select(
        F.lit(ORDER).alias("kind"), F.col("id").alias("key"), F.when(F.col("valid"), F.col("create_date")).alias("day"),
        "entry_id", F.col("row_no").cast("int"), F.coalesce((F.col("total_amount") * 100).cast("long"), F.lit(0)).alias("cents"))
    return launches.unionByName(placed)


def _device_days(rows: Iterator[pd.DataFrame], known: dict[str, list[str]], totals: dict[str, Counter]) -> None:
    """Add the days of launches to those known of each device."""
    fresh: dict[str, set[str]] = {}
    for chunk in rows:
        for device, day in set(zip(chunk["key"], chunk["day"])):
            if day not in known.get(device, ()):
                fresh.setdefault(device, set()).add(day)
    for device, days in fresh.items():
        before = known.get(device, [])
        for day in days:
            totals.setdefault(day, Counter())["dau"] += 1
        if not before or min(days) < before[0]:
            totals[min(days)]["new_mid"] += 1
            if before:
                totals.setdefault(before[0], Counter())["new_mid"] -= 1
        known[device] = sorted([*before, *days])


def _order_images(rows: Iterator[pd.DataFrame], known: dict[str, list], totals: dict[str, Counter]) -> None:
    """Replace the image known of each order (entry_id, row_no, day, cents) by a later one."""
    before: dict[str, list | None] = {}
    for chunk in rows:
        for order, day, *image in zip(*(chunk[c].tolist() for c in ("key", "day", "entry_id", "row_no", "cents"))):
            last = known.get(order)
            if last is None or image[:2] > last[:2]:
                before.setdefault(order, last)
                known[order] = [*image[:2], day if isinstance(day, str) else None, image[2]]
    for order, old in before.items():
        for image, sign in ((old, -1), (known[order], 1)):
            if image and image[2] is not None:
                totals.setdefault(image[2], Counter()).update(orders=sign, cents=sign * image[3])


def differences(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    before = state.get[0] if state.exists else "{}"
    known, totals = json.loads(before), {}
    (_device_days if key[0] == DEVICE else _order_images)(rows, known, totals)
    after = json.dumps(known)
    if after != before:
        state.update((after,))
    if totals:
        yield pd.DataFrame([(day, *(t[m] for m in MEASURES)) for day, t in totals.items()], columns=["day", *MEASURES])


class DashboardJob:
    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.differences = BatchStore(spark, f"{self.root}/differences", TOTALS_SCHEMA)
        self.updates = BatchStore(spark, f"{self.root}/updates", TOTALS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        add = [F.sum(m).alias(m) for m in MEASURES]
        self.differences.write(batch.groupBy("day").agg(*add), batch_id)
        mine = self.differences.read(where=F.col(BATCH_COLUMN) == batch_id).select("day")
        so_far = self.differences.read(where=F.col(BATCH_COLUMN) <= batch_id).join(mine, "day", "left_semi")
        self.updates.write(so_far.groupBy("day").agg(*add), batch_id)

    def start(self, app_logs: DataFrame, change_log: DataFrame, checkpoint: str, trigger: dict | None = None):
        grouped = dashboard_changes(app_logs, change_log).withColumn("group", F.pmod(F.xxhash64("key"), F.lit(GROUPS)))
        changes = grouped.groupBy("kind", "group").applyInPandasWithState(
            differences, DIFFERENCES, STATE, "update", GroupStateTimeout.NoTimeout)
        return (changes.writeStream.outputMode("update").foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start())

    def run_available(self, app_logs: DataFrame, change_log: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(app_logs, change_log, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    def totals(self) -> DataFrame:
        """day, dau, new_mid, orders, order_amount: the last totals of each day that has a launch or an order."""
        current = self.updates.resolve(["day"], [BATCH_COLUMN]).where("dau > 0 or orders > 0")
        amount = (F.col("cents").cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(20,2)")
        return current.select("day", "dau", "new_mid", "orders", amount.alias("order_amount"))
