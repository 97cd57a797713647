"""Coupon-abuse alert job on the event stream.

Alerts are stored by id ``mid:minute of the window end`` with the latest
window of that minute winning.  Because late events count and a later click
withdraws an alert, each micro-batch recomputes exactly the ids its events can
affect instead of keeping windows open in memory:

1. the batch's decoded events are appended to an event store partitioned by
   day (undecodable ones go to a quarantine);
2. an event at ``ts`` can only change windows ending in the next five minutes,
   i.e. a handful of (device, minute) ids;
3. every window ending in such a minute lies inside the six minutes up to its
   end, so the device's events of those minutes are fetched with an
   equi-join on (device, minute) -- partition-pruned by day;
4. the alert operator runs on that slice, and each affected id is upserted:
   the winning alert, or a tombstone where a stored alert no longer holds.

Replaying a batch rewrites the same outputs, so restarts neither lose nor
duplicate alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import alerts, intake
from shoppulse.streaming.runner import BACKFILL_TRIGGER, run_to_end, start_batches
from shoppulse.streaming.store import BATCH_COLUMN, BatchStore

MINUTE_MS = 60_000
_S = T.StringType()
_ARR = T.ArrayType(_S)
EVENT_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()), T.StructField("mid", _S), T.StructField("uid", _S),
    T.StructField("event_id", _S), T.StructField("item_id", _S), T.StructField("ts", T.LongType()),
    T.StructField("log_date", _S)])
EVENT_REJECT_SCHEMA = T.StructType([T.StructField("log_offset", T.LongType()), T.StructField("reason", _S),
                                    T.StructField("body", _S), T.StructField("log_date", _S)])
ALERT_SCHEMA = T.StructType([
    T.StructField("id", _S), T.StructField("mid", _S), T.StructField("uids", _ARR),
    T.StructField("item_ids", _ARR), T.StructField("events", _ARR), T.StructField("ts", T.LongType()),
    T.StructField("deleted", T.BooleanType()), T.StructField("alert_date", _S)])

ALERT_COLUMNS = ["id", "mid", "uids", "item_ids", "events", "ts"]


def _alert_id(mid, minute):
    return F.concat_ws(":", mid, minute.cast("string"))


class AlertJob:
    def __init__(self, spark: SparkSession, root: str, veto_event: str = alerts.VETO_EVENT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.veto_event = veto_event
        self.events = BatchStore(spark, f"{self.root}/events", EVENT_SCHEMA, ("log_date",), ("ts",))
        self.rejects = BatchStore(spark, f"{self.root}/event_rejects", EVENT_REJECT_SCHEMA, ("log_date",))
        self.alert_store = BatchStore(spark, f"{self.root}/alerts", ALERT_SCHEMA, ("alert_date",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        logs = batch.where(~intake.mentions_startup()).dropDuplicates(["log_offset"])
        # Keep only what the two outputs need (no VARIANT, bodies of rejects only).
        c = intake.classify(intake.with_log_time(logs))
        narrow = intake.typed_logs(
            c, intake.EVENT_FIELDS,
            extra=(F.col("kind"), F.when(F.col("kind") != intake.EVENT, F.col("body")).alias("body")))
        narrow = narrow.persist()
        try:
            self.rejects.write(narrow.where(F.col("kind") != intake.EVENT).select(
                "log_offset", F.col("kind").alias("reason"), "body", "log_date"), batch_id)
            self.events.write(narrow.where(F.col("kind") == intake.EVENT), batch_id)
        finally:
            narrow.unpersist()
        mine = self.events.read(where=F.col(BATCH_COLUMN) == F.lit(batch_id))
        n = alerts.WINDOW_MS // alerts.SLIDE_MS
        pane = F.floor(F.col("ts") / F.lit(alerts.SLIDE_MS))
        # Minutes of the ends of the windows holding each event.
        first_end = F.floor((pane + 1) * F.lit(alerts.SLIDE_MS) / F.lit(MINUTE_MS))
        last_end = F.floor((pane + n) * F.lit(alerts.SLIDE_MS) / F.lit(MINUTE_MS))
        affected = (mine.select("mid", F.explode(F.sequence(first_end, last_end)).alias("minute"))
                        .distinct().persist())
        try:
            minutes = affected.select(
                F.min("minute").alias("lo"), F.max("minute").alias("hi")).collect()[0]
            if minutes.lo is None:
                return
            days = _days_between((minutes.lo - 6) * MINUTE_MS, minutes.hi * MINUTE_MS)
            # Event minutes that windows ending in an affected minute can contain.
            needed = (affected.select("mid", F.explode(F.sequence(F.col("minute") - 5, F.col("minute"))).alias("em"))
                              .distinct().persist())
            # Day folders are pruned by name and, as files are sorted by ts,
            # row groups outside the affected span are skipped by their statistics.
            span = (F.col("ts") >= F.lit((minutes.lo - 5) * MINUTE_MS)) & (F.col("ts") < F.lit((minutes.hi + 1) * MINUTE_MS))
            stored = self.events.read(where=F.col("log_date").isin(*days) & span)
            slice_ = (stored.withColumn("em", F.floor(F.col("ts") / F.lit(MINUTE_MS)))
                            .join(needed, ["mid", "em"], "left_semi"))
            fresh = alerts.alerts_per_minute(alerts.alert_windows(slice_, self.veto_event))
            ids = affected.select(_alert_id(F.col("mid"), F.col("minute")).alias("id"))
            # Used twice below (upserts and the tombstone check): computed once.
            fresh = fresh.join(ids, "id", "left_semi").persist()
            live = self._current(days, before_batch=batch_id, ids=ids).where(~F.col("deleted"))
            gone = (live.join(fresh.select("id"), "id", "left_anti")
                        .select("id", "mid", F.lit(None).cast(_ARR).alias("uids"), F.lit(None).cast(_ARR).alias("item_ids"),
                                F.lit(None).cast(_ARR).alias("events"), "ts", F.lit(True).alias("deleted")))
            upserts = fresh.withColumn("deleted", F.lit(False)).unionByName(gone)
            self.alert_store.write(upserts.withColumn("alert_date", _day_of_ms(F.col("ts"))), batch_id)
            fresh.unpersist()
            needed.unpersist()
        finally:
            affected.unpersist()

    def _current(self, days: list[str] | None = None, before_batch: int | None = None,
                 ids: DataFrame | None = None) -> DataFrame:
        """Latest stored version per alert id, optionally of the given ids only
        (semi-joined before the versions are resolved)."""
        where = F.col("alert_date").isin(*days) if days else None
        stored = self.alert_store.read(before_batch=before_batch, where=where)
        if ids is not None:
            stored = stored.join(ids, "id", "left_semi")
        return self.alert_store.resolve(["id"], [BATCH_COLUMN], df=stored)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start_batches(stream, self.process, checkpoint, trigger)

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(stream, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    def table(self) -> DataFrame:
        """The alert store: one row per live id."""
        return self._current().where(~F.col("deleted")).select(*ALERT_COLUMNS)

    def event_rejects(self) -> DataFrame:
        return self.rejects.read().drop(BATCH_COLUMN).dropDuplicates(["log_offset"])


def _days_between(lo_ms: int, hi_ms: int) -> list[str]:
    """The UTC days (yyyy-MM-dd) from the one holding ``lo_ms`` to the one holding ``hi_ms``."""
    first = dt.date(1970, 1, 1) + dt.timedelta(days=lo_ms // 86_400_000)
    last = dt.date(1970, 1, 1) + dt.timedelta(days=hi_ms // 86_400_000)
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def _day_of_ms(ms):
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int")).cast("string")


def append_documents(docs: DataFrame, path: str) -> None:
    """Append alert documents without ids: a rerun adds copies, nothing is overwritten."""
    docs.write.mode("append").parquet(path)
