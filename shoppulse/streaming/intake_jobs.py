"""Collector and change-capture jobs.

:class:`CollectorJob` stamps each posted log with its receive time, publishes
it to the launch or event topic, archives it as a JSON line in a folder per
day and quarantines bodies that are not JSON objects.

:class:`ChangeRouterJob` keeps inserted order and order-line rows of the live
database and publishes one JSON record per row to its table's topic.

Offline, a topic is a partition of a Parquet store (``topic=<name>``); with
``kafka_servers`` set, each batch is also sent to Kafka (at-least-once: a
replayed batch is sent again, and consumers collapse copies by key).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.operators import changes, intake
from shoppulse.streaming.runner import BACKFILL_TRIGGER, run_to_end, start_batches
from shoppulse.streaming.store import BATCH_COLUMN, BatchStore, by_folder

_S = T.StringType()
STAMPED_SCHEMA = T.StructType([T.StructField("log_offset", T.LongType()), T.StructField("topic", _S),
                               T.StructField("log_date", _S), T.StructField("value", _S)])
QUARANTINE_SCHEMA = T.StructType([T.StructField("log_offset", T.LongType()), T.StructField("body", _S),
                                  T.StructField("log_date", _S)])
ROUTED_SCHEMA = T.StructType([T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
                              T.StructField("topic", _S), T.StructField("value", _S)])


def publish_kafka(df: DataFrame, servers: str) -> None:
    """Send (topic, value) rows to Kafka."""
    df.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def archive_by_day(lines: DataFrame, path: str, batch_id: int | None = None, grouped: bool = False) -> None:
    """Write ``line`` texts as compressed JSON-lines files, one folder per ``log_date``.

    ``grouped`` lines come from files that each hold one day, so they are not shuffled again.

    Each stream batch, and each run without one, has its own folder within the
    day: writing a batch again replaces only that, and nothing else is rewritten.
    """
    parts = ["log_date", BATCH_COLUMN]
    run = time.time_ns() if batch_id is None else batch_id
    out = lines.select(F.col("line").alias("value"), "log_date", F.lit(run).cast("long").alias(BATCH_COLUMN))
    ((out if grouped else by_folder(out, parts)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip").partitionBy(*parts).text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived lines with their day: line, log_date."""
    return (spark.read.schema(f"value string, log_date string, {BATCH_COLUMN} long").text(path)
            .select(F.col("value").alias("line"), "log_date"))


class CollectorJob:
    def __init__(self, spark: SparkSession, root: str, kafka_servers: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kafka_servers = kafka_servers
        self.topics = BatchStore(spark, f"{self.root}/topics", STAMPED_SCHEMA, ("topic", "log_date"))
        self.quarantine = BatchStore(spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA, ("log_date",))
        self.archive_path = f"{self.root}/archive"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Copies are dropped after a shuffle by offset: before it, whole bodies would be sorted in vain.
        c = intake.classify(intake.with_log_time(batch.repartition("log_offset").dropDuplicates(["log_offset"])))
        bad = F.col("kind") == intake.BAD_JSON
        # The cached frame holds the stamped text, or the raw body of a quarantined log.
        narrow = c.select(
            "log_offset", "log_date", bad.alias("bad"),
            F.when(bad, F.col("body")).alias("body"),
            F.when(intake.mentions_startup(), F.lit("startup")).otherwise(F.lit("event")).alias("topic"),
            F.when(~bad, intake.stamped_value(F.col("doc"), F.col("ts"))).alias("value")).persist()
        try:
            self.quarantine.write(narrow.where("bad").select("log_offset", "body", "log_date"), batch_id)
            # A copy that arrives in a later batch has the same day; it was published then.
            days = [r["log_date"] for r in narrow.select("log_date").distinct().collect()]
            before = self.topics.read(batch_id, F.col("log_date").isin(days)).select(F.col("log_offset").alias("published"))
            fresh = narrow.where(~F.col("bad")).join(before, F.col("log_offset").eqNullSafe(F.col("published")), "left_anti")
            self.topics.write(fresh.select("log_offset", "topic", "log_date", "value"), batch_id)
        finally:
            narrow.unpersist()
        mine = self.topics.read(where=F.col(BATCH_COLUMN) == F.lit(batch_id))
        archive_by_day(mine.select(F.col("value").alias("line"), "log_date"), self.archive_path, batch_id, grouped=True)
        if self.kafka_servers:
            publish_kafka(mine, self.kafka_servers)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start_batches(stream, self.process, checkpoint, trigger)

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(stream, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    def table(self) -> DataFrame:
        """Published logs, each once: log_offset, topic, log_date, value."""
        return self.topics.read().select("log_offset", "topic", "log_date", "value")

    def archive(self) -> DataFrame:
        return read_archive(self.spark, self.archive_path)


class ChangeRouterJob:
    def __init__(self, spark: SparkSession, root: str, kafka_servers: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kafka_servers = kafka_servers
        self.topics = BatchStore(spark, f"{self.root}/topics", ROUTED_SCHEMA, ("topic",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        routed = changes.route_order_changes(batch)
        self.topics.write(routed, batch_id)
        if self.kafka_servers:
            publish_kafka(self.topics.read(where=F.col(BATCH_COLUMN) == F.lit(batch_id)), self.kafka_servers)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start_batches(stream, self.process, checkpoint, trigger)

    def run_available(self, stream: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(stream, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    def table(self) -> DataFrame:
        """Published rows, each once: entry_id, row_no, topic, value."""
        return (self.topics.resolve(["entry_id", "row_no"], [BATCH_COLUMN], latest=False)
                .select("entry_id", "row_no", "topic", "value"))
