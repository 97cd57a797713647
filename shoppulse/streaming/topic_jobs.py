"""First launches from the launch topic.

Offsets of different partitions of a topic say nothing about order.  A device's
first launch of a day is therefore the one with the smallest collector time, then
partition, then offset, in whatever order records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.functions import json_fields as J
from shoppulse.functions.logtime import day_text, hour_text
from shoppulse.operators.intake import LAUNCH_FIELDS, STARTUP_MARK
from shoppulse.streaming.runner import BACKFILL_TRIGGER, run_to_end, start_batches
from shoppulse.streaming.store import BATCH_COLUMN, BatchStore

_S = T.StringType()
POSITION = ["ts", "topic_partition", "topic_offset"]
COLUMNS = ["mid", "log_date", "log_hour", *POSITION, *[name for _, name in LAUNCH_FIELDS]]
LAUNCH_SCHEMA = T.StructType([T.StructField(c, {"ts": T.LongType(), "topic_offset": T.LongType(),
                                                "topic_partition": T.IntegerType()}.get(c, _S)) for c in COLUMNS])
REJECT_SCHEMA = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType()),
                              T.StructField("value", T.BinaryType())])


def decode_records(records: DataFrame) -> DataFrame:
    """Launch columns of topic records; ``mid`` is null where a record isn't a stamped launch of a device."""
    texts = records.select(F.col("partition").cast("int").alias("topic_partition"), F.col("offset").cast("long").alias("topic_offset"),
                           "value", F.col("value").cast("string").alias("body"))
    doc, ts = F.col("doc"), F.col("ts")
    parsed = J.with_parsed(texts, F.col("body"), "doc").withColumn("ts", F.try_variant_get(doc, "$.ts", "long"))
    mid = J.field_text(doc, "mid")
    device = J.is_object(F.col("body"), doc) & J.field_is_string(doc, "mid") & (mid != "") & ts.isNotNull()
    return parsed.select(F.when(device, mid).alias("mid"), day_text(ts).alias("log_date"), hour_text(ts).alias("log_hour"), *POSITION,
                         *[J.field_text(doc, key).alias(name) for key, name in LAUNCH_FIELDS], "value")


class LaunchTopicJob:
    """Each device's first launch per day, from records with the columns topic, partition, offset and value."""

    def __init__(self, spark: SparkSession, root: str, topic: str = STARTUP_MARK):
        self.root = root.rstrip("/")
        self.topic = topic
        self.launches = BatchStore(spark, f"{self.root}/first_launches", LAUNCH_SCHEMA, ("log_date",), ("mid",))
        self.quarantine = BatchStore(spark, f"{self.root}/quarantine", REJECT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = decode_records(batch.where(F.col("topic") == self.topic)).persist()
        try:
            self.quarantine.write(records.where("mid is null").select("topic_partition", "topic_offset", "value"), batch_id)
            first = F.min_by(F.struct(*[c for c in COLUMNS if c not in ("mid", "log_date")]), F.struct(*POSITION))
            self.launches.write(records.where("mid is not null").groupBy("mid", "log_date").agg(first.alias("f"))
                                .select("mid", "log_date", "f.*"), batch_id)
        finally:
            records.unpersist()

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start_batches(records, self.process, checkpoint, trigger)

    def run_available(self, records: DataFrame, checkpoint: str | None = None) -> None:
        run_to_end(self.start(records, checkpoint or f"{self.root}/_checkpoint", BACKFILL_TRIGGER))

    def table(self) -> DataFrame:
        return self.launches.resolve(["mid", "log_date"], POSITION, latest=False).select(*COLUMNS)

    def rejects(self) -> DataFrame:
        """Records that are no launch, each once."""
        return self.quarantine.resolve(["topic_partition", "topic_offset"], [BATCH_COLUMN]).drop(BATCH_COLUMN)
