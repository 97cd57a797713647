"""Streaming reads of the intake and change logs.

The streams are Parquet files, with schemas declared up front, or Kafka topics:
``logs_of_topic`` and ``changes_of_topic`` give the records of ``read_topic`` the
columns that the jobs take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.sources.tables import APP_LOGS_SCHEMA, CHANGE_LOG_SCHEMA

TOPIC_EPOCH_MS = 1_577_836_800_000  # 2020-01-01


def read_table_stream(spark: SparkSession, folder: str, name: str | None, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table.

    ``name`` picks the table in a folder that holds several: ``<name>.parquet``,
    which may be one file or a folder of part files, and ``<name>-*.parquet``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}" if name else folder)


def app_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, folder, "app_logs", APP_LOGS_SCHEMA, max_files_per_trigger)


def change_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, folder, "change_log", CHANGE_LOG_SCHEMA, max_files_per_trigger)


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as a stream of its records (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def logs_of_topic(records: DataFrame) -> DataFrame:
    """Kafka records whose values are log bodies, with the columns of the intake log.

    ``log_offset`` orders records of all partitions by their time in
    milliseconds, then by partition and offset.  It has room for 256 partitions
    and for 32,768 records of one partition in a millisecond; a record of a
    partition beyond that raises an error.  Use a topic with log-append time,
    whose times never run backwards.  The record's key names the collector.
    """
    since = F.unix_millis("timestamp") - F.lit(TOPIC_EPOCH_MS)
    partition = F.when(F.col("partition") < 256, F.col("partition").cast("long")).otherwise(
        F.raise_error(F.lit("log topics may have at most 256 partitions")).cast("long"))
    return records.select(
        (since * F.lit(1 << 23) + partition * F.lit(1 << 15) + F.col("offset") % F.lit(1 << 15)).alias("log_offset"),
        F.col("key").cast("string").alias("collector"), F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("body"))


def changes_of_topic(records: DataFrame) -> DataFrame:
    """Kafka records whose values are change entries as JSON objects, with the columns of the change log."""
    return records.select(F.from_json(F.col("value").cast("string"), CHANGE_LOG_SCHEMA).alias("entry")).select("entry.*")
