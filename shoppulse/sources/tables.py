"""Batch reads of the shop's tables.

Every table is one Parquet dataset named ``<data_dir>/<name>.parquet``.  Reads
go through ``spark.read.parquet`` so that Catalyst prunes columns and pushes
filters into the scan; callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DECODE_TASKS = "spark.shoppulse.decodeTasks"

# Intake log of the collectors: one row per posted log (redeliveries repeat the row).
APP_LOGS_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("collector", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Change entries of the shop database as the change-capture reader delivers them.
CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("rows", T.ArrayType(T.StringType())),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one input table of ``data_dir``.

    ``spread=True`` marks tables whose rows are expensive to decode (JSON
    bodies).  They are dealt round-robin over ``spark.shoppulse.decodeTasks``
    partitions if the session sets it, which helps where files hold one large
    row group each.  Unset, as suits large tables, the scan's own splits decode
    the rows and nothing is shuffled.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    tasks = spark.conf.get(DECODE_TASKS, None) if spread else None
    return df.repartition(int(tasks)) if tasks else df
