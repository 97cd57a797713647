"""Dashboard responses: headline totals, today-against-yesterday hourly series
and the hourly endpoint's JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.logtime import HOURS

# Ids and display names of the three headline totals, in dashboard order:
# new daily actives, new devices, new transaction amount.
TOTALS = [("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额")]


def all_hours(spark: SparkSession) -> DataFrame:
    """The 24 two-digit hours ``00``..``23``."""
    return spark.createDataFrame([(h,) for h in HOURS], "hour string")


def daily_totals(dau: DataFrame, new_mid: DataFrame, amount: DataFrame) -> DataFrame:
    """id, name, value (decimal(20,2)) from three one-row aggregates."""
    values = {"dau": dau.select(F.col("dau").alias("v")),
              "new_mid": new_mid.select(F.col("new_mid").alias("v")),
              "order_amount": amount.select(F.col("order_amount").alias("v"))}
    rows = [values[key].select(F.lit(key).alias("id"), F.lit(name).alias("name"),
                               F.coalesce(F.col("v").cast("decimal(20,2)"),
                                          F.lit(0).cast("decimal(20,2)")).alias("value"))
            for key, name in TOTALS]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def compare_days(spark: SparkSession, per_hour: DataFrame, day: str, previous: str,
                 value_type: str = "bigint") -> DataFrame:
    """hour, today, yesterday over all 24 hours, 0 where a day has no value.

    ``per_hour`` has columns (day, hour, v) for the two days; it is tiny (at
    most 48 rows), so filling the missing hours is a join against the 24-hour
    list.
    """
    zero = F.lit(0).cast(value_type)
    pivot = (per_hour.groupBy("hour")
             .agg(F.sum(F.when(F.col("day") == F.lit(day), F.col("v"))).alias("today"),
                  F.sum(F.when(F.col("day") == F.lit(previous), F.col("v"))).alias("yesterday")))
    return (all_hours(spark).join(pivot, "hour", "left")
            .select("hour", F.coalesce(F.col("today").cast(value_type), zero).alias("today"),
                    F.coalesce(F.col("yesterday").cast(value_type), zero).alias("yesterday")))


def hourly_document(per_hour: DataFrame, day: str, previous: str, metric: str) -> DataFrame:
    """metric, doc: ``{"today": {HH: v}, "yesterday": {HH: v}}`` as JSON text.

    Hours absent from ``per_hour`` are absent from the maps; an empty day
    gives ``{}``.  One global aggregate, so it yields a row even over no input.
    """
    def day_map(d: str):
        entries = F.collect_list(F.when(F.col("day") == F.lit(d), F.struct(F.col("hour"), F.col("v"))))
        return F.map_from_entries(F.array_sort(entries))
    maps = per_hour.agg(day_map(day).alias("today"), day_map(previous).alias("yesterday"))
    return maps.select(F.lit(metric).alias("metric"),
                       F.to_json(F.struct("today", "yesterday")).alias("doc"))
