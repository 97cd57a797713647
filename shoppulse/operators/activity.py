"""Daily active devices (DAU) from launches.

A device is active on a day when it launches the app; its *first* launch of
the day is the one that arrived earliest (smallest ``log_offset``), however
late it arrives.  Accounts play no part: the key is the device ``mid``.

All aggregations here are hash aggregations with a map-side partial step, so
a device that sends a large share of all launches is reduced to one row per
input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_LAUNCH_COLUMNS = ["mid", "uid", "app_id", "area", "os", "channel", "log_type",
                        "version", "ts", "log_date", "log_hour"]


def first_launches(launches: DataFrame) -> DataFrame:
    """One row per (mid, log_date): the launch with the smallest log_offset."""
    payload = F.struct(*[F.col(c) for c in FIRST_LAUNCH_COLUMNS])
    return (launches.groupBy("mid", "log_date")
                    .agg(F.min_by(payload, F.col("log_offset")).alias("first"))
                    .select("first.*"))


def first_launch_hours(launches: DataFrame) -> DataFrame:
    """(mid, log_date, hour) of each device's first launch of the day.

    Carries only a fixed-width hour through the aggregation so that Spark keeps
    it in the fast hash aggregate.
    """
    return (launches.groupBy("mid", "log_date")
                    .agg(F.min_by(F.col("log_hour").cast("int"), F.col("log_offset")).alias("hour"))
                    .select("mid", "log_date", F.lpad(F.col("hour").cast("string"), 2, "0").alias("log_hour")))


def dau_by_day(launches: DataFrame) -> DataFrame:
    """log_date, dau: distinct devices with a launch on each day."""
    return launches.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def dau_on(launches: DataFrame, day: str) -> DataFrame:
    """One row (log_date, dau) for ``day``; 0 when the day has no launch."""
    n = launches.where(F.col("log_date") == F.lit(day)).agg(F.count_distinct("mid").alias("dau"))
    return n.select(F.lit(day).alias("log_date"), F.col("dau").cast("long"))


def hourly_dau(launches: DataFrame) -> DataFrame:
    """log_date, log_hour, dau: first launches per hour of every day."""
    return (first_launch_hours(launches)
            .groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau")))


def hourly_dau_on(launches: DataFrame, day: str) -> DataFrame:
    """log_hour, dau for one day (the day filter is pushed below the aggregation)."""
    one_day = launches.where(F.col("log_date") == F.lit(day))
    return hourly_dau(one_day).select("log_hour", "dau")


def first_days(launches: DataFrame) -> DataFrame:
    """mid, first_day: the earliest log_date of each device."""
    return launches.groupBy("mid").agg(F.min("log_date").alias("first_day"))


def new_devices_by_day(launches: DataFrame) -> DataFrame:
    """log_date, new_mid: devices whose first-ever day it is."""
    return (first_days(launches).groupBy("first_day").agg(F.count(F.lit(1)).alias("new_mid"))
            .select(F.col("first_day").alias("log_date"), "new_mid"))


def new_devices_on(launches: DataFrame, day: str) -> DataFrame:
    """One row (log_date, new_mid) for ``day``; 0 when none."""
    n = first_days(launches).where(F.col("first_day") == F.lit(day)).agg(F.count(F.lit(1)).alias("new_mid"))
    return n.select(F.lit(day).alias("log_date"), F.col("new_mid").cast("long"))


def dau_by_segment(launches: DataFrame) -> DataFrame:
    """log_date, os, channel, version, dau: first launches by their app segment."""
    seg = F.struct("os", "channel", "version")
    firsts = (launches.groupBy("mid", "log_date")
                      .agg(F.min_by(seg, F.col("log_offset")).alias("seg"))
                      .select("log_date", "seg.*"))
    return firsts.groupBy("log_date", "os", "channel", "version").agg(F.count(F.lit(1)).alias("dau"))


def approx_dau_by_day(launches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """log_date, dau_estimate: HyperLogLog++ estimate of distinct devices per day.

    The sketch is merged map-side, so the shuffle carries one small sketch per
    day and input partition instead of every device id.
    """
    return (launches.groupBy("log_date")
                    .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("dau_estimate")))


def approx_hourly_devices(launches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """log_date, log_hour, devices_estimate: distinct devices launching in each hour."""
    return (launches.groupBy("log_date", "log_hour")
                    .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices_estimate")))


def device_retention(launches: DataFrame) -> DataFrame:
    """first_date, days_later, new_devices, active_devices, share: who comes back after how many days.

    One shuffle gathers the set of days of each device, which is as small as the
    range of the log; what follows works on a row for each pair of days.
    """
    per_device = launches.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    first = F.array_min("days")
    later = F.datediff(F.to_date(F.col("day")), F.to_date(F.col("first_date")))
    pairs = (per_device.select(first.alias("first_date"), F.explode("days").alias("day"))
             .groupBy("first_date", later.alias("days_later")).agg(F.count(F.lit(1)).alias("active_devices")))
    new = F.first(F.when(F.col("days_later") == 0, F.col("active_devices")), ignorenulls=True).over(
        Window.partitionBy("first_date").orderBy("days_later").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return pairs.withColumn("new_devices", new).select(
        "first_date", "days_later", "new_devices", "active_devices", (F.col("active_devices") / F.col("new_devices")).alias("share"))
