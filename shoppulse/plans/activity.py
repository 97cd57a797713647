"""Daily-active-device queries over launch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import activity, intake
from shoppulse.plans.params import REPORT_DAY
from shoppulse.sources import read_table


def launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded launches.  Aggregations below collapse redelivered copies
    themselves, so the per-offset dedupe is skipped here."""
    return intake.decode_launches(read_table(spark, data_dir, "app_logs", spread=True), dedupe=False)


def first_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's first launch per day over the whole log."""
    return activity.first_launches(launches(spark, data_dir))


def dau_total(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Distinct active devices on the report day."""
    return activity.dau_on(launches(spark, data_dir), day)


def dau_hourly(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Active devices on the report day by hour of first launch."""
    return activity.hourly_dau_on(launches(spark, data_dir), day)


def dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices for every day."""
    return activity.dau_by_day(launches(spark, data_dir))


def hourly_dau_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices by day and hour of first launch."""
    return activity.hourly_dau(launches(spark, data_dir))


def new_devices(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Devices whose first launch ever falls on the report day."""
    return activity.new_devices_on(launches(spark, data_dir), day)


def new_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per day."""
    return activity.new_devices_by_day(launches(spark, data_dir))


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per day by os, channel and version of the first launch."""
    return activity.dau_by_segment(launches(spark, data_dir))


def approx_dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct devices per day (within about 1% standard error)."""
    return activity.approx_dau_by_day(launches(spark, data_dir))


def approx_hourly_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct devices launching in each hour."""
    return activity.approx_hourly_devices(launches(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices that launch the app again, by the number of days later."""
    return activity.device_retention(launches(spark, data_dir))
