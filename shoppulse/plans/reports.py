"""Dashboard queries: headline totals and day-over-day hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.logtime import previous_day
from shoppulse.operators import activity, orders, reports
from shoppulse.plans.activity import launches
from shoppulse.plans.params import REPORT_DAY
from shoppulse.sources import read_table


def _valid_orders(spark, data_dir):
    return orders.valid_orders(read_table(spark, data_dir, "change_log", spread=True))


def _first_launch_hours(spark, data_dir, days):
    # The day filter is on a grouping key of the first-launch step, so it runs before it.
    two_days = launches(spark, data_dir).where(F.col("log_date").isin(*days))
    return (activity.first_launch_hours(two_days)
            .groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("v")))


def _order_hours(spark, data_dir, days):
    return (_valid_orders(spark, data_dir).where(F.col("create_date").isin(*days))
            .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
            .agg(F.sum("total_amount").cast("decimal(20,2)").alias("v")))


def daily_totals(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The three headline totals of the report day: active devices, new devices, order amount."""
    ls = launches(spark, data_dir)
    return reports.daily_totals(activity.dau_on(ls, day), activity.new_devices_on(ls, day),
                                orders.revenue_on(_valid_orders(spark, data_dir), day))


def dau_hour_comparison(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """First launches per hour, report day against the day before, all 24 hours."""
    prev = previous_day(day)
    return reports.compare_days(spark, _first_launch_hours(spark, data_dir, [day, prev]), day, prev, "bigint")


def revenue_hour_comparison(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Order amount per creation hour, report day against the day before, all 24 hours."""
    prev = previous_day(day)
    return reports.compare_days(spark, _order_hours(spark, data_dir, [day, prev]), day, prev, "decimal(20,2)")


def hourly_series_json(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The hourly endpoint's documents for devices and revenue."""
    prev = previous_day(day)
    dau = reports.hourly_document(_first_launch_hours(spark, data_dir, [day, prev]), day, prev, "dau")
    amount = reports.hourly_document(_order_hours(spark, data_dir, [day, prev]), day, prev, "order_amount")
    return dau.unionByName(amount)
