"""Queries that follow devices and accounts: visits, the launch behind each order, account profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import accounts, intake, orders, timelines
from shoppulse.plans.activity import launches
from shoppulse.session import fresh_job_dir
from shoppulse.sources import read_table
from shoppulse.sources.intermediate import discard, stored


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each device's logs into visits and store them by day; the stored visits."""
    logs = read_table(spark, data_dir, "app_logs", spread=True)
    decoded = stored(timelines.timeline(intake.decode_launches(logs), intake.decode_events(logs)), "timeline")
    path = f"{fresh_job_dir(spark, 'sessions')}/sessions"
    timelines.write_sessions(timelines.sessions(decoded), path)
    discard(decoded)
    return timelines.read_sessions(spark, path)


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the app launch of its account that came before it."""
    changes = read_table(spark, data_dir, "change_log", spread=True)
    return timelines.attribute_orders(orders.valid_orders(changes), launches(spark, data_dir))


def build_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration, activity and purchases of every account."""
    changes = read_table(spark, data_dir, "change_log", spread=True)
    events = intake.decode_events(read_table(spark, data_dir, "app_logs", spread=True), dedupe=False)
    return accounts.account_profiles(read_table(spark, data_dir, "user_info"), launches(spark, data_dir), events,
                                     orders.valid_orders(changes), orders.decode_lines(changes),
                                     read_table(spark, data_dir, "sku_info"), read_table(spark, data_dir, "category_tree"))
