"""Queries over the collectors' intake log (``app_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import intake
from shoppulse.sources import read_table


def app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs", spread=True)


def dedupe_log_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posted log once: log_offset, collector, received_at, body."""
    return intake.unique_logs(app_logs(spark, data_dir)).select("log_offset", "collector", "received_at", "body")


def decode_launch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed launch logs with UTC day and hour of their receive time."""
    return intake.decode_launches(app_logs(spark, data_dir))


def decode_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event logs; page and item numbers become text."""
    return intake.decode_events(app_logs(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs that do not decode, with the reason (bad_json or no_device)."""
    return intake.rejects(app_logs(spark, data_dir))


def stamp_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON-object log with ``ts`` replaced by the collector's receive time."""
    return intake.stamp(app_logs(spark, data_dir)).select("log_offset", "value")


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of each log by the collector's text test on the whole body."""
    return intake.route(app_logs(spark, data_dir))


def route_logs_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of each log by its declared ``logType``."""
    return intake.route(app_logs(spark, data_dir), by_field=True)


def log_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake quality counts."""
    return intake.quality_by_day(app_logs(spark, data_dir))


def late_launch_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, launches and how many arrived more than an hour, or after the day closed, behind the stream."""
    return intake.launch_lateness(app_logs(spark, data_dir))
