"""Coupon-abuse queries over the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import alerts, intake, orders, rings
from shoppulse.sources import read_table
from shoppulse.sources.intermediate import stored


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events.  The pane aggregation collapses redelivered copies
    itself, so the per-offset dedupe is skipped here."""
    return intake.decode_events(read_table(spark, data_dir, "app_logs", spread=True), dedupe=False).select(
        "log_offset", "mid", "uid", "event_id", "item_id", "ts")


def device_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device and five-minute window with its coupon accounts, items, events and click flag."""
    return alerts.device_window_summary(events(spark, data_dir))


def coupon_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with three or more coupon accounts on one device and no product click."""
    return alerts.alert_windows(events(spark, data_dir), alerts.VETO_EVENT)


def coupon_alert_windows_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rule with the veto event spelled ``chickItem``, an event that never occurs, so clicks never veto."""
    return alerts.alert_windows(events(spark, data_dir), alerts.LITERAL_VETO_EVENT)


def alerts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts collapsed to one per device and minute of the window end, latest window winning."""
    return alerts.alerts_per_minute(alerts.alert_windows(events(spark, data_dir)))


def alert_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: devices with a coupon-abuse window, the windows, and the accounts involved."""
    return alerts.alert_devices_by_day(alerts.alert_windows(events(spark, data_dir)))


def coupon_farm_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon-abusing devices grouped by the accounts they share, with what those accounts ordered."""
    accounts = stored(alerts.alerting_accounts(events(spark, data_dir)), "alerting-accounts")
    return rings.ring_report(accounts, orders.valid_orders(read_table(spark, data_dir, "change_log", spread=True)))
