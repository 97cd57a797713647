"""Queries over the change log: change selection, orders, lines and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import changes, order_changes, order_checks, orders
from shoppulse.plans.params import REPORT_DAY
from shoppulse.sources import read_table


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log", spread=True)


def dedupe_change_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change entry once, all columns unchanged."""
    return changes.unique_entries(change_log(spark, data_dir)).select(
        "entry_id", "database_name", "table_name", "entry_type", "event_type", "commit_ts", "rows")


def filter_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries carrying inserted orders or order lines of the live database."""
    return changes.filter_order_changes(change_log(spark, data_dir))


def flatten_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row-data entry as one record per changed row."""
    return changes.flatten_change_rows(change_log(spark, data_dir))


def route_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted order and line rows with the topic they are published to."""
    return changes.route_order_changes(change_log(spark, data_dir))


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders, decoded, contacts unmasked."""
    return orders.valid_orders(change_log(spark, data_dir))


def decode_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted order lines, decoded."""
    return orders.decode_lines(change_log(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids whose winning image cannot be stored, with the reason."""
    return orders.order_rejects(change_log(spark, data_dir))


def mask_order_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked consignee names and phones of valid orders."""
    masked = orders.mask_contacts(orders.valid_orders(change_log(spark, data_dir)))
    return masked.select("id", "consignee", "consignee_tel")


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order is missing or invalid."""
    return orders.orphan_lines(change_log(spark, data_dir))


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders with no inserted line."""
    return orders.orders_without_lines(change_log(spark, data_dir))


def revenue_total(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Order amount created on the report day."""
    return orders.revenue_on(orders.valid_orders(change_log(spark, data_dir)), day)


def revenue_hourly(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Order amount on the report day by creation hour."""
    return orders.revenue_hourly_on(orders.valid_orders(change_log(spark, data_dir)), day)


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per creation day."""
    return orders.revenue_by_day(orders.valid_orders(change_log(spark, data_dir)))


def revenue_hourly_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per creation day and hour."""
    return orders.revenue_by_hour(orders.valid_orders(change_log(spark, data_dir)))


def province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per province, with its name."""
    return orders.province_sales(orders.valid_orders(change_log(spark, data_dir)),
                                 read_table(spark, data_dir, "provinces"))


def order_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per creation day and current status, and how many of them were deleted."""
    return order_changes.status_by_day(change_log(spark, data_dir))


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose amount differs from that of their lines or payments."""
    log = change_log(spark, data_dir)
    return order_checks.differing_orders(orders.valid_orders(log), orders.decode_lines(log), order_checks.payments(log))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with share and lift."""
    log = change_log(spark, data_dir)
    return order_checks.products_together(orders.valid_orders(log), orders.decode_lines(log))
