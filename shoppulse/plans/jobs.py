"""The streaming and storing jobs as queries.

Each function runs its job over the tables in ``data_dir`` -- streams with an
``availableNow`` trigger, so the backlog is processed and the query stops --
into a fresh folder under the session's checkpoint root, and returns the
stored result as written.  On a cluster the same job classes run
continuously with ``start(...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import alerts, intake, orders, sales
from shoppulse.plans.alerts import events
from shoppulse.plans.params import DAILY_KEYWORDS
from shoppulse.session import fresh_job_dir
from shoppulse.sources import read_table
from shoppulse.streaming.activity_jobs import FirstLaunchJob
from shoppulse.streaming.alert_jobs import AlertJob, append_documents
from shoppulse.streaming.dashboard_jobs import DashboardJob
from shoppulse.streaming.intake_jobs import ChangeRouterJob, CollectorJob, archive_by_day
from shoppulse.streaming.mirror_jobs import OrderMirrorJob
from shoppulse.streaming.order_jobs import OrderJob
from shoppulse.streaming.range_jobs import DeviceSketchJob
from shoppulse.streaming.sale_jobs import SaleDetailJob
from shoppulse.streaming.sources import app_log_stream, change_log_stream


def store_first_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream launches, keep each device's first launch per day, store by day."""
    job = FirstLaunchJob(spark, fresh_job_dir(spark, "first-launches"))
    job.run_available(app_log_stream(spark, data_dir))
    return job.table()


def stream_dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live first-launch counts per day and hour, summed from the job's deltas."""
    job = FirstLaunchJob(spark, fresh_job_dir(spark, "dau-hourly"))
    job.run_available(app_log_stream(spark, data_dir))
    return job.hourly_counts()


def collect_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp, route, archive and quarantine the intake stream; the published logs."""
    job = CollectorJob(spark, fresh_job_dir(spark, "collector"))
    job.run_available(app_log_stream(spark, data_dir))
    return job.table()


def archive_logs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stamped log as a JSON line into a folder per day; the archived lines."""
    root = fresh_job_dir(spark, "archive")
    stamped = intake.stamp(read_table(spark, data_dir, "app_logs", spread=True))
    lines = stamped.select("log_offset", "log_date", stamped["value"].alias("line")).checkpoint()
    archive_by_day(lines, f"{root}/archive")
    return lines


def route_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream change entries and publish inserted order and line rows to their topics."""
    job = ChangeRouterJob(spark, fresh_job_dir(spark, "change-router"))
    job.run_available(change_log_stream(spark, data_dir))
    return job.table()


def store_masked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inserted orders, mask contacts and upsert them by id; the order table."""
    job = OrderJob(spark, fresh_job_dir(spark, "orders"))
    job.run_available(change_log_stream(spark, data_dir))
    return job.table()


def stream_revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order count and amount per creation day and hour."""
    job = OrderJob(spark, fresh_job_dir(spark, "revenue"))
    job.run_available(change_log_stream(spark, data_dir))
    return job.hourly_revenue()


def store_coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events, flag coupon abuse and upsert one alert per device and minute."""
    job = AlertJob(spark, fresh_job_dir(spark, "alerts"))
    job.run_available(app_log_stream(spark, data_dir))
    return job.table()


def append_alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every alerting window as a document without an id; the documents."""
    path = f"{fresh_job_dir(spark, 'alert-documents')}/documents"
    docs = alerts.alert_documents(alerts.alert_windows(events(spark, data_dir)))
    append_documents(docs, path)
    return spark.read.parquet(path)


def build_sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sale-detail table, store it partitioned by ``dt`` and read it back."""
    changes = read_table(spark, data_dir, "change_log", spread=True)
    details = sales.sale_details(orders.decode_lines(changes), orders.valid_orders(changes),
                                 read_table(spark, data_dir, "user_info"),
                                 read_table(spark, data_dir, "sku_info"),
                                 read_table(spark, data_dir, "category_tree"))
    path = f"{fresh_job_dir(spark, 'sale-details')}/sale_details"
    sales.write_sale_details(details, path)
    return sales.read_sale_details(spark, path)


def search_stored_sales(spark: SparkSession, data_dir: str, day: str | None = None,
                        keywords: list[str] = DAILY_KEYWORDS) -> DataFrame:
    """Store the sale details once and count each keyword's hits per day from the stored table.

    With ``day`` only that day's folder is read.
    """
    stored = build_sale_details(spark, data_dir)
    return sales.daily_search_counts(stored.where(stored["dt"] == day) if day else stored, keywords)


def stream_sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and line image streams within 30 seconds; the sale-detail table."""
    job = SaleDetailJob(spark, fresh_job_dir(spark, "sale-stream"),
                        read_table(spark, data_dir, "user_info"),
                        read_table(spark, data_dir, "sku_info"),
                        read_table(spark, data_dir, "category_tree"))
    job.run_available(change_log_stream(spark, data_dir))
    return job.table()


def mirror_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates and deletes from the change stream; the current order table, contacts masked."""
    job = OrderMirrorJob(spark, fresh_job_dir(spark, "order-mirror"))
    job.run_available(change_log_stream(spark, data_dir))
    return job.table()


def live_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices, new devices and order amount of each day, kept current from both streams."""
    job = DashboardJob(spark, fresh_job_dir(spark, "dashboard"))
    job.run_available(app_log_stream(spark, data_dir), change_log_stream(spark, data_dir))
    return job.totals()


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices active in the week and the month up to each day, estimated from stored daily summaries."""
    job = DeviceSketchJob(spark, fresh_job_dir(spark, "device-sketches"))
    job.run_available(app_log_stream(spark, data_dir))
    return job.active_devices()
