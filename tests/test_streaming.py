"""Streaming jobs: a replay of the whole log equals the batch queries, a stream
split into ordered files and stopped half-way resumes without loss or
duplicates, and a replayed micro-batch changes nothing."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoppulse.operators import changes as C
from shoppulse.operators import intake
from shoppulse.plans import activity, alerts, jobs, orders, orders_sql, sales_sql
from shoppulse.session import fresh_job_dir
from shoppulse.streaming.activity_jobs import FirstLaunchJob
from shoppulse.streaming.alert_jobs import AlertJob
from shoppulse.streaming.intake_jobs import ChangeRouterJob, CollectorJob
from shoppulse.streaming.order_jobs import OrderJob
from shoppulse.streaming.sources import app_log_stream, change_log_stream
from tests.compare import assert_same, duck, spark_rows


def same(a, b, json_columns=()):
    ra, rb = spark_rows(a, json_columns), spark_rows(b.select(*a.columns), json_columns)
    assert sum(ra.values()) > 0
    assert ra == rb, (list((ra - rb).items())[:3], list((rb - ra).items())[:3])


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_first_launch_job_equals_batch(spark, request, data):
    d = request.getfixturevalue(data)
    same(jobs.store_first_launches(spark, d), activity.first_launches(spark, d))
    same(jobs.stream_dau_hourly(spark, d), activity.hourly_dau_all_days(spark, d))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_order_jobs_equal_batch(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same(jobs.store_masked_orders(spark, d), duck(d), orders_sql.STORE_MASKED_ORDERS_SQL)
    same(jobs.stream_revenue_hourly(spark, d), orders.revenue_hourly_all_days(spark, d))
    same(jobs.route_order_changes(spark, d), orders.route_order_changes(spark, d), ("value",))


def test_collector_and_archive(spark, sf001):
    from shoppulse.plans import logs
    stamped = intake.stamp(logs.app_logs(spark, sf001))
    same(jobs.collect_app_logs(spark, sf001), stamped, ("value",))
    archived = jobs.archive_logs_by_day(spark, sf001)
    same(archived, stamped.select("log_offset", "log_date", F.col("value").alias("line")), ("line",))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_alert_job_equals_batch(spark, request, data):
    d = request.getfixturevalue(data)
    same(jobs.store_coupon_alerts(spark, d), alerts.alerts_per_minute(spark, d))
    docs = jobs.append_alert_documents(spark, d)
    assert docs.count() == alerts.coupon_alert_windows(spark, d).count()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_sale_detail_stream(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same(jobs.stream_sale_details(spark, d), duck(d), sales_sql.STREAM_SALE_DETAILS_SQL)
    assert_same(jobs.build_sale_details(spark, d), duck(d), sales_sql.SALE_DETAILS_SQL)


def _split(src: str, name: str, key: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files ordered by ``key`` (arrival order)."""
    table = pq.read_table(f"{src}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(key, "ascending")]))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    staged = tempfile.mkdtemp(prefix="stream-staged-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{staged}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def _release(folder: str, files: list[str]) -> None:
    for f in files:
        os.link(f, f"{folder}/{os.path.basename(f)}")


@pytest.mark.parametrize("job_cls,source,name,key,batch_result", [
    (FirstLaunchJob, app_log_stream, "app_logs", "log_offset",
     lambda s, d: activity.first_launches(s, d)),
    (OrderJob, change_log_stream, "change_log", "entry_id",
     lambda s, d: orders.revenue_hourly_all_days(s, d)),
    (AlertJob, app_log_stream, "app_logs", "log_offset",
     lambda s, d: alerts.alerts_per_minute(s, d)),
    (CollectorJob, app_log_stream, "app_logs", "log_offset",
     lambda s, d: intake.stamp(s.read.parquet(f"{d}/app_logs.parquet"))),
    (ChangeRouterJob, change_log_stream, "change_log", "entry_id",
     lambda s, d: C.route_order_changes(s.read.parquet(f"{d}/change_log.parquet"))),
])
def test_stop_and_resume(spark, sf001, job_cls, source, name, key, batch_result):
    folder, files = _split(sf001, name, key, 5)
    root = fresh_job_dir(spark, f"resume-{name}")
    job = job_cls(spark, root)
    _release(folder, files[:2])
    job.run_available(source(spark, folder, max_files_per_trigger=1))
    # A new job object on the same folders and checkpoint continues where it stopped.
    job = job_cls(spark, root)
    _release(folder, files[2:])
    job.run_available(source(spark, folder, max_files_per_trigger=1))
    got = job.hourly_revenue() if job_cls is OrderJob else job.table()
    want = batch_result(spark, sf001)
    same(got, want, ("value",))


def test_replayed_batch_changes_nothing(spark, sf001):
    root = fresh_job_dir(spark, "replay")
    job = FirstLaunchJob(spark, root)
    logs = spark.read.parquet(f"{sf001}/app_logs.parquet")
    first, second = logs.where("pmod(xxhash64(log_offset), 2) = 0"), logs.where("pmod(xxhash64(log_offset), 2) = 1")
    job.process(first, 0)
    job.process(second, 1)
    before = spark_rows(job.table())
    job.process(second, 1)
    assert spark_rows(job.table()) == before
    same(job.table(), activity.first_launches(spark, sf001))


def test_day_reads_of_stored_tables(spark, sf001):
    from shoppulse.plans.params import REPORT_DAY
    job = FirstLaunchJob(spark, fresh_job_dir(spark, "day-read"))
    job.run_available(app_log_stream(spark, sf001))
    want = activity.first_launches(spark, sf001).where(F.col("log_date") == REPORT_DAY)
    same(job.table_on(REPORT_DAY), want)
    orders_job = OrderJob(spark, fresh_job_dir(spark, "day-read-orders"))
    orders_job.run_available(change_log_stream(spark, sf001))
    got = orders_job.table_on(REPORT_DAY)
    assert got.count() == orders_job.table().where(F.col("create_date") == REPORT_DAY).count() > 0


def _logs(spark, rows):
    """app_logs rows for invented devices and accounts: (offset, seconds after a base time, body fields)."""
    import datetime as dt
    base = dt.datetime(2026, 5, 18, 10, 0, tzinfo=dt.timezone.utc)
    data = [(off, "ingest-01", base + dt.timedelta(seconds=s), json.dumps({"logType": "event", **body}))
            for off, s, body in rows]
    return spark.createDataFrame(data, "log_offset long, collector string, received_at timestamp, body string")


def test_alert_withdrawn_by_later_click_and_late_events_count(spark):
    job = AlertJob(spark, fresh_job_dir(spark, "withdraw"))
    coupons = [(i, i, {"mid": "dev-a", "uid": f"u{i}", "eventId": "coupon", "itemId": 5}) for i in (1, 2, 3)]
    job.process(_logs(spark, coupons), 0)
    assert job.table().count() == 6
    # A click that arrives later, inside every one of those windows, withdraws them all.
    job.process(_logs(spark, [(10, 4, {"mid": "dev-a", "uid": "u9", "eventId": "clickItem", "itemId": 5})]), 1)
    assert job.table().count() == 0
    # Late coupon claims on another device still make alerts when they arrive.
    late = [(20 + i, 100 + i, {"mid": "dev-b", "uid": f"v{i}", "eventId": "coupon", "itemId": 7}) for i in (1, 2, 3)]
    job.process(_logs(spark, late), 2)
    assert {r.mid for r in job.table().collect()} == {"dev-b"}


def test_hourly_updates_end_at_the_counts(spark, sf001):
    folder, files = _split(sf001, "app_logs", "log_offset", 3)
    _release(folder, files)
    job = FirstLaunchJob(spark, fresh_job_dir(spark, "updates"))
    job.run_available(app_log_stream(spark, folder, max_files_per_trigger=1))
    latest = job.updates.resolve(["log_date", "log_hour"], ["batch_id"]).select("log_date", "log_hour", "dau")
    same(latest.where("dau > 0"), job.hourly_counts())


def test_revenue_updates_end_at_the_sums(spark, sf0001):
    job = OrderJob(spark, fresh_job_dir(spark, "revenue-updates"))
    changes = spark.read.parquet(f"{sf0001}/change_log.parquet")
    job.process(changes.where("pmod(xxhash64(entry_id), 2) = 1"), 0)
    job.process(changes.where("pmod(xxhash64(entry_id), 2) = 0"), 1)
    latest = job.updates.resolve(["create_date", "create_hour"], ["batch_id"])
    same(latest.where("orders > 0").select("create_date", "create_hour", "orders", "order_amount"), job.hourly_revenue())


def test_compacted_store_equals_resolved_view(spark, sf001):
    job = FirstLaunchJob(spark, fresh_job_dir(spark, "compact"))
    logs = spark.read.parquet(f"{sf001}/app_logs.parquet")
    job.process(logs.where("pmod(xxhash64(log_offset), 2) = 1"), 0)
    job.process(logs.where("pmod(xxhash64(log_offset), 2) = 0"), 1)
    target = f"{job.root}/first_launches_compacted"
    job.firsts.compact(["mid", "log_date"], ["log_offset"], target, latest=False)
    compacted = spark.read.parquet(target).select(*job.table().columns)
    same(compacted.withColumn("log_date", F.col("log_date").cast("string")), job.table())
