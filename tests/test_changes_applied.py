"""The order table and daily statuses from inserts, updates and deletes, and the dashboard's live totals."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoppulse.plans import activity_sql, jobs, orders, orders_sql, reports_sql
from shoppulse.session import fresh_job_dir
from shoppulse.streaming.dashboard_jobs import DashboardJob, differences
from shoppulse.streaming.mirror_jobs import OrderMirrorJob
from shoppulse.streaming.range_jobs import DeviceSketchJob
from shoppulse.streaming.sources import app_log_stream, change_log_stream
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.test_streaming import _release, _split


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (jobs.mirror_orders, orders_sql.MIRROR_ORDERS_SQL),
    (orders.order_status_by_day, orders_sql.ORDER_STATUS_BY_DAY_SQL),
    (jobs.live_dashboard_totals, reports_sql.LIVE_DASHBOARD_TOTALS_SQL)], ids=["mirror", "status", "dashboard"])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


NOON = dt.datetime(2026, 5, 18, 12, tzinfo=dt.timezone.utc)


def _entries(spark, rows):
    """change_log rows of invented orders: (entry id, event type, images)."""
    data = [(e, "mall_live", "order_info", "ROWDATA", kind, NOON, [json.dumps(i) for i in images]) for e, kind, images in rows]
    return spark.createDataFrame(data, "entry_id long, database_name string, table_name string, entry_type string, "
                                       "event_type string, commit_ts timestamp, rows array<string>")


def _order(number, status="1001", amount="10.00", day="2026-05-18"):
    return {"id": number, "order_status": status, "total_amount": amount, "consignee": "Testname", "create_time": f"{day} 12:00:00"}


CHANGES = [
    (10, "INSERT", [_order("1"), _order("2"), _order("3"), {"consignee": "no id"}, _order("")]),
    (11, "UPDATE", [_order("1", "1002"), _order("1", "1003")]),
    (12, "DELETE", [_order("2"), _order("3")]),
    (13, "INSERT", [_order("3", "1001", "7.50")]),
    (14, "UPDATE", [_order("4", "1005")]),
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 0, 4, 1, 3, 0, 2]])
def test_changes_apply_by_entry_not_by_arrival(spark, order):
    job = OrderMirrorJob(spark, fresh_job_dir(spark, "mirror"))
    for batch, i in enumerate(order):
        job.process(_entries(spark, [CHANGES[i]]), batch)
    got = {(r.id, r.order_status, r.total_amount, r.entry_id, r.consignee) for r in job.table().collect()}
    assert got == {("1", "1003", "10.00", 11, "T**"), ("3", "1001", "7.50", 13, "T**"), ("4", "1005", "10.00", 14, "T**")}
    assert job.rejects().count() == 2
    target = f"{job.root}/compacted"
    job.compact(target)
    assert spark.read.parquet(target).count() == 4  # with the marker of the deleted order


def test_status_of_deleted_and_returned_orders(spark, tmp_path):
    _entries(spark, CHANGES[::-1]).write.parquet(f"{tmp_path}/change_log.parquet")
    got = {tuple(r) for r in orders.order_status_by_day(spark, str(tmp_path)).select(
        "order_status", "orders", F.col("order_amount").cast("double"), "deleted").collect()}
    # Order 4 was never inserted, so it doesn't count; the one with an empty id does, as in the revenue.
    assert got == {("1003", 1, 10.0, 0), ("1001", 3, 27.5, 1)}


def test_mirror_and_dashboard_resume_after_a_stop(spark, sf001):
    changes, change_files = _split(sf001, "change_log", "commit_ts", 4)
    logs, log_files = _split(sf001, "app_logs", "received_at", 4)
    mirror, dashboard = fresh_job_dir(spark, "mirror"), fresh_job_dir(spark, "dashboard")
    for part in (slice(0, 2), slice(2, 4)):
        _release(changes, change_files[part])
        _release(logs, log_files[part])
        OrderMirrorJob(spark, mirror).run_available(change_log_stream(spark, changes, 1))
        DashboardJob(spark, dashboard).run_available(app_log_stream(spark, logs, 1), change_log_stream(spark, changes, 1))
    assert_same(OrderMirrorJob(spark, mirror).table(), duck(sf001), orders_sql.MIRROR_ORDERS_SQL)
    assert_same(DashboardJob(spark, dashboard).totals(), duck(sf001), reports_sql.LIVE_DASHBOARD_TOTALS_SQL)


def test_late_launch_and_new_amount_correct_what_was_emitted(spark, tmp_path):
    # Invented launches of one device and two images of one order, in two deliveries.
    log = lambda offset, day: (offset, "ingest-01", NOON.replace(day=day), json.dumps({"logType": "startup", "mid": "dev-a"}))
    job, root = None, fresh_job_dir(spark, "dashboard")
    seen = []
    for number, (day, change) in enumerate([(18, (10, "INSERT", [_order("1")])), (16, (20, "INSERT", [_order("1", amount="4.00", day="2026-05-17")]))]):
        spark.createDataFrame([log(number, day)], "log_offset long, collector string, received_at timestamp, body string").write.parquet(f"{tmp_path}/app_logs-{number}.parquet")
        _entries(spark, [change]).write.parquet(f"{tmp_path}/change_log-{number}.parquet")
        job = DashboardJob(spark, root)
        job.run_available(app_log_stream(spark, str(tmp_path)), change_log_stream(spark, str(tmp_path)))
        seen.append({r.day[-2:]: (r.dau, r.new_mid, r.orders, float(r.order_amount)) for r in job.totals().collect()})
    assert seen == [{"18": (1, 1, 1, 10.0)}, {"16": (1, 1, 0, 0.0), "17": (0, 0, 1, 4.0), "18": (1, 0, 0, 0.0)}]


class _State:
    """Keeps what a call stores for the next one."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_takes_many_devices_or_orders():
    # Invented devices and orders; the amounts have more digits than a float keeps.
    def call(kind, state, rows):
        chunks = (pd.DataFrame([r], columns=["key", "day", "entry_id", "row_no", "cents"]) for r in rows)
        return {tuple(r) for out in differences((kind, 7), chunks, state) for r in out.itertuples(index=False)}

    devices, placed, big = _State(), _State(), 9_007_199_254_740_993
    assert call("device", devices, [("a", "18", 0, 0, 0), ("b", "18", 0, 0, 0), ("a", "19", 0, 0, 0), ("a", "18", 0, 0, 0)]) == {
        ("18", 2, 2, 0, 0), ("19", 1, 0, 0, 0)}
    assert call("device", devices, [("b", "17", 0, 0, 0), ("a", "19", 0, 0, 0)]) == {("17", 1, 1, 0, 0), ("18", 0, -1, 0, 0)}
    assert call("order", placed, [("1", "18", 5, 1, big), ("1", "17", 5, 0, 1), ("2", "18", 6, 0, 2), ("3", None, 7, 0, 0)]) == {("18", 0, 0, 2, big + 2)}
    assert call("order", placed, [("1", None, 8, 0, 0), ("2", "19", 4, 0, 9)]) == {("18", 0, 0, -1, -big)}


def test_rolling_devices_within_five_percent(spark, sf001):
    folder, files = _split(sf001, "app_logs", "log_offset", 3)
    _release(folder, files)
    job = DeviceSketchJob(spark, fresh_job_dir(spark, "sketches"))
    job.run_available(app_log_stream(spark, folder, 1))
    got = {r.log_date: (r.active_7_days, r.active_30_days) for r in job.active_devices().collect()}
    want = {d: (a, b) for d, a, b in duck_rows(duck(sf001), activity_sql.EXACT_ROLLING_DEVICES_SQL,
                                               ["log_date", "active_7_days", "active_30_days"])}
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * w for day in want for g, w in zip(got[day], want[day]))
    assert spark_rows(jobs.rolling_active_devices(spark, sf001)) == spark_rows(job.active_devices())
