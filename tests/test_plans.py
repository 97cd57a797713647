"""Plan checks: no query evaluates Python code, filters reach the scans, and
reads of one day of a stored table prune the other days' folders."""

from __future__ import annotations

import inspect

import pytest

from shoppulse.plans import activity, alerts, jobs, logs, orders, reports, sales
from shoppulse.plans.params import REPORT_DAY
from shoppulse.session import fresh_job_dir

BATCH_QUERIES = [fn for mod in (activity, alerts, logs, orders, reports, sales)
                 for name, fn in inspect.getmembers(mod, inspect.isfunction)
                 if fn.__module__ == mod.__name__ and not name.startswith("_")
                 and name not in ("app_logs", "change_log", "launches", "events", "sale_details")]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_no_python_in_plans(spark, sf0001, capsys, query):
    text = plan_text(query(spark, sf0001), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_change_filters_reach_the_scan(spark, sf0001, capsys):
    text = plan_text(orders.decode_orders(spark, sf0001), capsys)
    assert "EqualTo(table_name,order_info)" in text and "EqualTo(event_type,INSERT)" in text


def test_day_reads_prune_folders(spark, sf0001, capsys):
    from shoppulse.streaming.activity_jobs import FirstLaunchJob
    from shoppulse.streaming.sources import app_log_stream
    job = FirstLaunchJob(spark, fresh_job_dir(spark, "plan-day"))
    job.run_available(app_log_stream(spark, sf0001))
    text = plan_text(job.table_on(REPORT_DAY), capsys)
    assert f"PartitionFilters: [isnotnull(log_date" in text and REPORT_DAY in text


def test_one_day_search_reads_one_folder(spark, sf0001, capsys):
    text = plan_text(jobs.search_stored_sales(spark, sf0001, day=REPORT_DAY), capsys)
    assert "PartitionFilters: [isnotnull(dt" in text and REPORT_DAY in text


def test_alert_windows_read_the_log_once(spark, sf0001, capsys):
    text = plan_text(alerts.coupon_alert_windows(spark, sf0001), capsys)
    assert text.count("Location: ") == 1
