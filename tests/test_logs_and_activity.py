"""Intake-log and active-device queries against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from shoppulse.plans import activity, activity_sql, logs, logs_sql
from tests.compare import assert_same, duck, spark_rows, duck_rows

CASES = [
    (logs.dedupe_log_redelivery, logs_sql.DEDUPE_LOG_REDELIVERY_SQL, ()),
    (logs.decode_launch_logs, logs_sql.DECODE_LAUNCH_LOGS_SQL, ()),
    (logs.decode_event_logs, logs_sql.DECODE_EVENT_LOGS_SQL, ()),
    (logs.log_rejects, logs_sql.LOG_REJECTS_SQL, ()),
    (logs.route_logs, logs_sql.ROUTE_LOGS_SQL, ()),
    (logs.route_logs_by_field, logs_sql.ROUTE_LOGS_BY_FIELD_SQL, ()),
    (logs.log_quality_by_day, logs_sql.LOG_QUALITY_BY_DAY_SQL, ()),
    (logs.late_launch_arrivals, logs_sql.LATE_LAUNCH_ARRIVALS_SQL, ()),
    (activity.first_launches, activity_sql.FIRST_LAUNCHES_SQL, ()),
    (activity.dau_total, activity_sql.DAU_TOTAL_SQL, ()),
    (activity.dau_hourly, activity_sql.DAU_HOURLY_SQL, ()),
    (activity.dau_by_day, activity_sql.DAU_BY_DAY_SQL, ()),
    (activity.hourly_dau_all_days, activity_sql.HOURLY_DAU_ALL_DAYS_SQL, ()),
    (activity.new_devices, activity_sql.NEW_DEVICES_SQL, ()),
    (activity.new_devices_by_day, activity_sql.NEW_DEVICES_BY_DAY_SQL, ()),
    (activity.dau_by_segment, activity_sql.DAU_BY_SEGMENT_SQL, ()),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql, json_cols):
    data_dir = request.getfixturevalue(data)
    assert_same(query(spark, data_dir), duck(data_dir), sql, json_cols)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stamp_logs(spark, request, data):
    """Stamped values equal the body object with ts replaced (compared as JSON)."""
    import json
    data_dir = request.getfixturevalue(data)
    con = duck(data_dir)
    got = {r.log_offset: json.loads(r.value) for r in logs.stamp_logs(spark, data_dir).collect()}
    want = {}
    for off, body, ts in con.execute(
            "SELECT log_offset, any_value(body), epoch_ms(any_value(received_at)) FROM app_logs GROUP BY 1").fetchall():
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if isinstance(obj, dict):
            obj["ts"] = ts
            want[off] = obj
    assert got.keys() == want.keys()
    bad = [k for k in want if json.dumps(got[k], sort_keys=True) != json.dumps(want[k], sort_keys=True)]
    assert not bad, bad[:3]


@pytest.mark.parametrize("query,exact_sql,est,exact", [
    (activity.approx_dau_by_day, activity_sql.EXACT_DAU_BY_DAY_SQL, "dau_estimate", "dau"),
    (activity.approx_hourly_dau, activity_sql.EXACT_HOURLY_DEVICES_SQL, "devices_estimate", "devices"),
])
def test_approx_within_five_percent(spark, sf001, query, exact_sql, est, exact):
    df = query(spark, sf001)
    keys = [c for c in df.columns if c != est]
    got = {tuple(r[k] for k in keys): r[est] for r in df.collect()}
    res = duck(sf001).execute(exact_sql).fetchall()
    want = {tuple(r[:-1]): r[-1] for r in res}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)
