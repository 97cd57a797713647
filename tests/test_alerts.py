"""Coupon-abuse windows: the pane-pruned plan against the direct SQL form, and
hand-written boundary cases."""

from __future__ import annotations

import pytest

from shoppulse.operators import alerts as A
from shoppulse.plans import alerts, alerts_sql
from tests.compare import assert_same, duck

CASES = [
    (alerts.coupon_alert_windows, alerts_sql.COUPON_ALERT_WINDOWS_SQL),
    (alerts.coupon_alert_windows_literal, alerts_sql.COUPON_ALERT_WINDOWS_LITERAL_SQL),
    (alerts.alerts_per_minute, alerts_sql.ALERTS_PER_MINUTE_SQL),
    (alerts.device_window_summary, alerts_sql.DEVICE_WINDOW_SUMMARY_SQL),
    (alerts.alert_devices_by_day, alerts_sql.ALERT_DEVICES_BY_DAY_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


T0 = 1_705_312_800_000  # a minute boundary


def _events(spark, rows):
    # (mid, uid, event_id, seconds after T0); invented devices and accounts.
    data = [(i, m, u, e, "7", T0 + int(round(s * 1000))) for i, (m, u, e, s) in enumerate(rows)]
    return spark.createDataFrame(data, "log_offset long, mid string, uid string, event_id string, item_id string, ts long")


def _count(df):
    return df.count()


@pytest.mark.parametrize("rows,veto_on,veto_off", [
    ([("A", "u1", "coupon", 1), ("A", "u2", "coupon", 2), ("A", "u3", "coupon", 3)], (50, 6), (50, 6)),
    ([("B", "u1", "coupon", 1), ("B", "u1", "coupon", 2), ("B", "u2", "coupon", 3)], (0, 0), (0, 0)),
    ([("C", "u1", "coupon", 1), ("C", "u2", "coupon", 2), ("C", "u3", "coupon", 3), ("C", "u9", "clickItem", 4)], (0, 0), (50, 6)),
    ([("D", "u1", "coupon", 0), ("D", "u2", "coupon", 150), ("D", "u3", "coupon", 299.999)], (1, 1), (1, 1)),
    ([("E", "u1", "coupon", 0), ("E", "u2", "coupon", 150), ("E", "u3", "coupon", 300)], (0, 0), (0, 0)),
    ([("F", "u1", "coupon", 1), ("F", "u2", "coupon", 2), ("F", "u3", "coupon", 3), ("F", "u9", "clickItem", 30)], (5, 1), (50, 6)),
    ([("G", "u1", "coupon", 1), ("G", "", "coupon", 2), ("G", None, "coupon", 3), ("G", "u2", "coupon", 4)], (0, 0), (0, 0)),
])
def test_boundaries(spark, rows, veto_on, veto_off):
    ev = _events(spark, rows)
    for veto, (n_windows, n_minutes) in ((A.VETO_EVENT, veto_on), (A.LITERAL_VETO_EVENT, veto_off)):
        w = A.alert_windows(ev, veto)
        assert w.count() == n_windows
        assert A.alerts_per_minute(w).count() == n_minutes


def test_summary_orders_events_and_collapses_copies(spark):
    rows = [("H", "u1", "coupon", 5), ("H", "u2", "addCart", 1), ("H", "u1", "coupon", 5), ("H", None, None, 2)]
    ev = _events(spark, rows)
    # the third row is a redelivered copy of the first
    ev = ev.union(ev.where("log_offset = 0"))
    s = A.device_window_summary(ev).orderBy("window_start").collect()
    assert len(s) == 50
    first = s[-1]
    assert first.events == ["addCart", "coupon", "coupon"]
    assert first.uids == ["u1"] and first.item_ids == ["7"] and first.clicked is False


def test_flag_abuse_equals_alert_windows(spark, sf001):
    ev = alerts.events(spark, sf001)
    flagged = A.flag_abuse(A.device_window_summary(ev))
    want = A.alert_windows(ev)
    assert flagged.count() > 0
    assert flagged.exceptAll(want).count() == 0 and want.exceptAll(flagged).count() == 0
