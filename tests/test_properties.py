"""Property tests: the sliding-window plan against a brute-force rendering of
the window rule on random event sets, and paging against the full hit list."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoppulse.operators import alerts as A
from shoppulse.operators import sales as S
from shoppulse.plans import sales

SLIDE, WINDOW = A.SLIDE_MS, A.WINDOW_MS
N = WINDOW // SLIDE


def brute_force(rows, veto):
    """Every window with an event, computed directly from the rule."""
    out = {}
    for off, mid, uid, eid, item, ts in rows:
        first = ts // SLIDE - N + 1
        for k in range(first, first + N):
            out.setdefault((mid, k), []).append((ts, off, mid, uid, eid, item))
    result = {}
    for (mid, k), evs in out.items():
        coupons = [e for e in evs if e[4] == "coupon"]
        uids = sorted({e[3] for e in coupons if e[3]})
        items = sorted({e[5] for e in coupons if e[5] is not None})
        events = [e[4] for e in sorted(evs) if e[4] is not None]
        clicked = any(e[4] == veto for e in evs)
        result[(mid, k * SLIDE)] = (uids, items, events, clicked)
    return result


# Events of two invented devices over about twenty minutes.
event = st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["u1", "u2", "u3", "u4", "", None]),
                  st.sampled_from(["coupon", "coupon", "coupon", "clickItem", "addCart", None]),
                  st.sampled_from(["5", "6", None]), st.integers(0, 1_200_000))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25))
def test_windows_match_brute_force(spark, events):
    base = 1_705_312_800_000
    rows = [(i, m, u, e, it, base + t) for i, (m, u, e, it, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "log_offset long, mid string, uid string, event_id string, item_id string, ts long")
    want = brute_force(rows, A.VETO_EVENT)
    # A block of one window's width puts block edges and halos inside the data.
    got = {(r.mid, int(r.window_start.timestamp() * 1000)): (r.uids, r.item_ids, r.events, r.clicked)
           for r in A.device_window_summary(df, block=N).collect()}
    assert got == want
    alerting = {k for k, (u, _, _, c) in want.items() if len(u) >= 3 and not c}
    got_alerts = {(r.mid, int(r.window_start.timestamp() * 1000)) for r in A.alert_windows(df, block=N).collect()}
    assert got_alerts == alerting


def test_pages_partition_the_hits(spark, sf001):
    from shoppulse.plans.params import REPORT_DAY
    found = S.hits(sales.sale_details(spark, sf001), REPORT_DAY, "")
    total = found.count()
    assert total > 20
    size, seen = 7, []
    for p in range(1, total // size + 2):
        rows = S.page(found, p, size).collect()
        assert [r.row_no for r in rows] == list(range((p - 1) * size + 1, (p - 1) * size + 1 + len(rows)))
        seen += [r.line_id for r in rows]
    assert len(seen) == total == len(set(seen))
    assert set(seen) == {r.line_id for r in found.select("line_id").collect()}


def test_hours_add_up_to_the_day(spark, odd):
    from pyspark.sql import functions as F
    from shoppulse.plans import activity
    hourly = activity.hourly_dau_all_days(spark, odd).groupBy("log_date").agg(F.sum("dau").alias("dau"))
    days = activity.dau_by_day(spark, odd)
    got = {r.log_date: r.dau for r in hourly.collect()}
    want = {r.log_date: r.dau for r in days.collect()}
    assert got == want and len(want) > 0


def test_dedupe_is_idempotent(spark, odd):
    from shoppulse.operators import changes, intake
    logs = spark.read.parquet(f"{odd}/app_logs.parquet")
    once = intake.unique_logs(logs)
    twice = intake.unique_logs(once)
    assert once.count() < logs.count()
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    entries = spark.read.parquet(f"{odd}/change_log.parquet")
    first = changes.unique_entries(entries)
    again = changes.unique_entries(first)
    assert first.count() < entries.count()
    assert sorted(r.entry_id for r in again.collect()) == sorted(r.entry_id for r in first.collect())
