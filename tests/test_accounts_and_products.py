"""Rings of devices, the product funnel, retention and the launch topic against direct versions."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoppulse.operators.funnel import product_funnel
from shoppulse.operators.rings import account_rings
from shoppulse.plans import activity, activity_sql, alerts, alerts_sql, sales, sales_sql
from shoppulse.session import fresh_job_dir
from shoppulse.streaming.topic_jobs import LaunchTopicJob
from tests.compare import assert_same, duck


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (activity.device_retention, activity_sql.DEVICE_RETENTION_SQL),
    (sales.product_funnel, sales_sql.PRODUCT_FUNNEL_SQL),
    (alerts.coupon_farm_rings, alerts_sql.COUPON_FARM_RINGS_SQL)], ids=["retention", "funnel", "rings"])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def _rings(sets):
    ring = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a != b and len(sets[a] & sets[b]) >= 3 and ring[a] > ring[b]:
                    ring[a], changed = ring[b], True
    return ring


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rings_equal_a_comparison_of_all_pairs(spark, seed):
    # Invented devices.  Account u0 is on all of them, u1 and u2 on most; some devices have equal accounts.
    draw = random.Random(seed)
    sets = {}
    for i in range(60):
        group = draw.randrange(12)
        own = {f"u{10 * group + j}" for j in draw.sample(range(3, 10), 3)}
        sets[f"dev-{i:02d}"] = {"u0"} | own | set(draw.sample(["u1", "u2"], draw.randrange(3)))
    sets["dev-90"], sets["dev-91"], sets["dev-92"] = {"u0", "u1"}, {"u0", "u1"}, {"u0"}
    rows = [(d, u) for d, s in sets.items() for u in s]
    got = {r.mid: r.ring for r in account_rings(spark.createDataFrame(rows, "mid string, uid string")).collect()}
    assert got == _rings(sets)


def test_funnel_takes_steps_in_order(spark):
    # Invented events: ties, carts before the click, several carts, null and empty accounts.
    draw = random.Random(5)
    day = 86_400_000
    events = [(draw.choice("pq"), draw.choice(["a", "b", "c", "d", "", None]), draw.choice(["clickItem", "addCart", "addFavor"]),
               day * draw.randrange(20, 26) + draw.choice([0, 1])) for _ in range(80)]
    orders = [(str(i), draw.choice(["a", "b", "c", "d", None]), f"1970-01-{draw.randrange(20, 28)}") for i in range(25)]
    lines = [(draw.choice([*"pq", None]), str(draw.randrange(30))) for _ in range(40)]
    got = product_funnel(spark.createDataFrame(events, "item_id string, uid string, event_id string, ts long"),
                         spark.createDataFrame(lines, "sku_id string, order_id string"),
                         spark.createDataFrame(orders, "id string, user_id string, create_date string"))
    want = defaultdict(lambda: [0, 0, 0])
    for item in "pq":
        for uid in "abcd":
            clicks = [t for i, u, e, t in events if (i, u, e) == (item, uid, "clickItem")]
            if clicks:
                want[item][0] += 1
                carts = [t for i, u, e, t in events if (i, u, e) == (item, uid, "addCart") and t >= min(clicks)]
                if carts:
                    want[item][1] += 1
                    since = f"1970-01-{min(carts) // day + 1:02d}"
                    bought = {o for s, o in lines if s == item}
                    want[item][2] += any(o in bought and u == uid and d >= since for o, u, d in orders)
    assert {r.item_id: [r.clicked, r.added, r.ordered] for r in got.collect()} == dict(want)


def test_topic_records_in_any_order(spark):
    # Invented records of one device: a later offset has the earlier time; two share a time.
    record = lambda partition, offset, ts, **more: ("startup", partition, offset, bytearray(json.dumps({"mid": "dev-a", "ts": ts, **more}).encode()))
    base = 1_779_100_000_000
    records = [record(0, 5, base + 9), record(2, 90, base + 1, os="ios"), record(1, 70, base + 1, os="android"), record(1, 71, base + 1),
               record(3, 1, base + 86_400_000), ("event", 0, 1, bytearray(b"{}")), ("startup", 0, 2, bytearray(b'{"mid": "dev')),
               ("startup", 0, 3, bytearray(b'{"mid": "", "ts": 1}')), ("startup", 0, 4, None)]
    want = None
    for order in (records, records[::-1]):
        job = LaunchTopicJob(spark, fresh_job_dir(spark, "topic"))
        for batch, part in enumerate([order[:4], order[4:], order[:4]]):  # the last is delivered again
            job.process(spark.createDataFrame(part, "topic string, partition int, offset long, value binary"), batch)
        got = sorted((r.log_date, r.topic_partition, r.topic_offset, r.os) for r in job.table().collect())
        assert [g[1:] for g in got] == [(1, 70, "android"), (3, 1, None)]
        assert job.rejects().count() == 3
        want = want or got
        assert got == want
