"""Visits, attributed orders, profiles, order checks and baskets against SQL and direct versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoppulse.operators.timelines import last_known, sessions
from shoppulse.plans import journeys, journeys_sql, orders, orders_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (journeys.build_sessions, journeys_sql.SESSIONS_SQL),
    (journeys.attribute_orders, journeys_sql.ATTRIBUTED_ORDERS_SQL),
    (journeys.build_account_profiles, journeys_sql.ACCOUNT_PROFILES_SQL),
    (orders.reconcile_orders, orders_sql.RECONCILED_ORDERS_SQL),
    (orders.products_bought_together, orders_sql.PRODUCTS_TOGETHER_SQL)],
    ids=["sessions", "attributed", "profiles", "reconciled", "together"])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("before", [False, True])
def test_last_known_over_many_hours(spark, before):
    draw = random.Random(4)
    rows = [(draw.choice("aab"), draw.randrange(40 * 3_600_000), i, draw.random() < 0.1) for i in range(600)]
    frame = spark.createDataFrame(rows, "k string, ts long, n long, known boolean")
    got = last_known(frame, "k", ["ts", "n"], F.when(F.col("known"), F.struct("ts", "n")), "last", before)
    for r in got.collect():
        earlier = [(t, n) for k, t, n, known in rows if known and k == r.k and ((t, n) < (r.ts, r.n) or (not before and n == r.n))]
        assert (tuple(r["last"]) if r["last"] else None) == max(earlier, default=None)
    assert got.count() == len(rows)


def test_visits_pass_hours_and_midnight(spark):
    # Made-up logs of one device: a launch, events up to the longest pause apart over midnight, then a longer pause.
    start, pause = 86_400_000 - 2_000_000, 1_800_000
    times = [start, start + pause, start + 2 * pause, start + 3 * pause + 1]
    rows = [(i, "d", "u" if i else None, t, i == 0, "web" if i == 0 else None, f"p{i}" if i else None) for i, t in enumerate(times)]
    schema = "log_offset long, mid string, uid string, ts long, launched boolean, channel string, page_id string"
    got = sessions(spark.createDataFrame(rows, schema)).orderBy("first_offset").collect()
    assert [(r.first_offset, r.session_date, r.duration_ms, r.launched, r.channel, r.accounts, r.events, r.pages) for r in got] == [
        (0, "1970-01-01", 2 * pause, True, "web", 1, 2, ["p1", "p2"]), (3, "1970-01-02", 0, False, None, 1, 1, ["p3"])]
    assert sessions(spark.createDataFrame([], schema)).count() == 0
