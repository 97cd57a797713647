"""Dashboard report queries against independent DuckDB SQL, and empty days."""

from __future__ import annotations

import json

import pytest

from shoppulse.plans import reports, reports_sql
from tests.compare import assert_same, duck

CASES = [
    (reports.daily_totals, reports_sql.DAILY_TOTALS_SQL, ()),
    (reports.dau_hour_comparison, reports_sql.DAU_HOUR_COMPARISON_SQL, ()),
    (reports.revenue_hour_comparison, reports_sql.REVENUE_HOUR_COMPARISON_SQL, ()),
    (reports.hourly_series_json, reports_sql.HOURLY_SERIES_JSON_SQL, ("doc",)),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql, json_cols):
    data_dir = request.getfixturevalue(data)
    assert_same(query(spark, data_dir), duck(data_dir), sql, json_cols)


def test_empty_day(spark, sf001):
    day = "1999-03-01"
    totals = {r.id: r.value for r in reports.daily_totals(spark, sf001, day).collect()}
    assert totals == {"dau": 0, "new_mid": 0, "order_amount": 0}
    rows = reports.dau_hour_comparison(spark, sf001, day).collect()
    assert len(rows) == 24 and all(r.today == 0 and r.yesterday == 0 for r in rows)
    rows = reports.revenue_hour_comparison(spark, sf001, day).collect()
    assert len(rows) == 24 and all(r.today == 0 for r in rows)
    docs = {r.metric: json.loads(r.doc) for r in reports.hourly_series_json(spark, sf001, day).collect()}
    assert docs == {"dau": {"today": {}, "yesterday": {}}, "order_amount": {"today": {}, "yesterday": {}}}


def test_previous_day_crosses_months():
    from shoppulse.functions.logtime import previous_day
    assert previous_day("2024-03-01") == "2024-02-29"
    assert previous_day("2024-01-01") == "2023-12-31"
