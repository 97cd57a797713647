"""Change-log and order queries against independent DuckDB SQL, plus mask cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoppulse.functions.masks import mask_name, mask_phone
from shoppulse.plans import orders, orders_sql
from tests.compare import assert_same, duck

CASES = [
    (orders.dedupe_change_redelivery, orders_sql.DEDUPE_CHANGE_REDELIVERY_SQL, ()),
    (orders.filter_order_changes, orders_sql.FILTER_ORDER_CHANGES_SQL, ()),
    (orders.flatten_change_rows, orders_sql.FLATTEN_CHANGE_ROWS_SQL, ("value",)),
    (orders.route_order_changes, orders_sql.ROUTE_ORDER_CHANGES_SQL, ("value",)),
    (orders.decode_orders, orders_sql.DECODE_ORDERS_SQL, ()),
    (orders.decode_order_lines, orders_sql.DECODE_ORDER_LINES_SQL, ()),
    (orders.order_rejects, orders_sql.ORDER_REJECTS_SQL, ()),
    (orders.mask_order_contacts, orders_sql.MASK_ORDER_CONTACTS_SQL, ()),
    (orders.orphan_order_lines, orders_sql.ORPHAN_ORDER_LINES_SQL, ()),
    (orders.orders_without_lines, orders_sql.ORDERS_WITHOUT_LINES_SQL, ()),
    (orders.revenue_total, orders_sql.REVENUE_TOTAL_SQL, ()),
    (orders.revenue_hourly, orders_sql.REVENUE_HOURLY_SQL, ()),
    (orders.revenue_by_day, orders_sql.REVENUE_BY_DAY_SQL, ()),
    (orders.revenue_hourly_all_days, orders_sql.REVENUE_HOURLY_ALL_DAYS_SQL, ()),
    (orders.province_sales, orders_sql.PROVINCE_SALES_SQL, ()),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql, json_cols):
    data_dir = request.getfixturevalue(data)
    assert_same(query(spark, data_dir), duck(data_dir), sql, json_cols)


def test_masks(spark):
    # Names and phone numbers below are made up for the test.
    df = spark.createDataFrame(
        [("张三", "13812345678"), ("A", "+8613812345678"), ("", "138-1234-5678"),
         (None, "13812345678,13987654321"), (" 李", None)], "name string, tel string")
    got = [tuple(r) for r in df.select(mask_name(F.col("name")), mask_phone(F.col("tel"))).collect()]
    assert got == [("张**", "138****5678"), ("A**", "+861****345678"), ("**", "138-1234-5678"),
                   (None, "138****5678,139****4321"), (" **", None)]


def test_empty_day_revenue_is_zero(spark, sf001):
    row = orders.revenue_total(spark, sf001, day="1999-01-01").collect()[0]
    assert row.order_amount == 0 and row.create_date == "1999-01-01"
