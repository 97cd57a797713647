"""Sale details and sale search against independent DuckDB SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoppulse.functions.tokens import matches_all, matches_any, tokens
from shoppulse.operators import sales as S
from shoppulse.plans import jobs, sales, sales_sql
from tests.compare import assert_same, duck

CASES = [
    (sales.sku_category_paths, sales_sql.CATEGORY_PATHS_SQL),
    (sales.build_sale_details, sales_sql.SALE_DETAILS_SQL),
    (sales.sale_keyword_match, sales_sql.SALE_KEYWORD_MATCH_SQL),
    (sales.sale_keyword_match_any, sales_sql.SALE_KEYWORD_MATCH_ANY_SQL),
    (sales.sale_hit_count, sales_sql.SALE_HIT_COUNT_SQL),
    (sales.sale_gender_facet, sales_sql.SALE_GENDER_FACET_SQL),
    (sales.sale_age_facet, sales_sql.SALE_AGE_FACET_SQL),
    (sales.sale_age_bands, sales_sql.SALE_AGE_BANDS_SQL),
    (sales.sale_facet_share, sales_sql.SALE_FACET_SHARE_SQL),
    (sales.sale_page, sales_sql.SALE_PAGE_SQL),
    (sales.sale_search, sales_sql.SALE_SEARCH_SQL),
    (jobs.search_stored_sales, sales_sql.STORED_SALES_SEARCH_SQL),
]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    # At small scale the second page of hits may be empty, which is still a valid answer.
    assert_same(query(spark, data_dir), duck(data_dir), sql, allow_empty=query is sales.sale_page)


def test_keyword_rules(spark):
    # Product names below are invented for the test.
    names = ["小米Play 手机 4GB", "Red widget", "hundred bolt", None, "RED phone", "小麦 电饭煲"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    def hits(kw, any_token=False):
        cond = matches_any(F.col("name"), kw) if any_token else matches_all(F.col("name"), kw)
        return [r.name for r in df.where(cond).collect()]
    assert hits("手机小米") == ["小米Play 手机 4GB"]
    assert hits("red") == ["Red widget", "RED phone"]
    assert hits("") == names
    assert hits("小麦手机") == []
    assert hits("red phone", any_token=True) == ["Red widget", "RED phone"]
    toks = df.select(tokens(F.col("name")).alias("t")).collect()[0].t
    assert toks == ["小", "米", "play", "手", "机", "4gb"]


def test_whole_years(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2025, 2, 28), 24), (dt.date(2000, 5, 18), dt.date(2026, 5, 18), 26),
            (dt.date(2000, 5, 19), dt.date(2026, 5, 18), 25), (dt.date(2030, 6, 1), dt.date(2026, 5, 18), -5)]
    df = spark.createDataFrame(rows, "b date, d date, want int")
    got = df.select(S.whole_years(F.col("b"), F.col("d")).alias("y"), "want").collect()
    assert all(r.y == r.want for r in got)


def test_bands_paging_and_summary(spark):
    # Invented sale rows: four ages on the report day.
    rows = [(str(i), str(100 + i), "1", "9", g, a, "red widget", "2026-05-18")
            for i, (g, a) in enumerate([("F", 19), ("M", 20), ("f", 29), (None, 30), ("M", None)])]
    df = spark.createDataFrame(rows, "line_id string, order_id string, user_id string, sku_id string, "
                                     "user_gender string, user_age int, sku_name string, dt string") \
        .withColumn("order_amount", F.lit(1).cast("decimal(20,2)"))
    found = S.hits(df, "2026-05-18", "red")
    assert [tuple(r) for r in S.age_bands(found).collect()] == [("20岁以下", 1), ("20岁到30岁", 2), ("30岁及以上", 1)]
    none = S.hits(df, "2026-05-18", "nothing")
    assert [r.n for r in S.age_bands(none).collect()] == [0, 0, 0]
    assert S.hit_count(none).collect()[0].total == 0
    assert S.page(found, 3, 2).collect()[0].row_no == 5
    assert S.page(found, 4, 2).count() == 0
    got = {(r.section, r.code): r.value for r in S.search_response(found, 9, 10).collect()}
    assert got == {("total", "total"): 5, ("用户性别占比", "F"): 1, ("用户性别占比", "f"): 1, ("用户性别占比", "M"): 2,
                   ("用户年龄占比", "20岁以下"): 1, ("用户年龄占比", "20岁到30岁"): 2, ("用户年龄占比", "30岁及以上"): 1}
    second = [(r.code, r.value, r.order_id) for r in S.search_response(found, 2, 2).where("section = 'detail'").collect()]
    assert second == [("2", 3, "102"), ("3", 4, "103")]
    assert sorted(r.value for r in S.search_response(none).collect()) == [0, 0, 0, 0]
    with pytest.raises(ValueError):
        S.page(found, 0, 10)
    shares = {(r.facet, r.name): r.share for r in S.facet_share(S.gender_facet(found), S.age_bands(found)).collect()}
    assert abs(sum(v for (f, _), v in shares.items() if f == "gender") - 100) < 1e-9
    empty = S.facet_share(S.gender_facet(none), S.age_bands(none)).collect()
    assert all(r.share is None for r in empty)


def test_deep_pages_equal_the_whole_order(spark):
    # Invented hits: gaps between order ids, one order with many lines, one without a number.
    ids = [str(i * i * 1000) for i in range(20)] + ["77"] * 12 + ["none"]
    rows = [(str(i), o, "1", "9", "red widget") for i, o in enumerate(ids)]
    df = (spark.createDataFrame(rows, "line_id string, order_id string, user_id string, sku_id string, sku_name string")
          .withColumn("order_amount", F.lit(1).cast("decimal(20,2)")))
    want = [l for l, *_ in sorted(rows, key=lambda r: (-1 if r[1] == "none" else int(r[1]), int(r[0])))]
    got = []
    for number in range(1, 7):
        found = S.page(df, number, 7, top_rows=3).collect()
        assert [r.row_no for r in found] == list(range(len(got) + 1, len(got) + len(found) + 1))
        got += [r.line_id for r in found]
    assert got == want
