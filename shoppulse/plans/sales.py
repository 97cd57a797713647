"""Sale-detail and sale-search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import funnel, intake, orders, sales
from shoppulse.plans.params import ANY_KEYWORD, REPORT_DAY, SEARCH_KEYWORD
from shoppulse.sources import read_table
from shoppulse.sources.intermediate import stored


def sku_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's three-level category path."""
    return sales.category_paths(read_table(spark, data_dir, "sku_info"),
                                read_table(spark, data_dir, "category_tree"))


def sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale details built from the change log and the account and product tables."""
    changes = read_table(spark, data_dir, "change_log", spread=True)
    return sales.sale_details(orders.decode_lines(changes), orders.valid_orders(changes),
                              read_table(spark, data_dir, "user_info"),
                              read_table(spark, data_dir, "sku_info"),
                              read_table(spark, data_dir, "category_tree"))


def build_sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale details, one wide row per line of a valid order."""
    return sale_details(spark, data_dir)


def _hits(spark, data_dir, day, keyword, match_any=False):
    return sales.hits(sale_details(spark, data_dir), day, keyword, match_any)


def sale_keyword_match(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                       keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Hits whose product name holds every keyword token."""
    return _hits(spark, data_dir, day, keyword).select("line_id", "order_id", "sku_name")


def sale_keyword_match_any(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                           keyword: str = ANY_KEYWORD) -> DataFrame:
    """Sale details of the day whose product name shares any token with the keyword."""
    return _hits(spark, data_dir, day, keyword, match_any=True).select("line_id", "order_id", "sku_name")


def sale_hit_count(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                   keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Number of hits regardless of paging."""
    return sales.hit_count(_hits(spark, data_dir, day, keyword))


def sale_gender_facet(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                      keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Hits per gender code with the dashboard's label."""
    return sales.gender_facet(_hits(spark, data_dir, day, keyword))


def sale_age_facet(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                   keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Hits per exact age."""
    return sales.age_facet(_hits(spark, data_dir, day, keyword))


def sale_age_bands(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                   keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Hits in the three age bands."""
    return sales.age_bands(_hits(spark, data_dir, day, keyword))


def sale_facet_share(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                     keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Percentages of the gender and age-band slices."""
    found = _hits(spark, data_dir, day, keyword)
    return sales.facet_share(sales.gender_facet(found), sales.age_bands(found))


def sale_page(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
              keyword: str = SEARCH_KEYWORD, page_no: int = 2, size: int = 20) -> DataFrame:
    """One page of hits in (order_id, line_id) order."""
    return sales.page(_hits(spark, data_dir, day, keyword), page_no, size)


def sale_search(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                keyword: str = SEARCH_KEYWORD, page_no: int = 1, size: int = 10) -> DataFrame:
    """The search endpoint's response: hit total, gender and age charts, and one page of hits.

    The hits are stored once, then counted and paged from there.
    """
    return sales.search_response(stored(_hits(spark, data_dir, day, keyword), "search-hits"), page_no, size)


def sale_search_page(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                     keyword: str = SEARCH_KEYWORD, page_no: int = 1, size: int = 10) -> DataFrame:
    """The page of hits that the search endpoint returns, on its own."""
    return sales.page(_hits(spark, data_dir, day, keyword), page_no, size)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that clicked each product, then added it to the cart, then ordered it."""
    events = intake.decode_events(read_table(spark, data_dir, "app_logs", spread=True), dedupe=False)
    changes = read_table(spark, data_dir, "change_log", spread=True)
    return funnel.product_funnel(events, orders.decode_lines(changes), orders.valid_orders(changes))
