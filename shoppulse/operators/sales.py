"""Sale details and the sale-search endpoint.

A sale detail is one wide row per order line, with the order's account and
day and the product's brand, family and category path; the search reads one
day of it, matches the product name against a keyword, and reports the hit
total, gender and age breakdowns and one page of hits.

Join plan: lines and valid orders are both large and meet in one shuffle on
the order id.  Accounts are a growing dimension joined on the account id;
AQE splits the partitions of busy shared accounts.  Products and categories
are fixed-size dimensions: they are joined to each other first and reach the
line side through Spark's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.tokens import matches_all, matches_any

SALE_DETAIL_COLUMNS = [
    "line_id", "order_id", "user_id", "sku_id", "user_gender", "user_age", "user_level",
    "order_price", "sku_name", "sku_tm_id", "sku_category1_id", "sku_category2_id",
    "sku_category3_id", "sku_category1_name", "sku_category2_name", "sku_category3_name",
    "spu_id", "sku_num", "order_count", "order_amount", "dt",
]

SALE_DETAIL_DDL = (
    "line_id string, order_id string, user_id string, sku_id string, user_gender string, "
    "user_age int, user_level int, order_price decimal(16,2), sku_name string, sku_tm_id string, "
    "sku_category1_id string, sku_category2_id string, sku_category3_id string, "
    "sku_category1_name string, sku_category2_name string, sku_category3_name string, "
    "spu_id string, sku_num bigint, order_count bigint, order_amount decimal(20,2), dt string")

# Dashboard labels: the gender chart labels code F as female (女) and any other
# code as male (男); the age chart has three bands.
FEMALE_CODE = "F"
FEMALE_LABEL = "女"
MALE_LABEL = "男"
BAND_UNDER_20 = "20岁以下"
BAND_20_TO_29 = "20岁到30岁"
BAND_30_UP = "30岁及以上"
AGE_BANDS = [BAND_UNDER_20, BAND_20_TO_29, BAND_30_UP]
# Section titles of the search response.
SECTION_TOTAL = "total"
SECTION_GENDER = "用户性别占比"
SECTION_AGE = "用户年龄占比"
SECTION_DETAIL = "detail"


def _with_category_path(sku_info: DataFrame, category_tree: DataFrame) -> DataFrame:
    """sku_info columns plus level 1..3 category ids and names.

    A level that is not found leaves it and every level above it null.  The
    category table is small and fixed, so Spark broadcasts it by its size.
    """
    def level(n: int) -> DataFrame:
        return category_tree.select(F.col("category_id").alias(f"category{n}_id"),
                                    F.col("category_name").alias(f"category{n}_name"),
                                    F.col("parent_id").alias(f"parent{n}"))
    c3, c2, c1 = level(3), level(2), level(1)
    return (sku_info.join(c3, sku_info["category3_id"] == c3["category3_id"], "left")
                    .drop(sku_info["category3_id"])
                    .join(c2, F.col("parent3") == c2["category2_id"], "left")
                    .join(c1, F.col("parent2") == c1["category1_id"], "left"))


def category_paths(sku_info: DataFrame, category_tree: DataFrame) -> DataFrame:
    """sku_id and its level 1..3 category ids and names."""
    return _with_category_path(sku_info, category_tree).select(
        "sku_id", "category1_id", "category1_name", "category2_id", "category2_name",
        "category3_id", "category3_name")


def whole_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``: the year difference, one less when
    the birthday has not yet come round that year (negative for future dates)."""
    before_birthday = ((F.month(on) < F.month(born))
                       | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def product_attributes(sku_info: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Per product (keyed by its decimal text): name, brand, family and category path."""
    skus = sku_info.select("sku_id", "sku_name", "tm_id", "spu_id", "category3_id")
    return (_with_category_path(skus, category_tree)
            .select(F.col("sku_id").cast("string").alias("sku_key"),
                    F.col("sku_name").alias("product_name"),
                    F.col("tm_id").cast("string").alias("sku_tm_id"),
                    F.col("spu_id").cast("string").alias("spu_id"),
                    *[F.col(f"category{i}_id").cast("string").alias(f"sku_category{i}_id") for i in (1, 2, 3)],
                    *[F.col(f"category{i}_name").alias(f"sku_category{i}_name") for i in (1, 2, 3)]))


def account_attributes(user_info: DataFrame) -> DataFrame:
    """Per account (keyed by its decimal text): gender code, level and birthday."""
    return user_info.select(F.col("user_id").cast("string").alias("user_key"),
                            F.col("gender").alias("user_gender"), "user_level", "birthday")


def join_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of valid orders with the order's account and day (inner join on the order id)."""
    o = orders.select(F.col("id").alias("order_id"), F.col("user_id"), F.col("create_date").alias("dt"))
    l = lines.select("line_id", "order_id", "sku_id", "order_price", "sku_num")
    return l.join(o, "order_id")


def enrich(line_orders: DataFrame, user_info: DataFrame, sku_info: DataFrame,
           category_tree: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add account and product attributes to joined lines; works on streams too
    (stream-static left joins).  ``keep`` passes extra columns through."""
    users = account_attributes(user_info)
    products = product_attributes(sku_info, category_tree)
    wide = (line_orders.join(users, line_orders["user_id"] == users["user_key"], "left")
                       .join(products, line_orders["sku_id"] == products["sku_key"], "left"))
    amount = (F.col("order_price") * F.col("sku_num")).try_cast("decimal(20,2)")
    return wide.select(
        "line_id", "order_id", "user_id", "sku_id", "user_gender",
        whole_years(F.col("birthday"), F.col("dt").try_cast("date")).alias("user_age"),
        "user_level", "order_price", F.col("product_name").alias("sku_name"), "sku_tm_id",
        "sku_category1_id", "sku_category2_id", "sku_category3_id",
        "sku_category1_name", "sku_category2_name", "sku_category3_name",
        "spu_id", "sku_num", F.lit(1).cast("long").alias("order_count"),
        amount.alias("order_amount"), "dt", *keep)


def sale_details(lines: DataFrame, orders: DataFrame, user_info: DataFrame,
                 sku_info: DataFrame, category_tree: DataFrame) -> DataFrame:
    """One wide row per line of a valid order (inner join on the order id)."""
    return enrich(join_lines_to_orders(lines, orders), user_info, sku_info, category_tree)


def write_sale_details(details: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store sale details as Parquet partitioned by ``dt``.

    Overwrite replaces only the days present in ``details`` (dynamic partition
    overwrite), so rebuilding one day leaves the others in place.
    """
    (details.select(*SALE_DETAIL_COLUMNS).hint("rebalance", "dt").write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt").parquet(path))


def read_sale_details(spark, path: str) -> DataFrame:
    """The stored sale-detail table, with ``dt`` kept as text."""
    return spark.read.schema(SALE_DETAIL_DDL).parquet(path).select(*SALE_DETAIL_COLUMNS)


def hits(details: DataFrame, day: str, keyword: str | None, match_any: bool = False) -> DataFrame:
    """Sale details of ``day`` whose product name matches the keyword.

    The day filter is a partition filter on a stored table and is pushed below
    the joins when details are built on the fly.
    """
    one_day = details.where(F.col("dt") == F.lit(day))
    name = F.col("sku_name")
    return one_day.where(matches_any(name, keyword) if match_any else matches_all(name, keyword))


def hit_count(found: DataFrame) -> DataFrame:
    """One row: total hits (0 when none)."""
    return found.agg(F.count(F.lit(1)).alias("total"))


def gender_facet(found: DataFrame) -> DataFrame:
    """gender, label, n per non-null gender code (codes compare exactly)."""
    counts = found.where(F.col("user_gender").isNotNull()).groupBy("user_gender").agg(F.count(F.lit(1)).alias("n"))
    label = F.when(F.col("user_gender") == F.lit(FEMALE_CODE), F.lit(FEMALE_LABEL)).otherwise(F.lit(MALE_LABEL))
    return counts.select(F.col("user_gender").alias("gender"), label.alias("label"), "n")


def age_facet(found: DataFrame) -> DataFrame:
    """user_age, n per non-null exact age."""
    return found.where(F.col("user_age").isNotNull()).groupBy("user_age").agg(F.count(F.lit(1)).alias("n"))


def age_bands(found: DataFrame) -> DataFrame:
    """band, n for the three age bands; every band appears, 0 when empty.

    A single global aggregate (always one row, even over no hits) unpivoted.
    """
    age = F.col("user_age")
    sums = found.agg(
        F.count(F.when(age < 20, 1)).alias("b0"),
        F.count(F.when((age >= 20) & (age < 30), 1)).alias("b1"),
        F.count(F.when(age >= 30, 1)).alias("b2"))
    bands = F.array(*[F.struct(F.lit(label).alias("band"), F.col(f"b{i}").alias("n"))
                      for i, label in enumerate(AGE_BANDS)])
    return sums.select(F.inline(bands))


def facet_share(genders: DataFrame, bands: DataFrame) -> DataFrame:
    """facet, name, n, share: each slice's percentage of its facet (null when the facet is empty)."""
    slices = (genders.select(F.lit("gender").alias("facet"), F.col("gender").alias("name"), "n")
              .unionByName(bands.select(F.lit("age").alias("facet"), F.col("band").alias("name"), "n")))
    total = F.sum("n").over(Window.partitionBy("facet"))
    return slices.select("facet", "name", "n",
                         F.try_divide(F.col("n") * F.lit(100.0), total.cast("double")).alias("share"))


def daily_search_counts(details: DataFrame, keywords: list[str]) -> DataFrame:
    """Per day and keyword: total hits, hits by gender and by age band; 0 where nothing matches.

    All keywords are matched in one pass over ``details``.  A null gender or age
    is in the total only.
    """
    tried = F.array(*[F.struct(F.lit(k).alias("keyword"), F.coalesce(matches_all(F.col("sku_name"), k), F.lit(False)).alias("hit"))
                      for k in keywords])
    age, gender = F.col("user_age"), F.col("user_gender")
    return (details.select("dt", "user_gender", "user_age", F.inline(tried)).groupBy("dt", "keyword")
            .agg(F.count_if("hit").alias("total"),
                 F.count_if(F.col("hit") & (gender == FEMALE_CODE)).alias("female"),
                 F.count_if(F.col("hit") & (gender != FEMALE_CODE)).alias("male"),
                 F.count_if(F.col("hit") & (age < 20)).alias("under_20"),
                 F.count_if(F.col("hit") & (age >= 20) & (age < 30)).alias("from_20_to_29"),
                 F.count_if(F.col("hit") & (age >= 30)).alias("from_30")))


# Up to this many rows a page is the end of a top-k; deeper pages first count rows by key.
TOP_ROWS = 10_000
KEY_RANGES = 4096


def key_range_of(found: DataFrame, skip: int, size: int, enough: int = TOP_ROWS) -> tuple[DataFrame, int]:
    """The hits whose order ids lie around the rows ``skip`` to ``skip + size``, and how many rows come before them.

    Rows are counted in equal ranges of order ids, and the ranges that hold the
    page are divided again until they have few rows or nothing more can be left out.
    """
    key, before, held = F.col("order_id").try_cast("bigint"), 0, None
    while True:
        low, high = found.agg(F.min(key), F.max(key)).first()
        width = 1 if low is None else (high - low) // KEY_RANGES + 1
        # The first range is for hits without a number, which come first.
        number = F.coalesce(F.floor((key - F.lit(low or 0).cast("decimal(20,0)")) / width).cast("int"), F.lit(-1))
        counts = sorted(tuple(r) for r in found.groupBy(number.alias("range")).count().collect())
        wanted, passed = [], before
        for place, n in counts:
            if passed + n > skip and passed < skip + size:
                wanted.append((place, n))
            elif not wanted:
                before += n
            passed += n
        if not wanted:
            return found.where("false"), skip
        found = found.where(number.between(wanted[0][0], wanted[-1][0]))
        rows = sum(n for _, n in wanted)
        if rows <= enough or rows == held:
            return found, before
        held = rows


def page(found: DataFrame, page_no: int, size: int, top_rows: int = TOP_ROWS) -> DataFrame:
    """One page of hits in the total order (order_id, line_id as integers).

    Pages count from 1.  Spark plans the ordered limit as a per-partition top-k
    followed by a merge, so the page costs no global sort.  For a deep page the
    hits are first narrowed to the range of order ids that holds it, so that only
    rows near the page move; ``found`` should then be a stored table, as it is read several times.
    """
    if page_no < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    order = [F.col("order_id").try_cast("bigint"), F.col("line_id").try_cast("bigint"),
             F.col("order_id"), F.col("line_id")]
    skip, before = (page_no - 1) * size, 0
    if skip + size > top_rows:
        found, before = key_range_of(found, skip, size, top_rows)
    top = found.orderBy(*order).limit(skip - before + size)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("long") + F.lit(before))
    return (numbered.where(F.col("row_no") > F.lit(skip))
                    .select("row_no", "line_id", "order_id", "user_id", "sku_id", "sku_name", "order_amount"))


def search_summary(found: DataFrame) -> DataFrame:
    """section, code, name, value: the hit total, the gender chart and the age chart, counted in one pass."""
    age, gender = F.col("user_age"), F.col("user_gender")
    band = F.when(age < 20, BAND_UNDER_20).when(age < 30, BAND_20_TO_29).when(age >= 30, BAND_30_UP)
    counts = (found.select(gender, band.alias("band")).groupingSets([["user_gender"], ["band"], []], "user_gender", "band")
              .agg(F.grouping_id().alias("set"), F.count(F.lit(1)).alias("value")))
    row = lambda section, code, name: F.struct(F.lit(section).alias("section"), code.alias("code"), name.alias("name"))
    label = F.when(gender == FEMALE_CODE, FEMALE_LABEL).otherwise(MALE_LABEL)
    fixed = lambda section, text: row(section, F.lit(text), F.lit(text))
    charts = counts.select(
        F.when((F.col("set") == 1) & gender.isNotNull(), row(SECTION_GENDER, gender, label))
         .when((F.col("set") == 2) & F.col("band").isNotNull(), row(SECTION_AGE, F.col("band"), F.col("band")))
         .when(F.col("set") == 3, fixed(SECTION_TOTAL, SECTION_TOTAL)).alias("row"), "value").where(F.col("row").isNotNull())
    # The total and the age bands are there without any hit as well.
    always = F.array(fixed(SECTION_TOTAL, SECTION_TOTAL), *[fixed(SECTION_AGE, b) for b in AGE_BANDS])
    zeros = found.sparkSession.range(1).select(F.explode(always).alias("row"), F.lit(0).cast("long").alias("value"))
    return charts.union(zeros).groupBy("row").agg(F.sum("value").alias("value")).select("row.*", "value")


def search_response(found: DataFrame, page_no: int = 1, size: int = 10) -> DataFrame:
    """The search endpoint's response: the summary of all hits and one page of them.

    section, code, name, value, order_id, user_id, sku_id, order_amount.  A hit's
    value is its position among all hits.  A page past the end has no
    hits, and the summary doesn't depend on the page.
    """
    hit = page(found, page_no, size).select(
        F.lit(SECTION_DETAIL).alias("section"), F.col("line_id").alias("code"), F.col("sku_name").alias("name"),
        F.col("row_no").alias("value"), "order_id", "user_id", "sku_id", "order_amount")
    return search_summary(found).unionByName(hit, allowMissingColumns=True)
