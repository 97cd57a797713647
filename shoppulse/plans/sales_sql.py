"""DuckDB SQL stating what the sale-detail and sale-search queries return."""

from shoppulse.plans.logs_sql import EVENTS_CTE
from shoppulse.plans.orders_sql import LINES_CTE, ORDERS_CTE
from shoppulse.plans.params import ANY_KEYWORD, DAILY_KEYWORDS, REPORT_DAY, SEARCH_KEYWORD

PATHS_CTE = """
paths AS (
  SELECT s.sku_id, c1.category_id AS category1_id, c1.category_name AS category1_name,
         c2.category_id AS category2_id, c2.category_name AS category2_name,
         c3.category_id AS category3_id, c3.category_name AS category3_name
  FROM sku_info s
  LEFT JOIN category_tree c3 ON c3.category_id = s.category3_id
  LEFT JOIN category_tree c2 ON c2.category_id = c3.parent_id
  LEFT JOIN category_tree c1 ON c1.category_id = c2.parent_id
)"""

DETAILS_CTE = ORDERS_CTE + "," + LINES_CTE + "," + PATHS_CTE + """,
joined AS (
  SELECT l.line_id, l.order_id, o.user_id, l.sku_id, u.gender AS user_gender,
         u.birthday AS b, TRY_CAST(o.create_date AS DATE) AS d, u.user_level, l.order_price,
         s.sku_name, s.tm_id::VARCHAR AS sku_tm_id,
         p.category1_id::VARCHAR AS sku_category1_id, p.category2_id::VARCHAR AS sku_category2_id,
         p.category3_id::VARCHAR AS sku_category3_id, p.category1_name AS sku_category1_name,
         p.category2_name AS sku_category2_name, p.category3_name AS sku_category3_name,
         s.spu_id::VARCHAR AS spu_id, l.sku_num, o.create_date AS dt
  FROM lines l
  JOIN orders o ON o.id = l.order_id
  LEFT JOIN user_info u ON u.user_id::VARCHAR = o.user_id
  LEFT JOIN sku_info s ON s.sku_id::VARCHAR = l.sku_id
  LEFT JOIN paths p ON p.sku_id = s.sku_id
), details AS (
  SELECT line_id, order_id, user_id, sku_id, user_gender,
         (year(d) - year(b) - CASE WHEN month(d) < month(b) OR (month(d) = month(b) AND day(d) < day(b))
                                   THEN 1 ELSE 0 END)::INTEGER AS user_age,
         user_level, order_price, sku_name, sku_tm_id, sku_category1_id, sku_category2_id, sku_category3_id,
         sku_category1_name, sku_category2_name, sku_category3_name, spu_id, sku_num,
         1::BIGINT AS order_count, (order_price * sku_num)::DECIMAL(20,2) AS order_amount, dt
  FROM joined
)"""


def _tokens(text: str) -> str:
    # Han characters are spaced apart so that each becomes its own run.
    return (f"regexp_extract_all(regexp_replace(lower({text}), '(\\p{{Han}})', ' \\1 ', 'g'), "
            f"'[\\p{{L}}\\p{{N}}]+')")


def _matches(keyword: str, any_token: bool = False) -> str:
    kw = _tokens(f"'{keyword}'")
    if any_token:
        return f"len(list_intersect({kw}, {_tokens('sku_name')})) > 0"
    return f"(len({kw}) = 0 OR (sku_name IS NOT NULL AND list_has_all({_tokens('sku_name')}, {kw})))"


def _hits_cte(keyword: str, any_token: bool = False) -> str:
    cond = _matches(keyword, any_token)
    return DETAILS_CTE + f""",
hits AS (SELECT * FROM details WHERE dt = '{REPORT_DAY}' AND {cond})"""


CATEGORY_PATHS_SQL = "WITH " + PATHS_CTE + "\nSELECT * FROM paths"

SALE_DETAILS_SQL = "WITH " + DETAILS_CTE + "\nSELECT * FROM details"

SALE_KEYWORD_MATCH_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + "\nSELECT line_id, order_id, sku_name FROM hits"

SALE_KEYWORD_MATCH_ANY_SQL = ("WITH " + _hits_cte(ANY_KEYWORD, any_token=True)
                              + "\nSELECT line_id, order_id, sku_name FROM hits")

SALE_HIT_COUNT_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + "\nSELECT count(*) AS total FROM hits"

SALE_GENDER_FACET_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + """
SELECT user_gender AS gender, CASE WHEN user_gender = 'F' THEN '女' ELSE '男' END AS label, count(*) AS n
FROM hits WHERE user_gender IS NOT NULL GROUP BY user_gender"""

SALE_AGE_FACET_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + """
SELECT user_age, count(*) AS n FROM hits WHERE user_age IS NOT NULL GROUP BY user_age"""

_BANDS = """,
bands AS (
  SELECT '20岁以下' AS band, count(*) FILTER (WHERE user_age < 20) AS n FROM hits
  UNION ALL SELECT '20岁到30岁', count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) FROM hits
  UNION ALL SELECT '30岁及以上', count(*) FILTER (WHERE user_age >= 30) FROM hits
), genders AS (
  SELECT user_gender AS gender, CASE WHEN user_gender = 'F' THEN '女' ELSE '男' END AS label, count(*) AS n
  FROM hits WHERE user_gender IS NOT NULL GROUP BY user_gender
)"""

SALE_AGE_BANDS_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + _BANDS + "\nSELECT band, n FROM bands"

SALE_FACET_SHARE_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + _BANDS + """,
slices AS (SELECT 'gender' AS facet, gender AS name, n FROM genders
           UNION ALL SELECT 'age', band, n FROM bands)
SELECT facet, name, n, CASE WHEN sum(n) OVER (PARTITION BY facet) = 0 THEN NULL
                            ELSE 100.0 * n / sum(n) OVER (PARTITION BY facet) END AS share
FROM slices"""

SALE_PAGE_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + """,
numbered AS (
  SELECT *, row_number() OVER (ORDER BY order_id::BIGINT, line_id::BIGINT) AS row_no FROM hits
)
SELECT row_no, line_id, order_id, user_id, sku_id, sku_name, order_amount FROM numbered
WHERE row_no BETWEEN 21 AND 40"""

SALE_SEARCH_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + _BANDS + """,
numbered AS (
  SELECT *, row_number() OVER (ORDER BY order_id::BIGINT, line_id::BIGINT) AS row_no FROM hits
), summary AS (
  SELECT 'total' AS section, 'total' AS code, 'total' AS name, count(*) AS value FROM hits
  UNION ALL SELECT '用户性别占比', gender, label, n FROM genders
  UNION ALL SELECT '用户年龄占比', band, band, n FROM bands
)
SELECT *, NULL AS order_id, NULL AS user_id, NULL AS sku_id, NULL AS order_amount FROM summary
UNION ALL SELECT 'detail', line_id, sku_name, row_no, order_id, user_id, sku_id, order_amount FROM numbered WHERE row_no <= 10"""

# Streamed sale details: a line pairs with its order only when the commit times
# of the entries holding their winning images are at most 30 seconds apart.
STREAM_SALE_DETAILS_SQL = "WITH " + DETAILS_CTE + """,
commits AS (
  SELECT l.line_id FROM lines l JOIN orders o ON o.id = l.order_id
  WHERE abs(epoch_ms(l.commit_ts) - epoch_ms(o.commit_ts)) <= 30000
)
SELECT * FROM details WHERE line_id IN (SELECT line_id FROM commits)"""

SALE_SEARCH_PAGE_SQL = "WITH " + _hits_cte(SEARCH_KEYWORD) + """,
numbered AS (
  SELECT *, row_number() OVER (ORDER BY order_id::BIGINT, line_id::BIGINT) AS row_no FROM hits
)
SELECT row_no, line_id, order_id, user_id, sku_id, sku_name, order_amount FROM numbered
WHERE row_no BETWEEN 1 AND 10"""

# Hits of each keyword on every day that has sale details.
STORED_SALES_SEARCH_SQL = "WITH " + DETAILS_CTE + ", tried AS (" + " UNION ALL ".join(
    f"SELECT *, '{keyword}' AS keyword, coalesce({_matches(keyword)}, false) AS hit FROM details"
    for keyword in DAILY_KEYWORDS) + """)
SELECT dt, keyword, count(*) FILTER (WHERE hit) AS total,
       count(*) FILTER (WHERE hit AND user_gender = 'F') AS female,
       count(*) FILTER (WHERE hit AND user_gender <> 'F') AS male,
       count(*) FILTER (WHERE hit AND user_age < 20) AS under_20,
       count(*) FILTER (WHERE hit AND user_age BETWEEN 20 AND 29) AS from_20_to_29,
       count(*) FILTER (WHERE hit AND user_age >= 30) AS from_30
FROM tried GROUP BY dt, keyword"""

PRODUCT_FUNNEL_SQL = "WITH " + EVENTS_CTE + "," + ORDERS_CTE + "," + LINES_CTE + """,
named AS (SELECT * FROM events WHERE item_id <> '' AND uid <> ''),
clicks AS (SELECT item_id, uid, min(ts) AS click FROM named WHERE event_id = 'clickItem' GROUP BY ALL),
carts AS (
  SELECT item_id, uid, arg_min(n.log_date, n.ts) AS cart_day FROM named n JOIN clicks c USING (item_id, uid)
  WHERE event_id = 'addCart' AND n.ts >= c.click GROUP BY ALL
), bought AS (
  SELECT DISTINCT item_id, uid FROM carts
  JOIN lines ON sku_id = item_id JOIN orders o ON o.id = order_id AND o.user_id = uid WHERE o.create_date >= cart_day
)
SELECT item_id, count(*) AS clicked,
       count(*) FILTER (WHERE (item_id, uid) IN (SELECT (item_id, uid) FROM carts)) AS added,
       count(*) FILTER (WHERE (item_id, uid) IN (SELECT (item_id, uid) FROM bought)) AS ordered
FROM clicks GROUP BY item_id"""
