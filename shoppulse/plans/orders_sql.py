"""DuckDB SQL stating what the change-log and order queries return."""

from shoppulse.plans.params import REPORT_DAY

ENTRIES_CTE = """
entries AS (SELECT DISTINCT ON (entry_id) * FROM change_log)"""

# Winning image per id of one inserted table: greatest entry_id, then position.
def _images_cte(table: str, name: str) -> str:
    return f"""
{name}_imgs AS (
  SELECT entry_id, commit_ts, unnest(rows) AS image, generate_subscripts(rows, 1) AS row_no
  FROM change_log
  WHERE database_name = 'mall_live' AND table_name = '{table}' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
), {name}_won AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, json_extract_string(image, '$.id') AS id,
           row_number() OVER (PARTITION BY json_extract_string(image, '$.id') ORDER BY entry_id DESC, row_no DESC) AS rn
    FROM {name}_imgs WHERE json_extract_string(image, '$.id') IS NOT NULL
  ) WHERE rn = 1
)"""


ORDERS_CTE = _images_cte("order_info", "order") + """,
order_all AS (
  SELECT id, entry_id, commit_ts, image,
         json_extract_string(image, '$.province_id') AS province_id,
         json_extract_string(image, '$.consignee') AS consignee,
         json_extract_string(image, '$.consignee_tel') AS consignee_tel,
         json_extract_string(image, '$.order_status') AS order_status,
         json_extract_string(image, '$.payment_way') AS payment_way,
         json_extract_string(image, '$.user_id') AS user_id,
         json_extract_string(image, '$.img_url') AS img_url,
         json_extract_string(image, '$.total_amount') AS amount_text,
         json_extract_string(image, '$.expire_time') AS expire_time,
         json_extract_string(image, '$.delivery_address') AS delivery_address,
         json_extract_string(image, '$.create_time') AS create_time,
         json_extract_string(image, '$.operate_time') AS operate_time,
         json_extract_string(image, '$.tracking_no') AS tracking_no,
         json_extract_string(image, '$.parent_order_id') AS parent_order_id,
         json_extract_string(image, '$.out_trade_no') AS out_trade_no,
         json_extract_string(image, '$.trade_body') AS trade_body,
         json_extract_string(image, '$.order_comment') AS order_comment
  FROM order_won
), order_checked AS (
  SELECT *, coalesce(regexp_full_match(amount_text, '-?[0-9]+(\\.[0-9]{1,2})?'), false) AS amount_ok,
         coalesce(length(create_time) >= 13, false) AS time_ok
  FROM order_all
), orders AS (
  SELECT id, province_id, consignee, consignee_tel, order_status, payment_way, user_id, img_url,
         amount_text::DECIMAL(16,2) AS total_amount, expire_time, delivery_address, create_time,
         operate_time, tracking_no, parent_order_id, out_trade_no, trade_body, order_comment,
         substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
         entry_id, commit_ts
  FROM order_checked WHERE amount_ok AND time_ok
)"""

LINES_CTE = _images_cte("order_detail", "line") + """,
lines AS (
  SELECT id AS line_id, json_extract_string(image, '$.order_id') AS order_id,
         json_extract_string(image, '$.sku_id') AS sku_id,
         json_extract_string(image, '$.sku_name') AS sku_name,
         CASE WHEN regexp_full_match(json_extract_string(image, '$.order_price'), '-?[0-9]+(\\.[0-9]{1,2})?')
              THEN json_extract_string(image, '$.order_price')::DECIMAL(16,2) END AS order_price,
         CASE WHEN regexp_full_match(json_extract_string(image, '$.sku_num'), '-?[0-9]+')
              THEN json_extract_string(image, '$.sku_num')::BIGINT END AS sku_num,
         json_extract_string(image, '$.create_time') AS create_time,
         entry_id, commit_ts
  FROM line_won
)"""

DEDUPE_CHANGE_REDELIVERY_SQL = "WITH " + ENTRIES_CTE + """
SELECT entry_id, database_name, table_name, entry_type, event_type, commit_ts, rows FROM entries"""

FILTER_ORDER_CHANGES_SQL = "WITH " + ENTRIES_CTE + """
SELECT entry_id, table_name, commit_ts, len(rows)::INTEGER AS row_count FROM entries
WHERE database_name = 'mall_live' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
  AND table_name IN ('order_info', 'order_detail') AND len(rows) > 0"""

FLATTEN_CHANGE_ROWS_SQL = "WITH " + ENTRIES_CTE + """
SELECT entry_id, (generate_subscripts(rows, 1) - 1)::INTEGER AS row_no, database_name, table_name,
       event_type, commit_ts, unnest(rows) AS value
FROM entries WHERE entry_type = 'ROWDATA'"""

ROUTE_ORDER_CHANGES_SQL = "WITH " + ENTRIES_CTE + """
SELECT entry_id, (generate_subscripts(rows, 1) - 1)::INTEGER AS row_no, table_name AS topic, unnest(rows) AS value
FROM entries
WHERE database_name = 'mall_live' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
  AND table_name IN ('order_info', 'order_detail')"""

DECODE_ORDERS_SQL = "WITH " + ORDERS_CTE + """
SELECT * EXCLUDE (entry_id, commit_ts) FROM orders"""

DECODE_ORDER_LINES_SQL = "WITH " + LINES_CTE + """
SELECT line_id, order_id, sku_id, sku_name, order_price, sku_num, create_time FROM lines"""

ORDER_REJECTS_SQL = "WITH " + ORDERS_CTE + """
SELECT id, CASE WHEN NOT amount_ok THEN 'bad_amount' ELSE 'bad_time' END AS reason, image
FROM order_checked WHERE NOT (amount_ok AND time_ok)"""

MASK_ORDER_CONTACTS_SQL = "WITH " + ORDERS_CTE + """
SELECT id, CASE WHEN consignee IS NULL THEN NULL ELSE substr(consignee, 1, 1) || '**' END AS consignee,
       regexp_replace(consignee_tel, '(\\d{3})\\d{4}(\\d{4})', '\\1****\\2', 'g') AS consignee_tel
FROM orders"""

ORPHAN_ORDER_LINES_SQL = "WITH " + ORDERS_CTE + "," + LINES_CTE + """
SELECT line_id, order_id, sku_id FROM lines
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM orders)"""

ORDERS_WITHOUT_LINES_SQL = "WITH " + ORDERS_CTE + "," + LINES_CTE + """
SELECT id, create_date, total_amount FROM orders
WHERE id NOT IN (SELECT order_id FROM lines WHERE order_id IS NOT NULL)"""

REVENUE_TOTAL_SQL = "WITH " + ORDERS_CTE + f"""
SELECT '{REPORT_DAY}' AS create_date, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS order_amount
FROM orders WHERE create_date = '{REPORT_DAY}'"""

REVENUE_HOURLY_SQL = "WITH " + ORDERS_CTE + f"""
SELECT create_hour, sum(total_amount)::DECIMAL(20,2) AS order_amount
FROM orders WHERE create_date = '{REPORT_DAY}' GROUP BY create_hour"""

REVENUE_BY_DAY_SQL = "WITH " + ORDERS_CTE + """
SELECT create_date, count(*) AS orders, sum(total_amount)::DECIMAL(20,2) AS order_amount
FROM orders GROUP BY create_date"""

REVENUE_HOURLY_ALL_DAYS_SQL = "WITH " + ORDERS_CTE + """
SELECT create_date, create_hour, count(*) AS orders, sum(total_amount)::DECIMAL(20,2) AS order_amount
FROM orders GROUP BY create_date, create_hour"""

PROVINCE_SALES_SQL = "WITH " + ORDERS_CTE + """,
per AS (SELECT province_id, count(*) AS orders, sum(total_amount)::DECIMAL(20,2) AS order_amount
        FROM orders GROUP BY province_id)
SELECT per.province_id, p.province_name, per.orders, per.order_amount
FROM per LEFT JOIN provinces p ON per.province_id = p.province_id::VARCHAR"""

STORE_MASKED_ORDERS_SQL = "WITH " + ORDERS_CTE + """
SELECT * EXCLUDE (entry_id, commit_ts, consignee, consignee_tel) REPLACE (id AS id),
       CASE WHEN consignee IS NULL THEN NULL ELSE substr(consignee, 1, 1) || '**' END AS consignee,
       regexp_replace(consignee_tel, '(\\d{3})\\d{4}(\\d{4})', '\\1****\\2', 'g') AS consignee_tel
FROM orders"""

_CHANGES_CTE = """
changes AS (
  SELECT *, json_extract_string(image, '$.id') AS id FROM (
    SELECT entry_id, event_type, unnest(rows) AS image, generate_subscripts(rows, 1) AS row_no FROM change_log
    WHERE database_name = 'mall_live' AND table_name = 'order_info' AND entry_type = 'ROWDATA'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
)"""

MIRROR_ORDERS_SQL = "WITH " + _CHANGES_CTE + """,
last AS (
  SELECT * FROM changes WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) = 1
)
SELECT id, substr(json_extract_string(image, '$.consignee'), 1, 1) || '**' AS consignee,
       regexp_replace(json_extract_string(image, '$.consignee_tel'), '(\\d{3})\\d{4}(\\d{4})', '\\1****\\2', 'g') AS consignee_tel,
""" + "".join(f"       json_extract_string(image, '$.{key}') AS {key},\n" for key in (
    "total_amount", "order_status", "user_id", "payment_way", "delivery_address", "order_comment", "out_trade_no", "trade_body",
    "create_time", "operate_time", "expire_time", "tracking_no", "parent_order_id", "img_url", "province_id")) + """
       entry_id
FROM last WHERE event_type <> 'DELETE'"""

ORDER_STATUS_BY_DAY_SQL = "WITH " + ORDERS_CTE + "," + _CHANGES_CTE + """,
status AS (
  SELECT id, json_extract_string(image, '$.order_status') AS status FROM changes WHERE event_type <> 'DELETE'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) = 1
), last AS (
  SELECT id, event_type FROM changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) = 1
)
SELECT create_date, status AS order_status, count(*) AS orders, sum(total_amount)::DECIMAL(20,2) AS order_amount,
       count(*) FILTER (WHERE event_type = 'DELETE') AS deleted
FROM orders JOIN status USING (id) JOIN last USING (id) GROUP BY create_date, status"""

RECONCILED_ORDERS_SQL = "WITH " + ORDERS_CTE + "," + LINES_CTE + "," + _images_cte("payment_info", "payment") + """,
paid AS (
  SELECT json_extract_string(image, '$.order_id') AS order_id, json_extract_string(image, '$.total_amount') AS amount
  FROM payment_won WHERE id <> ''
), by_payment AS (
  SELECT order_id, count(*) AS payments,
         CASE WHEN bool_and(coalesce(regexp_full_match(amount, '-?[0-9]+(\\.[0-9]{1,2})?'), false))
              THEN sum(TRY_CAST(amount AS DECIMAL(16,2))) END::DECIMAL(20,2) AS paid_amount
  FROM paid WHERE order_id <> '' GROUP BY order_id
), by_line AS (
  SELECT order_id, sum(coalesce(order_price, 0) * coalesce(sku_num, 0))::DECIMAL(20,2) AS lines_amount
  FROM lines WHERE order_id <> '' GROUP BY order_id
), met AS (
  SELECT order_id, total_amount AS order_amount, lines_amount, coalesce(payments, 0) AS payments, paid_amount
  FROM (SELECT id AS order_id, total_amount FROM orders WHERE id <> '') FULL JOIN by_line USING (order_id) FULL JOIN by_payment USING (order_id)
)
SELECT * FROM (SELECT *, order_amount IS DISTINCT FROM lines_amount AS lines_differ,
                      payments > 0 AND coalesce(paid_amount <> order_amount, true) AS payment_differs FROM met)
WHERE lines_differ OR payment_differs"""

PRODUCTS_TOGETHER_SQL = "WITH " + ORDERS_CTE + "," + LINES_CTE + """,
baskets AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE sku_id <> '' AND order_id IN (SELECT id FROM orders)),
single AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
)
SELECT p.*, s.n AS sku_orders, p.orders / s.n AS share,
       p.orders / s.n / (o.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs p JOIN single s USING (sku_id) JOIN single o ON o.sku_id = other_sku_id"""
