"""DuckDB SQL stating the visits, attributed orders and account profiles."""

from shoppulse.plans.logs_sql import EVENTS_CTE, LAUNCHES_CTE, LOGS_CTE
from shoppulse.plans.sales_sql import DETAILS_CTE

_LOGS = LAUNCHES_CTE + EVENTS_CTE.removeprefix(LOGS_CTE)

SESSIONS_SQL = "WITH " + _LOGS + """,
both_kinds AS (
  SELECT log_offset, mid, uid, ts, log_date, true AS launched, channel, NULL AS page_id FROM launches
  UNION ALL SELECT log_offset, mid, uid, ts, log_date, false, NULL, page_id FROM events
), started AS (
  SELECT *, launched OR coalesce(ts - lag(ts) OVER device > 1800000, true) AS starts
  FROM both_kinds WINDOW device AS (PARTITION BY mid ORDER BY ts, log_offset)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY mid ORDER BY ts, log_offset) AS visit FROM started
)
SELECT first(log_offset ORDER BY ts, log_offset) AS first_offset, mid, first(log_date ORDER BY ts, log_offset) AS session_date,
       min(ts) AS start_ts, max(ts) - min(ts) AS duration_ms, bool_or(launched) AS launched, max(channel) AS channel,
       count(DISTINCT uid) FILTER (WHERE uid <> '') AS accounts, count(*) FILTER (WHERE NOT launched) AS events,
       coalesce(list(page_id ORDER BY ts, log_offset) FILTER (WHERE page_id IS NOT NULL), []) AS pages
FROM numbered GROUP BY mid, visit"""

ATTRIBUTED_ORDERS_SQL = "WITH " + LAUNCHES_CTE + "," + DETAILS_CTE + """,
placed AS (
  SELECT id, user_id, create_date, total_amount,
         CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN epoch_ms(TRY_CAST(replace(create_time, 'T', ' ') AS TIMESTAMP)) END AS order_ts
  FROM orders
)
SELECT p.*, l.log_offset, l.mid, l.channel, l.version, l.area, l.ts AS launch_ts
FROM placed p LEFT JOIN launches l ON l.uid = p.user_id AND l.uid <> '' AND l.ts <= p.order_ts
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY l.ts DESC NULLS LAST, l.log_offset DESC) = 1"""

ACCOUNT_PROFILES_SQL = "WITH " + _LOGS + "," + DETAILS_CTE + """,
active AS (
  SELECT uid AS user_id, count(DISTINCT mid) AS devices, count(DISTINCT log_date) AS active_days, max(log_date) AS last_active,
         count(*) FILTER (WHERE event_id = 'coupon') AS coupons
  FROM (SELECT uid, mid, log_date, NULL AS event_id FROM launches UNION ALL SELECT uid, mid, log_date, event_id FROM events)
  WHERE uid <> '' GROUP BY uid
), bought AS (
  SELECT user_id, count(*) AS orders, sum(total_amount) AS order_amount, max(create_date) AS last_order
  FROM orders WHERE user_id <> '' GROUP BY user_id
), liked AS (
  SELECT user_id, sku_category1_id AS top_category FROM details WHERE user_id <> '' AND sku_category1_id IS NOT NULL
  GROUP BY user_id, sku_category1_id QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, sku_category1_id::BIGINT) = 1
), registered AS (SELECT user_id::VARCHAR AS user_id, true AS registered FROM user_info)
SELECT user_id, coalesce(registered, false) AS registered, coalesce(devices, 0) AS devices, coalesce(active_days, 0) AS active_days,
       last_active, coalesce(coupons, 0) AS coupons, coalesce(b.orders, 0) AS orders,
       coalesce(order_amount, 0)::DECIMAL(20,2) AS order_amount, last_order, top_category
FROM registered FULL JOIN active USING (user_id) FULL JOIN bought b USING (user_id) LEFT JOIN liked USING (user_id)"""
