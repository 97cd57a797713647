"""DuckDB SQL stating what the dashboard report queries return."""

from shoppulse.functions.logtime import previous_day
from shoppulse.plans.activity_sql import FIRSTS_CTE
from shoppulse.plans.orders_sql import ORDERS_CTE
from shoppulse.plans.params import REPORT_DAY

_PREV = previous_day(REPORT_DAY)

DAILY_TOTALS_SQL = "WITH " + FIRSTS_CTE + "," + ORDERS_CTE + f""",
first_day AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
       (SELECT count(DISTINCT mid) FROM launches WHERE log_date = '{REPORT_DAY}')::DECIMAL(20,2) AS value
UNION ALL
SELECT 'new_mid', '新增设备', (SELECT count(*) FROM first_day WHERE d = '{REPORT_DAY}')::DECIMAL(20,2)
UNION ALL
SELECT 'order_amount', '新增交易额',
       (SELECT coalesce(sum(total_amount), 0) FROM orders WHERE create_date = '{REPORT_DAY}')::DECIMAL(20,2)"""

_HOURS = "hours AS (SELECT lpad(h::VARCHAR, 2, '0') AS hour FROM range(24) t(h))"

DAU_HOUR_COMPARISON_SQL = "WITH " + FIRSTS_CTE + f""", {_HOURS}
SELECT hour,
       (SELECT count(*) FROM firsts WHERE log_date = '{REPORT_DAY}' AND log_hour = hour) AS today,
       (SELECT count(*) FROM firsts WHERE log_date = '{_PREV}' AND log_hour = hour) AS yesterday
FROM hours"""

REVENUE_HOUR_COMPARISON_SQL = "WITH " + ORDERS_CTE + f""", {_HOURS}
SELECT hour,
       (SELECT coalesce(sum(total_amount), 0) FROM orders WHERE create_date = '{REPORT_DAY}' AND create_hour = hour)::DECIMAL(20,2) AS today,
       (SELECT coalesce(sum(total_amount), 0) FROM orders WHERE create_date = '{_PREV}' AND create_hour = hour)::DECIMAL(20,2) AS yesterday
FROM hours"""

HOURLY_SERIES_JSON_SQL = "WITH " + FIRSTS_CTE + "," + ORDERS_CTE + f""",
dau AS (SELECT log_date AS day, log_hour AS hour, count(*)::BIGINT AS v FROM firsts
        WHERE log_date IN ('{REPORT_DAY}', '{_PREV}') GROUP BY ALL),
amt AS (SELECT create_date AS day, create_hour AS hour, sum(total_amount)::DECIMAL(20,2) AS v FROM orders
        WHERE create_date IN ('{REPORT_DAY}', '{_PREV}') GROUP BY ALL)
SELECT 'dau' AS metric, json_object(
         'today', coalesce((SELECT json_group_object(hour, v) FROM dau WHERE day = '{REPORT_DAY}'), '{{}}'::JSON),
         'yesterday', coalesce((SELECT json_group_object(hour, v) FROM dau WHERE day = '{_PREV}'), '{{}}'::JSON))::VARCHAR AS doc
UNION ALL
SELECT 'order_amount', json_object(
         'today', coalesce((SELECT json_group_object(hour, v) FROM amt WHERE day = '{REPORT_DAY}'), '{{}}'::JSON),
         'yesterday', coalesce((SELECT json_group_object(hour, v) FROM amt WHERE day = '{_PREV}'), '{{}}'::JSON))::VARCHAR"""

LIVE_DASHBOARD_TOTALS_SQL = "WITH " + FIRSTS_CTE + "," + ORDERS_CTE + """,
first_day AS (SELECT mid, min(log_date) AS day FROM firsts GROUP BY mid),
parts AS (
  SELECT log_date AS day, count(*) AS dau, 0 AS new_mid, 0 AS orders, 0.00 AS amount FROM firsts GROUP BY log_date
  UNION ALL SELECT day, 0, count(*), 0, 0 FROM first_day GROUP BY day
  UNION ALL SELECT create_date, 0, 0, count(*), sum(total_amount) FROM orders GROUP BY create_date
)
SELECT day, sum(dau)::BIGINT AS dau, sum(new_mid)::BIGINT AS new_mid, sum(orders)::BIGINT AS orders,
       sum(amount)::DECIMAL(20,2) AS order_amount
FROM parts GROUP BY day"""
