"""DuckDB SQL stating what the active-device queries return."""

from shoppulse.plans.logs_sql import LAUNCHES_CTE
from shoppulse.plans.params import REPORT_DAY

# Each device's first launch of a day: the smallest log_offset.
FIRSTS_CTE = LAUNCHES_CTE + """,
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, log_date ORDER BY log_offset) AS rn FROM launches
  ) WHERE rn = 1
)"""

FIRST_LAUNCHES_SQL = "WITH " + FIRSTS_CTE + """
SELECT mid, uid, app_id, area, os, channel, log_type, version, ts, log_date, log_hour FROM firsts"""

DAU_TOTAL_SQL = "WITH " + LAUNCHES_CTE + f"""
SELECT '{REPORT_DAY}' AS log_date, count(DISTINCT mid) AS dau FROM launches WHERE log_date = '{REPORT_DAY}'"""

DAU_HOURLY_SQL = "WITH " + FIRSTS_CTE + f"""
SELECT log_hour, count(*) AS dau FROM firsts WHERE log_date = '{REPORT_DAY}' GROUP BY log_hour"""

DAU_BY_DAY_SQL = "WITH " + LAUNCHES_CTE + """
SELECT log_date, count(DISTINCT mid) AS dau FROM launches GROUP BY log_date"""

HOURLY_DAU_ALL_DAYS_SQL = "WITH " + FIRSTS_CTE + """
SELECT log_date, log_hour, count(*) AS dau FROM firsts GROUP BY log_date, log_hour"""

NEW_DEVICES_SQL = "WITH " + LAUNCHES_CTE + f""",
first_day AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
SELECT '{REPORT_DAY}' AS log_date, count(*) AS new_mid FROM first_day WHERE d = '{REPORT_DAY}'"""

NEW_DEVICES_BY_DAY_SQL = "WITH " + LAUNCHES_CTE + """,
first_day AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
SELECT d AS log_date, count(*) AS new_mid FROM first_day GROUP BY d"""

DAU_BY_SEGMENT_SQL = "WITH " + FIRSTS_CTE + """
SELECT log_date, os, channel, version, count(*) AS dau FROM firsts GROUP BY ALL"""

# Approximate queries are checked against the exact counts within 5%.
EXACT_DAU_BY_DAY_SQL = DAU_BY_DAY_SQL

EXACT_HOURLY_DEVICES_SQL = "WITH " + LAUNCHES_CTE + """
SELECT log_date, log_hour, count(DISTINCT mid) AS devices FROM launches GROUP BY log_date, log_hour"""

DEVICE_RETENTION_SQL = "WITH " + LAUNCHES_CTE + """,
first_day AS (SELECT mid, min(log_date) AS first_date FROM launches GROUP BY mid),
new AS (SELECT first_date, count(*) AS new_devices FROM first_day GROUP BY first_date)
SELECT first_date, date_diff('day', first_date::DATE, log_date::DATE)::INTEGER AS days_later, new_devices,
       count(DISTINCT mid) AS active_devices, count(DISTINCT mid) / new_devices AS share
FROM launches JOIN first_day USING (mid) JOIN new USING (first_date) GROUP BY first_date, log_date, new_devices"""

# Estimates of rolling ranges are checked against these exact counts within 5%.
EXACT_ROLLING_DEVICES_SQL = "WITH " + LAUNCHES_CTE + """,
days AS (SELECT DISTINCT log_date FROM launches)
SELECT d.log_date, count(DISTINCT l.mid) FILTER (WHERE l.log_date::DATE > d.log_date::DATE - 7) AS active_7_days,
       count(DISTINCT l.mid) AS active_30_days
FROM days d JOIN launches l ON l.log_date <= d.log_date AND l.log_date::DATE > d.log_date::DATE - 30 GROUP BY d.log_date"""
