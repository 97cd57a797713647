"""DuckDB SQL stating what the coupon-abuse queries return (the direct form:
every event copied into each of its 50 windows)."""

from shoppulse.plans.logs_sql import EVENTS_CTE
from shoppulse.plans.orders_sql import ORDERS_CTE

# Every (device, window) with events and its summary; veto is parameterised.
def _summary_cte(veto: str) -> str:
    return EVENTS_CTE + f""",
spread AS (
  SELECT e.*, (e.ts // 6000 - w.i) AS k
  FROM events e, range(50) AS w(i)
), summary AS (
  SELECT mid, k,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'coupon' AND uid IS NOT NULL AND uid <> ''))), []) AS uids,
         coalesce(list_sort(list_distinct(list(item_id) FILTER (WHERE event_id = 'coupon' AND item_id IS NOT NULL))), []) AS item_ids,
         coalesce(list(event_id ORDER BY ts, log_offset) FILTER (WHERE event_id IS NOT NULL), []) AS events,
         coalesce(bool_or(event_id = '{veto}'), false) AS clicked
  FROM spread GROUP BY mid, k
), windows AS (
  SELECT mid, make_timestamptz(k * 6000 * 1000) AS window_start,
         make_timestamptz((k + 50) * 6000 * 1000) AS window_end,
         uids, item_ids, events, clicked
  FROM summary
)"""


DEVICE_WINDOW_SUMMARY_SQL = "WITH " + _summary_cte("clickItem") + "\nSELECT * FROM windows"

COUPON_ALERT_WINDOWS_SQL = "WITH " + _summary_cte("clickItem") + """
SELECT mid, window_start, window_end, uids, item_ids, events FROM windows
WHERE len(uids) >= 3 AND NOT clicked"""

COUPON_ALERT_WINDOWS_LITERAL_SQL = "WITH " + _summary_cte("chickItem") + """
SELECT mid, window_start, window_end, uids, item_ids, events FROM windows
WHERE len(uids) >= 3 AND NOT clicked"""

ALERTS_PER_MINUTE_SQL = "WITH " + _summary_cte("clickItem") + """,
alerts AS (
  SELECT mid, uids, item_ids, events, epoch_ms(window_end) AS ts,
         mid || ':' || (epoch_ms(window_end) // 60000)::VARCHAR AS id
  FROM windows WHERE len(uids) >= 3 AND NOT clicked
)
SELECT id, arg_max(mid, ts) AS mid, arg_max(uids, ts) AS uids, arg_max(item_ids, ts) AS item_ids,
       arg_max(events, ts) AS events, max(ts) AS ts
FROM alerts GROUP BY id"""

APPEND_ALERT_DOCUMENTS_SQL = "WITH " + _summary_cte("clickItem") + """
SELECT mid, uids, item_ids, events, epoch_ms(window_end) AS ts FROM windows
WHERE len(uids) >= 3 AND NOT clicked"""

ALERT_DEVICES_BY_DAY_SQL = "WITH " + _summary_cte("clickItem") + """,
alerting AS (
  SELECT mid, uids, strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d') AS alert_date FROM windows
  WHERE len(uids) >= 3 AND NOT clicked
)
SELECT a.alert_date, count(DISTINCT mid) AS devices, count(*) AS windows,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(b.uids) AS u FROM alerting b WHERE b.alert_date = a.alert_date)) AS accounts
FROM alerting a GROUP BY a.alert_date"""

# All pairs of devices, then everything reachable.
COUPON_FARM_RINGS_SQL = "WITH RECURSIVE " + _summary_cte("clickItem") + "," + ORDERS_CTE + """,
used AS MATERIALIZED (SELECT DISTINCT mid, unnest(uids) AS uid FROM windows WHERE len(uids) >= 3 AND NOT clicked),
links AS MATERIALIZED (
  SELECT a.mid AS a, b.mid AS b FROM used a JOIN used b USING (uid) GROUP BY a.mid, b.mid HAVING count(*) >= 3
), reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
), ring AS (SELECT a AS mid, min(b) AS ring FROM reach GROUP BY a
), ring_accounts AS (SELECT DISTINCT ring, uid FROM used JOIN ring USING (mid)
), spent AS (
  SELECT ring, count(DISTINCT uid) AS accounts, count(o.id) AS orders, coalesce(sum(o.total_amount), 0)::DECIMAL(20,2) AS order_amount
  FROM ring_accounts LEFT JOIN orders o ON o.user_id = uid GROUP BY ring
)
SELECT mid, ring, count(*) OVER (PARTITION BY ring) AS devices, accounts, orders, order_amount FROM ring JOIN spent USING (ring)"""
