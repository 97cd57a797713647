"""DuckDB SQL stating what the intake-log queries return, over tables named as
the inputs.  Tests run it next to the Spark plans and compare the results."""

# Each log once, with its UTC time, parsed-object flag and kind.
LOGS_CTE = """
logs AS (
  SELECT log_offset, any_value(body) AS body, any_value(received_at) AS received_at,
         count(*) AS copies_seen
  FROM app_logs GROUP BY log_offset
), timed AS (
  SELECT log_offset, body, copies_seen, epoch_ms(received_at) AS ts,
         strftime(epoch_ms(epoch_ms(received_at)), '%Y-%m-%d') AS log_date,
         strftime(epoch_ms(epoch_ms(received_at)), '%H') AS log_hour,
         coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj
  FROM logs
), obj AS (
  SELECT *, CASE WHEN is_obj THEN body END AS j FROM timed
), classified AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_json'
                 WHEN NOT coalesce(json_type(j, '$.mid') = 'VARCHAR' AND json_extract_string(j, '$.mid') <> '', false) THEN 'no_device'
                 WHEN contains(body, 'startup') THEN 'launch'
                 ELSE 'event' END AS kind
  FROM obj
)"""

LAUNCHES_CTE = LOGS_CTE + """,
launches AS (
  SELECT log_offset, json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appId') AS app_id, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.channel') AS channel,
         json_extract_string(j, '$.logType') AS log_type, json_extract_string(j, '$.version') AS version,
         ts, log_date, log_hour
  FROM classified WHERE kind = 'launch'
)"""

EVENTS_CTE = LOGS_CTE + """,
events AS (
  SELECT log_offset, json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appId') AS app_id, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.logType') AS log_type,
         json_extract_string(j, '$.eventId') AS event_id, json_extract_string(j, '$.pageId') AS page_id,
         json_extract_string(j, '$.nextPageId') AS next_page_id, json_extract_string(j, '$.itemId') AS item_id,
         ts, log_date, log_hour
  FROM classified WHERE kind = 'event'
)"""

DEDUPE_LOG_REDELIVERY_SQL = """
SELECT log_offset, any_value(collector) AS collector, any_value(received_at) AS received_at,
       any_value(body) AS body
FROM app_logs GROUP BY log_offset"""

DECODE_LAUNCH_LOGS_SQL = "WITH " + LAUNCHES_CTE + "\nSELECT * FROM launches"

DECODE_EVENT_LOGS_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM events"

LOG_REJECTS_SQL = "WITH " + LOGS_CTE + """
SELECT log_offset, kind AS reason, body FROM classified WHERE kind IN ('bad_json', 'no_device')"""

ROUTE_LOGS_SQL = "WITH " + LOGS_CTE + """
SELECT log_offset, CASE WHEN contains(body, 'startup') THEN 'startup' ELSE 'event' END AS topic
FROM classified WHERE is_obj"""

ROUTE_LOGS_BY_FIELD_SQL = "WITH " + LOGS_CTE + """
SELECT log_offset,
       CASE WHEN coalesce(json_type(j, '$.logType') = 'VARCHAR' AND json_extract_string(j, '$.logType') = 'startup', false)
            THEN 'startup' ELSE 'event' END AS topic
FROM classified WHERE is_obj"""

LOG_QUALITY_BY_DAY_SQL = "WITH " + LOGS_CTE + """
SELECT log_date, sum(copies_seen)::BIGINT AS rows, count(*) AS logs,
       (sum(copies_seen) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE kind = 'bad_json') AS bad_json,
       count(*) FILTER (WHERE kind = 'no_device') AS no_device,
       count(*) FILTER (WHERE kind = 'launch') AS launches,
       count(*) FILTER (WHERE kind = 'event') AS events
FROM classified GROUP BY log_date"""

LATE_LAUNCH_ARRIVALS_SQL = "WITH " + LOGS_CTE + """,
lagged AS (
  SELECT log_date, kind, ts,
         max(ts) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - ts AS lag,
         (ts // 86400000 + 1) * 86400000 - ts AS to_midnight
  FROM classified
)
SELECT log_date, count(*) AS launches,
       count(*) FILTER (WHERE lag > 3600000) AS lagging_1h,
       count(*) FILTER (WHERE lag > to_midnight + 7200000) AS after_day_close,
       max(lag) AS max_lag_ms
FROM lagged WHERE kind = 'launch' GROUP BY log_date"""
