"""Reference SQL (DuckDB dialect) for the message jobs, over the raw tables."""

# Access-log payloads that are valid UTF-8 JSON objects, decoded.
ACCESS_LOG = """
WITH m AS (SELECT partition, "offset", TRY(decode(value)) AS txt FROM topic_messages WHERE topic = 'access-log'),
j AS (SELECT partition, "offset", TRY_CAST(txt AS JSON) AS js FROM m WHERE txt IS NOT NULL AND json_valid(txt)),
o AS (SELECT * FROM j WHERE json_type(js) = 'OBJECT')
SELECT partition, "offset",
  CASE WHEN json_type(js, '$.time') = 'VARCHAR' THEN TRY_CAST(js ->> '$.time' AS TIMESTAMPTZ) END AS request_time,
  js ->> '$.remote_addr' AS remote_addr, js ->> '$.remote_user' AS remote_user, js ->> '$.request' AS request,
  CASE WHEN json_type(js, '$.status') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(js ->> '$.status' AS INTEGER) END AS status,
  CASE WHEN json_type(js, '$.body_bytes_sent') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(js ->> '$.body_bytes_sent' AS BIGINT) END AS body_bytes_sent,
  js ->> '$.http_referer' AS http_referer, js ->> '$.http_user_agent' AS http_user_agent,
  js ->> '$.upstream_addr' AS upstream_addr, js ->> '$.upstream_status' AS upstream_status
FROM o
"""

ACCESS_LOG_SESSIONS = f"""
WITH e AS (SELECT remote_addr, request_time AS ts FROM ({ACCESS_LOG})
           WHERE remote_addr IS NOT NULL AND request_time IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY remote_addr ORDER BY ts)),
g AS (SELECT *, SUM(st) OVER (PARTITION BY remote_addr ORDER BY ts
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT remote_addr, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS requests
FROM g GROUP BY remote_addr, sid
"""

TOP_PATHS = f"""
WITH p AS (SELECT regexp_replace(string_split(request, ' ')[2], '\\?.*$', '') AS path FROM ({ACCESS_LOG})
           WHERE len(string_split(request, ' ')) >= 2),
c AS (SELECT path, COUNT(*) AS requests FROM p GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests
FROM c ORDER BY requests DESC, path LIMIT 20
"""

UPSTREAM_ERRORS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, request_time) AS hour_start, upstream_addr, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
       COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) / COUNT(*) AS error_rate
FROM ({ACCESS_LOG})
WHERE request_time IS NOT NULL AND status IS NOT NULL AND upstream_addr IS NOT NULL AND upstream_addr <> '-'
GROUP BY 1, 2
"""

HEARTBEATS = """
WITH m AS (SELECT partition, "offset", "timestamp" AS broker_ts, TRY(decode(value)) AS txt
           FROM topic_messages WHERE topic = 'demo-topic'),
j AS (SELECT *, TRY_CAST(txt AS JSON) AS js FROM m WHERE txt IS NOT NULL AND json_valid(txt))
SELECT partition, "offset", broker_ts,
  CASE WHEN json_type(js, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(js ->> '$.timestamp' AS DOUBLE) END AS payload_seconds
FROM j WHERE json_type(js) = 'OBJECT'
"""

HEARTBEAT_SILENCES = f"""
WITH d AS (SELECT DISTINCT partition, payload_seconds FROM ({HEARTBEATS}) WHERE payload_seconds IS NOT NULL),
l AS (SELECT partition, lag(payload_seconds) OVER (PARTITION BY partition ORDER BY payload_seconds) AS gap_start,
             payload_seconds AS gap_end FROM d)
SELECT partition, gap_start, gap_end, gap_end - gap_start AS gap_seconds FROM l WHERE gap_end - gap_start > 120
"""

OFFSET_GAPS = """
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages),
l AS (SELECT topic, partition, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev,
             "offset" AS cur FROM d)
SELECT topic, partition, prev + 1 AS first_missing, cur - 1 AS last_missing, cur - prev - 1 AS missing
FROM l WHERE cur - prev > 1
"""
