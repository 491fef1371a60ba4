"""Reference SQL (DuckDB dialect) for the customer-event jobs, over the raw tables.

Each constant states what one job returns; the tests compare the Spark jobs
with these statements.  ``SILVER`` is the typed landing rows and ``GOLD`` the
daily totals; the others build on them.
"""

TYPED_BRONZE = r"""
SELECT *,
  CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(a AS DOUBLE)
       WHEN regexp_full_match(a, '(?i)[+-]?nan') THEN CAST('NaN' AS DOUBLE)
       WHEN regexp_full_match(a, '(?i)\+?infinity') THEN CAST('Infinity' AS DOUBLE)
       WHEN regexp_full_match(a, '(?i)-infinity') THEN CAST('-Infinity' AS DOUBLE) END AS typed_amount,
  TRY_CAST(NULLIF(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[ T])', 1), '') AS DATE) AS typed_date
FROM (SELECT *, regexp_replace(amount, '^\s+|\s+$', '', 'g') AS a,
                regexp_replace(event_ts, '^\s+|\s+$', '', 'g') AS t FROM bronze_events)
"""

SILVER = f"""
SELECT customer_id, event_ts, typed_amount AS amount, currency, channel, event_type, event_id, note, file_name,
       typed_date AS event_date
FROM ({TYPED_BRONZE})
"""

GOLD = f"""
SELECT customer_id, SUM(amount) AS total_amount, event_date
FROM ({SILVER}) s GROUP BY customer_id, event_date
"""

GOLD_TWICE = f"SELECT * FROM ({GOLD}) UNION ALL SELECT * FROM ({GOLD})"

GOLD_BY_DATE_FIRST = f"SELECT customer_id, event_date, total_amount FROM ({GOLD})"

SILVER_FIRST_FEBRUARY_WEEK = f"""
SELECT * FROM ({SILVER}) WHERE event_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
"""

_PROFILE_PART = """
SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls,
       COUNT(DISTINCT {c}) AS distinct_values FROM silver
"""
SILVER_COLUMNS = ("customer_id", "event_ts", "amount", "currency", "channel", "event_type", "event_id",
                  "note", "file_name", "event_date")
SILVER_PROFILE = (f"WITH silver AS ({SILVER}) "
                  + " UNION ALL ".join(_PROFILE_PART.format(c=c) for c in SILVER_COLUMNS))

QUARANTINE = f"""
WITH b AS ({TYPED_BRONZE})
SELECT event_id, file_name, 'customer_id_missing' AS reason, CAST(NULL AS VARCHAR) AS raw_value
FROM b WHERE customer_id IS NULL
UNION ALL SELECT event_id, file_name, 'amount_missing', NULL FROM b WHERE amount IS NULL
UNION ALL SELECT event_id, file_name, 'amount_invalid', amount FROM b WHERE amount IS NOT NULL AND typed_amount IS NULL
UNION ALL SELECT event_id, file_name, 'event_ts_missing', NULL FROM b WHERE event_ts IS NULL
UNION ALL SELECT event_id, file_name, 'event_ts_invalid', event_ts FROM b WHERE event_ts IS NOT NULL AND typed_date IS NULL
"""

FILE_MANIFEST = f"""
SELECT file_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND typed_amount IS NULL) AS bad_amount,
       COUNT(*) FILTER (WHERE event_ts IS NOT NULL AND typed_date IS NULL) AS bad_date,
       MIN(typed_date) AS min_event_date, MAX(typed_date) AS max_event_date
FROM ({TYPED_BRONZE}) GROUP BY file_name
"""

DUPLICATE_ROWS = """
SELECT customer_id, event_ts, amount, currency, channel, event_type, event_id, note, file_name,
       COUNT(*) AS copies
FROM bronze_events GROUP BY ALL HAVING COUNT(*) > 1
"""

RESENT_EVENTS = """
SELECT event_id, COUNT(DISTINCT file_name) AS files, MIN(file_name) AS first_file,
       MAX(file_name) AS last_file, COUNT(*) AS rows
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(DISTINCT file_name) >= 2
"""

LATE_EVENTS = f"""
WITH s AS (SELECT TRY_CAST(NULLIF(regexp_extract(file_name, 'customer/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:/|$)', 1), '')
                           AS DATE) AS ingest_date, event_date FROM ({SILVER}))
SELECT ingest_date, event_date, CAST(date_diff('day', event_date, ingest_date) AS INTEGER) AS lag_days,
       COUNT(*) AS rows
FROM s WHERE ingest_date > event_date GROUP BY ingest_date, event_date
"""

HOURLY_EVENTS = r"""
WITH p AS (SELECT event_type,
             regexp_extract(event_ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})',
                            ['d', 'h', 'm', 's']) AS x
           FROM bronze_events)
SELECT CAST(x.h AS INTEGER) AS hour, event_type, COUNT(*) AS events FROM p
WHERE x.d <> '' AND TRY_CAST(x.d AS DATE) IS NOT NULL AND CAST(x.h AS INTEGER) BETWEEN 0 AND 23
  AND CAST(x.m AS INTEGER) BETWEEN 0 AND 59 AND CAST(x.s AS INTEGER) BETWEEN 0 AND 59
GROUP BY 1, 2
"""

REFUND_RATIOS = f"""
WITH s AS (SELECT * FROM ({SILVER}) WHERE customer_id IS NOT NULL AND event_type IN ('purchase', 'refund')),
g AS (SELECT customer_id,
        COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
        COUNT(*) FILTER (WHERE event_type = 'refund') AS refunds,
        COALESCE(SUM(amount) FILTER (WHERE event_type = 'purchase'), 0.0) AS purchase_amount,
        COALESCE(SUM(abs(amount)) FILTER (WHERE event_type = 'refund'), 0.0) AS refund_amount
      FROM s GROUP BY customer_id)
SELECT *, CASE WHEN purchase_amount <> 0 THEN refund_amount / purchase_amount END AS refund_ratio FROM g
"""

_KEYED_GOLD = f"(SELECT * FROM ({GOLD}) WHERE customer_id IS NOT NULL AND event_date IS NOT NULL)"

SPEND_OUTLIERS = f"""
WITH g AS (SELECT * FROM {_KEYED_GOLD} WHERE total_amount IS NOT NULL AND isfinite(total_amount)),
s AS (SELECT *, COUNT(*) OVER w AS n, AVG(total_amount) OVER w AS mean, stddev_pop(total_amount) OVER w AS stddev
      FROM g WINDOW w AS (PARTITION BY customer_id))
SELECT customer_id, event_date, total_amount, mean, stddev, (total_amount - mean) / stddev AS z
FROM s WHERE n >= 5 AND stddev > 0 AND abs(total_amount - mean) > 3 * stddev
"""

VISITS = f"""
WITH e AS (SELECT customer_id, amount, TRY_CAST(event_ts AS TIMESTAMP) AS ts FROM ({SILVER})
           WHERE customer_id IS NOT NULL
             AND regexp_full_match(event_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM e WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY ts)),
g AS (SELECT *, SUM(st) OVER (PARTITION BY customer_id ORDER BY ts
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT customer_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events,
       SUM(amount) AS total_amount
FROM g GROUP BY customer_id, sid
"""

ACTIVITY = f"""
SELECT customer_id, MIN(event_date) AS first_date, MAX(event_date) AS last_date,
       COUNT(DISTINCT event_date) AS active_days, COUNT(*) AS events, SUM(amount) AS total_amount
FROM ({SILVER}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CHANNEL_ROLLUP = f"""
SELECT CASE GROUPING(event_date, channel) WHEN 0 THEN 'date_channel' WHEN 1 THEN 'date' ELSE 'all' END AS level,
       event_date, channel, COUNT(*) AS events, SUM(amount) AS total_amount
FROM ({SILVER}) GROUP BY ROLLUP (event_date, channel)
"""

TOP_SPENDERS = f"""
SELECT event_date, CAST(rank AS INTEGER) AS rank, customer_id, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY total_amount DESC, customer_id) AS rank
  FROM {_KEYED_GOLD} WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)) WHERE rank <= 10
"""

SPEND_CHANGE = f"""
SELECT customer_id, event_date, total_amount,
       lag(event_date) OVER w AS previous_date, lag(total_amount) OVER w AS previous_total,
       total_amount - lag(total_amount) OVER w AS change
FROM {_KEYED_GOLD} WINDOW w AS (PARTITION BY customer_id ORDER BY event_date)
"""

RUNNING_SPEND = f"""
SELECT customer_id, event_date,
       SUM(total_amount) OVER (PARTITION BY customer_id ORDER BY event_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM {_KEYED_GOLD}
"""

ROLLING_SPEND = f"""
SELECT customer_id, event_date, SUM(total_amount) OVER w AS rolling_7d_total, COUNT(*) OVER w AS active_days_7d
FROM {_KEYED_GOLD}
WINDOW w AS (PARTITION BY customer_id ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

USD_RATES = """
WITH r AS (SELECT from_code, to_code, MIN(rate) AS rate FROM currency_rates GROUP BY ALL
           HAVING COUNT(DISTINCT rate) = 1)
SELECT COALESCE(i.code, o.code) AS code, i.r_in, o.r_out
FROM (SELECT from_code AS code, CAST(rate AS DOUBLE) AS r_in FROM r WHERE to_code = 'USD') i
FULL JOIN (SELECT to_code AS code, CAST(rate AS DOUBLE) AS r_out FROM r WHERE from_code = 'USD') o
ON i.code = o.code
"""

GOLD_USD = f"""
WITH c AS (SELECT *, COALESCE(currency, 'USD') AS code FROM ({SILVER})),
v AS (SELECT c.customer_id, c.event_date, c.amount,
        CASE WHEN c.code = 'USD' THEN c.amount WHEN r.r_in IS NOT NULL THEN c.amount * r.r_in
             WHEN r.r_out IS NOT NULL THEN c.amount / r.r_out END AS usd
      FROM c LEFT JOIN ({USD_RATES}) r ON c.code = r.code)
SELECT customer_id, event_date, SUM(usd) AS total_usd,
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND usd IS NULL) AS unconverted_rows
FROM v GROUP BY customer_id, event_date
"""

SILVER_PARTITION_ROWS = f"SELECT event_date, COUNT(*) AS rows FROM ({SILVER}) GROUP BY event_date"

GOLD_BALANCE = f"""
SELECT event_date, COUNT(*) AS silver_rows, SUM(amount) AS silver_amount,
       COUNT(DISTINCT customer_id) + MAX(CAST(customer_id IS NULL AS INTEGER)) AS expected_groups,
       COUNT(DISTINCT customer_id) + MAX(CAST(customer_id IS NULL AS INTEGER)) AS gold_groups,
       SUM(amount) AS gold_amount, SUM(amount) - SUM(amount) AS difference
FROM ({SILVER}) GROUP BY event_date
"""

WEEKLY_COHORTS = f"""
WITH w AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM ({SILVER})
           WHERE customer_id IS NOT NULL AND event_date IS NOT NULL),
f AS (SELECT customer_id, MIN(week) AS cohort_week FROM w GROUP BY customer_id)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_since, COUNT(*) AS customers
FROM w JOIN f USING (customer_id) GROUP BY 1, 2
"""

CHANNEL_FUNNEL = f"""
SELECT event_date, channel,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN COUNT(*) FILTER (WHERE event_type = 'view') > 0
            THEN COUNT(*) FILTER (WHERE event_type = 'add_to_cart') / COUNT(*) FILTER (WHERE event_type = 'view')
       END AS cart_rate,
       CASE WHEN COUNT(*) FILTER (WHERE event_type = 'view') > 0
            THEN COUNT(*) FILTER (WHERE event_type = 'purchase') / COUNT(*) FILTER (WHERE event_type = 'view')
       END AS purchase_rate
FROM ({SILVER}) GROUP BY event_date, channel
"""

LAST_TOUCH = f"""
WITH e AS (SELECT *, TRY_CAST(event_ts AS TIMESTAMP) AS ts FROM ({SILVER})
           WHERE customer_id IS NOT NULL
             AND regexp_full_match(event_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
touches AS (SELECT customer_id, ts, MIN(channel) AS channel FROM e
            WHERE event_type IN ('view', 'add_to_cart') AND ts IS NOT NULL GROUP BY customer_id, ts),
purchases AS (SELECT * FROM e WHERE event_type = 'purchase' AND ts IS NOT NULL)
SELECT p.customer_id, p.event_id, p.ts AS purchase_time, p.amount, t.ts AS touch_time, t.channel AS touch_channel
FROM purchases p ASOF LEFT JOIN touches t ON p.customer_id = t.customer_id AND p.ts >= t.ts
"""

_HISTORY_PART = """
SELECT ingest_date, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls,
       COUNT(DISTINCT {c}) AS distinct_values, {values} FROM silver GROUP BY ingest_date
"""
_TEXT_EXTREMES = ("CAST(MIN({c}) AS VARCHAR) AS min_value, CAST(MAX({c}) AS VARCHAR) AS max_value, "
                  "CAST(NULL AS DOUBLE) AS min_amount, CAST(NULL AS DOUBLE) AS max_amount")
_AMOUNT_EXTREMES = "NULL AS min_value, NULL AS max_value, MIN(amount) AS min_amount, MAX(amount) AS max_amount"
LOAD_QUALITY = (
    "WITH silver AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(file_name, "
    f"'customer/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:/|$)', 1), '') AS DATE) AS ingest_date FROM ({SILVER})) "
    + " UNION ALL ".join(_HISTORY_PART.format(c=c, values=_AMOUNT_EXTREMES if c == "amount" else _TEXT_EXTREMES.format(c=c))
                         for c in SILVER_COLUMNS))
