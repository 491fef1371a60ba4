"""Reference SQL (DuckDB dialect) for the token jobs, over the raw tables."""

from strata.functions.tokens import _key_blocks
from strata.plans.customer_events_sql import SILVER as _SILVER

SAMPLE_KEY = "fixture-key"
SAMPLE_NEW_KEY = "fixture-key-2"


def token_sql(expr: str, key: str = SAMPLE_KEY) -> str:
    """HMAC-SHA256 of a text expression as lowercase hex, in DuckDB."""
    inner, outer = _key_blocks(key)
    return (f"CASE WHEN ({expr}) IS NOT NULL THEN sha256(unhex('{outer}') || "
            f"unhex(sha256(unhex('{inner}') || encode({expr})))) END")


CHECKED_REQUESTS = f"""
SELECT *, CASE WHEN status = 'ok' THEN {token_sql('value')} END AS token FROM (
  SELECT *, CASE WHEN status = 'ok' THEN body ->> '$.value' END AS value FROM (
    SELECT *, CASE
      WHEN body IS NULL THEN 'missing_value'
      WHEN NOT json_valid(body) THEN 'invalid_value'
      WHEN json_type(body) <> 'OBJECT' THEN 'missing_value'
      WHEN json_type(body, '$.value') IS NULL THEN 'missing_value'
      WHEN json_type(body, '$.value') <> 'VARCHAR' THEN 'invalid_value'
      ELSE 'ok' END AS status
    FROM token_requests))
"""

ISSUED_TOKENS = f"SELECT request_id, status, token FROM ({CHECKED_REQUESTS})"

CURRENT_VAULT = f"""
SELECT token, value FROM token_vault
UNION ALL
SELECT token, any_value(value) FROM ({CHECKED_REQUESTS}) c
WHERE status = 'ok' AND token NOT IN (SELECT token FROM token_vault)
GROUP BY token
"""

RESOLVED = f"""
SELECT l.*, v.token IS NOT NULL AS found, v.value FROM token_lookups l
LEFT JOIN ({CURRENT_VAULT}) v ON l.token = v.token
"""

RESOLVED_LOOKUPS = f"SELECT lookup_id, found, value FROM ({RESOLVED})"

LATENCY_HISTOGRAM = """
WITH v AS (SELECT latency_seconds AS x FROM token_requests UNION ALL SELECT latency_seconds FROM token_lookups),
b(le, bound, ord) AS (VALUES ('0.005', 0.005, 1), ('0.01', 0.01, 2), ('0.025', 0.025, 3), ('0.05', 0.05, 4),
  ('0.1', 0.1, 5), ('0.25', 0.25, 6), ('0.5', 0.5, 7), ('1', 1, 8), ('2', 2, 9), ('5', 5, 10),
  ('+Inf', 'Infinity'::DOUBLE, 11))
SELECT le, (SELECT COUNT(*) FROM v WHERE x <= bound) AS cumulative_count,
       (SELECT COUNT(x) FROM v) AS total_count, (SELECT COALESCE(SUM(x), 0.0) FROM v) AS total_sum
FROM b
"""

AUDIT_TRAIL = f"""
SELECT 'request' AS source, request_id AS ref_id, received_at AS at,
       CASE WHEN status = 'ok' THEN 'INFO' ELSE 'WARNING' END AS level,
       CASE WHEN status = 'ok' THEN 'token_issued' ELSE status END AS event,
       CASE WHEN status = 'ok' THEN token END AS token
FROM ({CHECKED_REQUESTS})
UNION ALL
SELECT 'lookup', lookup_id, requested_at, 'WARNING', 'token_not_found', token FROM ({RESOLVED}) WHERE NOT found
"""

VAULT_PROBLEMS = f"""
SELECT token, CASE WHEN value IS NULL THEN 'null_value' ELSE 'key_mismatch' END AS problem
FROM token_vault WHERE value IS NULL OR token <> {token_sql('value')}
"""

TOKEN_REUSE = f"""
SELECT token, COUNT(*) AS requests, MIN(received_at) AS first_at, MAX(received_at) AS last_at
FROM ({CHECKED_REQUESTS}) WHERE status = 'ok' GROUP BY token
"""

LOOKUP_MISSES_DAILY = f"""
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, COUNT(*) AS lookups,
       COUNT(*) FILTER (WHERE NOT found) AS misses,
       COUNT(*) FILTER (WHERE NOT found) / COUNT(*) AS miss_rate
FROM ({RESOLVED}) GROUP BY 1
"""

REQUEST_STATUSES_DAILY = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, status, COUNT(*) AS requests
FROM ({CHECKED_REQUESTS}) GROUP BY 1, 2
"""

REKEYED_VAULT = f"""
SELECT token AS old_token, {token_sql('value', SAMPLE_NEW_KEY)} AS new_token, value
FROM token_vault WHERE value IS NOT NULL
"""

TOKENIZED_SILVER = f"""
SELECT {token_sql('customer_id')} AS customer_token, event_ts, amount, currency, channel, event_type, event_id,
       note, file_name, event_date
FROM ({_SILVER})
"""

REKEYED_SILVER = f"""
SELECT {token_sql('customer_id', SAMPLE_NEW_KEY)} AS customer_token, event_ts, amount, currency, channel, event_type, event_id,
       note, file_name, event_date
FROM ({_SILVER})
"""

TOKENIZED_GOLD = f"""
SELECT customer_token, event_date, SUM(amount) AS total_amount FROM ({TOKENIZED_SILVER}) GROUP BY ALL
"""

DETOKENIZED_GOLD = f"""
SELECT customer_id, event_date, SUM(amount) AS total_amount, customer_id IS NOT NULL AS found
FROM ({_SILVER}) GROUP BY customer_id, event_date
"""
