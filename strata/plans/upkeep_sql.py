"""Reference SQL (DuckDB dialect) for the upkeep jobs, over the raw tables."""

from strata.plans.customer_events_sql import SILVER

GOLD_HISTORY = f"""
WITH dated AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, 'customer/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS valid_from FROM ({SILVER})),
versions AS (SELECT DISTINCT customer_id, event_date, valid_from FROM dated)
SELECT v.customer_id, v.event_date, v.valid_from,
       lead(v.valid_from) OVER (PARTITION BY v.customer_id, v.event_date ORDER BY v.valid_from NULLS FIRST) AS valid_to,
       SUM(d.amount) AS total_amount
FROM versions v JOIN dated d
  ON v.customer_id IS NOT DISTINCT FROM d.customer_id AND v.event_date IS NOT DISTINCT FROM d.event_date
     AND (d.valid_from IS NULL OR d.valid_from <= v.valid_from)
GROUP BY v.customer_id, v.event_date, v.valid_from
"""
