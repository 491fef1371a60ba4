"""Reference SQL (DuckDB dialect) for the lineage jobs, over the raw tables."""

_BOUNDS = """
SELECT run_id,
  min({'t': event_time, 'ns': job_namespace, 'n': job_name}) FILTER (WHERE event_type = 'START') AS s,
  min({'t': event_time, 'ty': event_type}) FILTER (WHERE event_type IN ('COMPLETE', 'FAIL', 'ABORT')) AS e
FROM lineage_events GROUP BY run_id
"""

RUN_DURATIONS = f"""
SELECT run_id, s.ns AS job_namespace, s.n AS job_name, s.t AS started_at, e.t AS ended_at, e.ty AS state,
       (epoch_us(e.t) - epoch_us(s.t)) / 1e6 AS duration_seconds
FROM ({_BOUNDS}) WHERE s IS NOT NULL AND e IS NOT NULL
"""

JOB_FAILURE_RATES = f"""
WITH r AS (SELECT s.n AS job_name, COALESCE(e.ty, 'unfinished') AS outcome FROM ({_BOUNDS}) WHERE s IS NOT NULL),
g AS (SELECT job_name, COUNT(*) AS runs, COUNT(*) FILTER (WHERE outcome = 'COMPLETE') AS completed,
             COUNT(*) FILTER (WHERE outcome = 'FAIL') AS failed, COUNT(*) FILTER (WHERE outcome = 'ABORT') AS aborted,
             COUNT(*) FILTER (WHERE outcome = 'unfinished') AS unfinished FROM r GROUP BY job_name)
SELECT *, CASE WHEN completed + failed + aborted > 0
               THEN (failed + aborted) / (completed + failed + aborted) END AS failure_rate FROM g
"""

DATASET_FRESHNESS = """
SELECT dataset, MAX(event_time) AS last_written_at, COUNT(DISTINCT job_name) AS writer_jobs,
       COUNT(DISTINCT run_id) AS writes
FROM (SELECT unnest(outputs) AS dataset, event_time, job_name, run_id FROM lineage_events
      WHERE event_type = 'COMPLETE') GROUP BY dataset
"""

EDGES = """
SELECT DISTINCT src, dst FROM (
  SELECT unnest(inputs) AS src, outputs FROM lineage_events WHERE event_type = 'COMPLETE'),
  LATERAL (SELECT unnest(outputs) AS dst)
"""

UPSTREAM_CLOSURE = f"""
WITH RECURSIVE e AS ({EDGES}),
n AS (SELECT COUNT(*) AS k FROM (SELECT src FROM e UNION SELECT dst FROM e)),
r(dataset, upstream, hops) AS (
  SELECT dst, src, 1 FROM e
  UNION
  SELECT e.dst, r.upstream, r.hops + 1 FROM r JOIN e ON e.src = r.dataset, n WHERE r.hops < n.k)
SELECT dataset, upstream, CAST(MIN(hops) AS INTEGER) AS hops FROM r GROUP BY dataset, upstream
"""

DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE e AS ({EDGES}),
n AS (SELECT COUNT(*) AS k FROM (SELECT src FROM e UNION SELECT dst FROM e)),
r(dataset, hops) AS (
  SELECT dst, 1 FROM e WHERE src = 's3a://refined/customer_events/'
  UNION
  SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.dataset, n WHERE r.hops < n.k),
w AS ({DATASET_FRESHNESS})
SELECT r.dataset, CAST(MIN(hops) AS INTEGER) AS hops, COALESCE(MAX(w.writer_jobs), 0) AS jobs
FROM r LEFT JOIN w USING (dataset) GROUP BY r.dataset
"""

SOURCE_DATASETS = """
WITH done AS (SELECT * FROM lineage_events WHERE event_type = 'COMPLETE'),
reads AS (SELECT unnest(inputs) AS dataset, job_name, event_time FROM done),
written AS (SELECT DISTINCT unnest(outputs) AS dataset FROM done)
SELECT dataset, COUNT(DISTINCT job_name) AS reader_jobs, MAX(event_time) AS last_read_at
FROM reads WHERE dataset NOT IN (SELECT dataset FROM written) GROUP BY dataset
"""

REBUILD_ORDER = """
WITH RECURSIVE done AS (SELECT * FROM lineage_events WHERE event_type = 'COMPLETE' AND job_name IS NOT NULL),
reads AS (SELECT DISTINCT job_name AS job, unnest(inputs) AS dataset FROM done),
writes AS (SELECT DISTINCT job_name AS needs, unnest(outputs) AS dataset FROM done),
links AS (SELECT DISTINCT job, needs FROM reads JOIN writes USING (dataset) WHERE job <> needs),
reach AS (SELECT job, needs FROM links UNION SELECT reach.job, links.needs FROM reach JOIN links ON reach.needs = links.job),
circles AS (SELECT a.job, MIN(a.needs) AS cycle FROM reach a JOIN reach b ON a.job = b.needs AND a.needs = b.job GROUP BY a.job),
jobs AS (SELECT j.job_name, c.cycle, COALESCE(c.cycle, j.job_name) AS grp
         FROM (SELECT DISTINCT job_name FROM done) j LEFT JOIN circles c ON j.job_name = c.job),
steps AS (SELECT DISTINCT a.grp AS job, b.grp AS needs FROM links
          JOIN jobs a ON a.job_name = links.job JOIN jobs b ON b.job_name = links.needs WHERE a.grp <> b.grp),
stages(grp, stage) AS (SELECT grp, 1 FROM jobs UNION SELECT steps.job, stage + 1 FROM stages JOIN steps ON steps.needs = stages.grp)
SELECT job_name, CAST(MAX(stage) AS INTEGER) AS stage, cycle FROM jobs JOIN stages USING (grp) GROUP BY job_name, cycle
"""

CORRECTION_ARRIVAL = f"""
WITH RECURSIVE done AS (SELECT * FROM lineage_events WHERE event_type = 'COMPLETE'),
runs AS (SELECT run_id, s.begun, d.ended, d.job_name
         FROM (SELECT run_id, MIN(event_time) AS begun FROM lineage_events WHERE event_type = 'START' GROUP BY run_id) s
         JOIN (SELECT run_id, MIN(event_time) AS ended, MIN(job_name) AS job_name FROM done GROUP BY run_id) d USING (run_id)
         WHERE begun <= ended),
reads AS (SELECT DISTINCT run_id, unnest(inputs) AS dataset FROM done),
writes AS (SELECT DISTINCT run_id, unnest(outputs) AS dataset FROM done),
carriers AS (
  SELECT run_id, ended FROM runs JOIN reads USING (run_id)
  WHERE dataset = 's3a://refined/customer_events/' AND begun >= TIMESTAMP '2024-02-01 00:00:00'
  UNION
  SELECT runs.run_id, runs.ended FROM carriers JOIN writes ON writes.run_id = carriers.run_id
  JOIN reads ON reads.dataset = writes.dataset JOIN runs ON runs.run_id = reads.run_id AND runs.begun >= carriers.ended),
arrivals AS (SELECT dataset, runs.ended, job_name FROM carriers JOIN runs USING (run_id) JOIN writes USING (run_id)),
firsts AS (SELECT dataset, MIN(ended) AS corrected_at FROM arrivals GROUP BY dataset)
SELECT i.dataset, f.corrected_at,
       (SELECT MIN(job_name) FROM arrivals a WHERE a.dataset = f.dataset AND a.ended = f.corrected_at) AS job_name
FROM ({DOWNSTREAM_IMPACT}) i LEFT JOIN firsts f USING (dataset) WHERE i.dataset <> 's3a://refined/customer_events/'
"""
