"""Reference SQL (DuckDB dialect) for the catalog jobs, over the raw tables."""

from strata.plans.customer_events_sql import USD_RATES

TERM = r"[\p{L}\p{N}]+(?:''\p{L}+)*"  # the general term pattern, quote doubled for SQL

GENERAL_TERMS = f"""
SELECT id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS term
FROM (SELECT id, list_transform(regexp_extract_all(text, '{TERM}'), lambda x: lower(x)) AS t FROM catalog_docs)
"""

TERM_FREQUENCIES = f"SELECT term, COUNT(DISTINCT id) AS doc_freq FROM ({GENERAL_TERMS}) GROUP BY term"

TERM_SUGGESTIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY doc_freq DESC, term) AS INTEGER) AS rank, term, doc_freq
FROM ({TERM_FREQUENCIES}) WHERE starts_with(term, 're') ORDER BY doc_freq DESC, term LIMIT 10
"""

SYNONYMS = f"""
lines AS (SELECT DISTINCT trim(rule) AS line FROM doc_synonyms
          WHERE trim(rule) <> '' AND NOT starts_with(trim(rule), '#')),
trig AS (SELECT line, lower(trim(t)) AS term
         FROM lines, unnest(string_split(CASE WHEN contains(line, '=>') THEN split_part(line, '=>', 1)
                                               ELSE line END, ',')) AS u(t)
         WHERE lower(trim(t)) <> ''),
outs AS (SELECT line, term FROM trig WHERE NOT contains(line, '=>')
         UNION ALL
         SELECT line, lower(unnest(regexp_extract_all(substr(line, strpos(line, '=>') + 2), '{TERM}')))
         FROM lines WHERE contains(line, '=>')),
qt AS (SELECT query_id, lower(unnest(regexp_extract_all(q, '{TERM}'))) AS term FROM search_queries),
expanded AS (SELECT DISTINCT query_id, o.term FROM qt JOIN trig USING (term) JOIN outs o USING (line)
             UNION
             SELECT query_id, term FROM qt WHERE term NOT IN (SELECT term FROM trig))
"""

MATCHES = f"""
WITH {SYNONYMS},
dt AS ({GENERAL_TERMS}),
tf AS (SELECT id, term, COUNT(*) AS tf FROM dt GROUP BY ALL),
dl AS (SELECT id, COUNT(*) AS dl FROM dt GROUP BY id),
stats AS (SELECT (SELECT COUNT(*) FROM catalog_docs) AS n,
                 (SELECT COUNT(*) FROM dt) / (SELECT COUNT(*) FROM catalog_docs) AS avgdl),
df AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
w AS (SELECT tf.term, tf.id,
             ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
             / (tf.tf + 1.2 * (0.25 + 0.75 * dl.dl / stats.avgdl)) AS weight
      FROM tf JOIN df USING (term) JOIN dl USING (id), stats),
s AS (SELECT query_id, id, round(SUM(weight), 9) AS score FROM expanded JOIN w USING (term) GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank, id, score FROM s
"""

KEYWORD_TOP10 = f"""
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, score FROM ({MATCHES}) WHERE rank <= 10
"""

KEYWORD_ALL_MATCHES = f"SELECT query_id, CAST(rank AS BIGINT) AS rank, id, score FROM ({MATCHES})"

UPSERTED_DOCS = """
SELECT id, version, text, "timestamp", ttl, category_s, tags_ss, price_c FROM (
  SELECT *, 0 AS prio FROM catalog_docs UNION ALL SELECT *, 1 AS prio FROM doc_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, prio DESC) = 1
"""

_TTL = "'^\\+([0-9]+)(MINUTE|HOUR|DAY|MONTH|YEAR)S?$'"


def live_docs_sql(source: str, as_of: str = "2024-03-01 00:00:00+00") -> str:
    """Documents alive at ``as_of`` from a source statement, with their expiry."""
    return f"""
WITH d AS (SELECT *, COALESCE("timestamp", TIMESTAMPTZ '{as_of}') AS ts,
                  CAST(regexp_extract(ttl, {_TTL}, 1) AS BIGINT) AS n, regexp_extract(ttl, {_TTL}, 2) AS unit
           FROM ({source}) WHERE ttl IS NULL OR regexp_matches(ttl, {_TTL})),
e AS (SELECT *, CASE unit WHEN 'MINUTE' THEN ts + to_minutes(n) WHEN 'HOUR' THEN ts + to_hours(n)
                          WHEN 'DAY' THEN ts + to_microseconds(n * 86400000000)
                          WHEN 'MONTH' THEN ts + to_months(CAST(n AS INTEGER))
                          WHEN 'YEAR' THEN ts + to_years(CAST(n AS INTEGER)) END AS expire_at FROM d)
SELECT id, version, ts AS "timestamp", ttl, expire_at FROM e
WHERE expire_at IS NULL OR expire_at > TIMESTAMPTZ '{as_of}'
"""


LIVE_DOCS = live_docs_sql("SELECT * FROM catalog_docs")

REFRESHED_TERM_INDEX = f"""
WITH live AS (SELECT l.id, u.text FROM ({live_docs_sql(UPSERTED_DOCS)}) l JOIN ({UPSERTED_DOCS}) u USING (id)),
t AS (SELECT id, lower(unnest(regexp_extract_all(text, '{TERM}'))) AS term FROM live)
SELECT id, term, COUNT(*) AS tf FROM t GROUP BY ALL
"""

PRICES_USD = f"""
WITH p AS (SELECT id, price_c,
             trim(CASE WHEN contains(price_c, ',') THEN split_part(price_c, ',', 1) ELSE price_c END) AS a,
             CASE WHEN contains(price_c, ',') THEN trim(substr(price_c, strpos(price_c, ',') + 1))
                  WHEN price_c IS NOT NULL THEN 'USD' END AS code
           FROM catalog_docs),
r AS ({USD_RATES})
SELECT id, CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(a AS DOUBLE) END AS amount, p.code,
       CASE WHEN p.code = 'USD' THEN amount WHEN r.r_in IS NOT NULL THEN amount * r.r_in
            WHEN r.r_out IS NOT NULL THEN amount / r.r_out END AS price_usd
FROM p LEFT JOIN r ON p.code = r.code
"""
