"""Independent SQL statements of what the warehouse jobs compute.

They are written for an embedded SQL engine (DuckDB dialect) over the input
tables registered as views under their own names, and serve as a second,
separately written statement of each result: tests run both and compare.
Percentages follow the same double-precision definition as the DataFrame code:
round(v * 100) / 100 with halves away from zero.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
STANDARD_LOAD_TIME_SQL = "TIMESTAMPTZ '2026-06-10 00:00:00+00'"


def _chain(load_time_sql: str = STANDARD_LOAD_TIME_SQL, raw_sql: str = "SELECT * FROM check_log") -> str:
    body = (_HERE / "chain.sql").read_text()
    return "WITH " + body.replace(":load_time", load_time_sql).replace(":raw_sql", raw_sql)


def _pct(n: str, total: str) -> str:
    return (
        f"coalesce(round((CAST({n} AS DOUBLE) / nullif(CAST({total} AS DOUBLE), 0)) * 100 * 100) / 100, 0.0)"
    )


def _with_chain(select: str) -> str:
    return _chain() + "\n" + select


BRONZE_CHECKS = _with_chain("SELECT * FROM bronze")
INT_WEBSITE_DEDUP = _with_chain("SELECT * FROM dedup")
DIM_WEBSITE = _with_chain("SELECT * FROM dim_website")
DIM_STATUS = _with_chain("SELECT * FROM dim_status")
DIM_TIME = _with_chain("SELECT * FROM dim_time")
FCT_WEBSITE_CHECKS = _with_chain("SELECT * FROM fact")

DROP_INCOMPLETE_CHECKS = """
SELECT *, CASE WHEN status_code IS NULL THEN 'status_code' WHEN url IS NULL THEN 'url'
  WHEN fix IS NULL THEN 'fix' WHEN response_time_ms IS NULL THEN 'response_time_ms'
  WHEN status_message IS NULL THEN 'status_message' WHEN checked_at IS NULL THEN 'checked_at'
  END AS reason
FROM check_log
"""

INT_CHECK_ENRICHMENT = _with_chain("""
SELECT d.id, d.url, d.website_name, d.domain, d.response_time_ms, d.response_time_s, d.status_code,
  d.status_group, d.performance_bucket AS bronze_performance_bucket, d.is_error, d.is_success,
  d.is_redirect, d.is_slow_response, d.checked_at, f.health_status, f.performance_bucket, f.sla_breach
FROM dedup d JOIN fact f ON d.url = f.url AND d.checked_at = f.checked_at
""")

INT_ERROR_METRICS = _with_chain("""
SELECT website_name, count(*) AS total_requests,
  count_if(is_success) AS successful_requests, count_if(is_error) AS failed_requests,
  count_if(is_redirect) AS redirected_requests,
  round((count_if(is_success) * 100.0::DOUBLE / count(*)) * 100) / 100 AS success_rate,
  round((count_if(is_error) * 100.0::DOUBLE / count(*)) * 100) / 100 AS error_rate,
  round((count_if(is_redirect) * 100.0::DOUBLE / count(*)) * 100) / 100 AS redirect_rate
FROM dedup GROUP BY website_name
""")

INT_LATENCY_METRICS = _with_chain("""
SELECT website_name, avg(response_time_ms) AS avg_latency_ms, min(response_time_ms) AS min_latency_ms,
  max(response_time_ms) AS max_latency_ms, quantile_cont(response_time_ms, 0.95) AS p95_latency_ms,
  count(*) AS total_checks, count_if(response_time_ms >= 1000) AS sla_breach_count
FROM dedup GROUP BY website_name
""")

GOLD_WEBSITE_HEALTH_SUMMARY = _with_chain(f"""
, agg AS (
  SELECT website_key, website_name, domain, count(*) AS total_checks,
    count_if(is_success) AS successful_checks, count_if(is_error) AS failed_checks,
    avg(response_time_ms) AS avg_response_time_ms,
    quantile_cont(response_time_ms, 0.95) AS p95_latency_ms,
    count_if(sla_breach) AS sla_breach_count
  FROM fact GROUP BY website_key, website_name, domain
), rates AS (
  SELECT *, {_pct('successful_checks', 'total_checks')} AS uptime_percentage,
    {_pct('failed_checks', 'total_checks')} AS error_rate,
    {_pct('sla_breach_count', 'total_checks')} AS sla_breach_percentage
  FROM agg
)
SELECT *, greatest(0.0, round((100 - 0.5 * error_rate - 0.3 * sla_breach_percentage
  + 0.2 * uptime_percentage) * 100) / 100) AS health_score
FROM rates
""")

GOLD_WEBSITE_RANKINGS = _with_chain(f"""
, agg AS (
  SELECT website_name, avg(response_time_ms) AS avg_response_time_ms,
    count_if(is_error) AS total_errors, count_if(sla_breach) AS total_sla_breaches,
    count(*) AS total_checks
  FROM fact GROUP BY website_name
)
SELECT *, {_pct('total_errors', 'total_checks')} AS error_rate,
  rank() OVER (ORDER BY avg_response_time_ms ASC) AS fastest_rank,
  rank() OVER (ORDER BY total_errors DESC) AS error_rank,
  rank() OVER (ORDER BY total_sla_breaches DESC) AS sla_rank
FROM agg
""")

GOLD_SLA_MONITORING = _with_chain(f"""
SELECT website_name, check_date, count(*) AS total_checks, count_if(sla_breach) AS sla_breach_count,
  avg(response_time_ms) AS avg_response_time_ms,
  {_pct('count_if(sla_breach)', 'count(*)')} AS sla_breach_percentage
FROM fact GROUP BY website_name, check_date
""")

GOLD_HOURLY_PERFORMANCE = _with_chain("""
SELECT website_name, check_date, check_hour, count(*) AS total_checks,
  avg(response_time_ms) AS avg_response_time_ms, count_if(is_error) AS error_count,
  count_if(is_success) AS success_count, count_if(sla_breach) AS sla_breach_count
FROM fact GROUP BY website_name, check_date, check_hour
""")

GOLD_ERROR_TRENDS = _with_chain(f"""
SELECT check_date, count(*) AS total_checks, count_if(is_error) AS total_errors,
  count(DISTINCT website_name) AS unique_websites,
  {_pct('count_if(is_error)', 'count(*)')} AS error_rate
FROM fact GROUP BY check_date
""")

GOLD_EXECUTIVE_KPIS = _with_chain(f"""
, agg AS (
  SELECT count(*) AS total_checks, count(DISTINCT website_name) AS total_websites,
    avg(response_time_ms) AS avg_response_time_ms,
    sum(CASE WHEN is_success THEN 1 ELSE 0 END) AS successful_checks,
    sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS failed_checks,
    sum(CASE WHEN sla_breach THEN 1 ELSE 0 END) AS sla_breach_count
  FROM fact
)
SELECT *, {_pct('successful_checks', 'total_checks')} AS uptime_percentage,
  {_pct('failed_checks', 'total_checks')} AS error_rate,
  {_pct('sla_breach_count', 'total_checks')} AS sla_breach_percentage
FROM agg
""")

URL_SITE_MAP = """
WITH n AS (
  SELECT url AS raw_url, count(*) AS n_rows,
    rtrim(replace(replace(lower(regexp_replace(regexp_replace(url,
      '^[\\t\\n\\x0B\\f\\r \\x{1C}-\\x{1F}\\x{85}\\p{Z}]+', ''),
      '[\\t\\n\\x0B\\f\\r \\x{1C}-\\x{1F}\\x{85}\\p{Z}]+$', '')), 'https://', ''), 'http://', ''), '/') AS url
  FROM check_log WHERE url IS NOT NULL GROUP BY url
), h AS (
  SELECT *, regexp_replace(regexp_extract(url, '^([^/?#]*)', 1), '^.*@', '') AS a FROM n
), k AS (
  SELECT *, CASE WHEN starts_with(a, '[') THEN regexp_extract(a, '^\\[([^\\]]*)', 1)
    ELSE split_part(a, ':', 1) END AS host FROM h
)
SELECT raw_url, url,
  CASE WHEN host = '' THEN 'unknown' ELSE split_part(host, '.', 1) END AS website_name,
  CASE WHEN host = '' THEN 'unknown' ELSE regexp_extract(host, '([^.]*)$', 1) END AS domain,
  n_rows
FROM k
"""


def _ts(iso: str) -> str:
    return f"TIMESTAMPTZ '{iso}+00'"


SPLIT_SQL = _ts("2026-05-01 00:00:00")
FIRST_LOAD_SQL = _ts("2026-05-01 00:00:00")
SECOND_LOAD_SQL = _ts("2026-06-10 00:00:00")
BATCH_LOAD_SQL = f"CASE WHEN received_at < {SPLIT_SQL} THEN {FIRST_LOAD_SQL} ELSE {SECOND_LOAD_SQL} END"

# ---------------------------------------------------------------- profiles

PROFILE_ROW_COUNT = _with_chain("SELECT count(*) AS total_records FROM bronze")
PROFILE_STATUS_CODES = _with_chain(
    "SELECT status_code, count(*) AS status_code_count FROM bronze GROUP BY status_code "
    "ORDER BY status_code_count DESC, status_code ASC")
PROFILE_LATENCY_BUCKETS = _with_chain(
    "SELECT performance_bucket, count(*) AS bucket_count FROM bronze GROUP BY performance_bucket "
    "ORDER BY bucket_count DESC, performance_bucket ASC")
PROFILE_STATUS_GROUPS = _with_chain(
    "SELECT status_group, count(*) AS group_count FROM bronze GROUP BY status_group "
    "ORDER BY group_count DESC, status_group ASC")
PROFILE_LATENCY_STATS = _with_chain(
    "SELECT min(response_time_ms) AS min_response_time, max(response_time_ms) AS max_response_time, "
    "avg(response_time_ms) AS avg_response_time FROM bronze")
PROFILE_ERROR_SPLIT = _with_chain("SELECT is_error, count(*) AS total FROM bronze GROUP BY is_error")
LATEST_CHECKS = _with_chain(
    "SELECT * FROM bronze ORDER BY id DESC NULLS LAST, ingestion_time DESC, received_at DESC LIMIT 5")
SLOWEST_URLS = _with_chain(
    "SELECT url, avg(response_time_ms) AS avg_response_time FROM bronze GROUP BY url "
    "ORDER BY avg_response_time DESC, url ASC LIMIT 10")
RECENT_DAILY_VOLUME = _with_chain(
    "SELECT check_date, count(*) AS total_checks FROM bronze GROUP BY check_date "
    "ORDER BY check_date DESC LIMIT 10")
BRONZE_PROFILE_REPORT = _with_chain("""
SELECT 'row_count' AS section, '' AS item, CAST(count(*) AS DOUBLE) AS value FROM bronze
UNION ALL SELECT 'status_code', CAST(status_code AS VARCHAR), CAST(count(*) AS DOUBLE) FROM bronze GROUP BY status_code
UNION ALL SELECT 'performance_bucket', performance_bucket, CAST(count(*) AS DOUBLE) FROM bronze GROUP BY performance_bucket
UNION ALL SELECT 'status_group', status_group, CAST(count(*) AS DOUBLE) FROM bronze GROUP BY status_group
UNION ALL SELECT 'is_error', CASE WHEN is_error THEN 'true' ELSE 'false' END, CAST(count(*) AS DOUBLE) FROM bronze GROUP BY is_error
UNION ALL SELECT 'latency', 'min', min(response_time_ms) FROM bronze
UNION ALL SELECT 'latency', 'max', max(response_time_ms) FROM bronze
UNION ALL SELECT 'latency', 'avg', avg(response_time_ms) FROM bronze
""")

# ---------------------------------------------------------------- single rules

DQ_NOT_NULL = "SELECT * FROM check_log WHERE url IS NULL"
DQ_UNIQUE = "SELECT id, count(*) AS n FROM check_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
DQ_ACCEPTED_VALUES = (
    "SELECT status_code, count(*) AS n FROM check_log WHERE status_code IS NOT NULL "
    "AND NOT (status_code BETWEEN 100 AND 599) GROUP BY status_code")
DQ_RELATIONSHIPS = _with_chain(
    "SELECT point_id, website_name FROM index_points WHERE website_name IS NOT NULL "
    "AND website_name NOT IN (SELECT website_name FROM dim_website)")

# ---------------------------------------------------------------- reports

WEBSITE_STATUS_MIX = _with_chain(f"""
, c AS (SELECT website_name, status_group, count(*) AS n_checks FROM fact GROUP BY ALL)
SELECT website_name, status_group, n_checks,
  {_pct('n_checks', 'sum(n_checks) OVER (PARTITION BY website_name)')} AS share_pct
FROM c
""")

DAILY_SITE_REPORT = _with_chain(f"""
, sla AS (
  SELECT website_name, check_date, count(*) AS total_checks, count_if(sla_breach) AS sla_breach_count,
    {_pct('count_if(sla_breach)', 'count(*)')} AS sla_breach_percentage
  FROM fact GROUP BY ALL
), hourly AS (
  SELECT website_name, check_date, check_hour, avg(response_time_ms) AS a, count_if(is_error) AS e
  FROM fact GROUP BY ALL
), worst AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY website_name, check_date
    ORDER BY a DESC, check_hour ASC) AS rn FROM hourly) WHERE rn = 1
)
SELECT s.website_name, s.check_date, s.total_checks, s.sla_breach_count, s.sla_breach_percentage,
  w.check_hour AS worst_hour, w.a AS worst_hour_avg_ms, w.e AS worst_hour_errors
FROM sla s JOIN worst w USING (website_name, check_date)
""")

WEEKLY_HEALTH_SCORES = _with_chain(f"""
, w AS (
  SELECT website_key, CAST(date_trunc('week', check_date) AS DATE) AS week_start, website_name, domain,
    count(*) AS total_checks, count_if(is_success) AS ok, count_if(is_error) AS err, count_if(sla_breach) AS sla
  FROM fact GROUP BY ALL
), r AS (
  SELECT *, {_pct('ok', 'total_checks')} AS uptime_percentage, {_pct('err', 'total_checks')} AS error_rate,
    {_pct('sla', 'total_checks')} AS sla_breach_percentage FROM w
)
SELECT website_key, week_start, website_name, domain, total_checks, uptime_percentage, error_rate,
  sla_breach_percentage,
  greatest(0.0, round((100 - 0.5 * error_rate - 0.3 * sla_breach_percentage + 0.2 * uptime_percentage) * 100) / 100)
    AS health_score
FROM r
""")

DUPLICATE_DELIVERY_REPORT = _with_chain("""
, b AS (SELECT website_name, count(*) AS bronze_rows FROM bronze GROUP BY ALL),
k AS (SELECT website_name, count(*) AS kept_rows FROM dedup GROUP BY ALL),
d AS (SELECT website_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze) GROUP BY ALL),
ci AS (
  SELECT website_name, id FROM bronze WHERE id IS NOT NULL GROUP BY ALL
  HAVING count(DISTINCT response_time_ms) > 1 OR count(DISTINCT status_code) > 1
),
c AS (
  SELECT website_name, count(*) AS corrected_ids FROM ci GROUP BY ALL
)
SELECT b.website_name, b.bronze_rows, coalesce(k.kept_rows, 0) AS kept_rows,
  b.bronze_rows - coalesce(k.kept_rows, 0) AS removed_rows,
  b.bronze_rows - d.distinct_rows AS exact_repeats, coalesce(c.corrected_ids, 0) AS corrected_ids
FROM b LEFT JOIN k USING (website_name) LEFT JOIN d USING (website_name) LEFT JOIN c USING (website_name)
""")

# Strict daily cursor: rows received on the first receipt day, or whose probe
# time is at or above the largest probe time received on earlier days.
_STRICT_TAKEN = """
WITH days AS (
  SELECT CAST(received_at AS DATE) AS d, max(checked_at) AS m FROM check_log GROUP BY 1
), hist AS (
  SELECT d, max(m) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor,
    row_number() OVER (ORDER BY d) = 1 AS first_day
  FROM days
)
SELECT c.*, (h.first_day OR coalesce(c.checked_at >= h.cursor, false)) AS taken
FROM check_log c JOIN hist h ON CAST(c.received_at AS DATE) = h.d
"""

LATE_ARRIVAL_REPORT = f"""
WITH t AS ({_STRICT_TAKEN})
SELECT CAST(checked_at AS DATE) AS check_date, count(*) AS n_rows,
  count_if(epoch_us(received_at) - epoch_us(checked_at) > 3600000000) AS n_late,
  max((epoch_us(received_at) - epoch_us(checked_at)) / 1e6) AS max_lag_s,
  count_if(status_code IS NOT NULL AND url IS NOT NULL AND fix IS NOT NULL AND response_time_ms IS NOT NULL
    AND status_message IS NOT NULL AND NOT taken) AS n_missed
FROM t WHERE checked_at IS NOT NULL GROUP BY 1
"""

_DAILY_LOADS = (
    "CAST(CAST(received_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'",
    f"SELECT * EXCLUDE (taken) FROM ({_STRICT_TAKEN}) WHERE taken",
)
BRONZE_INCREMENTAL_LOAD = _chain(*_DAILY_LOADS) + "\nSELECT * FROM bronze"

SCAN_INCREMENTAL = f"""
WITH cur AS (SELECT {_ts('2026-05-15 00:00:00')} AS c),
loaded AS (SELECT * FROM check_log, cur WHERE received_at < c),
new AS (SELECT check_log.* FROM check_log, cur WHERE checked_at >= c
  AND NOT EXISTS (SELECT 1 FROM loaded l WHERE l.id IS NOT DISTINCT FROM check_log.id
    AND l.url IS NOT DISTINCT FROM check_log.url AND l.status_code IS NOT DISTINCT FROM check_log.status_code
    AND l.status_message IS NOT DISTINCT FROM check_log.status_message
    AND l.response_time_ms IS NOT DISTINCT FROM check_log.response_time_ms
    AND l.fix IS NOT DISTINCT FROM check_log.fix AND l.checked_at IS NOT DISTINCT FROM check_log.checked_at
    AND l.received_at IS NOT DISTINCT FROM check_log.received_at
    AND l.probe_region IS NOT DISTINCT FROM check_log.probe_region))
SELECT *, max(checked_at) OVER () AS next_cursor FROM new
"""

SOURCE_TABLE_SCAN = "SELECT * FROM check_log"
SCAN_SQL_TABLES = """
SELECT 'check_log' AS table_name, count(*) AS n_rows FROM check_log
UNION ALL SELECT 'model_catalog', count(*) FROM model_catalog
UNION ALL SELECT 'index_points', count(*) FROM index_points
UNION ALL SELECT 'questions', count(*) FROM questions
UNION ALL SELECT 'chat_turns', count(*) FROM chat_turns
"""

POINT_IDS = """
SELECT point_id, CAST(CAST(('0x' || substr(sha1(point_id), 1, 16)) AS UBIGINT) AS DECIMAL(20, 0)) AS id
FROM (SELECT DISTINCT point_id FROM index_points)
"""

# ---------------------------------------------------------------- loads

BRONZE_FULL_LOAD = BRONZE_CHECKS
LOAD_APPEND = _chain(BATCH_LOAD_SQL) + "\nSELECT * FROM bronze"
LOAD_REPLACE = _chain(SECOND_LOAD_SQL, f"SELECT * FROM check_log WHERE NOT (received_at < {SPLIT_SQL})") + \
    "\nSELECT * FROM bronze"

_LATEST_PER_BATCH = f"""
, batches AS (SELECT *, received_at < {SPLIT_SQL} AS first_batch FROM bronze),
reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY first_batch, id ORDER BY checked_at DESC, received_at DESC,
      url, status_code, status_message, response_time_ms, fix, probe_region) AS rn
    FROM batches WHERE id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM batches WHERE id IS NULL
)
"""

LOAD_MERGE = _chain(BATCH_LOAD_SQL) + _LATEST_PER_BATCH + """
SELECT * EXCLUDE (first_batch) FROM reduced r
WHERE NOT r.first_batch OR r.id IS NULL
   OR r.id NOT IN (SELECT id FROM reduced WHERE NOT first_batch AND id IS NOT NULL)
"""

LOAD_UPSERT = _chain(BATCH_LOAD_SQL) + f"""
, batches AS (SELECT *, received_at < {SPLIT_SQL} AS first_batch FROM bronze),
valid AS (
  SELECT * FROM batches WHERE NOT first_batch AND id IS NOT NULL
    AND id IN (SELECT id FROM batches WHERE NOT first_batch GROUP BY id HAVING count(*) = 1)
)
SELECT * EXCLUDE (first_batch) FROM batches
WHERE first_batch AND (id IS NULL OR id NOT IN (SELECT id FROM valid))
UNION ALL SELECT * EXCLUDE (first_batch) FROM valid
"""

LOAD_INSERT_ONLY = _chain(BATCH_LOAD_SQL) + f"""
, batches AS (SELECT *, received_at < {SPLIT_SQL} AS first_batch FROM bronze)
SELECT * EXCLUDE (first_batch) FROM batches WHERE first_batch
UNION ALL
SELECT * EXCLUDE (first_batch) FROM batches
WHERE NOT first_batch AND (id IS NULL OR id NOT IN (SELECT id FROM batches WHERE first_batch AND id IS NOT NULL))
"""

LOAD_SCD2 = """
WITH rows AS (
  SELECT id, CAST(CAST(received_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS e,
    {'url': url, 'status_code': status_code, 'status_message': status_message,
      'response_time_ms': response_time_ms, 'fix': fix, 'checked_at': checked_at} AS v,
    row_number() OVER (PARTITION BY id, CAST(received_at AS DATE) ORDER BY received_at DESC,
      url, status_code, status_message, response_time_ms, fix, checked_at) AS rn
  FROM check_log WHERE id IS NOT NULL
), snap AS (SELECT id, e, v FROM rows WHERE rn = 1
), ch AS (
  SELECT *, lag(v) OVER (PARTITION BY id ORDER BY e) AS prev FROM snap
), ver AS (
  SELECT id, v, e FROM ch WHERE prev IS NULL OR prev IS DISTINCT FROM v
)
SELECT id, v.url, v.status_code, v.status_message, v.response_time_ms, v.fix, v.checked_at,
  e AS valid_from, lead(e) OVER (PARTITION BY id ORDER BY e) AS valid_to
FROM ver
"""

# ---------------------------------------------------------------- search

_COSINE = """
  list_dot_product(CAST(q.vector AS DOUBLE[]), CAST(p.vector AS DOUBLE[]))
  / (sqrt(list_dot_product(CAST(q.vector AS DOUBLE[]), CAST(q.vector AS DOUBLE[])))
     * sqrt(list_dot_product(CAST(p.vector AS DOUBLE[]), CAST(p.vector AS DOUBLE[]))))
"""

VECTOR_SEARCH = f"""
WITH pts AS (
  SELECT * FROM index_points WHERE vector IS NOT NULL AND len(vector) > 0
    AND list_bool_or(list_transform(vector, lambda x: x <> 0))
), s AS (
  SELECT q.question_id, p.point_id, {_COSINE} AS score
  FROM questions q JOIN pts p ON len(q.vector) = len(p.vector)
  WHERE q.vector IS NOT NULL
)
SELECT question_id, CAST(hit_rank AS INTEGER) AS hit_rank, point_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, point_id ASC) AS hit_rank FROM s
) WHERE hit_rank <= 8
"""

VECTOR_SEARCH_FILTERED = f"""
WITH pts AS (
  SELECT * FROM index_points WHERE vector IS NOT NULL AND len(vector) > 0
    AND list_bool_or(list_transform(vector, lambda x: x <> 0))
), s AS (
  SELECT q.question_id, p.point_id, {_COSINE} AS score
  FROM questions q JOIN pts p ON len(q.vector) = len(p.vector) AND p.source_table = q.filter_source_table
  WHERE q.vector IS NOT NULL AND q.filter_source_table IS NOT NULL
)
SELECT question_id, CAST(hit_rank AS INTEGER) AS hit_rank, point_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, point_id ASC) AS hit_rank FROM s
) WHERE hit_rank <= 8
"""

# ---------------------------------------------------------------- documents

TABLE_DOCUMENTS = """
WITH g AS (
  SELECT *, CASE model_name
    WHEN 'gold_hourly_performance' THEN 'website_name + check_date + check_hour'
    WHEN 'gold_sla_monitoring' THEN 'website_name + check_date'
    WHEN 'gold_website_rankings' THEN 'website_name'
    WHEN 'gold_website_health_summary' THEN 'website_name'
    WHEN 'gold_error_trends' THEN 'check_date'
    WHEN 'gold_executive_kpis' THEN 'single snapshot row'
    ELSE 'table specific grain' END AS g
  FROM model_catalog
)
SELECT 'table::' || model_name AS point_id, 'table' AS doc_type, model_name AS source_table, model_name,
  g AS grain,
  array_to_string(
    ['Model: ' || model_name, 'Type: table', 'Purpose: ' || coalesce(description, ''), 'Grain: ' || g, 'Columns:']
    || list_transform(coalesce(columns, []), lambda c: '- ' || coalesce(c.name, '') || ': ' || coalesce(c.description, ''))
    || ['Use this document to find which table answers a monitoring question.'], chr(10)) AS text
FROM g
"""

SCAN_MODEL = GOLD_HOURLY_PERFORMANCE + "\nORDER BY website_name, check_date, check_hour LIMIT 1000"

# ---------------------------------------------------------------- model runs

_CHAIN_NAMES = ("raw", "complete", "normalized", "hosted", "bronze", "dedup", "dim_website",
                "dim_status", "dim_time", "fact")


def _prefixed_chain_body(prefix: str, load_time_sql: str, raw_sql: str) -> str:
    """The chain's definitions with every definition name prefixed, so two
    runs can sit in one statement."""
    import re

    body = (_HERE / "chain.sql").read_text().replace(":load_time", load_time_sql).replace(":raw_sql", raw_sql)
    return re.sub(r"\b(" + "|".join(_CHAIN_NAMES) + r")\b", lambda m: prefix + m.group(1), body)


def _model_counts(fact: str, views_from: str) -> str:
    return f"""
SELECT 'int_website_dedup' AS model_name, 'view' AS materialization, count(*) AS n_rows FROM {views_from}dedup
UNION ALL SELECT 'int_check_enrichment', 'view', count(*) FROM {views_from}dedup
UNION ALL SELECT 'int_error_metrics', 'view', count(DISTINCT website_name) FROM {views_from}dedup
UNION ALL SELECT 'int_latency_metrics', 'view', count(DISTINCT website_name) FROM {views_from}dedup
UNION ALL SELECT 'dim_website', 'table', count(*) FROM {views_from}dim_website
UNION ALL SELECT 'dim_status', 'table', count(*) FROM {views_from}dim_status
UNION ALL SELECT 'dim_time', 'table', count(*) FROM {views_from}dim_time
UNION ALL SELECT 'fct_website_checks', 'incremental', count(*) FROM {fact}
UNION ALL SELECT 'gold_website_health_summary', 'table', count(*)
  FROM (SELECT DISTINCT website_key, website_name, domain FROM {fact})
UNION ALL SELECT 'gold_website_rankings', 'table', count(DISTINCT website_name) FROM {fact}
UNION ALL SELECT 'gold_sla_monitoring', 'table', count(*) FROM (SELECT DISTINCT website_name, check_date FROM {fact})
UNION ALL SELECT 'gold_hourly_performance', 'table', count(*)
  FROM (SELECT DISTINCT website_name, check_date, check_hour FROM {fact})
UNION ALL SELECT 'gold_error_trends', 'table', count(DISTINCT check_date) FROM {fact}
UNION ALL SELECT 'gold_executive_kpis', 'table', 1
"""


SILVER_GOLD_BUILD = _with_chain(_model_counts("fact", ""))

_INCREMENTAL = (
    _chain(BATCH_LOAD_SQL)
    + ",\n"
    + _prefixed_chain_body("run1_", FIRST_LOAD_SQL, f"SELECT * FROM check_log WHERE received_at < {SPLIT_SQL}")
    + """,
high AS (SELECT max(checked_at) AS m FROM run1_fact),
taken AS (SELECT f.* FROM fact f, high WHERE high.m IS NULL OR f.checked_at > high.m),
incremental_fact AS (
  SELECT * FROM run1_fact WHERE check_key NOT IN (SELECT check_key FROM taken)
  UNION ALL SELECT * FROM taken
)
"""
)

FACT_INCREMENTAL = _INCREMENTAL + "SELECT * FROM incremental_fact"
SILVER_GOLD_INCREMENTAL_RUN = _INCREMENTAL + _model_counts("incremental_fact", "")

PROBE_REGION_LATENCY = _with_chain(f"""
SELECT probe_region, check_date, count(*) AS total_checks, avg(response_time_ms) AS avg_response_time_ms,
  quantile_cont(response_time_ms, 0.95) AS p95_latency_ms,
  {_pct('count_if(is_error)', 'count(*)')} AS error_rate,
  {_pct('count_if(response_time_ms >= 1000)', 'count(*)')} AS sla_breach_percentage
FROM dedup GROUP BY probe_region, check_date
""")

_OUTAGES = """,
instants AS (
  SELECT website_key, website_name, domain, checked_at, bool_and(is_error) AS down, count(*) AS n
  FROM fact GROUP BY ALL
),
neighbours AS (
  SELECT *, lag(checked_at) OVER w AS before_at, lag(down) OVER w AS before_down,
    lead(checked_at) OVER w AS after_at, lead(down) OVER w AS after_down
  FROM instants WINDOW w AS (PARTITION BY website_key ORDER BY checked_at)
),
numbered AS (
  SELECT *, count_if(down AND NOT coalesce(before_down AND checked_at - before_at <= INTERVAL 24 HOUR, false))
    OVER (PARTITION BY website_key ORDER BY checked_at) AS run
  FROM neighbours
),
outages AS (
  SELECT website_key, website_name, domain, min(checked_at) AS outage_start, max(checked_at) AS outage_end,
    CAST(sum(n) AS BIGINT) AS failed_probes,
    max(CASE WHEN NOT after_down AND after_at - checked_at <= INTERVAL 24 HOUR THEN after_at END) AS recovered_at
  FROM numbered WHERE down GROUP BY website_key, website_name, domain, run
)
"""
SITE_AVAILABILITY_WINDOWS = _chain() + _OUTAGES + "SELECT * FROM outages"

CONCURRENT_OUTAGES = _chain() + _OUTAGES + """,
days AS (SELECT check_date, count(DISTINCT website_key) AS sites_probed FROM fact GROUP BY check_date),
moments AS (
  SELECT DISTINCT outage_start AS moment FROM outages UNION SELECT CAST(check_date AS TIMESTAMPTZ) FROM days
),
levels AS (
  SELECT moment, count(website_key) AS n FROM moments LEFT JOIN outages
    ON outage_start <= moment AND (moment < recovered_at OR (recovered_at IS NULL AND moment <= outage_end))
  GROUP BY moment
)
SELECT check_date, sites_probed, max(n) AS peak_sites_down,
  CASE WHEN max(n) > 0 THEN arg_min(moment, (-n, moment)) END AS peak_at
FROM days JOIN levels ON CAST(moment AS DATE) = check_date GROUP BY check_date, sites_probed
"""

MONTHLY_SITE_AVAILABILITY = _chain() + _OUTAGES + """,
months AS (SELECT DISTINCT website_key, website_name, domain, CAST(date_trunc('month', check_date) AS DATE) AS month_start FROM fact),
clipped AS (
  SELECT m.*, outage_start, greatest(outage_start, CAST(month_start AS TIMESTAMPTZ)) AS a,
    least(coalesce(recovered_at, outage_end), CAST(month_start + INTERVAL 1 MONTH AS TIMESTAMPTZ)) AS b
  FROM months m LEFT JOIN outages o ON o.website_key = m.website_key
),
summed AS (
  SELECT website_key, month_start, website_name, domain,
    count_if(coalesce(CAST(date_trunc('month', outage_start) AS DATE) = month_start, false)) AS n_outages,
    coalesce(sum(CASE WHEN outage_start IS NOT NULL AND b > a THEN epoch_us(b) - epoch_us(a) END), 0) / 1e6 AS downtime_s
  FROM clipped GROUP BY ALL
)
SELECT *, (1 - downtime_s / (date_diff('day', month_start, CAST(month_start + INTERVAL 1 MONTH AS DATE)) * 86400)) * 100
  AS availability_pct FROM summed
"""

LATENCY_TRENDS = _with_chain("""
SELECT *, CASE WHEN prev_7d_ms > 0 THEN avg_7d_ms / prev_7d_ms END AS trend_ratio FROM (
SELECT f.website_key, f.check_date, f.website_name, f.domain, avg(f.response_time_ms) AS avg_response_time_ms,
  (SELECT avg(g.response_time_ms) FROM fact g WHERE g.website_key = f.website_key
    AND g.check_date BETWEEN f.check_date - 6 AND f.check_date) AS avg_7d_ms,
  (SELECT avg(g.response_time_ms) FROM fact g WHERE g.website_key = f.website_key
    AND g.check_date BETWEEN f.check_date - 13 AND f.check_date - 7) AS prev_7d_ms
FROM fact f GROUP BY f.website_key, f.check_date, f.website_name, f.domain)
""")

ERROR_REMEDY_REPORT = _with_chain("""
SELECT website_name, domain, status_code, CAST(sum(n) AS BIGINT) AS n_errors, min(first_at) AS first_error_at,
  max(last_at) AS last_error_at, arg_min(fix, (-n, fix)) AS top_fix, max(n) AS top_fix_count
FROM (
  SELECT website_name, domain, status_code, fix, count(*) AS n, min(checked_at) AS first_at, max(checked_at) AS last_at
  FROM dedup WHERE is_error GROUP BY ALL
) GROUP BY website_name, domain, status_code
""")

LAGGED_MERGE_MISSED_REPORT = """
WITH numbered AS (SELECT *, CAST(received_at AS DATE) AS arrival FROM check_log),
arrivals AS (SELECT arrival, max(checked_at) AS top FROM numbered GROUP BY arrival),
cursors AS (
  SELECT arrival, max(top) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor FROM arrivals
),
complete AS (
  SELECT id, CAST(checked_at AS DATE) AS check_date, epoch_us(cursor) - epoch_us(checked_at) AS behind,
    coalesce(checked_at < cursor - INTERVAL 1 HOUR, false) AS missed
  FROM numbered JOIN cursors USING (arrival)
  WHERE status_code IS NOT NULL AND url IS NOT NULL AND fix IS NOT NULL
    AND response_time_ms IS NOT NULL AND status_message IS NOT NULL AND checked_at IS NOT NULL
)
SELECT check_date, count(*) AS n_rows, count_if(missed) AS n_missed,
  count_if(missed AND (id IS NULL OR id NOT IN (SELECT id FROM complete WHERE NOT missed AND id IS NOT NULL))) AS n_lost,
  max(CASE WHEN missed THEN behind END) / 1e6 AS needed_lag_s
FROM complete GROUP BY check_date
"""

LATE_DATA_REPAIR_RUN = (
    _chain()
    + ",\n"
    + _prefixed_chain_body("old_", *_DAILY_LOADS)
    + """,
old_rows AS (SELECT check_date, count(*) AS n FROM old_bronze GROUP BY check_date),
new_rows AS (SELECT check_date, count(*) AS n FROM bronze GROUP BY check_date),
old_days AS (SELECT check_date, count(*) AS n, count_if(is_error) AS errors FROM old_fact GROUP BY check_date),
new_days AS (SELECT check_date, count(*) AS n, count_if(is_error) AS errors FROM fact GROUP BY check_date)
SELECT check_date, coalesce(o.n, 0) AS bronze_rows_before, r.n AS bronze_rows_after,
  coalesce(a.n, 0) AS total_checks_before, b.n AS total_checks_after,
  coalesce(a.errors, 0) AS total_errors_before, b.errors AS total_errors_after
FROM new_rows r LEFT JOIN old_rows o USING (check_date) LEFT JOIN old_days a USING (check_date)
JOIN new_days b USING (check_date)
WHERE coalesce(o.n, 0) < r.n
"""
)

MONITORING_GAPS = _chain() + _OUTAGES + """,
ended AS (SELECT *, coalesce(after_at, (SELECT max(checked_at) FROM fact)) AS until FROM neighbours)
SELECT website_key, checked_at AS gap_start, website_name, domain, after_at AS gap_end,
  (epoch_us(until) - epoch_us(checked_at)) / 1e6 AS gap_s, down AS down_before
FROM ended WHERE until - checked_at > INTERVAL 24 HOUR
"""

DAILY_FIGURES_SETTLING = _with_chain(f"""
, reports AS (
  SELECT DISTINCT CAST(CAST(received_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMPTZ) AS known_at FROM check_log
),
kept AS (
  SELECT known_at, check_date, is_error, row_number() OVER (PARTITION BY known_at, url, checked_at
    ORDER BY id DESC NULLS LAST, received_at DESC NULLS LAST, status_code ASC NULLS LAST, status_message ASC NULLS LAST,
      response_time_ms ASC NULLS LAST, fix ASC NULLS LAST, probe_region ASC NULLS LAST) AS rn
  FROM reports JOIN bronze ON received_at < known_at
),
figures AS (
  SELECT check_date, known_at, count(*) AS total_checks, count_if(is_error) AS total_errors
  FROM kept WHERE rn = 1 GROUP BY check_date, known_at
),
changed AS (
  SELECT * FROM figures WINDOW w AS (PARTITION BY check_date ORDER BY known_at)
  QUALIFY lag(total_checks) OVER w IS DISTINCT FROM total_checks OR lag(total_errors) OVER w IS DISTINCT FROM total_errors
)
SELECT check_date, known_at, CAST(date_diff('day', check_date + 1, CAST(known_at AS DATE)) AS INTEGER) AS days_after,
  total_checks, total_errors, {_pct('total_errors', 'total_checks')} AS error_rate,
  known_at = max(known_at) OVER (PARTITION BY check_date) AS is_final
FROM changed
""")

STREAM_STATUS_ALERTS = _with_chain("""
, probes AS (
  SELECT website_name, domain, received_at, checked_at, bool_and(is_error) AS failed FROM bronze GROUP BY ALL
),
taken AS (
  SELECT *, max(checked_at) OVER (PARTITION BY website_name, domain ORDER BY received_at, checked_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM probes
),
counting AS (
  SELECT *, lag(failed, 1, false) OVER (PARTITION BY website_name, domain ORDER BY checked_at) AS was_down
  FROM taken WHERE newest IS NULL OR checked_at > newest
)
SELECT website_name, domain, checked_at, received_at, CASE WHEN failed THEN 'down' ELSE 'up' END AS alert
FROM counting WHERE failed <> was_down
""")
