-- Shared definitions: raw probe log -> bronze -> deduplicated probes ->
-- dimensions -> fact, written independently of the DataFrame code as a
-- cross-check. Parameter :load_time is the bronze load time literal.
raw AS (:raw_sql),
complete AS (
  SELECT * FROM raw
  WHERE status_code IS NOT NULL AND url IS NOT NULL AND fix IS NOT NULL
    AND response_time_ms IS NOT NULL AND status_message IS NOT NULL AND checked_at IS NOT NULL
),
normalized AS (
  SELECT *,
    rtrim(replace(replace(lower(regexp_replace(regexp_replace(url,
      '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+', ''), '[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '')),
      'https://', ''), 'http://', ''), '/') AS url_n
  FROM complete
),
hosted AS (
  SELECT *,
    CASE WHEN starts_with(regexp_replace(regexp_extract(url_n, '^([^/?#]*)', 1), '^.*@', ''), '[')
         THEN regexp_extract(regexp_replace(regexp_extract(url_n, '^([^/?#]*)', 1), '^.*@', ''), '^\[([^\]]*)', 1)
         ELSE split_part(regexp_replace(regexp_extract(url_n, '^([^/?#]*)', 1), '^.*@', ''), ':', 1)
    END AS host
  FROM normalized
),
bronze AS (
  SELECT
    id, url_n AS url, status_code,
    CASE WHEN status_code = 999 THEN 'Invalid' ELSE status_message END AS status_message,
    response_time_ms,
    lower(regexp_replace(regexp_replace(fix,
      '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+', ''), '[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '')) AS fix,
    checked_at, received_at, probe_region,
    CASE WHEN host = '' THEN 'unknown' ELSE split_part(host, '.', 1) END AS website_name,
    CASE WHEN host = '' THEN 'unknown' ELSE regexp_extract(host, '([^.]*)$', 1) END AS domain,
    response_time_ms / 1000.0 AS response_time_s,
    CASE WHEN response_time_ms <= 200 THEN 'fast'
         WHEN response_time_ms >= 201 AND response_time_ms <= 800 THEN 'moderate'
         WHEN response_time_ms >= 801 AND response_time_ms <= 1000 THEN 'slow'
         ELSE 'critical' END AS performance_bucket,
    CASE WHEN status_code BETWEEN 200 AND 299 THEN 'success'
         WHEN status_code BETWEEN 300 AND 399 THEN 'redirection'
         WHEN status_code BETWEEN 400 AND 499 THEN 'client_error'
         WHEN status_code BETWEEN 500 AND 599 THEN 'server_error'
         ELSE 'invalid_error' END AS status_group,
    status_code >= 400 AS is_error,
    status_code BETWEEN 200 AND 299 AS is_success,
    status_code BETWEEN 300 AND 399 AS is_redirect,
    response_time_ms > 1000 AS is_slow_response,
    CAST(checked_at AS DATE) AS check_date,
    CAST(month(checked_at) AS INTEGER) AS check_month,
    CAST(year(checked_at) AS INTEGER) AS check_year,
    CAST(hour(checked_at) AS INTEGER) AS check_hour,
    dayname(checked_at) AS check_day_name,
    :load_time AS ingestion_time,
    :load_time AS load_time
  FROM hosted
),
dedup AS (
  SELECT * EXCLUDE (rn),
    date_trunc('minute', checked_at) AS check_minute,
    date_trunc('hour', checked_at) AS check_hour_ts,
    CAST(day(checked_at) AS INTEGER) AS check_day,
    CAST(dayofweek(checked_at) AS INTEGER) AS check_day_of_week,
    dayofweek(checked_at) IN (0, 6) AS is_weekend,
    hour(checked_at) BETWEEN 9 AND 18 AS is_business_hour
  FROM (
    SELECT *, row_number() OVER (PARTITION BY url, checked_at
      ORDER BY ingestion_time DESC NULLS LAST, id DESC NULLS LAST, received_at DESC NULLS LAST,
        status_code ASC NULLS LAST, status_message ASC NULLS LAST, response_time_ms ASC NULLS LAST,
        fix ASC NULLS LAST, probe_region ASC NULLS LAST) AS rn
    FROM bronze
  ) WHERE rn = 1
),
dim_website AS (
  SELECT md5(website_name || '|' || domain) AS website_key, website_name, domain
  FROM (SELECT DISTINCT website_name, domain FROM bronze)
),
dim_status AS (
  SELECT md5(CAST(status_code AS VARCHAR) || '|' || status_group) AS status_key,
         status_code, status_group, is_error, is_success, is_redirect
  FROM (SELECT DISTINCT status_code, status_group, is_error, is_success, is_redirect FROM bronze)
),
dim_time AS (
  SELECT md5(strftime(check_date, '%Y-%m-%d')) AS time_key, check_date,
         min(check_year) AS check_year, min(check_month) AS check_month,
         CAST(quarter(check_date) AS INTEGER) AS quarter,
         CAST(weekofyear(check_date) AS INTEGER) AS week_of_year,
         min(check_day_name) AS check_day_name, min(check_hour) AS check_hour,
         bool_or(is_weekend) AS is_weekend, bool_or(is_business_hour) AS is_business_hour
  FROM dedup GROUP BY check_date
),
fact AS (
  SELECT
    CASE WHEN d.id IS NOT NULL THEN 'id:' || CAST(d.id AS VARCHAR)
      ELSE md5(coalesce(d.url, '') || '|' ||
        coalesce(strftime(d.checked_at, '%Y-%m-%d %H:%M:%S') ||
          CASE WHEN epoch_us(d.checked_at) % 1000000 <> 0
               THEN '.' || lpad(CAST(epoch_us(d.checked_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END, '') || '|' ||
        coalesce(CAST(d.status_code AS VARCHAR), '') || '|' ||
        coalesce(CAST(d.response_time_ms AS VARCHAR), '') || '|' ||
        coalesce(d.status_message, ''))
    END AS check_key,
    d.id, d.url, d.website_name, d.domain, d.status_code, d.status_message, d.status_group,
    d.response_time_ms, d.response_time_s,
    CASE WHEN d.response_time_ms IS NULL THEN 'unknown' WHEN d.response_time_ms < 200 THEN 'fast'
         WHEN d.response_time_ms < 1000 THEN 'moderate' WHEN d.response_time_ms < 3000 THEN 'slow'
         ELSE 'very_slow' END AS performance_bucket,
    d.is_error, d.is_success, d.is_redirect, d.is_slow_response, d.checked_at, d.check_date,
    d.check_month, d.check_year, d.check_hour, d.check_day_name, d.ingestion_time, d.load_time,
    CASE WHEN d.is_error THEN 'critical' WHEN d.status_code >= 500 THEN 'critical'
         WHEN d.status_code >= 400 THEN 'warning' WHEN d.response_time_ms IS NULL THEN 'unknown'
         WHEN d.response_time_ms < 500 THEN 'healthy' WHEN d.response_time_ms < 2000 THEN 'degraded'
         ELSE 'critical' END AS health_status,
    coalesce(d.response_time_ms >= 1000, false) AS sla_breach,
    t.time_key, w.website_key, s.status_key
  FROM dedup d
  LEFT JOIN dim_time t ON d.check_date = t.check_date
  LEFT JOIN dim_website w ON d.website_name = w.website_name AND d.domain = w.domain
  LEFT JOIN dim_status s ON d.status_code = s.status_code AND d.status_group = s.status_group
)
