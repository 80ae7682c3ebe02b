"""DuckDB reference queries for crawler health, computed over the complete attempt log."""

_ATTEMPTS_CTE = """
    WITH attempts AS (
        SELECT DISTINCT * EXCLUDE body, strlen(body) AS bytes,
               coalesce(http_status = 200 AND json_valid(body), false) AS good
        FROM api_responses)"""

HOURLY_HEALTH = f"""{_ATTEMPTS_CTE}
    SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts,
           count(*) FILTER (http_status IS NULL) AS timeouts,
           count(*) FILTER (http_status <> 200) AS http_errors,
           count(*) FILTER (http_status = 200 AND NOT good) AS bad_bodies,
           count(*) FILTER (good) AS usable,
           coalesce(sum(bytes) FILTER (good), 0)::BIGINT AS usable_bytes
    FROM attempts GROUP BY ALL"""

REPAIRS = f"""{_ATTEMPTS_CTE}
    SELECT f.fetch_id, f.endpoint, f.request_key, r.fetch_id AS repaired_by,
           (epoch_us(r.fetched_at) - epoch_us(f.fetched_at)) // 1000000 AS wait_seconds
    FROM attempts f
    LEFT JOIN (FROM attempts WHERE good) r
      ON r.portal_id = f.portal_id AND r.endpoint = f.endpoint AND r.request_key = f.request_key
     AND r.fetch_id > f.fetch_id
     AND r.fetched_at BETWEEN f.fetched_at AND f.fetched_at + INTERVAL 1 HOUR
    WHERE NOT f.good
    QUALIFY row_number() OVER (PARTITION BY f.fetch_id ORDER BY r.fetched_at, r.fetch_id) = 1"""
