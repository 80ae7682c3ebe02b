"""Listed plan ids and document fetch outcomes in DuckDB SQL."""

from coursemill.plans.warehouse.staging_sql import LATEST_LOAD_FILTER, STAGING_CTES

PLAN_IDS = f"""
    WITH {STAGING_CTES}
    SELECT crawl_date, id AS plan_id, count(*) AS listings
    FROM listed_plans WHERE id IS NOT NULL GROUP BY ALL"""

FETCH_OUTCOMES = f"""
    WITH {STAGING_CTES},
    tried AS (
        SELECT id, fetch_id, strlen(body) AS bytes, http_status = 200 AND json_valid(body) AS usable
        FROM (SELECT DISTINCT crawl_date, id, id::VARCHAR AS request_key FROM listed_plans
              WHERE id IS NOT NULL AND {LATEST_LOAD_FILTER})
        LEFT JOIN plan_documents USING (crawl_date, request_key))
    SELECT id AS plan_id,
        CASE WHEN bool_or(usable) THEN 'ok' WHEN count(fetch_id) > 0 THEN 'failed'
             ELSE 'missing' END AS outcome,
        count(DISTINCT fetch_id) AS attempts,
        max(fetch_id) FILTER (usable) AS fetch_id,
        arg_max(bytes, fetch_id) FILTER (usable) AS body_bytes
    FROM tried GROUP BY id"""
