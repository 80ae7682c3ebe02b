"""Schema discovery for plan documents in DuckDB SQL."""

from coursemill.plans.documents.entities_sql import DOCUMENTS

DOCUMENT_FIELDS = f"""
    WITH RECURSIVE {DOCUMENTS},
    visited AS (
        SELECT crawl_date, plan_id, '' AS above, NULL::VARCHAR AS name, e FROM plan_copies
        UNION ALL
        SELECT crawl_date, plan_id, concat(above, nullif(name, 'childs') || '.'),
               unnest(json_keys(e)), unnest(json_extract(e, '$.*') || json_extract(e, '$[*]'))
        FROM visited WHERE json_type(e) IN ('OBJECT', 'ARRAY'))
    SELECT crawl_date, above || name AS field_path,
        CASE WHEN json_type(e) IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(e))
             WHEN json_type(e) = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
        count(*) AS occurrences, count(DISTINCT plan_id) AS plans
    FROM visited WHERE name IS NOT NULL
    GROUP BY ALL"""
