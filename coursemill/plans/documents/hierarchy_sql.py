"""DuckDB SQL equivalents of the module hierarchy queries."""

from coursemill.plans.documents.entities_sql import IN_LATEST_CRAWL, WITH_ENTITIES

_WITH_PATHS = f"""{WITH_ENTITIES},
    current_modules AS (FROM modules WHERE id IS NOT NULL AND {IN_LATEST_CRAWL}),
    edges AS (
        SELECT id AS parent, unnest(string_split(childs_id, ','))::BIGINT AS child
        FROM current_modules),
    paths AS (
        SELECT id AS top, id AS part, [id] AS visited FROM current_modules
        UNION ALL
        SELECT top, child, list_append(visited, child) FROM paths JOIN edges ON parent = part
        WHERE NOT list_contains(visited, child))"""

CLOSURE = f"""{_WITH_PATHS}
    SELECT top AS ancestor_id, part AS module_id, min(len(visited) - 1)::INT AS distance
    FROM paths WHERE top <> part GROUP BY ALL"""

CREDIT_ROLLUP = rf"""{_WITH_PATHS},
    slots AS (
        SELECT id AS part,
               unnest(string_split(change_blocks_of_work_programs_in_modules_id, ','))::BIGINT AS id
        FROM current_modules),
    filling AS (
        SELECT id, unnest(string_split(work_program_id, ','))::BIGINT AS wp_id
        FROM change_blocks_of_work_programs_in_modules WHERE {IN_LATEST_CRAWL}),
    offered AS (
        SELECT DISTINCT top, wp_id FROM paths JOIN slots USING (part) JOIN filling USING (id)),
    entries AS (
        SELECT id AS wp_id, trim(unnest(string_split(ze_v_sem, ',')), ' ') AS entry
        FROM work_programs WHERE {IN_LATEST_CRAWL})
    SELECT id AS module_id, laboriousness AS declared,
        (SELECT count(DISTINCT part) FROM paths WHERE top = m.id) AS modules,
        (SELECT count(*) FROM offered WHERE top = m.id) AS work_programs,
        (SELECT coalesce(sum(TRY_CAST(entry AS DOUBLE)), 0) FROM offered JOIN entries USING (wp_id)
         WHERE top = m.id AND regexp_full_match(entry, '[0-9]+(\.[0-9]+)?')) AS offered_credits
    FROM current_modules m"""
