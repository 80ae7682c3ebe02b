"""Plan semester loads, content changes and source mismatches in DuckDB SQL."""

from coursemill.plans.documents.entities_sql import DOCUMENTS, IN_LATEST_CRAWL
from coursemill.plans.sql_snippets import extract_ids, items, value, values
from coursemill.plans.warehouse.staging_sql import LATEST_LOAD_FILTER, STAGING_CTES

_TOP_MODULES = "discipline_blocks_in_academic_plan[*].modules_in_discipline_block"

WITH_PLACEMENTS = f"""
    WITH RECURSIVE {DOCUMENTS},
    all_modules AS (
        SELECT crawl_date, plan_id, 0 AS depth,
               unnest({items("e", _TOP_MODULES)}) AS module
        FROM plan_copies
        UNION ALL
        SELECT crawl_date, plan_id, depth + 1, unnest({items("module", "childs")})
        FROM all_modules),
    placements AS (
        SELECT crawl_date, plan_id, depth, {value("program", "id", "BIGINT")} AS wp_id,
               {values("program", "ze_v_sem")}, {values("slot", "change_type")},
               list_min(TRY_CAST(json_extract_string(slot, '$.semester_start[*]') AS INT[]))
                   AS start
        FROM all_modules,
             unnest({items("module", "change_blocks_of_work_programs_in_modules")}) AS s(slot),
             unnest({items("slot", "work_program")}) AS p(program)
        WHERE wp_id IS NOT NULL)"""

SEMESTER_LOAD = rf"""{WITH_PLACEMENTS},
    compulsory AS (
        FROM placements WHERE {IN_LATEST_CRAWL} AND change_type = 'Required' AND start IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY plan_id, wp_id ORDER BY start, ze_v_sem NULLS LAST) = 1)
    SELECT plan_id, (start + n - 1)::INT AS semester, sum(entry::DOUBLE) AS credits,
           count(*) AS work_programs
    FROM compulsory, unnest(string_split(ze_v_sem, ',')) WITH ORDINALITY AS _(entry, n)
    WHERE regexp_full_match(trim(entry, ' '), '[0-9]+(\.[0-9]+)?') AND TRY_CAST(entry AS DOUBLE) > 0
    GROUP BY ALL"""

CONTENT_CHANGES = f"""{WITH_PLACEMENTS},
    steps AS (
        SELECT plan_id, crawl_date,
               lag(crawl_date) OVER (PARTITION BY plan_id ORDER BY crawl_date) AS previous_date
        FROM plan_copies QUALIFY previous_date IS NOT NULL),
    now AS (
        SELECT plan_id, crawl_date, wp_id, previous_date
        FROM steps JOIN placements USING (plan_id, crawl_date)),
    earlier AS (
        SELECT s.plan_id, s.crawl_date, wp_id, previous_date
        FROM steps s JOIN placements p ON p.plan_id = s.plan_id AND p.crawl_date = previous_date)
    SELECT *, 'added' AS change_kind FROM (FROM now EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM now)"""

SOURCE_MISMATCHES = f"""{WITH_PLACEMENTS}, {STAGING_CTES},
    in_list AS (
        SELECT id AS plan_id, unnest({extract_ids(items("e", "wp_in_academic_plan"))}) AS wp_id
        FROM listed_plans WHERE {LATEST_LOAD_FILTER}),
    in_document AS (SELECT plan_id, wp_id FROM placements WHERE {IN_LATEST_CRAWL})
    FROM (SELECT *, 'list' AS only_in FROM (FROM in_list EXCEPT FROM in_document)
          UNION ALL SELECT *, 'document' FROM (FROM in_document EXCEPT FROM in_list))
    WHERE wp_id IS NOT NULL
      AND plan_id IN (SELECT id FROM listed_plans WHERE {LATEST_LOAD_FILTER})
      AND plan_id IN (SELECT plan_id FROM plan_copies WHERE {IN_LATEST_CRAWL})"""
