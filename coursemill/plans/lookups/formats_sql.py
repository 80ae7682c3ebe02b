"""DuckDB SQL equivalents of the formatting lookups."""

from coursemill.plans.documents.entities_sql import EDITORS, SLOTS
from coursemill.plans.sql_snippets import status_code_to_label

FIRST_OUTCOMES = """
    SELECT id, json_extract_string(try(json(outcomes)), '$[0].name') AS outcome FROM wp_markup"""
PLANS_AS_JSON = "SELECT id, to_json(study_plans)::VARCHAR AS plan FROM study_plans"
PLANS_AS_TEXT = "SELECT COLUMNS(*)::VARCHAR FROM study_plans"
SLOTS_AS_TEXT = f"""
    SELECT COLUMNS('^(id|change_type|discipline_block_module)$')::VARCHAR,
           '[' || COLUMNS('_(start|id)$') || ']'
    FROM ({SLOTS})"""
LAST_PAGES = """
    SELECT crawl_date, portal_id, endpoint, max(request_key::BIGINT) AS last_page
    FROM api_responses WHERE endpoint IN ('plan_list', 'practice') GROUP BY ALL"""
EXPORT_STATES = f"""
    SELECT row_id, wp_status, {status_code_to_label("wp_status")} AS state_name FROM wp_snapshots"""
DESCRIPTION_FLAGS = """
    SELECT wp_id, if(wp_description IS NULL, 0, 1) AS description_flag FROM disciplines"""
EDITOR_NAMES = f"""
    SELECT id, concat(isu_number, ' ', first_name, ' ', last_name) AS editor_fullname
    FROM ({EDITORS})"""
SYLLABUS_LINKS = (
    "SELECT editor_id, 'portal.example/work-program/' || wp_id AS link FROM wp_editor"
)
WHOLE_SCORES = """
    SELECT record_id::VARCHAR AS reading, trunc(max_score)::BIGINT AS points,
           check_point::INT AS flag
    FROM tool_records"""
READING_STAMPS = """
    SELECT record_id, strftime(fetched_at, '%d_%m_%Y') AS day,
           strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS stamp
    FROM tool_records"""
EXPORT_PERIODS = """
    SELECT snapshot_date, snapshot_date - 7 AS period_start, count(*) AS row_count
    FROM wp_snapshots GROUP BY ALL"""
PASS_MARKS = """
    SELECT record_id, round(min_score * 10000 / nullif(max_score, 0)) / 10000 AS pass_share,
           ceil(min_score)::BIGINT AS pass_points,
           CASE WHEN min_score + max_score IS NOT NULL
                THEN greatest(floor(max_score - min_score), 0) END::BIGINT AS spare_points
    FROM tool_records"""
OUTCOME_NAMES = """
    SELECT id, CASE WHEN json_type(listed) = 'ARRAY' THEN coalesce(list_aggregate(
               list_transform(json_extract(listed, '$[*]'),
                              lambda x: coalesce(json_extract_string(x, '$.name'), 'null')),
               'string_agg', '; '), '') END AS outcomes
    FROM (SELECT id, try(json(outcomes)) AS listed FROM wp_markup)"""
