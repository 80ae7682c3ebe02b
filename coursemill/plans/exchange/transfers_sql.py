"""DuckDB SQL queries for the expected results of the import and export jobs."""

from coursemill.plans.documents.entities_sql import DOCUMENTS, IN_LATEST_CRAWL
from coursemill.plans.quality.profiles_sql import REGISTER_COLUMNS
from coursemill.plans.sql_snippets import (
    extract_ids,
    items,
    nullify_missing,
    value,
    values,
)

LOADED_DISCIPLINES = f"""
    SELECT wp_id, {nullify_missing("discipline_code")} AS discipline_code,
           {nullify_missing("wp_title")} AS wp_title,
           wp_status, unit_id, {nullify_missing("wp_description")} AS wp_description
    FROM disciplines"""

STORED_PLANS = "SELECT * FROM study_plans"

_IS_BLANK_ROW = " AND ".join(f"{name} IS NULL" for name in REGISTER_COLUMNS)
_EMPTY_COLUMN_EXPRS = ", ".join(
    f"if(count({name}) = 0, '{name}', NULL)" for name in REGISTER_COLUMNS
)
DATED_COPIES = f"""
    SELECT snapshot_date, strftime(snapshot_date, '%d_%m_%Y') AS label,
           count(*) FILTER (NOT ({_IS_BLANK_ROW})) AS rows_stored, count(DISTINCT id) AS distinct_ids,
           count(*) FILTER ({_IS_BLANK_ROW}) AS blank_rows, concat_ws(',', {_EMPTY_COLUMN_EXPRS}) AS empty_columns
    FROM wp_snapshots GROUP BY snapshot_date"""

IMPORTED_PLANS = f"""
    WITH {DOCUMENTS}
    SELECT plan_id::VARCHAR AS plan_key,
           row_number() OVER (PARTITION BY portal_id ORDER BY plan_id)::INT AS file_position,
           {values("e", "on_check, laboriousness INT")},
           len({items("e", "academic_plan_in_field_of_study")})::INT AS programmes,
           len({items("e", "discipline_blocks_in_academic_plan")})::INT AS blocks,
           {value("e", "academic_plan_in_field_of_study[0].title")} AS first_title
    FROM plan_copies WHERE {IN_LATEST_CRAWL}"""

EXPORTED_MARKUP = f"""
    SELECT id, to_json(coalesce(list_filter(found, lambda x, n: x IS NOT NULL
               AND list_position(found, x) = n), []))::VARCHAR AS outcome_ids
    FROM (SELECT id, {extract_ids("json_extract(try(json(outcomes)), '$[*]')")} AS found FROM wp_markup)"""

EXPORTED_COLLECTION = f"""
    SELECT plan_key AS key,
           ((row_number() OVER (ORDER BY plan_key::BIGINT) - 1) % 500 + 1)::INT AS position,
           on_check
    FROM ({IMPORTED_PLANS})"""

EXPORTED_LINKS = "SELECT * FROM wp_up"

EXPORTED_DOCUMENTS = f"""
    WITH {DOCUMENTS}
    SELECT plan_id, {values("e", "on_check")} FROM plan_copies WHERE {IN_LATEST_CRAWL}"""
