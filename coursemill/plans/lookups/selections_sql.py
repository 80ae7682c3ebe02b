"""DuckDB SQL equivalents of the selection lookups."""

from coursemill.plans.quality.profiles_sql import REGISTER_COLUMNS
from coursemill.plans.sql_snippets import nullify_missing

_REGISTER_TEXT_COLUMNS = (
    "discipline_code",
    "title",
    "authors",
    "qualification",
    "wp_status",
    "lang",
)

PLAN_DIRECTORY = """
    SELECT id AS up_id, edu_program_name AS programme, selection_year AS intake FROM study_plans"""
READINGS_WITHOUT_PROSE = """
    SELECT * EXCLUDE (description, discipline_sections, evaluation_criteria) FROM tool_records"""
WORK_PROGRAM_FIELDS = """
    SELECT wp_id AS id, wp_title AS title, wp_status AS status, wp_description AS description
    FROM disciplines"""
RECENT_PLANS = "SELECT * FROM study_plans WHERE selection_year > 2020"
ENROLLED_PLANS = """
    SELECT * FROM study_plans
    WHERE (level_id = 1 AND selection_year > 2018) OR (level_id = 2 AND selection_year > 2020)
       OR level_id = 3"""
DESCRIBED_DISCIPLINES = "SELECT * FROM disciplines WHERE wp_description IS NOT NULL"
MARKUP_WITHOUT_OUTCOMES = """
    SELECT id, title, discipline_code FROM wp_markup WHERE try(json(outcomes))::VARCHAR = '[]'"""
OPEN_DISCIPLINES = (
    "SELECT * FROM disciplines WHERE coalesce(wp_status, 0) NOT IN (4, 5)"
)
FILLED_EXPORT_ROWS = f"""
    SELECT * FROM wp_snapshots
    WHERE {" OR ".join(f"{name} IS NOT NULL" for name in REGISTER_COLUMNS)}"""
DISCIPLINE_UNITS = "SELECT wp_id, coalesce(unit_id, -1) AS unit_id FROM disciplines"
CLEANED_EXPORTS = f"""
    SELECT * REPLACE ({", ".join(f"{nullify_missing(name)} AS {name}" for name in _REGISTER_TEXT_COLUMNS)})
    FROM wp_snapshots"""
DISCIPLINES_BY_UNIT = """
    SELECT unit_id, discipline_code, wp_id, wp_title FROM disciplines
    ORDER BY unit_id NULLS LAST, discipline_code DESC NULLS FIRST, wp_id"""
