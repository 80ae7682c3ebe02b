"""DuckDB SQL versions of the reports over the curated tables, written as plain joins."""

from coursemill.plans.sql_snippets import CURRENT_TOOLS, LEVELS, STATES
from coursemill.plans.warehouse.staging_sql import unmarked_codes

PLAN_STATUS = f"""
    SELECT edu_program_name, selection_year, unit_title, level_name, up_id, state_name,
           count(DISTINCT discipline_code) AS state_count, count(wp_description) AS annotated
    FROM study_plans p
    JOIN {LEVELS} USING (level_id)
    JOIN wp_up ON up_id = p.id
    JOIN disciplines USING (wp_id)
    JOIN {STATES} ON state_id = wp_status
    LEFT JOIN org_units u ON u.id = p.unit_id
    GROUP BY ALL"""

UNIT_STATUS = f"""
    SELECT wp_id, discipline_code, wp_title, state_name, unit_title,
           (wp_description IS NOT NULL)::INT AS description_flag,
           count(editor_id) AS number_od_editors
    FROM disciplines
    JOIN {STATES} ON state_id = wp_status
    LEFT JOIN org_units ON id = unit_id
    LEFT JOIN wp_editor USING (wp_id)
    GROUP BY ALL"""

_PLAN_JOINS = f"""
    study_plans p
    LEFT JOIN wp_up b ON b.up_id = p.id
    LEFT JOIN disciplines d ON d.wp_id = b.wp_id
    LEFT JOIN org_units u ON u.id = d.unit_id
    LEFT JOIN {STATES} ON state_id = wp_status
    LEFT JOIN wp_editor e ON e.wp_id = d.wp_id
    LEFT JOIN wp_markup m ON m.discipline_code = d.discipline_code"""

OFFICE_REPORT = f"""
    SELECT p.id AS up_id, edu_program_name, d.discipline_code, wp_title, unit_title, state_name,
           (wp_description IS NOT NULL)::INT AS description_flag, prerequisites_cnt, outcomes_cnt,
           count(editor_id) AS number_od_editors, 'portal.example/work-program/' || b.wp_id AS link
    FROM {_PLAN_JOINS}
    WHERE selection_year = 2022
    GROUP BY ALL"""

ONLINE_COURSES = """
    SELECT DISTINCT p.id, edu_program_name, selection_year, discipline_code, wp_title,
           c.title AS online_course_title, institution
    FROM online_courses c
    JOIN disciplines USING (discipline_code)
    JOIN wp_up USING (wp_id)
    JOIN study_plans p ON p.id = up_id
    ORDER BY p.id, discipline_code"""

EVALUATION_TOOLS = f"""
    SELECT p.id AS up_id, edu_program_name, level_name, selection_year, pu.unit_title AS up_unit,
           d.discipline_code, wp_title, u.unit_title AS disc_unit, state_name, tool_type,
           t.id AS tool_id
    FROM {_PLAN_JOINS}
    LEFT JOIN {LEVELS} USING (level_id)
    LEFT JOIN org_units pu ON pu.id = p.unit_id
    LEFT JOIN {CURRENT_TOOLS} t ON t.wp_id = d.wp_id
    WHERE (level_id = 1 AND selection_year > 2018) OR (level_id = 2 AND selection_year > 2020)
       OR level_id = 3"""

UNMARKED_COUNT = f"""
    SELECT count(discipline_code) AS unmarked_codes
    FROM ({unmarked_codes("selection_year = 2022", exclude_approved=False)})"""

UNMARKED_LIST = unmarked_codes("selection_year = 2022", exclude_approved=True)
