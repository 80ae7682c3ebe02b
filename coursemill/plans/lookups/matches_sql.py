"""DuckDB SQL equivalents of the join and set operation lookups."""

from coursemill.plans.sql_snippets import value
from coursemill.plans.warehouse.staging_sql import STAGING_CTES

PLAN_DISCIPLINES = """
    SELECT wp_id, up_id, edu_program_name, wp_title
    FROM wp_up JOIN study_plans ON id = up_id JOIN disciplines USING (wp_id)"""
DISCIPLINES_WITH_EDITORS = """
    SELECT wp_id, wp_title, unit_title, editor_id
    FROM disciplines LEFT JOIN org_units ON id = unit_id LEFT JOIN wp_editor USING (wp_id)"""
MARKUP_COVERAGE = """
    SELECT DISTINCT coalesce(d.wp_id, id) AS wp_id, d.wp_id IS NOT NULL AS listed,
           id IS NOT NULL AS marked_up
    FROM disciplines d FULL JOIN wp_markup ON id = d.wp_id"""
TAUGHT_DISCIPLINES = """
    SELECT * FROM disciplines WHERE wp_id IN (SELECT wp_id FROM wp_up WHERE up_id IS NOT NULL)"""
UNAPPROVED_MARKUP = """
    SELECT id, title, discipline_code FROM wp_markup
    WHERE id NOT IN (SELECT wp_id FROM disciplines WHERE wp_status = 4)"""
COURSE_ROWS_BY_CODE = """
    SELECT wp_id, discipline_code, courses
    FROM disciplines
    LEFT JOIN (SELECT discipline_code AS code, count(*) AS courses FROM online_courses GROUP BY ALL)
      ON code IS NOT DISTINCT FROM discipline_code"""
PRECEDING_PLANS = """
    SELECT * FROM (
        SELECT edu_program_id, selection_year, id,
            (SELECT min(e.id) FROM study_plans e WHERE e.edu_program_id = p.edu_program_id
               AND e.selection_year = p.selection_year - 1) AS preceding_id
        FROM study_plans p)
    WHERE preceding_id IS NOT NULL"""
SYLLABUS_FACULTIES = f"""
    WITH {STAGING_CTES}
    SELECT u.id AS unit_id, s.id AS wp_id, unit_title, faculty_id
    FROM syllabi s JOIN org_units u ON u.id = {value("structural_unit", "id", "BIGINT")}"""
COURSE_CATALOGUE = """
    SELECT discipline_code, wp_title AS title, unit_id FROM disciplines
    UNION ALL BY NAME SELECT * EXCLUDE id FROM online_courses"""
WORK_PROGRAM_TITLES = """
    SELECT id, title, true AS marked_up FROM wp_markup
    UNION ALL
    SELECT wp_id, min(wp_title), false FROM disciplines ANTI JOIN wp_markup ON id = wp_id
    GROUP BY wp_id"""
DELETED_WORK_PROGRAMS = """
    SELECT id FROM wp_snapshots WHERE id IS NOT NULL
    GROUP BY id HAVING max(snapshot_date) < (SELECT max(snapshot_date) FROM wp_snapshots)"""
