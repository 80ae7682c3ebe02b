"""DuckDB SQL queries for marts built from crawled data and table row counts after a refresh."""

from coursemill.plans.sql_snippets import status_code_to_label, union, value
from coursemill.plans.warehouse.detail_sql import WITH_DETAIL
from coursemill.plans.warehouse.staging_sql import (
    LATEST_LOAD_FILTER,
    STAGING_CTES,
    SYLLABUS_LISTS,
)

_MART_CTES = f"""{WITH_DETAIL},
    mart_plans AS (
        SELECT p.*, u.id AS known_unit_id, unit_title, faculty_id,
               concat(isu_number, ' ', first_name, ' ', last_name) AS editor_fullname
        FROM dds_plans p
        LEFT JOIN dds_units u ON u.id = p.unit_id
        LEFT JOIN dds_plan_editors b ON b.up_id = p.id
        LEFT JOIN dds_editors e ON e.id = b.editor_id),
    mart_disciplines AS (
        SELECT w.*, unit_title, p.title AS up_title, p.qualification, p.on_check AS up_on_check,
               p.year AS up_year
        FROM dds_work_programs w
        LEFT JOIN dds_units u ON u.id = w.unit_id
        LEFT JOIN dds_discipline_plans b ON b.wp_id = w.id
        FULL JOIN dds_plans p ON p.id = b.up_id)"""

PLAN_MART = f"{_MART_CTES} FROM mart_plans"
DISCIPLINE_MART = f"{_MART_CTES} FROM mart_disciplines"

YEAR_MART = f"""
    WITH {STAGING_CTES}
    SELECT ap_isu_id::VARCHAR AS ap_isu_id, op_title, discipline_code, title AS disc_title,
           description, {value("structural_unit", "title")} AS su_title,
           {", ".join(SYLLABUS_LISTS)}, {status_code_to_label("expertise_status")} AS state_name
    FROM (SELECT ap_isu_id, title AS op_title, unnest(wp_ids) AS wp_id FROM year_programs)
    JOIN syllabi ON id = wp_id"""

_CURRENT_ROW_COUNT = "count(*) FILTER (status)"
TABLE_SIZES = _MART_CTES + union(
    f"""SELECT '{name}' AS table_name, '{layer}' AS layer, count(*) AS row_count,
               {current_count_expr}::BIGINT AS current_rows
        FROM {from_clause or name}"""
    for name, layer, current_count_expr, from_clause in (
        (
            "stg_work_programs",
            "stg",
            "NULL",
            f"listed_plans WHERE {LATEST_LOAD_FILTER}",
        ),
        ("stg_units", "stg", "NULL", f"listed_units WHERE {LATEST_LOAD_FILTER}"),
        ("stg_plan_detail", "stg", "NULL", f"plan_details WHERE {LATEST_LOAD_FILTER}"),
        ("dds_editors", "dds", "NULL", None),
        ("dds_states", "dds", "NULL", None),
        ("dds_units", "dds", "NULL", None),
        ("dds_plans", "dds", _CURRENT_ROW_COUNT, None),
        ("dds_work_programs", "dds", _CURRENT_ROW_COUNT, None),
        ("dds_plan_editors", "dds", "NULL", None),
        ("dds_discipline_plans", "dds", "NULL", None),
        ("mart_plans", "cdm", "NULL", None),
        ("mart_disciplines", "cdm", "NULL", None),
    )
)
