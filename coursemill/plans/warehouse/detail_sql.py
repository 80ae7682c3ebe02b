"""DuckDB SQL queries for the final state of the detail layer after all loads."""

from coursemill.plans.sql_snippets import (
    STATES,
    extract_ids,
    items,
    status_code_to_label,
    value,
    values,
)
from coursemill.plans.warehouse.staging_sql import (
    LATEST_LOAD_FILTER,
    PROGRAMMES,
    STAGING_CTES,
)


def _version_history_sql(snapshot_table: str, order_by: str) -> str:
    return f"""
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order_by})::INT AS version,
               version = count(*) OVER (PARTITION BY id)
               AND EXISTS (FROM {snapshot_table} s WHERE s.id = v.id AND {LATEST_LOAD_FILTER}) AS status
        FROM (SELECT * EXCLUDE crawl_date, min(crawl_date) AS effective_date
              FROM {snapshot_table} WHERE id IS NOT NULL GROUP BY ALL) v"""


WITH_DETAIL = f"""
    WITH {STAGING_CTES},
    programmes AS (
        SELECT crawl_date, id AS plan_id, on_check, laboriousness, p, programme
        FROM plan_details, unnest({items("body", PROGRAMMES)}) WITH ORDINALITY AS _(programme, p)),
    editor_copies AS (
        SELECT crawl_date, plan_id, p, n,
               {values("editor", "id BIGINT, username, first_name, last_name, email, isu_number")}
        FROM programmes, unnest({items("programme", "editors")}) WITH ORDINALITY AS _(editor, n)),
    listed_programs AS (
        SELECT crawl_date, {values("w", "id BIGINT, discipline_code, title, description, status")}
        FROM listed_plans, unnest({items("e", "wp_in_academic_plan")}) AS _(w)),
    owners AS (
        SELECT crawl_date, {value("w", "discipline_code")} AS code, min(id) AS owner
        FROM listed_units, unnest({items("e", "work_programs")}) AS _(w) GROUP BY ALL),
    programme_snapshots AS (
        SELECT crawl_date, {values("programme", "id BIGINT, title, qualification")},
               on_check, laboriousness,
               coalesce({value("programme", "structural_unit.id", "BIGINT")}, -1) AS unit_id,
               {values("programme", "year INT")}
        FROM programmes),
    work_program_snapshots AS (
        SELECT l.crawl_date, id, discipline_code, title AS wp_title,
               {status_code_to_label("status")} AS wp_status, coalesce(owner, -1) AS unit_id,
               description AS wp_description
        FROM listed_programs l LEFT JOIN owners o
          ON o.crawl_date = l.crawl_date AND code IS NOT DISTINCT FROM discipline_code
        QUALIFY row_number() OVER (PARTITION BY l.crawl_date, id
            ORDER BY unit_id, discipline_code, wp_title, wp_status, wp_description) = 1),
    id_lists AS (
        SELECT id, {extract_ids(items("e", "wp_in_academic_plan"))} AS wp_ids,
               {extract_ids(items("e", PROGRAMMES))} AS up_ids
        FROM listed_plans WHERE {LATEST_LOAD_FILTER}),
    dds_editors AS (
        SELECT * EXCLUDE (crawl_date, plan_id, p, n) FROM editor_copies WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY crawl_date DESC, plan_id DESC, p DESC, n DESC) = 1),
    dds_states AS (
        SELECT state_id::BIGINT AS id, min(status) AS cop_state, state_name
        FROM listed_programs JOIN {STATES} ON state_name = {status_code_to_label("status")}
        GROUP BY state_id, state_name, crawl_date
        QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY state_name)),
    dds_units AS (
        SELECT id, first(title ORDER BY title IS NULL, n DESC, title) AS unit_title,
               NULL::BIGINT AS faculty_id, count(title) AS titles
        FROM (SELECT id, title, count(*) AS n FROM listed_units
              WHERE id IS NOT NULL AND {LATEST_LOAD_FILTER} GROUP BY ALL)
        GROUP BY id),
    dds_plans AS ({_version_history_sql(
        "programme_snapshots",
        "effective_date, title, qualification, on_check, laboriousness, unit_id, year",
    )}),
    dds_work_programs AS ({_version_history_sql("work_program_snapshots", "effective_date")}),
    dds_plan_editors AS (
        SELECT plan_id AS up_id, id AS editor_id FROM editor_copies WHERE {LATEST_LOAD_FILTER}),
    dds_discipline_plans AS (
        SELECT wp_id, up_id
        FROM (SELECT id, unnest(wp_ids) AS wp_id, unnest(up_ids) FROM id_lists)
        JOIN (SELECT id, unnest(up_ids) AS up_id FROM id_lists) USING (id))"""

EDITORS = f"{WITH_DETAIL} FROM dds_editors"
APPROVAL_STATES = f"{WITH_DETAIL} FROM dds_states"
UNITS = f"{WITH_DETAIL} FROM dds_units"
PROGRAMME_HISTORY = f"{WITH_DETAIL} FROM dds_plans"
WORK_PROGRAM_HISTORY = f"{WITH_DETAIL} FROM dds_work_programs"
PLAN_EDITORS = f"{WITH_DETAIL} FROM dds_plan_editors"
DISCIPLINE_PLANS = f"{WITH_DETAIL} FROM dds_discipline_plans"
