"""DuckDB SQL versions of the staging tables and request key lists."""

from coursemill.plans.sql_snippets import (
    answers,
    extract_ids,
    items,
    join_list,
    join_json_array,
    json_text,
    length,
    value,
    values,
)

PROGRAMMES = "academic_plan_in_field_of_study"
SYLLABUS_LISTS = (
    "prerequisites",
    "discipline_sections",
    "bibliographic_reference",
    "outcomes",
    "certification_evaluation_tools",
)
LATEST_LOAD_FILTER = "crawl_date = (SELECT max(crawl_date) FROM api_responses)"


def select_json_fields(json_expr: str, *fields: str) -> str:
    """Build a select list that extracts the given fields as JSON strings."""
    return ", ".join(f"{json_text(json_expr, field)} AS {field}" for field in fields)


def unmarked_codes(intake_filter: str, exclude_approved: bool) -> str:
    """Build a query for codes with an empty markup list in plans matching ``intake_filter``."""
    return f"""
        SELECT DISTINCT discipline_code FROM wp_markup m
        WHERE '[]' IN (try(json(prerequisites))::VARCHAR, try(json(outcomes))::VARCHAR)
          AND id IN (SELECT wp_id FROM wp_up JOIN study_plans ON id = up_id WHERE {intake_filter})
          AND NOT EXISTS (
              FROM disciplines WHERE wp_id = m.id AND wp_status = 4 AND {exclude_approved})"""


def _concat_item_ids(json_col: str) -> str:
    json_expr = f"try(json({json_col}))"
    ids = extract_ids(f"json_extract({json_expr}, '$[*]')")
    return f"if(json_type({json_expr}) = 'ARRAY', {join_list(ids)}, NULL)"


STAGING_CTES = f"""
    answered_pages AS MATERIALIZED (
        {answers("api_responses", "endpoint, crawl_date, portal_id, request_key")}),
    last_answers AS MATERIALIZED ({answers("api_responses", "endpoint, request_key")}),
    document_answers AS MATERIALIZED ({answers("plan_documents", "crawl_date, request_key")}),
    listed_plans AS (
        SELECT crawl_date, {values("e", "id BIGINT")}, e
        FROM answered_pages, unnest({items("body", "results")}) AS _(e)
        WHERE endpoint = 'plan_list'),
    listed_units AS (
        SELECT crawl_date, portal_id, {values("e", "id BIGINT, title")}, e
        FROM answered_pages, unnest(json_extract(body, '$[*]')) AS _(e) WHERE endpoint = 'units'),
    plan_details AS (
        SELECT l.crawl_date, id, {values("body", "ap_isu_id BIGINT, on_check, laboriousness INT")},
               body
        FROM listed_plans l
        JOIN document_answers d ON d.crawl_date = l.crawl_date AND request_key = id::VARCHAR
        WHERE ap_isu_id IS NOT NULL),
    registry_ids AS (
        SELECT id, {values("programme", "ap_isu_id BIGINT")}
        FROM listed_plans, unnest({items("e", PROGRAMMES)}) AS _(programme) WHERE {LATEST_LOAD_FILTER}),
    description_objects AS (
        SELECT fetch_id, request_key, n, e
        FROM answered_pages,
             unnest(if(json_type(body, '$.result') = 'ARRAY', {items("body", "result")},
                       [json_extract(body, '$.result')])) WITH ORDINALITY AS _(e, n)
        WHERE endpoint = 'plan_description' AND json_type(e) = 'OBJECT'),
    descriptions AS (
        SELECT {values("e", "id BIGINT, plan_type, direction_id, ns_id, direction_code")},
            {values("e", "direction_name, edu_program_id, edu_program_name, faculty_id")},
            {values("e", "faculty_name, training_period, university_partner, up_country, lang")},
            {values("e", "military_department BOOLEAN, total_intensity, ognp_id, ognp_name")},
            {values("e", "selection_year")}
        FROM description_objects SEMI JOIN last_answers USING (fetch_id)
        WHERE request_key IN (SELECT ap_isu_id::VARCHAR FROM registry_ids) AND id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_key::BIGINT DESC, n DESC) = 1),
    active_plans AS (
        FROM registry_ids WHERE ap_isu_id IN (
            SELECT id FROM descriptions
            WHERE (training_period = '2' AND selection_year > '2020')
               OR (training_period = '4' AND selection_year > '2018'))),
    year_programs AS (
        FROM (SELECT {values("body", "id BIGINT, ap_isu_id BIGINT, title")},
                     {extract_ids(items("body", "work_programs"))} AS wp_ids
              FROM active_plans a JOIN last_answers ON request_key = a.id::VARCHAR
              WHERE endpoint = 'wp_by_year')
        WHERE id IS NOT NULL AND title IS NOT NULL AND len(wp_ids) > 0),
    syllabi AS (
        SELECT {values("body", "id BIGINT, discipline_code, title, description")},
               {select_json_fields("body", "structural_unit", *SYLLABUS_LISTS)},
               {values("body", "expertise_status")}
        FROM last_answers WHERE endpoint = 'wp_detail')"""

LISTED_PLAN_IDS = f"""
    WITH {STAGING_CTES}
    SELECT id FROM listed_plans WHERE id IS NOT NULL AND {LATEST_LOAD_FILTER} ORDER BY id"""
REGISTRY_IDS = f"WITH {STAGING_CTES} FROM registry_ids"
ACTIVE_PLANS = f"WITH {STAGING_CTES} FROM active_plans"
CODES_TO_REFRESH = f"""
    SELECT *, row_number() OVER (ORDER BY discipline_code DESC NULLS FIRST) AS fetch_order
    FROM ({unmarked_codes("selection_year > 2018", exclude_approved=True)})"""

LISTED_PLANS = f"""
    WITH {STAGING_CTES}
    SELECT id, {select_json_fields("e", PROGRAMMES, "wp_in_academic_plan")},
           {length("e", PROGRAMMES)} AS programmes,
           {length("e", "wp_in_academic_plan")} AS work_programs
    FROM listed_plans WHERE {LATEST_LOAD_FILTER}"""

INTERNSHIPS = f"""
    WITH {STAGING_CTES}
    SELECT {values("e", "id BIGINT, discipline_code, title, year, authors, op_leader, language")},
        {values("e", "qualification, kind_of_practice, way_of_doing_practice, format_practice")},
        {values("e", "ze_v_sem, number_of_semesters, structural_unit")},
        {join_json_array("e", "editors")} AS editors
    FROM answered_pages, unnest({items("body", "results")}) AS _(e)
    WHERE endpoint = 'practice' AND {LATEST_LOAD_FILTER}"""

UNITS = f"""
    WITH {STAGING_CTES}
    SELECT portal_id, id, title, {select_json_fields("e", "work_programs")},
           {length("e", "work_programs")} AS listed
    FROM listed_units WHERE {LATEST_LOAD_FILTER}"""

PLAN_DETAILS = f"""
    WITH {STAGING_CTES}
    SELECT id, ap_isu_id, on_check, laboriousness, {select_json_fields("body", PROGRAMMES)},
           {length("body", PROGRAMMES)} AS programmes
    FROM plan_details WHERE {LATEST_LOAD_FILTER}"""

SYLLABI = f"WITH {STAGING_CTES} FROM syllabi"
DESCRIPTIONS = f"WITH {STAGING_CTES} FROM descriptions"
YEAR_PROGRAMS = f"""
    WITH {STAGING_CTES}
    SELECT id, ap_isu_id, title, {join_list("wp_ids")} AS work_program_ids FROM year_programs"""

DESCRIPTIONS_WITH_BLOCKS = f"""
    WITH {STAGING_CTES}, loads AS ({answers("api_responses", "endpoint, crawl_date, request_key")})
    SELECT crawl_date,
           {values("e", "id BIGINT, edu_program_name, lang, total_intensity, selection_year")},
           {select_json_fields("e", "disciplines_blocks")}, {length("e", "disciplines_blocks")} AS blocks
    FROM description_objects JOIN loads USING (fetch_id)"""

UPSERTED_TOOLS = """
    SELECT * EXCLUDE (record_id, fetched_at, late),
           CASE WHEN NOT late THEN 'kept' WHEN bool_and(late) OVER (PARTITION BY id) THEN 'inserted'
                ELSE 'updated' END AS action
    FROM (SELECT *, fetched_at >= TIMESTAMP '2023-11-01' AS late FROM tool_records)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY late DESC, record_id DESC) = 1"""

UPSERTED_MARKUP = f"""
    WITH {STAGING_CTES},
    fetched AS (
        SELECT {values("body", "id BIGINT, title, discipline_code")},
               {select_json_fields("body", "prerequisites", "outcomes")}
        FROM last_answers
        WHERE endpoint = 'markup' AND {value("body", "id", "BIGINT")} IS NOT NULL
          AND request_key IN (SELECT discipline_code FROM ({CODES_TO_REFRESH}))
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_key) = 1),
    upserted AS (
        SELECT *, if(id IN (SELECT id FROM wp_markup), 'updated', 'inserted') AS action FROM fetched
        UNION ALL
        SELECT id, title, discipline_code, prerequisites, outcomes, 'kept'
        FROM wp_markup ANTI JOIN fetched USING (id))
    SELECT id, title, discipline_code, {_concat_item_ids("prerequisites")} AS prerequisite_ids,
           {_concat_item_ids("outcomes")} AS outcome_ids, action
    FROM upserted"""
