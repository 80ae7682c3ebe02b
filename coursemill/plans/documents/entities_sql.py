"""DuckDB SQL equivalents of the entity table extracts."""

from coursemill.plans.sql_snippets import (
    extract_ids,
    items,
    join_list,
    join_json_array,
    union,
    value,
    values,
)


def id_list_sql(field_name: str) -> str:
    """Build a SQL expression that selects the ids in an array field of ``e`` as an aliased string."""
    ids_expr = extract_ids(items("e", field_name))
    has_all_ids = f"len({ids_expr}) > 0 AND list_count({ids_expr}) = len({ids_expr})"
    return f"if({has_all_ids}, {join_list(ids_expr)}, NULL) AS {field_name}_id"


def _deduplicate_by_id_sql(source_query: str, keep_blank: bool = False) -> str:
    return f"""
        SELECT * FROM ({source_query})
        WHERE {keep_blank} OR list_count(json_extract_string(e, '$.*')) > 0
        QUALIFY row_number() OVER (
            PARTITION BY crawl_date, {value("e", "id", "BIGINT")} ORDER BY place) = 1"""


def _unnest_children_sql(parent_table: str, field_name: str) -> str:
    return f"""
        SELECT crawl_date, list_append(place, n) AS place, child AS e
        FROM {parent_table}, unnest({items("e", field_name)}) WITH ORDINALITY AS _(child, n)"""


_APPROVAL_DATE = (
    f"{value('e', 'approval_date', 'TIMESTAMPTZ')} AT TIME ZONE 'UTC' AS approval_date"
)

DOCUMENTS = f"""
    usable_documents AS MATERIALIZED (
        SELECT * FROM plan_documents WHERE http_status = 200 AND json_valid(body)),
    plan_copies AS (
        SELECT crawl_date, portal_id, {value("body", "id", "BIGINT")} AS plan_id,
               [plan_id] AS place, body::JSON AS e
        FROM usable_documents WHERE plan_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY crawl_date, plan_id ORDER BY fetch_id DESC) = 1)"""
IN_LATEST_CRAWL = "crawl_date = (SELECT max(crawl_date) FROM plan_documents)"

_DEDUPLICATED_CTES = f"""
    programme_copies AS (
        SELECT crawl_date, place, json_extract(e, '$.academic_plan_in_field_of_study[0]') AS e
        FROM plan_copies),
    unit_copies AS ({_deduplicate_by_id_sql(
        "SELECT crawl_date, place, json_extract(e, '$.structural_unit') AS e FROM programme_copies"
    )}),
    fields_or_blanks AS (
        {_unnest_children_sql("programme_copies", "field_of_study")}
        UNION ALL
        SELECT crawl_date, place, NULL FROM programme_copies
        WHERE coalesce(len({items("e", "field_of_study")}), 0) = 0),
    field_copies AS ({_deduplicate_by_id_sql("FROM fields_or_blanks", keep_blank=True)}),
    editor_copies AS ({_deduplicate_by_id_sql(_unnest_children_sql("programme_copies", "editors"))}),
    block_copies AS (
        {_deduplicate_by_id_sql(_unnest_children_sql("plan_copies", "discipline_blocks_in_academic_plan"))}),
    module_tree AS (
        {_unnest_children_sql("block_copies", "modules_in_discipline_block")}
        UNION ALL {_unnest_children_sql("module_tree", "childs")}),
    module_copies AS ({_deduplicate_by_id_sql(
        "SELECT crawl_date, list_prepend(len(place), place) AS place, e FROM module_tree"
    )}),
    slot_copies AS (
        {_deduplicate_by_id_sql(_unnest_children_sql("module_copies", "change_blocks_of_work_programs_in_modules"))}),
    work_program_copies AS ({_deduplicate_by_id_sql(_unnest_children_sql("slot_copies", "work_program"))}),
    exam_copies AS ({_deduplicate_by_id_sql(_unnest_children_sql("slot_copies", "gia"))}),
    internship_copies AS ({_deduplicate_by_id_sql(_unnest_children_sql("slot_copies", "practice"))}),
    skill_set_copies AS ({_deduplicate_by_id_sql(_unnest_children_sql("work_program_copies", "zuns_for_wp"))}),
    skill_copies AS ({_deduplicate_by_id_sql(_unnest_children_sql("skill_set_copies", "zun_in_wp"))})"""

# One query per table, covering all crawls.
_TABLES = {
    "academic_plans": f"""
        SELECT crawl_date, plan_id AS id,
            if(json_type(e, '$.educational_profile') = 'ARRAY',
               {value("e", "educational_profile[0]")}, {value("e", "educational_profile")}
            ) AS educational_profile,
            {_APPROVAL_DATE},
            {values("e", "year INT, education_form, qualification, author BIGINT")},
            {values("e", "ap_isu_id BIGINT, on_check, laboriousness INT, can_edit BOOLEAN")},
            {values("e", "can_validate BOOLEAN, was_send_to_isu BOOLEAN, rating BOOLEAN")},
            {id_list_sql("discipline_blocks_in_academic_plan")},
            {value("e", "academic_plan_in_field_of_study[0].id", "BIGINT")}
                AS academic_plan_in_field_of_study_id
        FROM plan_copies""",
    "academic_plans_in_field_of_study": f"""
        SELECT * FROM (
            SELECT crawl_date,
                {values("e", "id BIGINT, year INT, qualification, title, plan_type")},
                {values("e", "training_period INT, total_intensity INT")},
                {values("e", "military_department BOOLEAN")},
                {join_json_array("e", "university_partner", "; ")} AS university_partner,
                unnest(coalesce(nullif({extract_ids(items("e", "field_of_study"))}, []), [NULL]))
                    AS field_of_study_id,
                {id_list_sql("editors")},
                {value("e", "structural_unit.id", "BIGINT")} AS structural_unit_id
            FROM programme_copies)
        WHERE len(list_distinct([UNPACK(COLUMNS(* EXCLUDE crawl_date)::VARCHAR)])) > 0""",
    "structural_units": f"""
        SELECT crawl_date, {values("e", "id BIGINT, title, isu_id BIGINT, short_name")}
        FROM unit_copies""",
    "fields_of_study": f"""
        SELECT crawl_date, {values("e", "id BIGINT, number, title, qualification")},
            {values("e", "faculty BIGINT, educational_profile")}
        FROM field_copies""",
    "editors": f"""
        SELECT crawl_date,
            {values("e", "id BIGINT, username, first_name, last_name, email, isu_number")}
        FROM editor_copies""",
    "blocks": f"""
        SELECT crawl_date, {values("e", "id BIGINT, name, laboriousness INT")},
            {id_list_sql("modules_in_discipline_block")}
        FROM block_copies""",
    "modules": f"""
        SELECT crawl_date, {values("e", "id BIGINT, name, type, selection_rule")},
            {values("e", "selection_parametr INT, laboriousness INT")},
            {id_list_sql("childs")}, {id_list_sql("change_blocks_of_work_programs_in_modules")}
        FROM module_copies""",
    "change_blocks_of_work_programs_in_modules": f"""
        SELECT crawl_date, {values("e", "id BIGINT, change_type, discipline_block_module BIGINT")},
            {join_json_array("e", "semester_start")} AS semester_start,
            {id_list_sql("practice")}, {id_list_sql("gia")}, {id_list_sql("work_program")}
        FROM slot_copies""",
    "work_programs": f"""
        SELECT crawl_date, {values("e", "id BIGINT, wp_in_fs_id BIGINT")}, {_APPROVAL_DATE},
            {values("e", "authors, discipline_code, title, qualification, ze_v_sem")},
            {values("e", "number_of_semesters INT, wp_status")}, {id_list_sql("zuns_for_wp")}
        FROM work_program_copies""",
    "gia": f"""
        SELECT crawl_date,
            {values("e", "id BIGINT, discipline_code, title, year INT, authors, op_leader")},
            {values("e", "ze_v_sem, type INT, gia_base BIGINT, structural_unit BIGINT")},
            {values("e", "relevance_marks INT")}, {join_json_array("e", "editors")} AS editors
        FROM exam_copies""",
    "practice": f"""
        SELECT crawl_date,
            {values("e", "id BIGINT, discipline_code, title, year INT, authors, op_leader")},
            {values("e", "language, qualification, kind_of_practice, format_practice, ze_v_sem")}
        FROM internship_copies""",
    "zuns_for_wp": f"""
        SELECT crawl_date, {values("e", "id BIGINT")}, {id_list_sql("zun_in_wp")}
        FROM skill_set_copies""",
    "zuns_in_wp": f"SELECT crawl_date, {values('e', 'id BIGINT, knowledge')} FROM skill_copies",
}
TABLE_NAMES = tuple(_TABLES)
WITH_ENTITIES = f"WITH RECURSIVE {DOCUMENTS}, {_DEDUPLICATED_CTES}, " + ", ".join(
    f"{name} AS ({query})" for name, query in _TABLES.items()
)


def latest_crawl_sql(table: str) -> str:
    """Build a query that selects one entity table from the latest crawl."""
    return f"{WITH_ENTITIES} SELECT * EXCLUDE crawl_date FROM {table} WHERE {IN_LATEST_CRAWL}"


PLANS = latest_crawl_sql("academic_plans")
PROGRAMMES = latest_crawl_sql("academic_plans_in_field_of_study")
UNITS = latest_crawl_sql("structural_units")
FIELDS_OF_STUDY = latest_crawl_sql("fields_of_study")
EDITORS = latest_crawl_sql("editors")
BLOCKS = latest_crawl_sql("blocks")
MODULES = latest_crawl_sql("modules")
SLOTS = latest_crawl_sql("change_blocks_of_work_programs_in_modules")
WORK_PROGRAMS = latest_crawl_sql("work_programs")
FINAL_EXAMS = latest_crawl_sql("gia")
INTERNSHIPS = latest_crawl_sql("practice")
SKILL_SETS = latest_crawl_sql("zuns_for_wp")
SKILLS = latest_crawl_sql("zuns_in_wp")

TABLE_SUMMARY = WITH_ENTITIES + union(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
               min(id) AS min_id, max(id) AS max_id
        FROM {name} WHERE {IN_LATEST_CRAWL}"""
    for name in TABLE_NAMES
)
