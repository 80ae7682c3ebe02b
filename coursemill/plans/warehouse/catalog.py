"""Warehouse table catalog. Name prefixes identify the layer: stg, dds or cdm (``mart_``)."""

from pyspark.sql import SparkSession

from coursemill.runtime import resolve_output_folder
from coursemill.sources.store import Table

LAYERS = {"stg": "stg", "dds": "dds", "mart": "cdm"}

DESCRIPTION_COLUMNS = """
    id bigint, plan_type string, direction_id string, ns_id string, direction_code string,
    direction_name string, edu_program_id string, edu_program_name string, faculty_id string,
    faculty_name string, training_period string, university_partner string, up_country string,
    lang string, military_department boolean, total_intensity string, ognp_id string,
    ognp_name string, selection_year string"""
INTERNSHIP_COLUMNS = """
    id bigint, discipline_code string, title string, year string, authors string, op_leader string,
    language string, qualification string, kind_of_practice string, way_of_doing_practice string,
    format_practice string, ze_v_sem string, number_of_semesters string, structural_unit string"""
TOOL_COLUMNS = """
    id bigint, wp_id bigint, tool_type string, tool_name string, description string,
    check_point boolean, deadline int, semester int, min_score decimal(18,4),
    max_score decimal(18,4), discipline_sections string, evaluation_criteria string"""
EDITOR_COLUMNS = """
    id bigint, username string, first_name string, last_name string, email string,
    isu_number string"""
PROGRAMME_VERSION_COLUMNS = """
    id bigint, title string, qualification string, on_check string, laboriousness int,
    unit_id bigint, year int, effective_date date, version int, status boolean"""
WORK_PROGRAM_VERSION_COLUMNS = """
    id bigint, discipline_code string, wp_title string, wp_status string, unit_id bigint,
    wp_description string, effective_date date, version int, status boolean"""
EFFECTIVE_TIME_COLUMNS = "effective_date date", "effective_at timestamp_ntz"
SYLLABUS_COLUMNS = """
    prerequisites string, discipline_sections string, bibliographic_reference string,
    outcomes string, certification_evaluation_tools string"""

SCHEMAS = {
    "stg_work_programs": """
        id bigint, academic_plan_in_field_of_study string, wp_in_academic_plan string,
        programmes int, work_programs int""",
    "stg_practice": f"{INTERNSHIP_COLUMNS}, editors string",
    "stg_units": "portal_id bigint, id bigint, title string, work_programs string, listed int",
    "stg_plan_detail": """
        id bigint, ap_isu_id bigint, on_check string, laboriousness int,
        academic_plan_in_field_of_study string, programmes int""",
    "stg_wp_detail": f"""
        id bigint, discipline_code string, title string, description string,
        structural_unit string, {SYLLABUS_COLUMNS}, expertise_status string""",
    "stg_disc_by_year": "id bigint, ap_isu_id bigint, title string, work_programs string",
    "stg_evaluation_tools": TOOL_COLUMNS,
    "stg_markup": """
        id bigint, title string, discipline_code string, prerequisites string, outcomes string""",
    "stg_plan_description": DESCRIPTION_COLUMNS,
    "stg_plan_blocks": f"""
        crawl_date date, {DESCRIPTION_COLUMNS}, disciplines_blocks string, blocks int""",
    "dds_editors": EDITOR_COLUMNS,
    "dds_editor_conflicts": "load_date date, id bigint, copies bigint",
    "dds_states": "id bigint, cop_state string, state_name string",
    "dds_units": "id bigint, unit_title string, faculty_id bigint, titles bigint",
    "dds_unit_conflicts": "load_date date, id bigint, unit_title string, titles bigint",
    "dds_plans": PROGRAMME_VERSION_COLUMNS,
    "dds_work_programs": WORK_PROGRAM_VERSION_COLUMNS,
    "dds_plans_intraday": PROGRAMME_VERSION_COLUMNS.replace(*EFFECTIVE_TIME_COLUMNS),
    "dds_work_programs_intraday": WORK_PROGRAM_VERSION_COLUMNS.replace(
        *EFFECTIVE_TIME_COLUMNS
    ),
    "dds_plan_editors": "up_id bigint, editor_id bigint",
    "dds_discipline_plans": "wp_id bigint, up_id bigint",
    "mart_plans": f"""
        {PROGRAMME_VERSION_COLUMNS}, known_unit_id bigint, unit_title string, faculty_id bigint,
        editor_fullname string""",
    "mart_disciplines": f"""
        {WORK_PROGRAM_VERSION_COLUMNS}, unit_title string, up_title string, qualification string,
        up_on_check string, up_year int""",
    "mart_disc_by_year": f"""
        ap_isu_id string, op_title string, discipline_code string, disc_title string,
        description string, su_title string, {SYLLABUS_COLUMNS}, state_name string""",
    "mart_plan_status": """
        edu_program_name string, selection_year int, unit_title string, level_name string,
        up_id bigint, state_name string, state_count bigint, annotated bigint""",
    "mart_unit_status": """
        wp_id bigint, discipline_code string, wp_title string, state_name string,
        unit_title string, description_flag int, number_od_editors bigint""",
    "mart_evaluation_tools": """
        up_id bigint, edu_program_name string, level_name string, selection_year int,
        up_unit string, discipline_code string, wp_title string, disc_unit string,
        state_name string, tool_type string, tool_id bigint""",
}

# Uniqueness is validated on the written rows before a load is published.
UNIQUE_KEYS = {
    "stg_evaluation_tools": ("id",),
    "stg_markup": ("id",),
    "stg_plan_description": ("id",),
    "dds_editors": ("id",),
    "dds_states": ("state_name",),
    "dds_units": ("id",),
}


def get_table_layer(name: str) -> str:
    """Return a table's layer based on its name prefix."""
    return LAYERS[name.partition("_")[0]]


class Warehouse:
    """Tables stored at ``<folder>/<layer>/<name>``. Omit ``folder`` for a new, empty warehouse."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, "warehouse", folder)

    def __getitem__(self, name: str) -> Table:
        path = f"{self.folder}/{get_table_layer(name)}/{name}"
        return Table(self.spark, path, SCHEMAS[name], UNIQUE_KEYS.get(name, ()))
