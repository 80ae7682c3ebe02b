"""Fetch portal API responses and parse them into staging rows.

Nested fields remain VARIANTs, which the staging tables store as JSON strings. Missing or invalid
responses are kept in the result with a reject reason. Rows from list endpoints retain their
``crawl_date``, so multiple crawls can be staged in one pass.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.loose_json import Json
from coursemill.functions.values import join_non_null
from coursemill.operators.rejects import (
    REJECT_REASON_COLUMN,
    reject,
    reject_missing_key,
)
from coursemill.plans.warehouse.catalog import (
    DESCRIPTION_COLUMNS,
    INTERNSHIP_COLUMNS,
    TOOL_COLUMNS,
)
from coursemill.sources.answers import fetch_by_key, fetch_list
from coursemill.sources.transport import PLAN_DETAIL, Transport

PROGRAMMES = "academic_plan_in_field_of_study"
LISTED_WORK_PROGRAMS = "wp_in_academic_plan"
# Maps each array field of a listed plan to the column that stores its length.
PLAN_LISTS = {PROGRAMMES: "programmes", LISTED_WORK_PROGRAMS: "work_programs"}
# If a tool appears on multiple pages, use the last page's record. Break ties by column values.
LATEST_TOOL_ORDER = """
    crawl_date DESC, portal_id DESC, try_cast(request_key AS bigint) DESC, struct(*) DESC"""


def _json_array_length(column: str) -> Column:
    return Json(F.col(column)).length()


def _flatten_response(responses: DataFrame) -> DataFrame:
    return responses.select("*", "answer.*").drop("answer")


def listed_plans(
    transport: Transport, lists: Collection[str] = PLAN_LISTS
) -> DataFrame:
    """Fetch the paginated plan list with the array fields in ``lists`` and their lengths.

    Both programmes and work programs are included by default.
    """
    schema = ", ".join(["id bigint", *(f"{name} variant" for name in lists)])
    df = fetch_list(transport, "plan_list", schema)
    return df.withColumns(
        {PLAN_LISTS[name]: _json_array_length(name) for name in lists}
    )


def fetch_internships(transport: Transport) -> DataFrame:
    """Fetch the paginated internship list, joining editor ids into a string."""
    df = fetch_list(
        transport, "practice", f"{INTERNSHIP_COLUMNS}, editors array<string>"
    )
    return df.withColumn("editors", join_non_null(F.col("editors")))


def listed_units(transport: Transport) -> DataFrame:
    """Fetch each portal's units with their work programs."""
    df = fetch_list(
        transport, "units", "id bigint, title string, work_programs variant"
    )
    return df.withColumn("listed", _json_array_length("work_programs"))


def fetch_assessment_tools(transport: Transport) -> DataFrame:
    """Fetch the paginated assessment tool list, rejecting rows without an id."""
    return reject_missing_key(fetch_list(transport, "evaluation_tools", TOOL_COLUMNS))


def plan_details(transport: Transport, requests: DataFrame) -> DataFrame:
    """Fetch each plan's header fields, rejecting plans without a registry id (``ap_isu_id``)."""
    schema = (
        f"ap_isu_id bigint, on_check string, laboriousness int, {PROGRAMMES} variant"
    )
    df = _flatten_response(fetch_by_key(transport, PLAN_DETAIL, requests, schema))
    return reject_missing_key(df, "ap_isu_id").withColumn(
        "programmes", _json_array_length(PROGRAMMES)
    )


def fetch_syllabi(transport: Transport, requests: DataFrame) -> DataFrame:
    """Fetch the details of each work program."""
    schema = """
        id bigint, discipline_code string, title string, description string,
        structural_unit variant, prerequisites variant, discipline_sections variant,
        bibliographic_reference variant, outcomes variant, certification_evaluation_tools variant,
        expertise_status string"""
    return _flatten_response(fetch_by_key(transport, "wp_detail", requests, schema))


def year_programs(transport: Transport, requests: DataFrame) -> DataFrame:
    """Fetch each plan's work programs for the current academic year.

    Rows are rejected unless they have an id, a title and at least one work program.
    """
    schema = "id bigint, ap_isu_id bigint, title string, work_programs variant"
    df = _flatten_response(fetch_by_key(transport, "wp_by_year", requests, schema))
    df = reject_missing_key(reject_missing_key(df, "id"), "title")
    return reject(
        df,
        F.coalesce(_json_array_length("work_programs"), F.lit(0)) == 0,
        "no work programs",
    )


def markup(transport: Transport, requests: DataFrame) -> DataFrame:
    """Fetch the prerequisites and outcomes for each discipline code."""
    schema = """
        id bigint, title string, discipline_code string, prerequisites variant, outcomes variant"""
    return reject_missing_key(
        _flatten_response(fetch_by_key(transport, "markup", requests, schema))
    )


def fetch_registry_descriptions(transport: Transport, requests: DataFrame) -> DataFrame:
    """Fetch programme descriptions from the registry, with their ``position`` in the response.

    A response may contain a single description or an array of descriptions.
    """
    responses = fetch_by_key(transport, "plan_description", requests, "result variant")
    result = Json(F.col("answer.result"))
    schema = f"{DESCRIPTION_COLUMNS}, disciplines_blocks variant"
    records = F.array_compact(
        F.coalesce(result.records(schema), F.array(result.read(schema)))
    )
    df = responses.select("*", F.posexplode_outer(records).alias("position", "found"))
    df = df.filter(f"position IS NOT NULL OR {REJECT_REASON_COLUMN} IS NOT NULL")
    descriptions = df.select("*", "found.*").drop("answer", "found")
    return descriptions.withColumn("blocks", _json_array_length("disciplines_blocks"))
