"""Transformations from the staging layer to the detail layer.

Inputs include ``crawl_date`` and store nested arrays as VARIANTs. These functions process each
crawl separately where needed, so they support both daily loads and full rebuilds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.codes import (
    UNKNOWN_UNIT_ID,
    state_name_to_id,
    state_code_to_name,
)
from coursemill.functions.loose_json import Json
from coursemill.operators.dedupe import first_per_key, most_frequent
from coursemill.operators.history import History
from coursemill.operators.joins import fan_out_join, null_safe_join
from coursemill.operators.nested import zip_arrays
from coursemill.plans.warehouse.catalog import EDITOR_COLUMNS
from coursemill.plans.warehouse.endpoints import LISTED_WORK_PROGRAMS, PROGRAMMES
from coursemill.runtime import materialize

LATEST_EDITOR_ORDER = "crawl_date DESC, plan_id DESC, position DESC"
HISTORIES = {"dds_plans": History(), "dds_work_programs": History(one_row_per_key=True)}


def _parse_json_records(column: str, schema: str) -> Column:
    return Json(F.col(column)).records(schema)


def editor_copies(details: DataFrame) -> DataFrame:
    """Explode each programme's editors, adding ``plan_id`` and ``position`` within the plan."""
    programmes = _parse_json_records(
        PROGRAMMES, f"editors array<struct<{EDITOR_COLUMNS}>>"
    )
    editors = F.posexplode(F.flatten(F.array_compact(programmes["editors"])))
    return details.select(
        "crawl_date", "id", editors.alias("position", "editor")
    ).selectExpr("crawl_date", "id AS plan_id", "position", "editor.*")


def plan_editors(details: DataFrame) -> DataFrame:
    """Build the bridge table between plans (not programmes) and editors, keeping duplicates."""
    return editor_copies(details).selectExpr("plan_id AS up_id", "id AS editor_id")


def states(listed: DataFrame) -> DataFrame:
    """Return each crawl's approval states, using the smallest code when several share a label."""
    codes = listed.select(
        "crawl_date",
        F.inline(_parse_json_records(LISTED_WORK_PROGRAMS, "status string")),
    )
    return (
        codes.distinct()
        .groupBy("crawl_date", state_code_to_name(F.col("status")).alias("state_name"))
        .agg(F.min("status").alias("cop_state"))
        .withColumn("id", state_name_to_id(F.col("state_name")))
    )


def units(staged: DataFrame) -> DataFrame:
    """Return one row per unit with its most frequent title. ``titles > 1`` marks a conflict."""
    title_counts = staged.filter("id IS NOT NULL").groupBy("id", "title").count()
    return title_counts.groupBy("id").agg(
        most_frequent("title", "count").alias("unit_title"),
        F.lit(None).cast("bigint").alias("faculty_id"),
        F.count("title").alias("titles"),
    )


def programme_snapshots(details: DataFrame) -> DataFrame:
    """Return programmes with their plan's review status and workload as of each crawl date."""
    schema = """
        id bigint, title string, qualification string, year int,
        structural_unit struct<id bigint>"""
    programmes = F.inline(_parse_json_records(PROGRAMMES, schema))
    return details.select(
        "crawl_date", "on_check", "laboriousness", programmes
    ).selectExpr(
        "id",
        "title",
        "qualification",
        "on_check",
        "laboriousness",
        f"coalesce(structural_unit.id, {UNKNOWN_UNIT_ID}) AS unit_id",
        "year",
        "crawl_date AS effective_date",
    )


def work_program_snapshots(listed: DataFrame, staged_units: DataFrame) -> DataFrame:
    """Return one row per work program and crawl, with its unit and status label.

    Units are matched by a null-safe join on discipline code, using the smallest unit id.
    Conflicting duplicates resolve to the first row in ascending order of their values. All
    distinct rows with a null id are retained so they can be rejected downstream.
    """
    unit_lookup = (
        staged_units.select(
            "crawl_date",
            "id",
            F.inline(_parse_json_records("work_programs", "discipline_code string")),
        )
        .groupBy("crawl_date", "discipline_code")
        .agg(F.min("id").alias("unit_id"))
    )
    schema = "id bigint, discipline_code string, title string, description string, status string"
    programs = F.inline(_parse_json_records(LISTED_WORK_PROGRAMS, schema))
    distinct_programs = listed.select("crawl_date", programs).distinct()
    snapshots = null_safe_join(
        distinct_programs, unit_lookup, ["crawl_date", "discipline_code"], "left"
    ).select(
        "id",
        "discipline_code",
        F.col("title").alias("wp_title"),
        state_code_to_name(F.col("status")).alias("wp_status"),
        F.coalesce("unit_id", F.lit(UNKNOWN_UNIT_ID)).alias("unit_id"),
        F.col("description").alias("wp_description"),
        F.col("crawl_date").alias("effective_date"),
    )
    value_columns = (
        "unit_id",
        "discipline_code",
        "wp_title",
        "wp_status",
        "wp_description",
    )
    null_id_key = f"nvl2(id, NULL, struct({', '.join(value_columns)}))"
    order_by = ", ".join(f"{name} NULLS LAST" for name in value_columns)
    return first_per_key(snapshots, ["id", "effective_date", null_id_key], order_by)


def discipline_plans(listed: DataFrame) -> DataFrame:
    """Build the bridge table pairing every work program in a plan with each of its programmes.

    Each listing's work program array is padded with nulls to its number of programmes, so a
    programme is included even if its plan has no work programs. Duplicates are kept, so a plan
    listed multiple times fans out on both sides of the join.
    """
    array_columns = {"wp_ids": LISTED_WORK_PROGRAMS, "up_ids": PROGRAMMES}
    ids = (
        _parse_json_records(column, "id bigint")["id"].alias(name)
        for name, column in array_columns.items()
    )
    # Give duplicate listings distinct ids so they fall into different buckets of the join.
    listing_id = F.monotonically_increasing_id().alias("listing")
    plans = materialize(listed.filter("id IS NOT NULL").select("id", listing_id, *ids))
    padded = zip_arrays({"wp_id": F.col("wp_ids"), "beside": F.col("up_ids")})
    work_programs = plans.select("id", "listing", F.inline(padded))
    programmes = plans.selectExpr(
        "id", "listing AS other_listing", "explode(up_ids) AS up_id"
    )
    return fan_out_join(work_programs, programmes, "id").select("wp_id", "up_id")
