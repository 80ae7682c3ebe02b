"""Lookups that format stored values for display or for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import state_code_to_name, build_work_program_url
from coursemill.functions.loose_json import parse_json_column
from coursemill.functions.values import (
    DATE_LABEL_FORMAT,
    TIMESTAMP_FORMAT,
    concat_with_spaces,
    format_timestamp_ntz,
    parse_integer,
)
from coursemill.operators.nested import cast_all_to_string
from coursemill.plans.documents.entities import build_entity_tables, extract_editors
from coursemill.plans.documents.layout import SLOTS
from coursemill.sources.plan_log import read_crawl
from coursemill.sources.tables import read_table
from coursemill.sources.transport import PAGED_ENDPOINTS


def first_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each work program's first outcome, or null if its markup has none."""
    first_outcome = F.get(parse_json_column("outcomes").records("name string"), 0)
    return read_table(spark, data_dir, "wp_markup").select(
        "id", first_outcome["name"].alias("outcome")
    )


def plans_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each study plan as a JSON object, including null fields."""
    plan_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return read_table(spark, data_dir, "study_plans").select(
        "id", plan_json.alias("plan")
    )


def plans_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every study plan column to string, preserving nulls."""
    return cast_all_to_string(read_table(spark, data_dir, "study_plans"))


def slots_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every course slot column to string, serializing arrays as JSON and preserving nulls."""
    slots_df = build_entity_tables(read_crawl(spark, data_dir), [SLOTS.table])[
        SLOTS.table
    ]
    return cast_all_to_string(slots_df.drop("crawl_date"))


def last_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last page requested per crawl and paginated endpoint. Non-numeric keys raise."""
    log_df = read_table(spark, data_dir, "api_responses")
    paginated_df = log_df.filter(F.col("endpoint").isin(*PAGED_ENDPOINTS))
    last_page = F.max(parse_integer(F.col("request_key"))).alias("last_page")
    return paginated_df.groupBy("crawl_date", "portal_id", "endpoint").agg(last_page)


def export_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each register row's status code and its label."""
    label = state_code_to_name(F.col("wp_status")).alias("state_name")
    return read_table(spark, data_dir, "wp_snapshots").select(
        "row_id", "wp_status", label
    )


def description_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each discipline row with 1 if its description is non-null (even if empty), else 0."""
    disciplines_df = read_table(spark, data_dir, "disciplines")
    return disciplines_df.selectExpr(
        "wp_id", "int(wp_description IS NOT NULL) AS description_flag"
    )


def editor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each programme editor's registry number, first name and last name."""
    full_name = concat_with_spaces(["isu_number", "first_name", "last_name"])
    return extract_editors(spark, data_dir).select(
        "id", full_name.alias("editor_fullname")
    )


def syllabus_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work program URL for each editor assignment, or null if it has no work program."""
    url = build_work_program_url(F.col("wp_id")).alias("link")
    return read_table(spark, data_dir, "wp_editor").select("editor_id", url)


def whole_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format tool records for a gradebook that expects string keys, integer scores and 0/1 flags."""
    return read_table(spark, data_dir, "tool_records").selectExpr(
        "string(record_id) AS reading",
        "bigint(max_score) AS points",
        "int(check_point) AS flag",
    )


def reading_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each tool record's fetch time as a daily snapshot label and a timestamp to the second."""
    return read_table(spark, data_dir, "tool_records").select(
        "record_id",
        F.date_format(F.to_date("fetched_at"), DATE_LABEL_FORMAT).alias("day"),
        format_timestamp_ntz(F.col("fetched_at"), TIMESTAMP_FORMAT).alias("stamp"),
    )


def export_periods(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return the period start date and row count of each register snapshot."""
    grouped_snapshots = read_table(spark, data_dir, "wp_snapshots").groupBy(
        "snapshot_date"
    )
    return grouped_snapshots.agg(
        F.date_sub("snapshot_date", days).alias("period_start"),
        F.count("*").alias("row_count"),
    )


def pass_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool record's pass mark as a ratio and in whole points, plus the points above it."""
    return read_table(spark, data_dir, "tool_records").selectExpr(
        "record_id",
        "double(round(try_divide(min_score, max_score), 4)) AS pass_share",
        "bigint(ceil(min_score)) AS pass_points",
        "bigint(if(max_score < min_score, 0, floor(max_score - min_score))) AS spare_points",
    )


def outcome_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each work program's outcome names into a delimited string."""
    names = F.array_join(
        parse_json_column("outcomes").records("name string")["name"], "; ", "null"
    )
    return read_table(spark, data_dir, "wp_markup").select(
        "id", names.alias("outcomes")
    )
