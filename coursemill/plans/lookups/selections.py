"""Single-table lookups that select, filter, clean or sort rows and columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import (
    APPROVED,
    ARCHIVED,
    UNKNOWN_UNIT_ID,
    is_cohort_enrolled,
)
from coursemill.functions.loose_json import is_empty_list
from coursemill.operators.cleaning import (
    drop_blank_rows,
    drop_empty_columns,
    replace_sentinels_with_null,
)
from coursemill.operators.nested import select_prefixed
from coursemill.plans.documents import crawl
from coursemill.runtime import materialize
from coursemill.sources.plan_log import read_all_crawls
from coursemill.sources.tables import read_table


def plan_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, programme and intake year of each study plan."""
    plans_df = read_table(spark, data_dir, "study_plans")
    return plans_df.selectExpr(
        "id AS up_id", "edu_program_name AS programme", "selection_year AS intake"
    )


def readings_without_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the long text columns from the tool records, so they are pruned from the scan."""
    tool_records_df = read_table(spark, data_dir, "tool_records")
    return tool_records_df.drop(
        "description", "discipline_sections", "evaluation_criteria"
    )


def work_program_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the disciplines' ``wp_`` columns, stripping the prefix to match the portal's names."""
    return select_prefixed(read_table(spark, data_dir, "disciplines"), "wp_")


def recent_plans(
    spark: SparkSession, data_dir: str, after_intake: int = 2020
) -> DataFrame:
    """Return study plans with an intake year later than ``after_intake``."""
    return read_table(spark, data_dir, "study_plans").filter(
        F.col("selection_year") > after_intake
    )


def enrolled_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study plans whose cohort has not graduated, based on level and intake year."""
    return read_table(spark, data_dir, "study_plans").filter(is_cohort_enrolled())


def described_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disciplines with a non-null description, including empty strings."""
    return read_table(spark, data_dir, "disciplines").filter(
        "wp_description IS NOT NULL"
    )


def markup_without_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work programs with an empty outcomes list, excluding null or malformed values."""
    markup_df = read_table(spark, data_dir, "wp_markup")
    return markup_df.filter(is_empty_list("outcomes")).select(
        "id", "title", "discipline_code"
    )


def open_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disciplines that are neither approved nor archived, including null statuses."""
    is_closed = F.col("wp_status").isin(APPROVED.id, ARCHIVED.id)
    return read_table(spark, data_dir, "disciplines").filter(
        ~is_closed | F.isnull("wp_status")
    )


def plan_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the optional header fields of all crawled plans, dropping entirely empty columns."""
    header_schema = "number string, year int, education_form string, qualification string, author bigint"
    plans_df = crawl.documents(
        read_all_crawls(spark, data_dir), lambda plan: plan.read(header_schema)
    )
    key_columns = ["crawl_date", "plan_id"]
    return drop_empty_columns(
        materialize(plans_df.select(*key_columns, "content.*")), keep=key_columns
    )


def filled_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank rows from the register snapshots."""
    snapshots_df = read_table(spark, data_dir, "wp_snapshots")
    return drop_blank_rows(
        snapshots_df, snapshots_df.drop("row_id", "snapshot_date").columns
    )


def discipline_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discipline's unit, filling nulls with the detail layer's unknown-unit key."""
    disciplines_df = read_table(spark, data_dir, "disciplines")
    return disciplines_df.select("wp_id", "unit_id").fillna(
        {"unit_id": UNKNOWN_UNIT_ID}
    )


def cleaned_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in the register snapshots with null."""
    return replace_sentinels_with_null(read_table(spark, data_dir, "wp_snapshots"))


def disciplines_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort disciplines by unit, then by descending code. Null sorts as the largest value."""
    return (
        read_table(spark, data_dir, "disciplines")
        .select("unit_id", "discipline_code", "wp_id", "wp_title")
        .orderBy(
            F.asc_nulls_last("unit_id"), F.desc_nulls_first("discipline_code"), "wp_id"
        )
    )
