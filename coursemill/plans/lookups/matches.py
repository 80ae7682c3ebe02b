"""Lookups that combine or compare tables using joins and set operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import APPROVED
from coursemill.operators.dedupe import first_per_key
from coursemill.operators.joins import (
    not_in,
    null_safe_join,
    one_to_many_join,
    skew_join,
    union_all,
)
from coursemill.sources.answers import read_latest_responses
from coursemill.sources.tables import get_latest_date, read_table


def plan_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between existing plans and disciplines, with the names of both."""
    plans_df = read_table(spark, data_dir, "study_plans").selectExpr(
        "id AS up_id", "edu_program_name"
    )
    disciplines_df = read_table(spark, data_dir, "disciplines").select(
        "wp_id", "wp_title"
    )
    plan_links_df = skew_join(read_table(spark, data_dir, "wp_up"), plans_df, ["up_id"])
    return skew_join(plan_links_df, disciplines_df, ["wp_id"])


def disciplines_with_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join disciplines to their unit titles and editors, with nulls where there is no match."""
    units_df = read_table(spark, data_dir, "org_units").selectExpr(
        "id AS unit_id", "unit_title"
    )
    joined_df = skew_join(
        read_table(spark, data_dir, "disciplines"), units_df, ["unit_id"], "left"
    )
    joined_df = one_to_many_join(
        joined_df, read_table(spark, data_dir, "wp_editor"), ["wp_id"]
    )
    return joined_df.select("wp_id", "wp_title", "unit_title", "editor_id")


def markup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each work program appears in the disciplines table, the markup table or both."""
    disciplines_df = (
        read_table(spark, data_dir, "disciplines").select("wp_id").distinct()
    )
    markup_df = read_table(spark, data_dir, "wp_markup")
    return disciplines_df.join(
        markup_df, F.col("wp_id") == F.col("id"), "full"
    ).selectExpr(
        "coalesce(wp_id, id) AS wp_id",
        "wp_id IS NOT NULL AS listed",
        "id IS NOT NULL AS marked_up",
    )


def taught_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disciplines linked to at least one plan."""
    linked_ids_df = (
        read_table(spark, data_dir, "wp_up").dropna().select("wp_id").distinct()
    )
    return skew_join(
        read_table(spark, data_dir, "disciplines"),
        linked_ids_df,
        ["wp_id"],
        "left_semi",
    )


def unapproved_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work programs that have markup but are not approved."""
    approved_df = read_table(spark, data_dir, "disciplines").filter(
        F.col("wp_status") == APPROVED.id
    )
    markup_df = read_table(spark, data_dir, "wp_markup").select(
        "id", "title", "discipline_code"
    )
    return not_in(markup_df, "id", approved_df.select("wp_id"))


def course_rows_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discipline's online course row count, using a null-safe join on its code."""
    join_keys = ["discipline_code"]
    grouped_courses = read_table(spark, data_dir, "online_courses").groupBy(*join_keys)
    disciplines_df = read_table(spark, data_dir, "disciplines").select(
        "wp_id", *join_keys
    )
    return null_safe_join(
        disciplines_df,
        grouped_courses.agg(F.count("*").alias("courses")),
        join_keys,
        "left",
    )


def preceding_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each plan to the lowest plan id of its programme in the previous intake year."""
    cohort_keys = ["edu_program_id", "selection_year"]
    plans_df = read_table(spark, data_dir, "study_plans").select(*cohort_keys, "id")
    shifted_plans_df = plans_df.withColumn(
        "selection_year", F.try_add("selection_year", F.lit(1))
    )
    preceding_df = shifted_plans_df.groupBy(*cohort_keys).agg(
        F.min("id").alias("preceding_id")
    )
    return skew_join(plans_df, preceding_df, cohort_keys)


def syllabus_faculties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the unit and faculty of each fetched syllabus using the unit id in its JSON."""
    schema = "id bigint, structural_unit struct<id bigint>"
    syllabi_df = read_latest_responses(spark, data_dir, "wp_detail", schema)
    units_df = read_table(spark, data_dir, "org_units").withColumnRenamed(
        "id", "unit_id"
    )
    syllabus_units_df = syllabi_df.selectExpr(
        "structural_unit.id AS unit_id", "id AS wp_id"
    )
    return skew_join(syllabus_units_df, units_df, ["unit_id"])


def course_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union disciplines and online courses by column name, filling missing columns with nulls."""
    disciplines_df = read_table(spark, data_dir, "disciplines")
    discipline_courses_df = disciplines_df.selectExpr(
        "discipline_code", "wp_title AS title", "unit_id"
    )
    return union_all(
        [
            discipline_courses_df,
            read_table(spark, data_dir, "online_courses").drop("id"),
        ]
    )


def work_program_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one title per work program, preferring its markup row, then the first title by sort order."""
    markup_df = read_table(spark, data_dir, "wp_markup").selectExpr(
        "id", "title", "true AS marked_up"
    )
    fallback_df = read_table(spark, data_dir, "disciplines").selectExpr(
        "wp_id", "wp_title", "false"
    )
    return first_per_key(
        markup_df.union(fallback_df), ["id"], "marked_up DESC, title NULLS LAST"
    )


def deleted_work_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids present in an earlier register snapshot but missing from the latest one."""
    snapshots_df = read_table(spark, data_dir, "wp_snapshots")
    latest_df = snapshots_df.filter(
        F.col("snapshot_date") == get_latest_date(snapshots_df, "snapshot_date")
    )
    return (
        snapshots_df.select("id")
        .dropna()
        .distinct()
        .subtract(latest_df.select("id").distinct())
    )
