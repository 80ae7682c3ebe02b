"""Reports on the work programs in plan documents, across all levels of their module trees."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemill.functions.codes import parse_semester_credits
from coursemill.operators.dedupe import first_per_key
from coursemill.operators.joins import skew_join
from coursemill.operators.rejects import accepted
from coursemill.plans.documents import crawl
from coursemill.runtime import materialize
from coursemill.sources.answers import fetch_list
from coursemill.sources.plan_log import read_all_crawls, read_crawl
from coursemill.sources.transport import RecordedTransport

REQUIRED_CHANGE_TYPE = "Required"
SCHEDULED_SLOT_SCHEMA = """
    change_type string, semester_start array<int>,
    work_program array<struct<id bigint, ze_v_sem string>>"""


def plan_semester_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the credits and count the required work programs per plan and semester.

    A work program that appears in several slots is deduplicated to its earliest start semester.
    """
    plans = crawl.documents(
        read_crawl(spark, data_dir),
        lambda plan: crawl.extract_slots_by_module(plan, SCHEDULED_SLOT_SCHEMA)[
            "slots"
        ],
    )
    plan_keys = ["crawl_date", "plan_id"]
    scheduled = (
        plans.selectExpr(*plan_keys, "inline(flatten(array_compact(content)))")
        .filter(F.col("change_type") == REQUIRED_CHANGE_TYPE)
        .selectExpr(
            *plan_keys, "array_min(semester_start) AS start", "inline(work_program)"
        )
        .filter("start IS NOT NULL AND id IS NOT NULL")
    )
    deduplicated = first_per_key(
        scheduled, [*plan_keys, "id"], "start, ze_v_sem NULLS LAST"
    )
    semester_credits = F.posexplode(parse_semester_credits(F.col("ze_v_sem"))).alias(
        "later", "entry"
    )
    return (
        deduplicated.select(*plan_keys, "start", semester_credits)
        .filter("entry > 0")
        .groupBy(*plan_keys, F.try_add("start", "later").alias("semester"))
        .agg(F.sum("entry").alias("credits"), F.count("*").alias("work_programs"))
        .drop("crawl_date")
    )


def plan_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work programs added to or removed from each plan since it was last crawled."""
    plans = crawl.documents(read_all_crawls(spark, data_dir), crawl.work_program_ids)
    crawl_window = Window.partitionBy("plan_id").orderBy("crawl_date")
    with_previous = plans.withColumns(
        {
            "previous_date": F.lag("crawl_date").over(crawl_window),
            "before": F.lag("content").over(crawl_window),
        }
    )
    diff_expr = """
        stack(2, 'added', array_except(content, before), 'removed', array_except(before, content))
        AS (change_kind, wp_ids)"""
    return with_previous.selectExpr(
        "plan_id", "crawl_date", "previous_date", diff_expr
    ).selectExpr(
        "plan_id",
        "crawl_date",
        "explode(wp_ids) AS wp_id",
        "previous_date",
        "change_kind",
    )


def plan_source_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plan's work programs that appear only in the plan list or only in its document.

    Plans missing from either source are excluded from the comparison.
    """
    plan_documents = crawl.documents(
        read_crawl(spark, data_dir), crawl.work_program_ids
    )
    plan_list = fetch_list(
        RecordedTransport(spark, data_dir).on(),
        "plan_list",
        "id bigint, wp_in_academic_plan array<struct<id bigint>>",
    )
    combined = materialize(
        plan_documents.selectExpr(
            "plan_id", "content AS wp_ids", "false AS listed"
        ).union(accepted(plan_list).selectExpr("id", "wp_in_academic_plan.id", "true"))
    )
    source_flags = F.bool_or("listed").alias("in_list"), F.expr(
        "bool_or(NOT listed) AS in_document"
    )
    common_plans = (
        combined.groupBy("plan_id").agg(*source_flags).filter("in_list AND in_document")
    )
    mismatches = (
        combined.selectExpr(
            "plan_id", "listed", "explode(array_compact(wp_ids)) AS wp_id"
        )
        .groupBy("plan_id", "wp_id")
        .agg(*source_flags)
        .filter("in_list <> in_document")
        .selectExpr("plan_id", "wp_id", "if(in_list, 'list', 'document') AS only_in")
    )
    return skew_join(mismatches, common_plans, ["plan_id"], "left_semi")
