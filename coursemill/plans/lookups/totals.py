"""Lookups that aggregate or deduplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.dedupe import first_per_key, flag_latest
from coursemill.plans.curriculum.assessment import get_latest_tool_records
from coursemill.plans.register.history import TRACKED_COLUMNS, build_register_timeline
from coursemill.sources.tables import read_table


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links between work programs and study plans."""
    return read_table(spark, data_dir, "wp_up").distinct()


def assignments_per_work_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assignments with a non-null editor id for each work program."""
    assignments_df = read_table(spark, data_dir, "wp_editor")
    return assignments_df.groupBy("wp_id").agg(
        F.count("editor_id").alias("assignments")
    )


def codes_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct discipline codes for each unit."""
    disciplines_df = read_table(spark, data_dir, "disciplines")
    return disciplines_df.groupBy("unit_id").agg(
        F.count_distinct("discipline_code").alias("codes")
    )


def editor_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct editors across all work programs."""
    assignments_df = read_table(spark, data_dir, "wp_editor")
    return assignments_df.agg(F.count_distinct("editor_id").alias("editors"))


def points_per_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the maximum scores of all current assessment tools by semester."""
    latest_tools_df = get_latest_tool_records(
        read_table(spark, data_dir, "tool_records")
    )
    return latest_tools_df.groupBy("semester").agg(F.sum("max_score").alias("points"))


def score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tool record count, non-null ``max_score`` count and overall score range."""
    return read_table(spark, data_dir, "tool_records").agg(
        F.count("*").alias("readings"),
        F.count("max_score").alias("scored"),
        F.min("min_score").alias("lowest"),
        F.max("max_score").alias("highest"),
    )


def status_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each work program's statuses in date order, with one entry per snapshot."""
    statuses_df = build_register_timeline(spark, data_dir).sightings(["wp_status"])
    ordered_statuses = F.array_sort(
        F.collect_list(F.struct("snapshot_date", "wp_status"))
    )["wp_status"]
    return statuses_df.groupBy("id").agg(
        F.array_join(ordered_statuses, ",", "?").alias("statuses")
    )


def values_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of each tracked column per register id."""
    versions_df = (
        read_table(spark, data_dir, "wp_snapshots")
        .select("id", *TRACKED_COLUMNS)
        .distinct()
    )
    count_exprs = (F.count_distinct(name).alias(name) for name in TRACKED_COLUMNS)
    return versions_df.filter("id IS NOT NULL").groupBy("id").agg(*count_exprs)


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest register row for each id. Rows with a null id form one group."""
    snapshots_df = read_table(spark, data_dir, "wp_snapshots")
    return first_per_key(snapshots_df, ["id"], "snapshot_date, row_id")


def readings_with_last_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tool records and flag the last ingested record for each tool."""
    tool_records_df = read_table(spark, data_dir, "tool_records").select(
        "record_id", "id", "fetched_at"
    )
    return flag_latest(tool_records_df.distinct(), ["id"], "record_id", "is_last")
