"""Tables maintained incrementally from streams.

Each job processes the rows added since its checkpoint under ``folder``, then returns the table.
Rerun it with the same folder to resume. Late rows are never dropped, and results do not depend on
arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.dedupe import first_per_key
from coursemill.operators.rejects import accepted, reject_missing_key, union_rejected
from coursemill.plans.documents import crawl
from coursemill.plans.register.history import RECORD_SCHEMA, TRACKED_COLUMNS
from coursemill.plans.warehouse.catalog import TOOL_COLUMNS
from coursemill.runtime import resolve_output_folder
from coursemill.sources.store import Table
from coursemill.streaming.feeds import DEFAULT_NUM_BATCHES, StreamSource
from coursemill.streaming.running_table import RunningTable

TOOL_SCHEMA = (
    f"{TOOL_COLUMNS}, fetched_at timestamp_ntz, record_id bigint, readings bigint"
)
VERSION_SCHEMA = f"{RECORD_SCHEMA}, first_seen date, last_seen date, sightings bigint"
PLAN_SCHEMA = """
    plan_id bigint, crawl_date date, fetch_id bigint,
    content array<struct<wp_id bigint, depth int>>"""


def _get_latest_tool_records(readings: DataFrame) -> DataFrame:
    record = F.struct(*readings.drop("id", "readings").columns)
    latest_record = F.max_by(record, F.struct("fetched_at", "record_id")).alias(
        "newest"
    )
    tools_df = readings.groupBy("id").agg(
        latest_record, F.sum("readings").alias("readings")
    )
    return tools_df.select("id", "newest.*", "readings")


def stream_tool_upserts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert assessment tool records by event time, so late rows never overwrite newer ones."""
    folder = resolve_output_folder(spark, "tool-stream", folder)
    tools_table = RunningTable(
        Table(spark, f"{folder}/tools", TOOL_SCHEMA), _get_latest_tool_records
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        tools_table.merge(
            _get_latest_tool_records(batch_df.withColumn("readings", F.lit(1))),
            batch_id,
        )

    source = StreamSource(spark, data_dir, "tool_records", folder, batches)
    source.catch_up(source.rows.dropDuplicates(["record_id"]), upsert_batch)
    return tools_table.read()


def _aggregate_version_spans(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("id", *TRACKED_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )


def stream_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return each register record version, its date range and whether the latest snapshot has it."""
    folder = resolve_output_folder(spark, "register-stream", folder)
    history_table = RunningTable(
        Table(spark, f"{folder}/versions", VERSION_SCHEMA), _aggregate_version_spans
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = reject_missing_key(batch_df)
        observations_df = accepted(validated_df).selectExpr(
            "*",
            "snapshot_date AS first_seen",
            "snapshot_date AS last_seen",
            "1 AS sightings",
        )
        history_table.merge(
            union_rejected(_aggregate_version_spans(observations_df), validated_df),
            batch_id,
        )

    source = StreamSource(spark, data_dir, "wp_snapshots", folder, batches)
    source.catch_up(source.rows, merge_batch)
    latest_snapshot_date = history_table.table.read().agg(F.max("last_seen")).scalar()
    return history_table.read().withColumn(
        "in_latest", F.col("last_seen") == latest_snapshot_date
    )


def _get_latest_documents(plans: DataFrame) -> DataFrame:
    return first_per_key(plans, ["plan_id"], "crawl_date DESC, fetch_id DESC")


def stream_plan_contents(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return the work programs in each plan's latest document, with counts and minimum depths.

    A plan is stored as one row, so a newer document replaces all its contents, even if it is empty.
    """
    folder = resolve_output_folder(spark, "plan-stream", folder)
    plans_table = RunningTable(
        Table(spark, f"{folder}/plans", PLAN_SCHEMA), _get_latest_documents
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        plans_table.merge(
            crawl.parse_documents_with_rejects(batch_df, crawl.placements), batch_id
        )

    source = StreamSource(spark, data_dir, "plan_documents", folder, batches)
    source.catch_up(source.rows, upsert_batch)
    return (
        plans_table.read()
        .selectExpr("plan_id", "crawl_date", "inline(content)")
        .groupBy("plan_id", "wp_id")
        .agg(
            F.count("*").alias("placements"),
            F.min("depth").alias("min_depth"),
            F.max("crawl_date").alias("crawl_date"),
        )
    )
