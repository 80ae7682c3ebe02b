"""Change history of the work program register. Each ``snapshot_date`` is one full snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.dedupe import flag_latest
from coursemill.operators.history import History
from coursemill.operators.timeline import SnapshotTimeline
from coursemill.runtime import resolve_output_folder
from coursemill.sources.store import Table
from coursemill.sources.tables import get_distinct_dates, get_latest_date, read_table

# ``lang`` is not tracked: early snapshots lack it, and adding it should not count as a change.
TRACKED_COLUMNS = (
    "discipline_code",
    "title",
    "authors",
    "qualification",
    "number_of_semesters",
    "wp_status",
    "unit_id",
)
RECORD_SCHEMA = """
    id bigint, discipline_code string, title string, authors string, qualification string,
    number_of_semesters int, wp_status string, unit_id bigint"""
HISTORY_SCHEMA = (
    f"{RECORD_SCHEMA}, lang string, effective_date date, version int, status boolean"
)
REGISTER_HISTORY = History(carried=("lang",), arrival="row_id")


def _read_exports_with_effective_date(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots_df = read_table(spark, data_dir, "wp_snapshots")
    return snapshots_df.withColumnRenamed("snapshot_date", "effective_date")


def build_register_timeline(spark: SparkSession, data_dir: str) -> SnapshotTimeline:
    """Build a timeline of work programs from the register snapshots."""
    return SnapshotTimeline(
        read_table(spark, data_dir, "wp_snapshots"), "id", "snapshot_date", "row_id"
    )


def scd_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge pending snapshots into the register's SCD Type 2 table and return it.

    The first snapshot is the initial load. All remaining snapshots are merged in one batch, so a
    catch-up run rewrites the history once rather than once per snapshot. A late-arriving snapshot
    is merged in date order, and the snapshots after it are replayed.
    """
    table = Table(
        spark, resolve_output_folder(spark, "register-history", folder), HISTORY_SCHEMA
    )
    snapshots_df = _read_exports_with_effective_date(spark, data_dir)
    pending_dates = table.dates_to_replay(
        get_distinct_dates(snapshots_df, "effective_date")
    )
    batches = (
        [pending_dates] if table.commits() else [pending_dates[:1], pending_dates[1:]]
    )
    for batch_dates in filter(None, batches):
        batch_df = snapshots_df.filter(
            F.col("effective_date").between(batch_dates[0], batch_dates[-1])
        )
        REGISTER_HISTORY.merge_into(table, batch_df, batch_dates)
    return table.read()


def scd_validity_intervals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a history table with validity intervals that capture reverts and deletions."""
    table = Table(spark, resolve_output_folder(spark, "register-intervals", folder))
    return table.replace(
        build_register_timeline(spark, data_dir).validity_intervals(TRACKED_COLUMNS)
    ).read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between consecutive snapshots, with each update's changed columns."""
    return build_register_timeline(spark, data_dir).changes(TRACKED_COLUMNS)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work program status transitions and summarize the days spent in the prior status."""
    transitions_df = build_register_timeline(spark, data_dir).transitions("wp_status")
    return transitions_df.groupBy(
        F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status")
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("id").alias("work_programs"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def tools_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each assessment tool record to its work program's state as of the fetch time."""
    tool_records_df = read_table(spark, data_dir, "tool_records")
    tool_records_df = tool_records_df.select(
        "record_id", "wp_id", "fetched_at"
    ).distinct()
    state_columns = ["wp_status", "unit_id"]
    joined_df = build_register_timeline(spark, data_dir).as_of(
        tool_records_df, "wp_id", "fetched_at", state_columns
    )
    return joined_df.select(
        "record_id", "wp_id", "snapshot_date", "registered", *state_columns
    )


def restarted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a new history from the latest snapshot, ignoring earlier snapshots."""
    snapshots_df = _read_exports_with_effective_date(spark, data_dir)
    latest_date = get_latest_date(snapshots_df, "effective_date")
    return REGISTER_HISTORY.start(
        snapshots_df.filter(F.col("effective_date") == latest_date), latest_date
    )


def dated_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discipline's first snapshot date, or the latest snapshot date if it has none."""
    snapshots_df = _read_exports_with_effective_date(spark, data_dir).withColumnRenamed(
        "id", "wp_id"
    )
    first_seen_df = snapshots_df.groupBy("wp_id").agg(
        F.min("effective_date").alias("effective_date")
    )
    disciplines_df = (
        read_table(spark, data_dir, "disciplines").select("wp_id").distinct()
    )
    joined_df = disciplines_df.join(first_seen_df, "wp_id", "left")
    return REGISTER_HISTORY.stamp(
        joined_df, get_latest_date(snapshots_df, "effective_date")
    )


def current_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshot rows with a non-null id.

    ``status`` flags the latest row for each id, unless the id is absent from the latest snapshot.
    """
    snapshots_df = _read_exports_with_effective_date(spark, data_dir)
    records_df = snapshots_df.filter("id IS NOT NULL").selectExpr(
        "row_id", "id", "effective_date", "struct(effective_date, row_id) AS arrival"
    )
    in_latest_snapshot = F.col("effective_date") == get_latest_date(
        snapshots_df, "effective_date"
    )
    flagged_df = flag_latest(records_df, ["id"], "arrival", "status").drop("arrival")
    return flagged_df.withColumn("status", F.col("status") & in_latest_snapshot)
