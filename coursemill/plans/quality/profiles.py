"""Data profiling: column statistics, samples, missing values, duplicates and column stability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators import profiling
from coursemill.operators.cleaning import replace_sentinels_with_null
from coursemill.operators.dedupe import duplicate_rows
from coursemill.operators.sampling import draw_sample
from coursemill.sources.tables import read_table, read_tables

CURATED_TABLES = (
    "study_plans",
    "disciplines",
    "wp_up",
    "wp_editor",
    "wp_markup",
    "online_courses",
    "org_units",
)
ID_COLUMNS = {
    "study_plans": "id",
    "disciplines": "wp_id",
    "wp_markup": "id",
    "online_courses": "id",
    "org_units": "id",
}
# Register snapshot columns that hold load metadata rather than work program attributes.
LOAD_COLUMNS = ("row_id", "snapshot_date")


def dq_profile(
    spark: SparkSession, data_dir: str, table: str = "tool_records"
) -> DataFrame:
    """Compute the exact completeness, distinct values and range of every column in a table."""
    return profiling.profile(read_tables(spark, data_dir, table)).drop("table_name")


def dq_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column profiles for all curated tables in one report."""
    return profiling.profile(read_tables(spark, data_dir, *CURATED_TABLES))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tool records by day and overall, approximating distinct counts to reduce cost."""
    fetch_date = F.expr("string(date(fetched_at))")
    return profiling.sketch_profile(
        read_table(spark, data_dir, "tool_records"), fetch_date
    )


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of register snapshot rows to accompany a report."""
    return draw_sample(
        read_table(spark, data_dir, "wp_snapshots"), size, "row_id", seed
    )


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are missing together in each register snapshot."""
    snapshots_df = replace_sentinels_with_null(
        read_table(spark, data_dir, "wp_snapshots")
    )
    return profiling.missing_patterns(
        snapshots_df, snapshots_df.drop(*LOAD_COLUMNS).columns, "snapshot_date"
    )


def dq_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all duplicate rows within each register snapshot, ignoring ``id`` and ``row_id``."""
    snapshots_df = read_table(spark, data_dir, "wp_snapshots")
    duplicates_df = duplicate_rows(
        snapshots_df, snapshots_df.drop("row_id", "id").columns, "row_id"
    )
    return duplicates_df.select(*LOAD_COLUMNS, "id", "group_size", "first_row_id")


def dq_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which register columns change over time, with change counts."""
    snapshots_df = replace_sentinels_with_null(
        read_table(spark, data_dir, "wp_snapshots")
    ).drop(*LOAD_COLUMNS)
    # Most rows repeat across snapshots, so deduplicate before unpivoting.
    return profiling.stability({"wp_snapshots": snapshots_df.distinct()}, "id").drop(
        "table_name"
    )


def duplicates_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each curated entity table, ignoring the id column."""
    tables = {
        name: read_table(spark, data_dir, name).drop(key)
        for name, key in ID_COLUMNS.items()
    }
    return profiling.completeness_and_uniqueness(tables).select(
        "table_name", "duplicate_rows"
    )
