"""Schemas and readers for the input tables at ``<data_dir>/<name>.parquet`` (a file or folder)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.session import allow_duplicate_json_keys
from coursemill.sources import files

SCHEMAS = {
    "plan_documents": """
        fetch_id bigint, portal_id bigint, request_key string, crawl_date date,
        fetched_at timestamp_ntz, http_status int, body string""",
    "api_responses": """
        fetch_id bigint, portal_id bigint, endpoint string, request_key string, crawl_date date,
        fetched_at timestamp_ntz, http_status int, body string""",
    "tool_records": """
        record_id bigint, id bigint, wp_id bigint, tool_type string, tool_name string,
        description string, check_point boolean, deadline int, semester int,
        min_score decimal(18,4), max_score decimal(18,4), discipline_sections string,
        evaluation_criteria string, fetched_at timestamp_ntz""",
    "wp_snapshots": """
        row_id bigint, snapshot_date date, id bigint, discipline_code string, title string,
        authors string, qualification string, number_of_semesters int, wp_status string,
        unit_id bigint, lang string""",
    "study_plans": """
        id bigint, plan_type string, direction_id bigint, ns_id bigint, edu_program_id bigint,
        edu_program_name string, unit_id bigint, level_id int, university_partner string,
        up_country string, lang string, military_department boolean, selection_year int""",
    "disciplines": """
        wp_id bigint, discipline_code string, wp_title string, wp_status int, unit_id bigint,
        wp_description string""",
    "wp_up": "wp_id bigint, up_id bigint",
    "wp_editor": "wp_id bigint, editor_id bigint",
    "wp_markup": """
        id bigint, title string, discipline_code string, prerequisites string, outcomes string,
        prerequisites_cnt smallint, outcomes_cnt smallint""",
    "online_courses": "id bigint, title string, institution string, discipline_code string",
    "org_units": "id bigint, unit_title string, faculty_id bigint",
    "data_dictionary": """
        table_name string, column_name string, declared_type string, is_nullable boolean,
        allowed_values array<string>, description string""",
}

# By default, Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    allow_duplicate_json_keys(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for CPU-intensive per-row processing, such as JSON parsing.

    Text compresses up to 20x, so a table with fewer splits than cores can still be expensive to
    process. Such tables are repartitioned across all cores; larger ones are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        files.get_size_bytes(spark, table_path(data_dir, name))
        < num_cores * MIN_SPLIT_BYTES / 2
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def get_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the distinct non-null dates in a column, in ascending order.

    Dates have low cardinality, so they are safe to collect to the driver.
    """
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def get_latest_date(df: DataFrame, column: str) -> date:
    """Return the latest date in a column, or ``date.max`` if the DataFrame is empty."""
    latest_row = df.select(column).orderBy(F.desc(column)).first()
    return latest_row[0] if latest_row else date.max
