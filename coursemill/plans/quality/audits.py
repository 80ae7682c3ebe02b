"""Data quality audits for data dictionary rules, referential integrity and crawl completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators import profiling
from coursemill.operators.joins import union_all
from coursemill.operators.rejects import REJECT_REASON_COLUMN
from coursemill.operators.rules import (
    ValidationRule,
    count_violations,
    reject_violations,
)
from coursemill.operators.table_sets import union_tables
from coursemill.runtime import map_concurrently, resolve_output_folder
from coursemill.sources.answers import PAGE_KEY_COLUMNS, select_best_responses
from coursemill.sources.store import Table
from coursemill.sources.tables import read_table, read_tables
from coursemill.sources.transport import PAGE_SIZE, PAGED_ENDPOINTS, RecordedTransport

DOCUMENTED_TABLES = ("study_plans", "disciplines", "tool_records")
FOREIGN_KEYS = {
    "wp_up.wp_id": "disciplines.wp_id",
    "wp_editor.wp_id": "disciplines.wp_id",
    "tool_records.wp_id": "disciplines.wp_id",
    "wp_up.up_id": "study_plans.id",
    "online_courses.discipline_code": "disciplines.discipline_code",
    "disciplines.unit_id": "org_units.id",
    "study_plans.unit_id": "org_units.id",
}


def dq_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the data dictionary with the observed tables and report a finding per column."""
    declared_df = read_table(spark, data_dir, "data_dictionary")
    declared_df = declared_df.filter(F.col("table_name").isin(*DOCUMENTED_TABLES))
    observed_df = profiling.null_counts(
        read_tables(spark, data_dir, *DOCUMENTED_TABLES)
    )
    return declared_df.join(
        observed_df, ["table_name", "column_name"], "full"
    ).selectExpr(
        "table_name",
        "column_name",
        "declared_type",
        "is_nullable",
        "description",
        "data_type AS observed_type",
        "row_count",
        "not_null",
        """CASE WHEN declared_type IS NULL THEN 'undeclared'
                WHEN data_type IS NULL THEN 'absent'
                WHEN NOT is_nullable AND not_null < row_count THEN 'has_nulls'
                ELSE 'ok' END AS finding""",
    )


def build_dictionary_rules(
    dictionary_df: DataFrame, tables: dict[str, DataFrame]
) -> dict[str, list[ValidationRule]]:
    """Build each table's validation rules from the data dictionary.

    At most one row per existing column is collected to the driver.
    """
    qualified_columns = [
        f"{name}.{column}" for name, df in tables.items() for column in df.columns
    ]
    entries_df = dictionary_df.filter(
        F.concat_ws(".", "table_name", "column_name").isin(qualified_columns)
    )
    rules = {name: [] for name in tables}
    for entry in sorted(entries_df.collect(), key=lambda entry: entry.column_name):
        if not entry.is_nullable:
            rules[entry.table_name].append(ValidationRule(entry.column_name))
        if entry.allowed_values is not None:
            rules[entry.table_name].append(
                ValidationRule(entry.column_name, entry.allowed_values)
            )
    return rules


def dq_dictionary_violations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate the documented tables against the data dictionary and count violations per rule.

    Each table's valid rows are written under ``folder``. Invalid rows are quarantined there in
    the same pass, along with the rules they violate.
    """
    folder = resolve_output_folder(spark, "validated", folder)
    tables = read_tables(spark, data_dir, *DOCUMENTED_TABLES)
    rules = build_dictionary_rules(
        read_table(spark, data_dir, "data_dictionary"), tables
    )

    def validate_table(name: str) -> DataFrame:
        Table(spark, f"{folder}/{name}").replace(
            reject_violations(tables[name], rules[name])
        )
        return count_violations(tables[name], rules[name])

    return union_tables(map_concurrently(spark, validate_table, tables))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit unenforced foreign keys for nulls, orphans and duplicate parents that fan out joins."""

    def read_key_column(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return read_table(spark, data_dir, table).select(column)

    return profiling.key_audit(
        {
            child: (read_key_column(child), read_key_column(parent))
            for child, parent in FOREIGN_KEYS.items()
        }
    )


def dq_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each paginated crawl fetched as many pages and ids as the portal reported.

    Only a complete crawl is safe to merge as a full snapshot: missing rows would look deleted.
    """
    transport = RecordedTransport(spark, data_dir)
    attempts_df = union_all(transport.listing(endpoint) for endpoint in PAGED_ENDPOINTS)
    schema = "count bigint, results array<struct<id bigint>>"
    crawl_keys = ["endpoint", "crawl_date", "portal_id"]
    results_df = select_best_responses(
        attempts_df, ["endpoint", *PAGE_KEY_COLUMNS], schema
    ).selectExpr(
        *crawl_keys,
        REJECT_REASON_COLUMN,
        "answer.count",
        "posexplode_outer(answer.results.id) AS (position, id)",
    )
    totals_df = results_df.groupBy(*crawl_keys).agg(
        F.expr("max(count) AS declared_rows"),
        F.expr(
            f"bigint(ceil(CAST(max(count) AS decimal(19)) / {PAGE_SIZE})) AS expected_pages"
        ),
        F.expr(
            f"count_if({REJECT_REASON_COLUMN} IS NULL AND coalesce(position, 0) = 0) AS answered_pages"
        ),
        F.expr("count(position) AS received_rows"),
        F.expr("count(DISTINCT id) AS distinct_ids"),
    )
    is_complete_sql = (
        "answered_pages <=> expected_pages AND distinct_ids <=> declared_rows"
    )
    return totals_df.withColumn("complete", F.expr(is_complete_sql))
