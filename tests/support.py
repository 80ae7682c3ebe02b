"""Test helpers for building small input datasets and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursemill.sources.tables import SCHEMAS, table_path

DAY_1 = date(2023, 10, 24)
DAY_2 = date(2023, 11, 2)
DAY_3 = date(2023, 11, 9)


def _to_arrow_table(rows: Iterable[tuple | dict], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def create_df(spark: SparkSession, rows: Iterable[tuple | dict], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(rows, ddl), ddl)


def write_rows(path: Path | str, table_name: str, rows: Iterable[tuple | dict]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


class CrawlLogBuilder:
    """Builds rows for the two crawl log tables, one per fetch attempt."""

    def __init__(self):
        self.tables = {"api_responses": [], "plan_documents": []}
        self.attempts = 0

    def add(
        self, endpoint, request_key, body, crawl_date=DAY_1, status=200, portal=1
    ) -> dict:
        """Log a fetch attempt. The body is serialized as JSON unless it is a string or None."""
        self.attempts += 1
        row = {
            "fetch_id": self.attempts,
            "portal_id": portal,
            "endpoint": endpoint,
            "request_key": str(request_key),
            "crawl_date": crawl_date,
            "fetched_at": datetime.combine(crawl_date, time(1))
            + timedelta(seconds=self.attempts),
            "http_status": status,
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        self.tables[
            "plan_documents" if endpoint == "plan_detail" else "api_responses"
        ].append(row)
        return row

    def plan(self, document: dict, crawl_date=DAY_1, portal=1) -> dict:
        """Log a successful request for a plan document."""
        return self.add(
            "plan_detail", document["id"], document, crawl_date, portal=portal
        )


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples. Nested lists and structs also become tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(map(_normalize_value, rows))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a job's columns and rows match the result of its reference SQL query."""
    expected = run_sql(sql, data_dir)
    assert (
        actual.columns == expected.column_names
    ), f"unexpected columns: {actual.columns}"
    assert_rows_equal(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
