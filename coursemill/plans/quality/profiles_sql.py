"""DuckDB SQL equivalents of the profiling jobs, computed one column at a time."""

import re

from coursemill.plans.quality.profiles import CURATED_TABLES, ID_COLUMNS
from coursemill.plans.sql_snippets import nullify_missing, union
from coursemill.sources.tables import SCHEMAS

REGISTER_COLUMNS = (
    "authors",
    "discipline_code",
    "id",
    "lang",
    "number_of_semesters",
    "qualification",
    "title",
    "unit_id",
    "wp_status",
)
_FIELDS = [name for name in REGISTER_COLUMNS if name != "id"]


def get_declared_columns(table: str) -> list[list[str]]:
    """Return the name and data type of each column in an input table's schema."""
    return [column.split() for column in re.split(r",\s", SCHEMAS[table])]


def _profile_table_sql(table: str) -> str:
    return union(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type,
                count(*) AS row_count, count(v) AS not_null,
                (not_null * 20000 // nullif(row_count, 0) + 1) // 2 / 10000 AS fullness,
                count(DISTINCT [v]) AS unique_values_count,
                if(unique_values_count > 10, 'too many values to show',
                   concat_ws('; ', string_agg(DISTINCT v::VARCHAR, '; ' ORDER BY v::VARCHAR),
                             if(not_null < row_count, 'null', NULL))) AS unique_values,
                min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value
            FROM (SELECT "{name}" AS v,
                         {"v" if re.search("int|decimal", dtype) else "NULL"} AS number
                  FROM {table})"""
        for name, dtype in get_declared_columns(table)
    )


TOOL_PROFILE = (
    f"SELECT * EXCLUDE table_name FROM ({_profile_table_sql('tool_records')})"
)
CURATED_PROFILES = union(_profile_table_sql(table) for table in CURATED_TABLES)

_MISSING_COLUMN_EXPRS = ", ".join(
    f"if({nullify_missing(name)} IS NULL, '{name}', NULL)" for name in REGISTER_COLUMNS
)
MISSING_PATTERNS = f"""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY snapshot_date) AS share
    FROM (SELECT snapshot_date, concat_ws(',', {_MISSING_COLUMN_EXPRS}) AS missing_columns,
                 list_count([{_MISSING_COLUMN_EXPRS}])::INT AS missing_count, count(*) AS row_count
          FROM wp_snapshots GROUP BY ALL)"""

DUPLICATE_ROWS = f"""
    SELECT row_id, snapshot_date, id, count(*) OVER alike AS group_size,
           min(row_id) OVER alike AS first_row_id
    FROM wp_snapshots WINDOW alike AS (PARTITION BY snapshot_date, {", ".join(_FIELDS)})
    QUALIFY group_size > 1"""

CHANGING_FIELDS = union(
    f"""SELECT '{name}' AS field_name, sum(n - 1)::BIGINT AS changes, count(*) AS changed_ids
        FROM (SELECT count(DISTINCT {nullify_missing(name)}) AS n FROM wp_snapshots
              WHERE id IS NOT NULL GROUP BY id)
        WHERE n > 1 HAVING count(*) > 0"""
    for name in _FIELDS
)

DUPLICATES_PER_TABLE = union(
    f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS duplicate_rows
        FROM (SELECT * EXCLUDE {key}, count(*) AS n FROM {table} GROUP BY ALL) WHERE n > 1"""
    for table, key in ID_COLUMNS.items()
)
