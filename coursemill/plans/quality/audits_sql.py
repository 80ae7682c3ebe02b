"""DuckDB SQL equivalents of the data quality audits."""

from coursemill.plans.quality.audits import DOCUMENTED_TABLES, FOREIGN_KEYS
from coursemill.plans.quality.profiles_sql import get_declared_columns
from coursemill.plans.sql_snippets import extract_ids, items, union, value
from coursemill.plans.warehouse.staging_sql import STAGING_CTES

_COLUMNS = [
    (table, *column)
    for table in DOCUMENTED_TABLES
    for column in get_declared_columns(table)
]
_OBSERVED_COLUMN_STATS = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS observed_type,
               count(*) AS row_count, count("{name}") AS not_null
        FROM {table}"""
    for table, name, dtype in _COLUMNS
)
_CELL_VALUES = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, "{name}"::VARCHAR AS cell
        FROM {table}"""
    for table, name, _ in _COLUMNS
)

TABLE_REPORT = f"""
    SELECT table_name, column_name, declared_type, is_nullable, description, observed_type,
           row_count, not_null,
           CASE WHEN declared_type IS NULL THEN 'undeclared' WHEN row_count IS NULL THEN 'absent'
                WHEN is_nullable OR not_null = row_count THEN 'ok' ELSE 'has_nulls' END AS finding
    FROM (FROM data_dictionary WHERE table_name IN {DOCUMENTED_TABLES})
    FULL JOIN ({_OBSERVED_COLUMN_STATS}) USING (table_name, column_name)"""

RULE_VIOLATIONS = f"""
    WITH declared AS (FROM data_dictionary JOIN ({_OBSERVED_COLUMN_STATS}) USING (table_name, column_name))
    SELECT table_name, column_name, 'not_null' AS rule_name, row_count AS rows_checked,
           row_count - not_null AS violations, NULL::VARCHAR AS example
    FROM declared WHERE NOT is_nullable
    UNION ALL
    SELECT table_name, column_name, 'allowed_values', row_count,
           count(cell) FILTER (NOT list_contains(allowed_values, cell)),
           min(cell) FILTER (NOT list_contains(allowed_values, cell))
    FROM declared LEFT JOIN ({_CELL_VALUES}) USING (table_name, column_name)
    WHERE allowed_values IS NOT NULL GROUP BY table_name, column_name, row_count"""

KEY_AUDIT = union(
    f"""SELECT '{child}' AS relation, count(*) AS child_rows, count(*) - count(v) AS null_rows,
               count(v) FILTER (parents = 0) AS orphan_rows,
               count(DISTINCT v) FILTER (parents = 0) AS orphan_values,
               count(v) FILTER (parents > 1) AS ambiguous_rows
        FROM (SELECT {child} AS v,
                     (SELECT count(*) FROM {parent.split(".")[0]} WHERE {parent} = {child})
                         AS parents
              FROM {child.split(".")[0]})"""
    for child, parent in FOREIGN_KEYS.items()
)

CRAWL_COMPLETENESS = f"""
    WITH {STAGING_CTES},
    crawls AS (
        SELECT endpoint, crawl_date, portal_id,
               max({value("body", "count", "BIGINT")}) AS declared_rows, count(body) AS answered,
               flatten(list({extract_ids(items("body", "results"))})) AS received
        FROM (SELECT DISTINCT endpoint, crawl_date, portal_id FROM api_responses
              WHERE endpoint IN ('plan_list', 'practice'))
        LEFT JOIN answered_pages USING (endpoint, crawl_date, portal_id) GROUP BY ALL)
    SELECT endpoint, crawl_date, portal_id, declared_rows,
           ceil(declared_rows / 10)::BIGINT AS expected_pages, answered AS answered_pages,
           len(received) AS received_rows, len(list_distinct(received)) AS distinct_ids,
           coalesce(answered = expected_pages AND distinct_ids = declared_rows, false) AS complete
    FROM crawls"""
