"""DuckDB SQL equivalent of the entity version history summary."""

from coursemill.plans.documents.entities_sql import (
    IN_LATEST_CRAWL,
    TABLE_NAMES,
    WITH_ENTITIES,
)
from coursemill.plans.sql_snippets import union

VERSIONS_BY_DATE = WITH_ENTITIES + union(
    f"""SELECT '{name}' AS table_name, effective_date, count(*) AS versions,
               count(DISTINCT id) AS ids, count(DISTINCT id) FILTER (is_current) AS current_versions
        FROM (
            SELECT id, effective_date,
                   effective_date = max(effective_date) OVER (PARTITION BY id)
                   AND id IN (SELECT id FROM {name} WHERE {IN_LATEST_CRAWL}) AS is_current
            FROM (SELECT * EXCLUDE crawl_date, min(crawl_date) AS effective_date
                  FROM {name} WHERE id IS NOT NULL GROUP BY ALL))
        GROUP BY effective_date""" for name in TABLE_NAMES
)
