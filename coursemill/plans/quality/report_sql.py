"""DuckDB SQL equivalent of the data quality report on the entity history tables."""

from coursemill.plans.documents.entities_sql import TABLE_NAMES, WITH_ENTITIES
from coursemill.plans.sql_snippets import union

_VERSIONS = union(f"""SELECT DISTINCT '{name}' AS table_name, id,
               [UNPACK(COLUMNS(* EXCLUDE (crawl_date, id))::VARCHAR)] AS texts
        FROM {name} WHERE id IS NOT NULL""" for name in TABLE_NAMES)

HISTORY_QUALITY = f"""{WITH_ENTITIES},
    versions AS MATERIALIZED (
        SELECT table_name, id,
               list_transform(texts, lambda t: if(t IN ('', 'None', 'nan'), NULL, t)) AS cells
        FROM ({_VERSIONS})),
    alike AS (SELECT table_name, cells, count(*) AS n FROM versions GROUP BY ALL),
    variety AS (
        SELECT table_name, id, field, count(DISTINCT cell) AS n
        FROM versions, unnest(cells) WITH ORDINALITY AS _(cell, field) GROUP BY ALL)
    SELECT name AS table_name,
        (SELECT count(*) FROM versions WHERE table_name = name) AS row_count,
        (SELECT coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT FROM versions
         WHERE table_name = name) AS missing_cells,
        if(name IN ('change_blocks_of_work_programs_in_modules', 'zuns_for_wp', 'zuns_in_wp'), NULL,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM alike WHERE table_name = name AND n > 1)
        ) AS duplicate_rows,
        (SELECT coalesce(sum(n - 1), 0)::BIGINT FROM variety WHERE table_name = name AND n > 1)
            AS changes
    FROM unnest({list(TABLE_NAMES)}) AS _(name)"""
