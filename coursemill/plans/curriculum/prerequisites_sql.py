"""Prerequisite stages and gaps in DuckDB SQL."""

from coursemill.plans.sql_snippets import extract_ids


def _item_ids_sql(column: str) -> str:
    ids_sql = extract_ids(f"json_extract(try(json({column})), '$[*]')")
    return f"SELECT id AS wp_id, unnest(list_distinct({ids_sql})) AS item_id FROM wp_markup"


_WITH_ITEMS = f"""
    WITH RECURSIVE required AS MATERIALIZED ({_item_ids_sql("prerequisites")}),
    taught AS MATERIALIZED ({_item_ids_sql("outcomes")})"""

# Each recursive step lists all disciplines assigned a stage so far; it stops when none are added.
STAGES = f"""{_WITH_ITEMS},
    needs AS MATERIALIZED (FROM required SEMI JOIN taught USING (item_id)),
    steps AS (
        SELECT 0 AS stage, []::BIGINT[] AS placed
        UNION ALL
        SELECT any_value(stage) + 1, list(id)
        FROM (SELECT stage, len(placed) AS before FROM steps), wp_markup
        WHERE id NOT IN (
            SELECT wp_id FROM needs WHERE item_id NOT IN (
                SELECT item_id FROM taught WHERE wp_id IN (SELECT unnest(placed) FROM steps)))
        HAVING count(*) > any_value(before))
    SELECT id AS wp_id,
        (SELECT min(stage) FROM (SELECT stage, unnest(placed) AS wp_id FROM steps) WHERE wp_id = id)
            AS stage,
        (SELECT count(*) FROM required ANTI JOIN taught USING (item_id) WHERE wp_id = id)
            AS untaught
    FROM wp_markup"""

GAPS = f"""{_WITH_ITEMS}
    SELECT up_id, item_id, count(DISTINCT wp_id) AS required_by, min(wp_id) AS first_wp_id,
           (SELECT count(*) FROM taught t WHERE t.item_id = r.item_id) AS taught_elsewhere
    FROM wp_up JOIN required r USING (wp_id)
    ANTI JOIN (FROM wp_up JOIN taught USING (wp_id)) USING (up_id, item_id)
    WHERE up_id IS NOT NULL GROUP BY up_id, item_id"""
