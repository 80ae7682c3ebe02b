"""DuckDB SQL equivalents of the aggregation and deduplication lookups."""

from coursemill.plans.register.history_sql import TRACKED_COLUMNS, WITH_SNAPSHOT_RECORDS
from coursemill.plans.sql_snippets import CURRENT_TOOLS

DISTINCT_LINKS = "SELECT DISTINCT * FROM wp_up"
ASSIGNMENTS_PER_WORK_PROGRAM = """
    SELECT wp_id, count(editor_id) AS assignments FROM wp_editor GROUP BY wp_id"""
CODES_PER_UNIT = """
    SELECT unit_id, count(DISTINCT discipline_code) AS codes FROM disciplines GROUP BY unit_id"""
EDITOR_HEADCOUNT = "SELECT count(DISTINCT editor_id) AS editors FROM wp_editor"
POINTS_PER_SEMESTER = f"""
    SELECT semester, sum(max_score)::DECIMAL(28, 4) AS points FROM {CURRENT_TOOLS} GROUP BY ALL"""
SCORE_RANGES = """
    SELECT count(*) AS readings, count(max_score) AS scored, min(min_score) AS lowest,
           max(max_score) AS highest
    FROM tool_records"""
STATUS_TRAILS = f"""{WITH_SNAPSHOT_RECORDS}
    SELECT id, string_agg(coalesce(wp_status, '?'), ',' ORDER BY n) AS statuses
    FROM sightings GROUP BY id"""
VALUES_PER_RECORD = f"""
    SELECT id, {", ".join(f"count(DISTINCT {name}) AS {name}" for name in TRACKED_COLUMNS.split(", "))}
    FROM wp_snapshots WHERE id IS NOT NULL GROUP BY id"""
FIRST_SIGHTINGS = """
    SELECT * FROM wp_snapshots
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date, row_id) = 1"""
READINGS_WITH_LAST_FLAG = """
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1 AS is_last
    FROM (SELECT DISTINCT record_id, id, fetched_at FROM tool_records)"""
