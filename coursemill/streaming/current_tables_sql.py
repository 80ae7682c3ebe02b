"""DuckDB reference queries for the streaming tables after all rows have been processed."""

from coursemill.plans.documents.contents_sql import WITH_PLACEMENTS
from coursemill.plans.register.history_sql import TRACKED_COLUMNS

LATEST_TOOLS = """
    SELECT * EXCLUDE record_id, record_id,
           count(DISTINCT record_id) OVER (PARTITION BY id) AS readings
    FROM tool_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1"""

VERSION_SPANS = f"""
    SELECT id, {TRACKED_COLUMNS}, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           count(*) AS sightings, last_seen = max(last_seen) OVER () AS in_latest
    FROM wp_snapshots WHERE id IS NOT NULL GROUP BY id, {TRACKED_COLUMNS}"""

LATEST_PLAN_CONTENTS = f"""{WITH_PLACEMENTS}
    SELECT plan_id, wp_id, count(*) AS placements, min(depth) AS min_depth, crawl_date
    FROM placements
    JOIN (SELECT plan_id, max(crawl_date) AS crawl_date FROM plan_copies GROUP BY plan_id)
    USING (plan_id, crawl_date)
    GROUP BY ALL"""
