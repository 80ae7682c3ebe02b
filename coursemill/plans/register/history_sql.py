"""DuckDB SQL queries for the work program register's history."""

TRACKED_COLUMNS = "discipline_code, title, authors, qualification, number_of_semesters, wp_status, unit_id"

VERSION_HISTORY = f"""
    SELECT id, {TRACKED_COLUMNS}, lang, snapshot_date AS effective_date,
           row_number() OVER (PARTITION BY id ORDER BY snapshot_date, row_id)::INT AS version,
           version = count(*) OVER (PARTITION BY id) AND EXISTS (
               FROM wp_snapshots s WHERE s.id = v.id
               AND s.snapshot_date = (SELECT max(snapshot_date) FROM wp_snapshots)) AS status
    FROM (FROM wp_snapshots WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id, {TRACKED_COLUMNS} ORDER BY snapshot_date, row_id) = 1
    ) v"""

WITH_SNAPSHOT_RECORDS = f"""
    WITH calendar AS (
        SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
        FROM wp_snapshots GROUP BY snapshot_date),
    sightings AS (
        SELECT id, snapshot_date, n, {TRACKED_COLUMNS} FROM wp_snapshots JOIN calendar USING (snapshot_date)
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY row_id DESC) = 1)"""

VALIDITY_INTERVALS = f"""{WITH_SNAPSHOT_RECORDS},
    runs AS (
        SELECT id, {TRACKED_COLUMNS}, min(snapshot_date) AS valid_from, max(n) + 1 AS n
        FROM (SELECT *, n - row_number() OVER (PARTITION BY id, {TRACKED_COLUMNS} ORDER BY n) AS island
              FROM sightings)
        GROUP BY id, {TRACKED_COLUMNS}, island)
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY valid_from)::INT AS version, {TRACKED_COLUMNS},
           valid_from, snapshot_date AS valid_to,
           CASE WHEN EXISTS (FROM sightings s WHERE s.id = runs.id AND s.n = runs.n) THEN 'changed'
                WHEN snapshot_date IS NOT NULL THEN 'deleted' END AS end_reason
    FROM runs LEFT JOIN calendar USING (n)"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(new.{name} IS DISTINCT FROM old.{name}, '{name}', NULL)"
    for name in TRACKED_COLUMNS.split(", ")
)
CHANGE_FEED = f"""{WITH_SNAPSHOT_RECORDS},
    compared AS (
        SELECT coalesce(new.n, old.n + 1) AS n, coalesce(new.id, old.id) AS id,
               concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS differing,
               CASE WHEN new.id IS NULL THEN 'deleted'
                    WHEN old.id IS NOT NULL THEN if(differing = '', NULL, 'updated')
                    WHEN new.n = min(new.n) OVER (PARTITION BY new.id) THEN 'inserted'
                    ELSE 'returned' END AS change_kind
        FROM sightings new FULL JOIN sightings old ON old.id = new.id AND old.n + 1 = new.n)
    SELECT snapshot_date, id, change_kind,
           if(change_kind = 'updated', differing, NULL) AS changed_columns
    FROM compared JOIN calendar USING (n) WHERE n > 1 AND change_kind IS NOT NULL"""

STATUS_TRANSITIONS = f"""{WITH_SNAPSHOT_RECORDS},
    spells AS (
        FROM sightings WINDOW w AS (PARTITION BY id ORDER BY n)
        QUALIFY row_number() OVER w = 1 OR wp_status IS DISTINCT FROM lag(wp_status) OVER w),
    moves AS (
        SELECT id, wp_status AS from_status, lead(wp_status) OVER w AS to_status,
               lead(snapshot_date) OVER w - snapshot_date AS wait
        FROM spells WINDOW w AS (PARTITION BY id ORDER BY n))
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS work_programs,
           avg(wait) AS avg_days, max(wait)::INT AS max_days
    FROM moves WHERE wait IS NOT NULL GROUP BY ALL"""

READINGS_WITH_STATE = f"""{WITH_SNAPSHOT_RECORDS}
    SELECT record_id, wp_id, c.snapshot_date, s.id IS NOT NULL AS registered, wp_status, unit_id
    FROM (SELECT DISTINCT record_id, wp_id, fetched_at::DATE AS day FROM tool_records)
    ASOF LEFT JOIN calendar c ON day >= c.snapshot_date
    LEFT JOIN sightings s ON s.n = c.n AND s.id = wp_id"""

_LATEST_SNAPSHOT_DATE = "(SELECT max(snapshot_date) FROM wp_snapshots)"

RESTARTED_HISTORY = f"""
    SELECT id, {TRACKED_COLUMNS}, lang, snapshot_date AS effective_date,
           row_number() OVER (PARTITION BY id ORDER BY row_id)::INT AS version,
           version = count(*) OVER (PARTITION BY id) AS status
    FROM (FROM wp_snapshots WHERE id IS NOT NULL AND snapshot_date = {_LATEST_SNAPSHOT_DATE}
          QUALIFY row_number() OVER (PARTITION BY id, {TRACKED_COLUMNS} ORDER BY row_id) = 1)"""

DATED_DISCIPLINES = f"""
    SELECT wp_id, coalesce(min(snapshot_date), {_LATEST_SNAPSHOT_DATE}) AS effective_date
    FROM disciplines LEFT JOIN wp_snapshots ON id = wp_id GROUP BY wp_id"""

CURRENT_SIGHTINGS = f"""
    SELECT row_id, id, snapshot_date AS effective_date,
           snapshot_date = {_LATEST_SNAPSHOT_DATE}
           AND row_id = max(row_id) OVER (PARTITION BY id, snapshot_date) AS status
    FROM wp_snapshots WHERE id IS NOT NULL"""
