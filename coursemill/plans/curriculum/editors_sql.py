"""Editor teams, workloads and readiness in DuckDB SQL."""

_WITH_PAIRS = """
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT * FROM wp_editor WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL)"""

TEAMS = f"""{_WITH_PAIRS},
    colleagues AS (
        SELECT DISTINCT a.editor_id, b.editor_id AS other FROM pairs a JOIN pairs b USING (wp_id)),
    reached AS (
        SELECT editor_id AS origin, editor_id FROM colleagues
        GROUP BY editor_id HAVING min(other) = editor_id
        UNION
        SELECT origin, other FROM reached JOIN colleagues USING (editor_id)),
    members AS (SELECT editor_id, min(origin) AS team_id FROM reached GROUP BY editor_id)
    FROM members JOIN (
        SELECT team_id, count(DISTINCT editor_id) AS team_editors,
               count(DISTINCT wp_id) AS team_programs
        FROM members JOIN pairs USING (editor_id) GROUP BY team_id) USING (team_id)"""

WORKLOADS = f"""{_WITH_PAIRS}
    SELECT *, rank() OVER (ORDER BY open_programs DESC) AS workload_rank
    FROM (
        SELECT editor_id, count(DISTINCT wp_id) AS work_programs,
               count(DISTINCT wp_id) FILTER (editors = 1) AS sole_editor,
               count(DISTINCT wp_id) FILTER (is_open) AS open_programs,
               count(DISTINCT up_id) AS plans
        FROM (SELECT *, count(*) OVER (PARTITION BY wp_id) AS editors,
                     wp_id IN (SELECT wp_id FROM disciplines WHERE wp_status IN (1, 2, 3))
                         AS is_open
              FROM pairs)
        LEFT JOIN wp_up USING (wp_id) GROUP BY editor_id)"""

READINESS = """
    SELECT CASE grouping(faculty_id, u.id) WHEN 0 THEN 'unit' WHEN 1 THEN 'faculty' ELSE 'all' END
               AS grain,
           faculty_id, u.id AS unit_id, count(DISTINCT wp_id) AS work_programs,
           count(DISTINCT wp_id) FILTER (wp_status = 4) AS approved,
           count(DISTINCT wp_id) FILTER (wp_description IS NOT NULL) AS described,
           count(DISTINCT wp_id) FILTER (staffed) AS with_editor,
           count(DISTINCT wp_id) FILTER (assessed) AS with_tools,
           approved / nullif(work_programs, 0) AS approved_share
    FROM (SELECT *, wp_id IN (SELECT wp_id FROM wp_editor WHERE editor_id IS NOT NULL) AS staffed,
                 wp_id IN (SELECT wp_id FROM tool_records) AS assessed
          FROM disciplines) d
    LEFT JOIN org_units u ON u.id = d.unit_id
    GROUP BY ROLLUP (faculty_id, u.id)"""
