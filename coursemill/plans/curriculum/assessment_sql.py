"""DuckDB reference query for the assessment totals."""

from coursemill.plans.sql_snippets import CURRENT_TOOLS

TOTALS = f"""
    SELECT wp_id, semester, count(*) AS tools, count(*) FILTER (check_point) AS check_points,
           count(*) FILTER (min_score > max_score) AS reversed,
           sum(min_score)::DECIMAL(28, 4) AS min_total, sum(max_score)::DECIMAL(28, 4) AS max_total,
           max(deadline) AS last_deadline,
           first(tool_type ORDER BY of_type DESC, tool_type) AS main_type
    FROM (SELECT *, count(tool_type) OVER (PARTITION BY wp_id, semester, tool_type) AS of_type
          FROM {CURRENT_TOOLS})
    GROUP BY wp_id, semester"""
