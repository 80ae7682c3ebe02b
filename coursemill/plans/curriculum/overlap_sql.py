"""Similar plans in DuckDB SQL, comparing every pair of plans that share a work program."""

SIMILAR_PLANS = """
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY up_id) AS size
        FROM (SELECT DISTINCT * FROM wp_up WHERE wp_id IS NOT NULL AND up_id IS NOT NULL))
    SELECT a.up_id AS up_id_a, b.up_id AS up_id_b, count(*) AS shared,
           shared / (a.size + b.size - shared) AS similarity
    FROM contents a JOIN contents b ON a.wp_id = b.wp_id AND a.up_id < b.up_id
    GROUP BY a.up_id, b.up_id, a.size, b.size
    HAVING 5 * shared >= 4 * (a.size + b.size - shared)"""
