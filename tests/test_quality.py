"""Tests for data profiling, approximate statistics and validation."""

from bisect import bisect_left, bisect_right
from coursemill.plans.curriculum.assessment import QUANTILES, approx_score_quantiles
from coursemill.plans.quality import audits, profiles
from coursemill.plans.sql_snippets import CURRENT_TOOLS
from coursemill.sources.store import Table
from coursemill.sources.tables import read_table
from tests.support import assert_rows_equal, to_multiset, run_sql


def test_approx_distinct_counts_are_within_tolerance(spark, medium_data):
    exact_sql = """
        SELECT coalesce(day, 'all'), name, count(cell), count(DISTINCT cell)
        FROM (SELECT strftime(fetched_at, '%Y-%m-%d') AS day, COLUMNS(*)::VARCHAR FROM tool_records)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE day)))
        GROUP BY name, ROLLUP (day)"""
    exact_counts = {
        row[:2]: row[2:] for row in to_multiset(run_sql(exact_sql, medium_data))
    }
    estimates = {
        row[:2]: row[2:]
        for row in to_multiset(profiles.approx_profile(spark, medium_data))
    }
    assert estimates.keys() == exact_counts.keys()
    for group_key, (non_null_count, distinct_count) in exact_counts.items():
        assert estimates[group_key][0] == non_null_count
        assert abs(estimates[group_key][1] - distinct_count) <= 0.05 * distinct_count


def test_approx_distinct_count_is_zero_for_all_null_column(spark, odd_data):
    estimates_df = profiles.approx_profile(spark, odd_data).filter("period = 'all'")
    counts = dict(estimates_df.select("column_name", "approx_distinct").collect())
    assert (counts["description"], counts["tool_type"]) == (0, 5)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, medium_data):
    exact_sql = f"""
        SELECT tool_type, list(max_score ORDER BY max_score) FROM {CURRENT_TOOLS}
        WHERE max_score IS NOT NULL GROUP BY ALL"""
    scores_by_type = dict(to_multiset(run_sql(exact_sql, medium_data)).keys())
    rows = approx_score_quantiles(spark, medium_data).collect()
    expected_counts = {
        tool_type: len(scores) for tool_type, scores in scores_by_type.items()
    }
    assert {row.tool_type: row.tools for row in rows} == expected_counts
    for row in rows:
        scores = scores_by_type[row.tool_type]
        for name, probability in QUANTILES.items():
            assert row[name] in scores
            assert bisect_left(scores, row[name]) <= (probability + 0.01) * len(scores)
            assert bisect_right(scores, row[name]) >= (probability - 0.01) * len(scores)


def test_sample_is_subset_of_source_table(spark, odd_data):
    sample_df = profiles.sample_rows(spark, odd_data)
    assert_rows_equal(sample_df.select("draw"), zip(range(1, 6)))
    assert to_multiset(sample_df.drop("draw")) <= to_multiset(
        read_table(spark, odd_data, "wp_snapshots")
    )


def test_valid_and_quarantined_rows_reconcile_with_input(spark, odd_data, folder):
    violation_counts = audits.dq_dictionary_violations(
        spark, odd_data, folder
    ).collect()
    for name in audits.DOCUMENTED_TABLES:
        table, source_df = Table(spark, f"{folder}/{name}"), read_table(
            spark, odd_data, name
        )
        assert_rows_equal(
            table.read().union(table.set_aside().select(*source_df.columns)), source_df
        )
        reasons_per_row = [
            row.reject_reason.split(",") for row in table.set_aside().collect()
        ]
        for rule in (row for row in violation_counts if row.table_name == name):
            reject_reason = f"{rule.column_name}:{rule.rule_name}"
            assert (
                sum(reject_reason in reasons for reasons in reasons_per_row)
                == rule.violations
            )
