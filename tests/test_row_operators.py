"""Test joins, row numbering, deduplication and reshaping against plain Python or SQL."""

from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursemill.operators import joins
from coursemill.operators.cleaning import drop_blank_rows, drop_empty_columns
from coursemill.operators.dedupe import duplicate_rows, first_per_key
from coursemill.operators.nested import explode_each, flatten_structs, replace_with_ids
from coursemill.operators.numbering import (
    add_row_numbers,
    add_group_row_numbers,
    rank_descending,
)
from coursemill.operators.sampling import draw_sample
from coursemill.session import session_settings
from tests.support import assert_rows_equal, create_df

KEY_LIST_STRATEGY = st.lists(st.none() | st.integers(0, 3), max_size=30)
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left"])
@given(left_keys=KEY_LIST_STRATEGY, right_keys=KEY_LIST_STRATEGY)
@example(left_keys=[1] * 9 + [2, 3, None], right_keys=[1] * 7 + [2] * 9 + [None] * 5)
def test_fan_out_join_matches_standard_join(
    spark, monkeypatch, how, left_keys, right_keys
):
    monkeypatch.setattr(joins, "BAND_ROWS", 2)
    left = create_df(spark, enumerate(left_keys), "a int, k int")
    right = create_df(spark, enumerate(right_keys), "b int, k int")
    assert_rows_equal(
        joins.fan_out_join(left, right, "k", how), left.join(right, "k", how)
    )


@pytest.mark.parametrize(
    ("excluded", "kept"), [([1], [2]), ([1, None], []), ([], [1, 2, None])], ids=str
)
def test_not_in_follows_sql_null_semantics(spark, excluded, kept):
    df = create_df(spark, zip([1, 2, None]), "k int")
    assert_rows_equal(
        joins.not_in(df, "k", create_df(spark, zip(excluded), "other int")), zip(kept)
    )


def test_null_safe_join_matches_nulls(spark):
    left = create_df(spark, [("a", None), ("b", 1), ("c", 2)], "name string, k int")
    right = create_df(spark, [(None, "none"), (1, "one")], "k int, label string")
    expected = [("a", None, "none"), ("b", 1, "one"), ("c", 2, None)]
    assert_rows_equal(joins.null_safe_join(left, right, ["k"], "left"), expected)


def test_repeat_rows_across_chunk_boundaries(spark):
    repeat_counts = [1, joins.REPEAT_CHUNK, 2 * joins.REPEAT_CHUNK + 1]
    repeated_df = joins.repeat_rows(
        create_df(spark, enumerate(repeat_counts), "k int, n bigint"), "n"
    )
    assert_rows_equal(repeated_df.groupBy("k").count(), enumerate(repeat_counts))


def test_first_per_key_keeps_whole_rows_and_groups_nulls(spark):
    rows = [(1, 2, "late"), (1, 1, None), (None, 4, "b"), (None, 3, "a")]
    deduplicated_df = first_per_key(
        create_df(spark, rows, "k int, n int, v string"), ["k"], "n"
    )
    assert_rows_equal(deduplicated_df, [(1, 1, None), (None, 3, "a")])


def test_duplicate_rows_treats_nulls_as_equal(spark):
    records = [(1, "a", None), (2, "a", None), (3, None, "a")]
    df = create_df(spark, records, "id int, x string, y string")
    duplicates_df = duplicate_rows(df, ["x", "y"], "id").select(
        "id", "group_size", "first_id"
    )
    assert_rows_equal(duplicates_df, [(1, 2, 1), (2, 2, 1)])


@given(st.sets(st.tuples(st.integers(0, 2), st.integers(-40, 40)), min_size=20))
def test_blockwise_row_numbers_match_single_window(spark, pairs):
    df = create_df(spark, pairs, "k int, n int")
    single_window_df = add_group_row_numbers(df, "k", "n", mark="n = 7")
    blockwise_df = add_group_row_numbers(df, "k", "n", block="n div 8", mark="n = 7")
    assert_rows_equal(blockwise_df.select(*single_window_df.columns), single_window_df)


def test_add_row_numbers_has_no_gaps_across_partitions(spark):
    values = [None, *range(500)]
    df = create_df(spark, zip(values), "v int").repartition(5)
    with session_settings(spark, NO_COALESCE_CONFIG):
        numbered_df = add_row_numbers(df, [F.desc_nulls_first("v")], "n")
    assert_rows_equal(
        numbered_df, zip([None, *range(499, -1, -1)], range(1, 502), strict=True)
    )


def test_ties_share_a_rank(spark):
    scores = [n * n % 37 for n in range(100)]
    with session_settings(spark, NO_COALESCE_CONFIG):
        ranked_df = rank_descending(
            create_df(spark, zip(scores), "score int"), "score", "rank"
        )
    assert_rows_equal(
        ranked_df, [(s, 1 + sum(other > s for other in scores)) for s in scores]
    )


def test_flattening_and_cleaning_handle_dotted_column_names(spark):
    schema = "id int, unit struct<id int, head struct<name string>>, tags array<int>"
    flattened_df = flatten_structs(
        create_df(spark, [(1, (2, None), []), (None, None, None)], schema)
    )
    assert flattened_df.columns == ["id", "unit.id", "unit.head.name", "tags"]
    cleaned_df = drop_empty_columns(drop_blank_rows(flattened_df))
    assert cleaned_df.columns == ["id", "unit.id", "tags"]
    assert_rows_equal(cleaned_df, [(1, 2, [])])


def test_explode_each_keeps_empty_array_rows_and_scalars(spark):
    df = create_df(
        spark, [([1, 2], [3, 4], 0), ([], None, 9)], "a array<int>, b array<int>, c int"
    )
    expected = [(1, 3, 0), (1, 4, 0), (2, 3, 0), (2, 4, 0), (None, None, 9)]
    assert_rows_equal(explode_each(df, ["a", "b", "c"]), expected)


def test_replace_with_ids_optionally_keeps_nested_columns(spark):
    df = create_df(
        spark,
        [((1,), [(2,), (3,)])],
        "unit struct<id int>, items array<struct<id int>>",
    )
    assert_rows_equal(replace_with_ids(df, ["unit", "items"]), [(1, [2, 3])])
    assert replace_with_ids(df, ["unit"], drop=False).columns == [
        "unit",
        "items",
        "unit_id",
    ]


def test_sample_is_independent_of_partitioning(spark):
    df = spark.range(200).selectExpr("id", "id % 7 AS v")
    sample = draw_sample(df, 5, "id", seed=42).collect()
    assert [row.draw for row in sample] == [1, 2, 3, 4, 5]
    assert len({row.id for row in sample}) == 5 and all(
        row.v == row.id % 7 for row in sample
    )
    assert_rows_equal(draw_sample(df.repartition(13), 5, "id", seed=42), sample)
    assert draw_sample(df, 5, "id", seed=43).collect() != sample
    assert draw_sample(df.filter("id < 3"), 5, "id", seed=42).count() == 3


def test_sample_is_approximately_uniform(spark):
    sample_df = draw_sample(spark.range(10_000), 1_000, "id", seed=42)
    quartile_counts = Counter(row.id // 2_500 for row in sample_df.collect())
    assert all(200 < count < 300 for count in quartile_counts.values())
