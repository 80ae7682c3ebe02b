"""Edge-case tests for lookups, using synthetic rows and hand-computed expected results."""

from decimal import Decimal

from coursemill.operators.nested import cast_all_to_string
from coursemill.plans.lookups import formats, selections, totals
from coursemill.plans.quality.profiles import duplicates_per_table
from coursemill.plans.warehouse import work_lists
from coursemill.plans.warehouse.endpoints import PROGRAMMES
from tests.support import CrawlLogBuilder, assert_rows_equal, create_df, write_tables


def test_spare_points_are_null_when_a_score_is_missing(spark, tmp_path):
    scores = [
        (Decimal(2), Decimal("5.5")),
        (Decimal(9), Decimal(5)),
        (None, Decimal(5)),
    ]
    rows = [
        {"record_id": n, "min_score": a, "max_score": b}
        for n, (a, b) in enumerate(scores)
    ]
    marks_df = formats.pass_marks(spark, write_tables(tmp_path, tool_records=rows))
    assert_rows_equal(
        marks_df.select("record_id", "spare_points"), [(0, 3), (1, 0), (2, None)]
    )


def test_duplicate_latest_record_is_flagged_once(spark, tmp_path):
    rows = [{"record_id": n, "id": 1} for n in (1, 2, 2)]
    flagged_df = totals.readings_with_last_flag(
        spark, write_tables(tmp_path, tool_records=rows)
    )
    assert_rows_equal(
        flagged_df.select("record_id", "is_last"), [(1, False), (2, True)]
    )


def test_disciplines_with_unknown_status_are_open(spark, tmp_path):
    rows = [{"wp_status": status} for status in (1, 3, 4, 5, 9, None)]
    result_df = selections.open_disciplines(
        spark, write_tables(tmp_path, disciplines=rows)
    )
    assert_rows_equal(result_df.select("wp_status"), zip([1, 3, 9, None]))


def test_disciplines_are_sorted_with_null_as_the_largest_value(spark, tmp_path):
    expected = [(1, None), (1, "b"), (1, "a"), (2, "z"), (None, "a")]
    rows = [
        {"unit_id": expected[n][0], "discipline_code": expected[n][1]}
        for n in (4, 2, 3, 0, 1)
    ]
    result_df = selections.disciplines_by_unit(
        spark, write_tables(tmp_path, disciplines=rows)
    )
    assert [
        (row.unit_id, row.discipline_code) for row in result_df.collect()
    ] == expected


def test_work_lists_are_sorted_and_filtered(spark, tmp_path):
    log = CrawlLogBuilder()
    for page, ids in enumerate([(30, 4), (100, 2, 9)]):
        results = [{"id": n, PROGRAMMES: [{"ap_isu_id": n % 2}]} for n in ids]
        log.add("plan_list", page, {"results": results})
    data_dir = write_tables(tmp_path, **log.tables)
    keys_df = work_lists.keys_above(spark, data_dir, above=2)
    assert [row.id for row in keys_df.collect()] == [4, 9, 30, 100]
    assert_rows_equal(work_lists.keys_external_ids(spark, data_dir, only=1), [(9, 1)])


def test_nested_values_are_serialized_to_json(spark):
    df = create_df(
        spark,
        [(1, [2, None], {"a": None}), (None,) * 3],
        "n int, l array<int>, s struct<a int>",
    )
    assert_rows_equal(
        cast_all_to_string(df), [("1", "[2,null]", '{"a":null}'), (None,) * 3]
    )


def test_identical_markup_with_different_ids_counts_as_duplicate(spark, tmp_path):
    rows = [{"id": n, "title": title} for n, title in enumerate("aab")]
    result_df = duplicates_per_table(spark, write_tables(tmp_path, wp_markup=rows))
    assert_rows_equal(result_df.filter("duplicate_rows > 0"), [("wp_markup", 2)])
