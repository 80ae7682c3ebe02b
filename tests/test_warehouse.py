"""Test warehouse loads, quarantining and failure recovery. Failed responses are synthetic."""

from datetime import date, datetime

import pytest
from coursemill.plans.warehouse import (
    detail,
    detail_sql,
    marts,
    marts_sql,
    reports,
    staging,
    staging_sql,
)
from coursemill.plans.warehouse.catalog import Warehouse
from coursemill.plans.warehouse.endpoints import PROGRAMMES
from coursemill.plans.warehouse.refresh import (
    INTRADAY_TIMES,
    intraday_refresh,
    warehouse_refresh,
)
from coursemill.plans.warehouse.report_layer import report_layer_refresh
from coursemill.sources.store import Table
from coursemill.sources.transport import RecordedTransport
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    CrawlLogBuilder,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    write_tables,
)

EXPECTED_SQL_BY_TABLE = {
    "stg_work_programs": staging_sql.LISTED_PLANS,
    "stg_units": staging_sql.UNITS,
    "stg_plan_detail": staging_sql.PLAN_DETAILS,
    "dds_editors": detail_sql.EDITORS,
    "dds_states": detail_sql.APPROVAL_STATES,
    "dds_units": detail_sql.UNITS,
    "dds_plans": detail_sql.PROGRAMME_HISTORY,
    "dds_work_programs": detail_sql.WORK_PROGRAM_HISTORY,
    "dds_plan_editors": detail_sql.PLAN_EDITORS,
    "dds_discipline_plans": detail_sql.DISCIPLINE_PLANS,
    "mart_plans": marts_sql.PLAN_MART,
    "mart_disciplines": marts_sql.DISCIPLINE_MART,
}


def test_interrupted_refresh_resumes_without_duplicate_commits(
    spark, odd_data, folder, monkeypatch
):
    warehouse = Warehouse(spark, folder)
    original_publish = Table.publish

    def interrupt_before_publish(table, written, schema, mode, load):
        if table.path.endswith("dds_plans") and load == [DAY_2]:
            raise KeyboardInterrupt
        original_publish(table, written, schema, mode, load)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "publish", interrupt_before_publish)
        warehouse_refresh(spark, odd_data, folder)
    assert_rows_equal(
        warehouse["dds_plans"].read().select("effective_date").distinct(), [(DAY_1,)]
    )
    assert warehouse["mart_plans"].loads() == [str(DAY_1)]

    for _ in range(2):
        warehouse_refresh(spark, odd_data, folder)
    for table_name, expected_sql in EXPECTED_SQL_BY_TABLE.items():
        assert len(warehouse[table_name].commits()) == 3
        assert_matches_sql(warehouse[table_name].read(), expected_sql, odd_data)
    with pytest.raises(ValueError, match="cannot take"):
        warehouse_refresh(spark, odd_data, folder, load_date=date(2020, 1, 1))


@pytest.fixture(scope="module")
def portal(spark, tmp_path_factory):
    """Write one crawl: plan 1 is valid, 2 has no registry ID, 3 is malformed, 4 has no response."""
    log = CrawlLogBuilder()
    listed_plan = {
        "id": 1,
        "wp_in_academic_plan": [{"id": 10}],
        "academic_plan_in_field_of_study": [{"id": 7}, {"id": 8}],
    }
    log.add(
        "plan_list",
        1,
        {"count": 14, "results": [listed_plan, {"id": 2}, {"id": 3}, {"id": 4}]},
    )
    log.add("plan_list", 2, None, status=None)
    editors = [
        {"id": 5, "first_name": "old"},
        {"first_name": "nobody"},
        {"id": 5},
        {"id": 6},
    ]
    log.plan(
        {
            "id": 1,
            "ap_isu_id": "9",
            "academic_plan_in_field_of_study": [{"editors": editors}],
        }
    )
    log.plan({"id": 2, "ap_isu_id": None})
    log.add("plan_detail", 3, "")
    for portal_id, title in enumerate(["b", "a", "b"]):
        units = [{"id": 1, "title": title}, {"id": 2, "title": "c"}]
        log.add("units", "all", units, portal=portal_id)
    return write_tables(tmp_path_factory.mktemp("portal"), **log.tables)


def test_timed_out_pages_are_quarantined(spark, portal, folder):
    staging.stg_work_programs(spark, portal, folder)
    rejected_df = Warehouse(spark, folder)["stg_work_programs"].set_aside()
    assert_rows_equal(
        rejected_df.select("request_key", "reject_reason"), [("2", "timeout")]
    )


def test_every_key_is_staged_or_quarantined(spark, portal, folder):
    assert_rows_equal(
        staging.stg_plan_detail(spark, portal, folder).select("id", "ap_isu_id"),
        [(1, 9)],
    )
    rejected_df = (
        Warehouse(spark, folder)["stg_plan_detail"]
        .set_aside()
        .select("id", "reject_reason")
    )
    assert_rows_equal(
        rejected_df, [(2, "no ap_isu_id"), (3, "invalid JSON"), (4, "no response")]
    )
    assert staging.stg_plan_detail(spark, portal, above=1).isEmpty()


def test_plan_details_use_keys_from_stored_plan_list(spark, portal, folder):
    Warehouse(spark, folder)["stg_work_programs"].reload(
        create_df(spark, [(1,)] * 2, "id bigint"), DAY_1
    )
    assert_rows_equal(
        staging.stg_plan_detail(spark, portal, folder).select("id"), [(1,), (1,)]
    )


def test_evaluation_tools_load_from_paginated_endpoint(spark, tmp_path):
    log = CrawlLogBuilder()
    log.add(
        "evaluation_tools",
        10,
        {"results": [{"id": 1, "tool_name": "last"}, {"wp_id": 3}]},
    )
    log.add(
        "evaluation_tools",
        9,
        {"results": [{"id": 1, "tool_name": "other"}, {"id": "2"}]},
    )
    transport = RecordedTransport(spark, write_tables(tmp_path, **log.tables))
    tools_df = staging.stg_evaluation_tools(spark, "", transport=transport)
    assert_rows_equal(tools_df.select("id", "tool_name"), [(1, "last"), (2, None)])


def log_daily_crawl(log, crawl_date, title, status="WK"):
    """Log one plan whose programme, editor, work program and unit all have the given title."""
    work_programs = [
        {"id": 10, "title": title, "discipline_code": "c", "status": status}
    ]
    listed_plan = {
        "id": 1,
        "wp_in_academic_plan": work_programs,
        PROGRAMMES: [{"ap_isu_id": "9"}],
    }
    programme = {"id": 1, "title": title, "editors": [{"id": 5, "first_name": title}]}
    description = {
        "id": 9,
        "edu_program_name": title,
        "training_period": 4,
        "faculty_name": title,
    }
    units = [{"id": 3, "title": title, "work_programs": [{"discipline_code": "c"}]}]
    return [
        log.add("plan_list", 1, {"results": [listed_plan, listed_plan]}, crawl_date),
        log.add("units", "all", units, crawl_date),
        log.add("plan_description", 9, {"result": description}, crawl_date),
        log.plan({"id": 1, "ap_isu_id": 9, PROGRAMMES: [programme]}, crawl_date),
    ]


def test_late_arriving_crawl_matches_full_rebuild(spark, tmp_path, folder):
    log = CrawlLogBuilder()
    for run_index, crawls in enumerate([{DAY_1: "a", DAY_3: "c"}, {DAY_2: "b"}]):
        for crawl_date, title in crawls.items():
            log_daily_crawl(log, crawl_date, title)
        data_dir = write_tables(tmp_path / str(run_index), **log.tables)
        mart_df = marts.mart_plans(spark, data_dir, folder)
        blocks_df = staging.stg_plan_blocks(spark, data_dir, folder)
    versions_df = mart_df.select(
        "title", "version", "status", "editor_fullname"
    ).distinct()
    assert_rows_equal(
        versions_df,
        [("a", 1, False, " c "), ("b", 2, False, " c "), ("c", 3, True, " c ")],
    )
    assert_rows_equal(blocks_df.select("edu_program_name"), zip("abc"))


def test_mart_skips_response_parsing_when_detail_layer_is_current(
    spark, portal, folder, monkeypatch
):
    first_run_df = marts.mart_disciplines(spark, portal, folder)
    monkeypatch.delattr(RecordedTransport, "listing")
    assert_rows_equal(marts.mart_disciplines(spark, portal, folder), first_run_df)


def test_units_are_reloaded_on_new_same_day_response(spark, tmp_path, folder):
    log = CrawlLogBuilder()
    for title in ("old", "new"):
        log_daily_crawl(log, DAY_1, title)
        units_df = detail.dds_units(
            spark, write_tables(tmp_path / title, **log.tables), folder
        )
        assert_rows_equal(units_df.select("unit_title"), [(title,)])


def test_intraday_refresh_adds_versions_only_for_changed_records(
    spark, tmp_path, folder
):
    log, (early_ts, late_ts) = CrawlLogBuilder(), (
        datetime.combine(DAY_1, t) for t in INTRADAY_TIMES[1:]
    )
    log_daily_crawl(log, DAY_1, "a")
    for attempt in log_daily_crawl(log, DAY_1, "a", status="AC"):
        attempt["fetched_at"] = late_ts
    expected = [
        ("dds_plans", 1, 1, "a", None, -1, early_ts, True),
        ("dds_work_programs", 10, 1, "a", "в работе", 3, early_ts, False),
        ("dds_work_programs", 10, 2, "a", "одобрено", 3, late_ts, True),
    ]
    for _ in range(2):
        assert_rows_equal(
            intraday_refresh(spark, write_tables(tmp_path, **log.tables), folder),
            expected,
        )
    units_table = Warehouse(spark, folder)["stg_units"]
    assert len(units_table.commits()) == 3
    assert_rows_equal(
        units_table.set_aside().select("request_key", "reject_reason"),
        [("all", "no response")],
    )


def test_report_layer_loads_current_versions(spark, tmp_path, folder):
    log = CrawlLogBuilder()
    log_daily_crawl(log, DAY_1, "a")
    log_daily_crawl(log, DAY_2, "b", status="AC")
    for _ in range(2):
        report_df = report_layer_refresh(
            spark, write_tables(tmp_path, **log.tables), folder
        )
        assert_rows_equal(
            report_df, [("b", None, "b", "бакалавриат", 9, "одобрено", 1, 0)]
        )


def test_editor_conflicts_and_missing_ids_are_reported(spark, portal, folder):
    editors_df = detail.dds_editors(spark, portal, folder)
    warehouse = Warehouse(spark, folder)
    assert_rows_equal(editors_df.select("id", "first_name"), [(5, None), (6, None)])
    assert_rows_equal(warehouse["dds_editor_conflicts"].read(), [(DAY_1, 5, 2)])
    assert_rows_equal(
        warehouse["dds_editors"].set_aside().select("first_name"), [("nobody",)]
    )


def test_conflicting_unit_titles_are_reported(spark, portal, folder):
    assert_rows_equal(
        detail.dds_units(spark, portal, folder), [(1, "b", None, 2), (2, "c", None, 1)]
    )
    assert_rows_equal(
        Warehouse(spark, folder)["dds_unit_conflicts"].read(), [(DAY_1, 1, "b", 2)]
    )


def test_discipline_bridge_pads_shorter_array_with_nulls(spark, portal):
    expected = [(10, 7), (10, 8), (None, 7), (None, 8)]
    assert_rows_equal(detail.dds_discipline_plans(spark, portal), expected)


def test_reports_include_duplicate_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        study_plans=[{"id": 1, "level_id": 3}],
        wp_up=[(1, 1), (2, 1)],
        disciplines=[(wp_id, "7", "Title", 4, None, "") for wp_id in (1, 2)],
        wp_editor=[(1, 1), (1, 2)],
        wp_markup=[{"id": 1, "discipline_code": "7"}],
        tool_records=[{"record_id": n, "id": n, "wp_id": 1} for n in range(3)],
    )
    statuses_df = reports.mart_plan_status(spark, data_dir)
    assert_rows_equal(statuses_df.select("state_count", "annotated"), [(1, 2)])
    tools_df = reports.mart_evaluation_tools(spark, data_dir).select("tool_id")
    assert_rows_equal(tools_df, zip([0, 0, 1, 1, 2, 2, None]))


def test_online_courses_are_sorted_by_plan_and_discipline_code(spark, small_data):
    rows = reports.mart_online_courses(spark, small_data).collect()
    sort_keys = [(row.id, row.discipline_code) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)
