"""Backfill multiple refreshes in a single pass over the crawl log, using synthetic responses."""

from datetime import datetime, time

import pytest

from coursemill.plans.warehouse import refresh
from coursemill.plans.warehouse.catalog import Warehouse
from coursemill.plans.warehouse.endpoints import PROGRAMMES
from coursemill.sources import answers
from coursemill.sources.store import Table
from coursemill.sources.transport import BacklogTransport, PointInTimeTransport
from tests.support import DAY_1, DAY_2, CrawlLogBuilder, assert_rows_equal, write_tables

SCHEDULE = tuple(
    datetime.combine(day, time(hour)) for day in (DAY_1, DAY_2) for hour in (1, 4)
)


@pytest.fixture(scope="module")
def portal(spark, tmp_path_factory):
    """Write a crawl log with late, failed, duplicate, out-of-order and no longer requested responses."""
    log = CrawlLogBuilder()

    def add_attempt(day, hour, endpoint, key, body, status=200):
        attempt = log.add(endpoint, key, body, day, status)
        attempt["fetched_at"] = datetime.combine(day, time(hour))

    def build_page(*ids):
        return {"results": [{"id": n, "wp_in_academic_plan": [{"id": n}]} for n in ids]}

    def build_plan(title):
        return {"ap_isu_id": 9, PROGRAMMES: [{"id": 1, "title": title}]}

    add_attempt(DAY_1, 1, "plan_list", 1, build_page(1, 1, None))
    add_attempt(DAY_1, 0, "plan_list", 2, None, status=503)
    add_attempt(DAY_1, 2, "plan_list", 2, build_page(2, 3))
    add_attempt(DAY_1, 2, "plan_list", 3, build_page(4))
    add_attempt(DAY_2, 0, "plan_list", 1, '{"results": [')
    add_attempt(DAY_2, 4, "plan_list", 1, build_page(1, 2))
    add_attempt(DAY_2, 2, "plan_list", 3, build_page())
    add_attempt(DAY_1, 3, "units", "all", [{"id": 3, "title": "first"}])
    add_attempt(DAY_2, 9, "units", "all", [{"id": 3, "title": "late"}])
    add_attempt(DAY_1, 3, "plan_detail", 1, build_plan("overtaken"))
    add_attempt(DAY_1, 1, "plan_detail", 1, build_plan("first"))
    add_attempt(DAY_2, 1, "plan_detail", 1, None, status=None)
    add_attempt(DAY_2, 2, "plan_detail", 1, build_plan("second"))
    add_attempt(DAY_1, 2, "plan_detail", 2, "{")
    add_attempt(DAY_2, 2, "plan_detail", 2, {"id": 2})
    duplicated_tables = {name: rows * 2 for name, rows in log.tables.items()}
    return write_tables(tmp_path_factory.mktemp("portal"), **duplicated_tables)


def test_logged_response_is_parsed_once_across_all_timestamps(
    spark, portal, monkeypatch
):
    parsed_fetch_ids = []
    original_parse_attempts = answers.parse_attempts

    def parse_attempts_spy(attempts_df):
        parsed_fetch_ids.extend(
            row.fetch_id for row in attempts_df.select("fetch_id").dropna().collect()
        )
        return original_parse_attempts(attempts_df)

    monkeypatch.setattr(answers, "parse_attempts", parse_attempts_spy)
    versions_df = refresh.intraday_refresh(spark, portal).filter(
        "table_name = 'dds_plans'"
    )
    assert sorted(parsed_fetch_ids) == sorted([*range(1, 16)] * 2)
    assert_rows_equal(
        versions_df.select("title", "effective_at", "status"),
        [("first", SCHEDULE[0], False), ("second", SCHEDULE[3], True)],
    )


def test_restarted_backfill_matches_point_in_time_refreshes(spark, portal, monkeypatch):
    baseline_warehouse = Warehouse(spark)
    backfill_warehouse = Warehouse(spark)
    original_reload = Table.reload
    refresh.refresh_at_timestamps(
        baseline_warehouse,
        {ts: PointInTimeTransport(spark, portal, ts) for ts in SCHEDULE},
    )
    backlog_transports = dict.fromkeys(
        SCHEDULE, BacklogTransport(spark, portal, SCHEDULE)
    )

    def failing_reload(table, rows, load):
        if load == SCHEDULE[2] and refresh.DETAILS in table.path:
            raise ConnectionError
        return original_reload(table, rows, load)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "reload", failing_reload)
        refresh.refresh_at_timestamps(backfill_warehouse, backlog_transports)
    refresh.refresh_at_timestamps(backfill_warehouse, backlog_transports)

    for name in refresh.STAGING_LIST_COLUMNS:
        assert [commit.load for commit in backfill_warehouse[name].commits()] == list(
            map(str, SCHEDULE)
        )
        for ts in SCHEDULE:
            assert_rows_equal(
                backfill_warehouse[name].read(ts), baseline_warehouse[name].read(ts)
            )
            assert_rows_equal(
                backfill_warehouse[name].set_aside(ts),
                baseline_warehouse[name].set_aside(ts),
            )
    for name in refresh.HISTORIES:
        assert_rows_equal(
            backfill_warehouse[f"{name}_intraday"].read(),
            baseline_warehouse[f"{name}_intraday"].read(),
        )
