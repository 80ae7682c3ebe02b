"""Tests that crawled documents stay on the executors, using synthetic responses."""

import re
import time

import pytest

from coursemill.operators.history import History
from coursemill.sources.store import Table
from tests.support import (
    DAY_1,
    DAY_2,
    CrawlLogBuilder,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    write_tables,
)

# Semi and anti joins broadcast only the join keys. Other joins also broadcast the columns they add.
BROADCAST_JOIN_PATTERN = re.compile(r"BroadcastHashJoin .*(Outer|Inner)")


@pytest.fixture(scope="module")
def portal(spark, tmp_path_factory):
    """Write two daily crawls where plan 1 succeeds then fails, plan 2 is truncated and plan 3 is missing."""
    log = CrawlLogBuilder()
    for day in (DAY_1, DAY_2):
        log.add("plan_list", 1, {"results": [{"id": 1}, {"id": 2}, {"id": 3}]}, day)
        log.plan({"id": 1}, day)
        log.add("plan_detail", 1, None, day, status=500)
        log.add("plan_detail", 2, '{"id": 2', day)
    return write_tables(tmp_path_factory.mktemp("portal"), **log.tables)


def test_version_numbering_does_not_broadcast_per_id_totals(spark):
    snapshot_df = create_df(
        spark, [(1, "a"), (1, "b"), (2, "a")], "id bigint, title string"
    )
    versions_df = History().start(snapshot_df, DAY_1).drop("effective_date")
    assert "Broadcast" not in get_executed_plan(versions_df)
    assert_rows_equal(
        versions_df, [(1, "a", 1, False), (1, "b", 2, True), (2, "a", 1, True)]
    )
