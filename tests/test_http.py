"""Tests for live crawling with stubbed HTTP calls. Tokens and URLs are fake."""

import json
from itertools import count

import pyarrow as pa
import pytest
from pyspark import TaskContext
from coursemill.plans.warehouse.catalog import Warehouse
from coursemill.plans.warehouse.refresh import refresh
from coursemill.sources import http_client
from coursemill.sources.answers import fetch_by_key, fetch_list
from coursemill.sources.http import HttpTransport, PortalError
from coursemill.sources.store import Table
from tests.support import DAY_1, assert_rows_equal

URLS = {
    name: f"portal.example/{name}/{{key}}"
    for name in ("plan_list", "units", "plan_detail")
}


def portal(spark, send) -> HttpTransport:
    return HttpTransport(
        spark, URLS, DAY_1, send=send, backoff_seconds=0, max_in_flight=3
    )


def fetch_attempts(send, keys: list[str], renew_every: int = 100) -> list[dict]:
    tokens = count(1)
    client = http_client.HttpClient(
        "{key}", lambda: {"token": next(tokens)}, send, renew_every, 3, 0
    )
    batches = [
        pa.record_batch({"key": keys[n : n + 70]}) for n in range(0, len(keys), 70)
    ]
    return [row for batch in client.fetch(iter(batches)) for row in batch.to_pylist()]


def test_token_is_renewed_every_hundred_keys():
    keys = [str(key) for key in range(250)]
    attempts = fetch_attempts(lambda _, headers: (200, str(headers["token"])), keys)
    assert [row["body"] for row in attempts] == ["1"] * 100 + ["2"] * 100 + ["3"] * 50


def test_expired_token_is_renewed_immediately():
    attempts = fetch_attempts(
        lambda _, headers: (200 if headers["token"] > 1 else 401, "{}"), ["a"]
    )
    assert [row["http_status"] for row in attempts] == [401, 200]
    assert attempts[0]["fetch_id"] < attempts[1]["fetch_id"]


@pytest.mark.parametrize(
    ("response", "tries"),
    [
        ((None, None), 3),
        ((503, ""), 3),
        ((200, '{"cut'), 3),
        ((404, "{}"), 1),
        ((200, "{}"), 1),
    ],
)
def test_only_transient_errors_are_retried(response, tries):
    assert len(fetch_attempts(lambda *_: response, ["a"])) == tries


def test_keys_are_url_encoded():
    (attempt,) = fetch_attempts(lambda url, _: (200, json.dumps(url)), [" a/b?"])
    assert json.loads(attempt["body"]) == "%20a%2Fb%3F"


@pytest.mark.parametrize("total", [25, 20, 0])
def test_pagination_stops_at_last_page(spark, total):
    def send(url, _):
        offset = (int(url.rpartition("/")[2]) - 1) * 10
        page = {
            "count": total,
            "results": [{"id": n} for n in range(total)[offset : offset + 10]],
        }
        return (200 if page["results"] or offset == 0 else 404), json.dumps(page)

    plans_df = fetch_list(portal(spark, send), "plan_list", "id bigint")
    assert_rows_equal(
        plans_df.select("id", "reject_reason"), [(n, None) for n in range(total)]
    )


def test_listing_raises_when_first_page_fails(spark):
    with pytest.raises(PortalError):
        portal(spark, lambda *_: (500, "")).listing("plan_list")


def test_unpaginated_list_uses_single_request(spark):
    transport = portal(spark, lambda *_: (200, '[{"id": 1}, {"id": 2}]'))
    units_df = fetch_list(transport, "units", "id int")
    assert_rows_equal(units_df.select("request_key", "id"), [("all", 1), ("all", 2)])


def test_fetch_by_key_limits_parallelism_and_returns_every_key(spark):
    def send(url, _):
        return (
            (404, "")
            if url.endswith("/7")
            else (200, str(TaskContext.get().partitionId()))
        )

    keys_df = spark.range(60, numPartitions=8).selectExpr(
        "string(id % 30) AS request_key"
    )
    rows = fetch_by_key(portal(spark, send), "plan_detail", keys_df, "int").collect()
    assert len(rows) == 60 and {row.answer for row in rows} == {0, 1, 2, None}
    failures = [
        (row.request_key, row.reject_reason) for row in rows if row.reject_reason
    ]
    assert failures == [("7", "HTTP error")] * 2


def test_warehouse_refreshes_from_live_portal(spark, folder):
    programmes = [{"id": 1, "editors": [{"id": 5, "first_name": "Ada"}]}]
    plan = {"id": 1, "ap_isu_id": 9, "academic_plan_in_field_of_study": programmes}
    bodies = {
        "plan_list": {"count": 1, "results": [plan]},
        "plan_detail": plan,
        "units": [],
    }
    transport = portal(
        spark, lambda url, _: (200, json.dumps(bodies[url.split("/")[1]]))
    )
    warehouse = Warehouse(spark, folder)
    refresh(warehouse, transport)
    mart_df = (
        warehouse["mart_plans"].read().select("id", "effective_date", "editor_fullname")
    )
    assert_rows_equal(mart_df, [(1, DAY_1, " Ada ")])
