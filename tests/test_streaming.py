"""Streams give the batch result, whatever the order of arrival and wherever they crash."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from coursemill.sources.store import Table
from coursemill.streaming import (
    crawler_health,
    crawler_health_sql,
    current_tables,
    current_tables_sql,
)
from coursemill.streaming.feeds import STATE_STORE_CONFIG, ChangedSourceError
from coursemill.streaming.running_table import RunningTable
from tests.odd_data import EdgeCaseTableGenerator
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    run_sql,
    write_rows,
)

STREAMS = {
    current_tables.stream_tool_upserts: (
        "tool_records",
        current_tables_sql.LATEST_TOOLS,
    ),
    current_tables.stream_snapshot_history: (
        "wp_snapshots",
        current_tables_sql.VERSION_SPANS,
    ),
    current_tables.stream_plan_contents: (
        "plan_documents",
        current_tables_sql.LATEST_PLAN_CONTENTS,
    ),
    crawler_health.stream_fetch_health: (
        "api_responses",
        crawler_health_sql.HOURLY_HEALTH,
    ),
    crawler_health.stream_retry_recovery: ("api_responses", crawler_health_sql.REPAIRS),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_crash_and_late_files_lose_and_repeat_nothing(
    spark, odd_data, tmp_path, folder, monkeypatch, job
):
    name, sql = STREAMS[job]
    rows = EdgeCaseTableGenerator().tables()[name]
    random.Random(0).shuffle(rows)
    merge = RunningTable.merge

    def arrive(part: int) -> None:
        write_rows(
            tmp_path / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
        )

    def crash_after_writing(table, partials, batch_id):
        merge(table, partials, batch_id)
        if batch_id == 1:
            raise RuntimeError("crash")

    arrive(0)
    arrive(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(RunningTable, "merge", crash_after_writing)
        job(spark, str(tmp_path), folder)
    arrive(2)
    assert_matches_sql(job(spark, str(tmp_path), folder), sql, odd_data)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_one_file_arrives_in_batches_and_its_keyless_rows_are_set_aside(
    spark, odd_data, folder
):
    current_tables.stream_snapshot_history(spark, odd_data, folder, batches=4)
    table = Table(spark, f"{folder}/versions")
    assert table.loads() == ["0", "1", "2", "3"]
    keyless = run_sql("SELECT row_id FROM wp_snapshots WHERE id IS NULL", odd_data)
    assert_rows_equal(table.set_aside().select("row_id"), keyless)


def test_a_rewritten_file_is_noticed(spark, tmp_path, folder):
    rows = EdgeCaseTableGenerator().tables()["wp_snapshots"]
    write_rows(tmp_path / "wp_snapshots.parquet", "wp_snapshots", rows[:6])
    current_tables.stream_snapshot_history(spark, str(tmp_path), folder, batches=1)
    write_rows(tmp_path / "wp_snapshots.parquet", "wp_snapshots", rows[:9])
    with pytest.raises(ChangedSourceError):
        current_tables.stream_snapshot_history(spark, str(tmp_path), folder, batches=1)


def test_broken_documents_are_quarantined(spark, odd_data, folder):
    current_tables.stream_plan_contents(spark, odd_data, folder)
    reasons = (
        Table(spark, f"{folder}/plans").set_aside().select("reject_reason").distinct()
    )
    assert_rows_equal(reasons, [("invalid JSON",), ("no plan_id",)])


def test_compaction_keeps_the_result_and_the_memory_of_batches(spark, folder):
    def sums(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    running = RunningTable(Table(spark, folder), sums, compact_after=2)
    for batch_id in (0, 1, 2, 2, 3):
        running.merge(
            create_df(spark, [(batch_id % 2, 1)], "k int, n bigint"), batch_id
        )
    assert_rows_equal(running.read(), [(0, 2), (1, 2)])
    assert len(running.table.live_commits()) == 2
