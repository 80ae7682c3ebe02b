"""Tests for SCD Type 2 histories and snapshot timelines."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coursemill.operators import history as history_module
from coursemill.operators.history import History
from coursemill.operators.timeline import SnapshotTimeline
from coursemill.plans.register import history, history_sql
from coursemill.sources.store import Table
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    write_tables,
)

RECORD_SCHEMA = "id int, v string"
FIRST_SNAPSHOT = [(1, "a"), (2, "b"), (3, "c"), (5, None)]
SECOND_SNAPSHOT = [(1, "a"), (2, "x"), (4, "d"), (5, None)]
THIRD_SNAPSHOT = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None)]
UNCHANGED_VERSIONS = [
    (1, "a", DAY_1, 1, True),
    (4, "d", DAY_2, 1, True),
    (5, None, DAY_1, 1, True),
]


def merged(spark, rules: History, folder: str, *snapshots: list) -> Table:
    table = Table(spark, folder)
    for rows, day in zip(snapshots, (DAY_1, DAY_2, DAY_3), strict=False):
        rules.merge_into(table, create_df(spark, rows, RECORD_SCHEMA), day)
    return table


@pytest.mark.parametrize(
    "rules", [History(), History(one_row_per_key=True)], ids=["any", "unique"]
)
def test_update_delete_and_insert_across_month_boundary(spark, folder, rules):
    changed_versions = [
        (2, "b", DAY_1, 1, False),
        (2, "x", DAY_2, 2, True),
        (3, "c", DAY_1, 1, False),
    ]
    assert_rows_equal(
        merged(spark, rules, folder, FIRST_SNAPSHOT, SECOND_SNAPSHOT).read(),
        UNCHANGED_VERSIONS + changed_versions,
    )


def test_revert_adds_no_version_and_reinserted_id_keeps_effective_date(spark, folder):
    changed_versions = [
        (2, "b", DAY_1, 1, False),
        (2, "x", DAY_2, 2, True),
        (3, "c", DAY_1, 1, True),
    ]
    assert_rows_equal(
        merged(
            spark, History(), folder, FIRST_SNAPSHOT, SECOND_SNAPSHOT, THIRD_SNAPSHOT
        ).read(),
        UNCHANGED_VERSIONS + changed_versions,
    )


def test_reverts_can_be_recorded(spark, folder):
    table = merged(
        spark,
        History(record_reverts=True),
        folder,
        FIRST_SNAPSHOT,
        SECOND_SNAPSHOT,
        THIRD_SNAPSHOT,
    )
    reverted_versions = [
        (2, "b", DAY_1, 1, False),
        (2, "x", DAY_2, 2, False),
        (2, "b", DAY_3, 3, True),
    ]
    assert_rows_equal(
        table.read(),
        [*UNCHANGED_VERSIONS, *reverted_versions, (3, "c", DAY_1, 1, True)],
    )


def test_empty_snapshot_expires_all_records(spark, folder):
    table = merged(spark, History(), folder, FIRST_SNAPSHOT, [])
    assert_rows_equal(table.read(), [(*row, DAY_1, 1, False) for row in FIRST_SNAPSHOT])


def test_rows_with_null_key_are_quarantined(spark, folder):
    table = merged(spark, History(), folder, [(1, "a"), (None, "b"), (None, "b")])
    assert table.read().count() == 1
    assert_rows_equal(
        table.set_aside().select("v", "reject_reason"), [("b", "no id")] * 2
    )


def test_out_of_order_snapshot_is_rejected(spark, folder):
    table = merged(spark, History(), folder, FIRST_SNAPSHOT)
    with pytest.raises(ValueError, match="cannot take"):
        History().merge_into(
            table, create_df(spark, SECOND_SNAPSHOT, RECORD_SCHEMA), date(2020, 1, 1)
        )


def test_name_collision_with_scd_metadata_column_is_rejected(spark):
    snapshot_df = create_df(spark, [(1, "AC")], "id int, status string")
    with pytest.raises(ValueError, match="status"):
        History().start(snapshot_df, DAY_1)
    assert_rows_equal(
        History(status_column="live").start(snapshot_df, DAY_1),
        [(1, "AC", DAY_1, 1, True)],
    )


def test_snapshots_support_second_precision_timestamps(spark, folder):
    first_ts = datetime(2023, 3, 12, 2, 30)
    second_ts = datetime(2023, 3, 12, 2, 30, 1)
    table = History().merge_into(
        Table(spark, folder), create_df(spark, [(1, "a")], RECORD_SCHEMA), first_ts
    )
    History().merge_into(table, create_df(spark, [(1, "b")], RECORD_SCHEMA), second_ts)
    assert_rows_equal(
        table.read(), [(1, "a", first_ts, 1, False), (1, "b", second_ts, 2, True)]
    )


def test_merge_supports_schema_evolution_and_custom_column_names(spark):
    rules = History(
        key="k", date_column="since", version_column="n", status_column="live"
    )
    initial_df = rules.start(
        create_df(spark, [(1, "a"), (2, "b")], "k int, v string"), DAY_1
    )
    evolved_df = create_df(
        spark, [(1, "a", "ru"), (2, "x", "en")], "k int, v string, lang string"
    )
    merged_df = rules.merge(initial_df, evolved_df, DAY_2)
    assert merged_df.columns == ["k", "v", "lang", "since", "n", "live"]
    current_versions = [(1, "a", None, DAY_1, 1, True), (2, "x", "en", DAY_2, 2, True)]
    assert_rows_equal(merged_df.filter("live"), current_versions)


ROWS = st.tuples(
    st.integers(0, 2), st.integers(1, 3), st.sampled_from(["a", "b", "c", None])
)


@given(st.lists(ROWS, min_size=12, max_size=25))
def test_incremental_merge_matches_full_load_and_is_idempotent(
    spark, monkeypatch, generated_rows
):
    monkeypatch.setattr(history_module, "ROWS_PER_BLOCK", 2)
    days = [DAY_1, DAY_2, DAY_3]
    rows = [
        (key, value, days[day], arrival)
        for arrival, (day, key, value) in enumerate(generated_rows)
    ]
    snapshots_df = create_df(
        spark, rows, f"{RECORD_SCHEMA}, effective_date date, arrival int"
    )
    rules = History(arrival="arrival")

    versions = {}
    for key, value, day, _ in sorted(rows, key=lambda row: row[2:]):
        versions.setdefault(key, {}).setdefault(value, day)
    active_keys = {key for key, _, day, _ in rows if day == DAY_3}
    expected = [
        (key, value, day, version, key in active_keys and version == len(first_seen))
        for key, first_seen in versions.items()
        for version, (value, day) in enumerate(first_seen.items(), 1)
    ]
    assert_rows_equal(rules.start(snapshots_df, DAY_3), expected)

    incremental_df = None
    for day in [*days, DAY_3]:
        merged_df = rules.merge(
            incremental_df, snapshots_df.filter(snapshots_df.effective_date == day), day
        )
        incremental_df = spark.createDataFrame(merged_df.toArrow())
    assert_rows_equal(incremental_df, expected)


def test_scd_merge_resumes_from_unmerged_exports(spark, tmp_path, folder):
    exports = [
        {
            "row_id": n,
            "snapshot_date": DAY_1 + timedelta(n // 3),
            "id": n % 4,
            "title": str(n % 5),
        }
        for n in range(15)
    ]
    history.scd_merge(
        spark, write_tables(tmp_path / "early", wp_snapshots=exports[:9]), folder
    )
    full_data_dir = write_tables(tmp_path / "complete", wp_snapshots=exports)
    history.scd_merge(spark, full_data_dir, folder)
    rerun_df = history.scd_merge(spark, full_data_dir, folder)
    assert_matches_sql(rerun_df, history_sql.VERSION_HISTORY, full_data_dir)
    committed_loads = [commit.load for commit in Table(spark, folder).commits()]
    assert committed_loads == ["2023-10-24", "2023-10-26", "2023-10-28"]


def test_late_arriving_export_is_merged_in_date_order(spark, tmp_path, folder):
    days = DAY_1, DAY_2, DAY_3, DAY_3 + timedelta(1)
    exports = [
        {"row_id": n, "snapshot_date": day, "id": 1, "title": title}
        for n, (day, title) in enumerate(zip(days, "abcb", strict=True))
    ]

    def merge_exports(*indices):
        data_dir = write_tables(
            tmp_path / str(indices), wp_snapshots=[exports[n] for n in indices]
        )
        return history.scd_merge(spark, data_dir, folder).select(
            "title", "effective_date", "status"
        )

    assert_rows_equal(
        merge_exports(0, 2, 3),
        [("a", DAY_1, False), ("c", DAY_3, False), ("b", days[3], True)],
    )
    with pytest.raises(ValueError, match="cannot take"):
        merge_exports(1, 3)
    assert_rows_equal(
        merge_exports(0, 1, 2, 3),
        [("a", DAY_1, False), ("b", DAY_2, False), ("c", DAY_3, True)],
    )


@pytest.fixture
def timeline(spark):
    snapshots = zip(
        (DAY_1, DAY_2, DAY_3),
        (FIRST_SNAPSHOT, SECOND_SNAPSHOT, THIRD_SNAPSHOT),
        strict=True,
    )
    rows = [(*row, day, 0) for day, snapshot in snapshots for row in snapshot]
    return SnapshotTimeline(
        create_df(spark, rows, f"{RECORD_SCHEMA}, day date, arrival int"),
        "id",
        "day",
        "arrival",
    )


def test_validity_intervals_capture_reverts_and_deletions(timeline):
    expected = [
        (2, 1, "b", DAY_1, DAY_2, "changed"),
        (2, 2, "x", DAY_2, DAY_3, "changed"),
        (2, 3, "b", DAY_3, None, None),
        (3, 1, "c", DAY_1, DAY_2, "deleted"),
        (3, 2, "c", DAY_3, None, None),
        (5, 1, None, DAY_1, None, None),
    ]
    assert_rows_equal(
        timeline.validity_intervals(["v"]).filter("id IN (2, 3, 5)"), expected
    )


def test_change_feed(timeline):
    expected = [
        (DAY_2, 2, "updated", "v"),
        (DAY_2, 3, "deleted", None),
        (DAY_2, 4, "inserted", None),
        (DAY_3, 2, "updated", "v"),
        (DAY_3, 3, "returned", None),
    ]
    assert_rows_equal(timeline.changes(["v"]), expected)
