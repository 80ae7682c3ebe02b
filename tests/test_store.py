"""Test table storage and daily snapshots."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coursemill.operators.rejects import reject_missing_key
from coursemill.sources import store
from coursemill.sources.dated import DailySnapshotStore
from coursemill.sources.store import DuplicateKeyError, Table
from tests.support import DAY_1, DAY_2, DAY_3, assert_rows_equal, create_df

RECORD_SCHEMA = "id bigint, v string"
INITIAL_ROWS = [(1, "a"), (2, "b")]


@pytest.fixture
def table(spark, folder):
    return Table(spark, folder, unique=["id"]).replace(
        create_df(spark, INITIAL_ROWS, RECORD_SCHEMA)
    )


def test_reading_unwritten_table_requires_declared_schema(spark, folder):
    assert Table(spark, folder, RECORD_SCHEMA).read().dtypes == [
        ("id", "bigint"),
        ("v", "string"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


@pytest.mark.parametrize(
    "spelling", ["{}/a, b", "file:{}/x", "file://{}//x/", "{}/x/../y"]
)
def test_table_resolves_path_variants(spark, folder, spelling):
    table = Table(spark, spelling.format(folder)).replace(
        create_df(spark, INITIAL_ROWS, RECORD_SCHEMA), load="a,b}"
    )
    assert table.loads() == ["a,b}"]
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_reload_preserves_schema_and_replace_overwrites_it(spark, table):
    new_df = create_df(spark, [(True, 7)], "extra boolean, id int")
    assert table.reload(new_df).read().dtypes == [("id", "bigint"), ("v", "string")]
    assert_rows_equal(table.read(), [(7, None)])
    assert table.replace(new_df).read().dtypes == new_df.dtypes
    assert len(table.superseded_folders()) == 2


def test_table_can_be_overwritten_from_itself(table):
    original_df = table.read()
    table.reload(original_df.withColumn("id", F.col("id") + 10))
    assert_rows_equal(table.read(), [(11, "a"), (12, "b")])
    assert_rows_equal(original_df, INITIAL_ROWS)


def test_append_resolves_columns_by_name_and_is_idempotent_per_load(spark, table):
    reordered_df = create_df(spark, [("c", 3)], "v string, id bigint")
    table.append(reordered_df, load="a/b.c").append(reordered_df, load="a/b.c").append(
        reordered_df.limit(0)
    )
    assert_rows_equal(table.read(), [*INITIAL_ROWS, (3, "c")])
    assert_rows_equal(table.read(load="a/b.c"), [(3, "c")])


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, table):
    batch_df = create_df(
        spark, [(2, "c", 1), (3, "d", 2), (2, None, 3)], f"{RECORD_SCHEMA}, arrival int"
    )
    for _ in range(2):
        table.upsert(batch_df, prefer="arrival DESC")
        assert_rows_equal(table.read(), [(1, "a"), (2, None), (3, "d")])


def test_small_upserts_write_only_deltas_until_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    for load_id, value in enumerate("xy"):
        table.upsert(create_df(spark, [(2, value)], RECORD_SCHEMA), load_id)
        assert_rows_equal(table.read(load_id), [(2, value)])
        assert_rows_equal(Table(spark, table.path).read(), [(1, "a"), (2, value)])
    table.upsert(create_df(spark, [(3, "z")], RECORD_SCHEMA))
    assert len(table.live_commits()) == 1
    assert_rows_equal(table.read(), [(1, "a"), (2, "y"), (3, "z")])


@pytest.mark.parametrize(
    ("write", "rows"),
    [
        (Table.upsert, [(3, "c"), (3, "d")]),
        (Table.reload, INITIAL_ROWS * 2),
        (Table.append, [(1, "z")]),
    ],
)
def test_unique_key_violation_is_not_committed(spark, table, write, rows):
    with pytest.raises(DuplicateKeyError):
        write(table, create_df(spark, rows, RECORD_SCHEMA))
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('stop'), 'x') AS v"
    )
    with pytest.raises(PySparkException):
        table.reload(failing_df, load="second")
    assert_rows_equal(table.read(), INITIAL_ROWS)
    assert not table.holds("second")


def test_rejected_rows_are_quarantined_with_source_columns_and_reason(spark, table):
    batch_df = create_df(
        spark, [(None, "lost", "page 4")], f"{RECORD_SCHEMA}, origin string"
    )
    table.reload(reject_missing_key(batch_df), load="only rejects")
    assert table.read().columns == ["id", "v"] and table.read().isEmpty()
    rejected_df = table.set_aside("only rejects").select("v", "origin", "reject_reason")
    assert_rows_equal(rejected_df, [("lost", "page 4", "no id")])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_snapshot_rerun_overwrites_only_requested_partitions(
    spark, folder, file_format
):
    def create_snapshot_df(*records):
        return create_df(spark, records, f"day date, {RECORD_SCHEMA}")

    snapshots = DailySnapshotStore(spark, folder, "day", file_format)
    snapshots.write(
        create_snapshot_df((DAY_1, 1, "a"), (DAY_2, 2, "b"), (DAY_3, 3, "c")),
        [DAY_1, DAY_2, DAY_3],
    )
    snapshots.write(
        create_snapshot_df((DAY_1, 8, "not asked for"), (DAY_2, 9, "z")), [DAY_2, DAY_3]
    )
    assert snapshots.days() == [DAY_1, DAY_2, DAY_3]
    assert_rows_equal(snapshots.read(), [(DAY_1, 1, "a"), (DAY_2, 9, "z")])
    scanned_partitions = {
        Path(path).parent.name for path in snapshots.read([DAY_1]).inputFiles()
    }
    assert scanned_partitions == {f"day={DAY_1}"}


def test_snapshot_optionally_drops_empty_columns(spark, folder):
    df = create_df(
        spark, [(DAY_1, 1, None), (DAY_2, 2, "b")], f"day date, {RECORD_SCHEMA}"
    )
    snapshots = DailySnapshotStore(spark, folder, "day").write(
        df, [DAY_1, DAY_2], drop_empty=True
    )
    assert snapshots.read([DAY_1]).columns == ["day", "id"]
    assert_rows_equal(snapshots.read(), df)
    with pytest.raises(FileNotFoundError):
        snapshots.read([DAY_3])
