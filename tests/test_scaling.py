"""Test the physical plan properties required to handle large and skewed inputs."""

import pytest
from pyspark.sql import functions as F

from coursemill import runtime
from coursemill.operators import graphs, joins
from coursemill.operators.dedupe import first_per_key
from coursemill.operators.graphs import earliest_stages
from coursemill.operators.history import History
from coursemill.plans.curriculum import assessment, editors, prerequisites
from coursemill.plans.documents import contents, entities
from coursemill.plans.lookups import matches
from coursemill.plans.quality import profiles
from coursemill.plans.register import history
from coursemill.plans.warehouse import detail_rows, endpoints, reports, work_lists
from coursemill.session import session_settings
from coursemill.sources import tables
from tests.support import DAY_1, assert_rows_equal, get_executed_plan

LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS k", "hash(id) AS v")


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, skewed):
    counts_df = skewed.groupBy("k").count()
    with session_settings(spark, LARGE_DATA_CONFIG):
        baseline_df = skewed.join(counts_df, "k").groupBy("k").sum()
        optimized_df = joins.skew_join(skewed, counts_df, ["k"]).groupBy("k").sum()
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(optimized_df)


def test_one_to_many_join_splits_right_side_hot_key(spark, skewed):
    keys_df = spark.range(-5, 1_000).toDF("k")
    with session_settings(spark, LARGE_DATA_CONFIG):
        baseline_df = keys_df.join(skewed, "k", "left")
        optimized_df = joins.one_to_many_join(keys_df, skewed, ["k"])
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(optimized_df)
    assert_rows_equal(optimized_df, baseline_df)


def test_fan_out_join_distributes_many_to_many_key(spark):
    df = spark.range(2_000, numPartitions=1).selectExpr("0 AS k", "id")
    joined_df = joins.fan_out_join(df, df.withColumnRenamed("id", "other"), "k")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_fan_out_join_distributes_rows_by_weight(spark):
    left = spark.range(200, numPartitions=1).selectExpr(
        "0L AS k", "id", "5000 AS times"
    )
    joined_df = joins.fan_out_join(left, spark.range(3).toDF("k"), "k", weight="times")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 200 and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("key", ["7", "NULL"])
def test_fan_out_join_distributes_unmatched_hot_key(spark, monkeypatch, key):
    monkeypatch.setattr(joins, "BAND_ROWS", 20)
    left = spark.range(2_000, numPartitions=1).selectExpr(f"bigint({key}) AS k", "id")
    joined_df = joins.fan_out_join(left, spark.range(3).toDF("k"), "k", "left")
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_discipline_plans_distributes_hot_plan_id(spark):
    list_exprs = (
        f"parse_json('[{{\"id\": 1}}]') AS {name}" for name in endpoints.PLAN_LISTS
    )
    pairs_df = detail_rows.discipline_plans(
        spark.range(1_500).coalesce(1).selectExpr("7L AS id", *list_exprs)
    )
    partition_sizes = [
        n for _, n in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1_500**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_version_numbering_is_distributed_for_hot_id(spark):
    titles_df = spark.range(20_000).selectExpr(
        "1 AS id", "format_string('%05d', id) AS title"
    )
    with session_settings(spark, LARGE_DATA_CONFIG):
        versions_df = History().start(titles_df, DAY_1)
        assert "windowspecdefinition(id#" not in get_executed_plan(versions_df)
    assert versions_df.filter(
        "version <> int(title) + 1 OR status <> (version = 20000)"
    ).isEmpty()


def test_null_key_filter_is_pushed_down(spark, small_data):
    assert "IsNotNull(wp_id)" in get_executed_plan(
        matches.plan_disciplines(spark, small_data)
    )


def test_earliest_stages_plan_does_not_grow_with_chain_length(spark):
    chain_df = spark.range(6).selectExpr(
        "id", "array(id - 1) AS needs", "array(id) AS gives"
    )
    stages_df = earliest_stages(chain_df)
    assert get_executed_plan(stages_df).count("FileScan") == 2
    assert_rows_equal(stages_df.select("id", "stage"), [(n, n + 1) for n in range(6)])


def test_earliest_stages_does_not_rematerialize_blocked_tasks(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = runtime.materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    tasks_df = spark.range(500).selectExpr(
        "id", "array(if(id < 5, id - 1, id)) AS needs", "array(id) AS gives"
    )
    assert earliest_stages(tasks_df).filter("stage IS NULL").count() == 495
    assert row_counts[:2] == [500, 500] and max(row_counts[2:]) == 1


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        first_per_key(skewed, ["k"], "v DESC")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "job",
    [
        assessment.assessment_totals,
        contents.plan_semester_load,
        editors.editor_workload,
        editors.readiness_dashboard,
        entities.extract_modules,
        history.snapshot_changes,
        history.tools_as_of_snapshot,
        prerequisites.prerequisite_gaps,
        profiles.dq_duplicate_rows,
        reports.mart_office_report,
        work_lists.keys_markup_refresh,
    ],
    ids=lambda job: job.__name__,
)
def test_job_plan_avoids_unscalable_operators(spark, small_data, job):
    with session_settings(spark, LARGE_DATA_CONFIG):
        plan = get_executed_plan(job(spark, small_data))
    for operator in (
        "SinglePartition",
        "Broadcast",
        "Cartesian",
        "Python",
        "MapInArrow",
    ):
        assert operator not in plan


def test_nested_extraction_parses_each_body_once_and_reads_one_crawl(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(entities.extract_skills(spark, small_data))
    assert plan.count("concat([, body#") == plan.count("FileScan") == 1
    assert "EqualTo(crawl_date" in plan and "EqualTo(http_status,200)" in plan
    assert "wp_in_fs_id" not in plan


def test_dq_profile_scans_table_once(spark, small_data):
    assert (
        get_executed_plan(profiles.dq_profile(spark, small_data)).count("FileScan") == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )
