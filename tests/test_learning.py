"""Tests for the ML jobs: held-out accuracy, determinism and small or empty inputs."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from coursemill.plans.curriculum.overlap import learn_discipline_topics
from coursemill.plans.curriculum.suggestions import (
    learn_missing_units,
    learn_outcome_suggestions,
)
from coursemill.session import session_settings
from coursemill.sources.store import Table
from coursemill.sources.tables import table_path
from tests.support import assert_rows_equal, write_rows, write_tables

JOBS = [learn_missing_units, learn_outcome_suggestions, learn_discipline_topics]


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def get_outcome_ids_by_discipline(markup: list[dict]) -> dict[int, set[int]]:
    def parse_outcome_ids(text):
        try:
            return {item["id"] for item in json.loads(text)}
        except (TypeError, ValueError):
            return set()

    return {row["id"]: parse_outcome_ids(row["outcomes"]) for row in markup}


def test_units_are_predicted_for_held_out_work_programs(spark, medium_data, folder):
    rows = learn_missing_units(spark, medium_data, folder).collect()
    train_labels = {row.unit_id for row in rows if row.split == "train"}
    assert {row.predicted_unit_id for row in rows} <= train_labels
    is_correct = [
        row.unit_id == row.predicted_unit_id for row in rows if row.split == "test"
    ]
    assert sum(is_correct) / len(is_correct) >= 0.45
    evaluation_df = Table(spark, f"{folder}/evaluation").read()
    assert_rows_equal(
        evaluation_df, [(len(is_correct), sum(is_correct) / len(is_correct))]
    )


@pytest.mark.parametrize(("training_unit", "predicted"), [(1, 1), (99, None)])
def test_unit_predictions_come_from_training_labels_only(
    spark, tmp_path, training_unit, predicted
):
    disciplines = [
        {"wp_id": 1, "unit_id": training_unit, "wp_title": "algebra"},
        {"wp_id": 5, "unit_id": 2, "wp_title": "poetry"},
        {"wp_id": 6},
    ]
    data_dir = write_tables(
        tmp_path, disciplines=disciplines, org_units=[{"id": 1}, {"id": 2}]
    )
    predictions_df = learn_missing_units(spark, data_dir).select("predicted_unit_id")
    assert_rows_equal(predictions_df, [(predicted,)] * 3)


def test_outcomes_are_suggested_for_held_out_work_programs(spark, medium_data, folder):
    true_outcomes = get_outcome_ids_by_discipline(
        read_stored_rows(medium_data, "wp_markup")
    )
    train_outcome_ids = set().union(
        *(items for wp_id, items in true_outcomes.items() if wp_id % 5)
    )
    suggestions = defaultdict(dict)
    for row in learn_outcome_suggestions(spark, medium_data, folder).collect():
        suggestions[row.wp_id][row.item_id] = row.suggestion_rank

    assert suggestions.keys() == {
        wp_id for wp_id, items in true_outcomes.items() if not (items and wp_id % 5)
    }
    assert all(
        sorted(ranks.values()) == [1, 2, 3, 4, 5] for ranks in suggestions.values()
    )
    assert all(ranks.keys() <= train_outcome_ids for ranks in suggestions.values())
    hits = [
        bool(ranks.keys() & true_outcomes[wp_id])
        for wp_id, ranks in suggestions.items()
        if true_outcomes[wp_id]
    ]
    assert sum(hits) / len(hits) >= 0.3
    assert_rows_equal(
        Table(spark, f"{folder}/evaluation").read(),
        [(len(hits), sum(hits) / len(hits))],
    )


def test_held_out_outcomes_are_never_suggested(spark, tmp_path):
    markup = [
        {
            "id": 1,
            "title": "algebra",
            "outcomes": '[{"id": 11, "name": "groups"}, {"id": 12}]',
        },
        {
            "id": 5,
            "title": "rings and groups",
            "outcomes": '[{"id": 13, "name": "rings"}]',
        },
        {"id": 6, "outcomes": "None"},
    ]
    suggestions_df = learn_outcome_suggestions(
        spark, write_tables(tmp_path, wp_markup=markup)
    )
    expected = [(5, 1, "test", 11), (5, 2, "test", 12)]
    expected += [(6, 1, "unmarked", 11), (6, 2, "unmarked", 12)]
    assert_rows_equal(suggestions_df, expected)


def test_topic_clusters_align_with_units(spark, medium_data):
    rows = learn_discipline_topics(spark, medium_data).collect()
    topic_sizes = Counter(row.topic for row in rows)
    assert (
        topic_sizes.keys() <= set(range(20))
        and max(topic_sizes.values()) <= len(rows) / 2
    )
    unit_counts_by_topic = defaultdict(Counter)
    for row in rows:
        if row.unit_id is not None:
            unit_counts_by_topic[row.topic][row.unit_id] += 1
    dominant_unit_count = sum(
        max(counts.values()) for counts in unit_counts_by_topic.values()
    )
    assert (
        dominant_unit_count
        / sum(counts.total() for counts in unit_counts_by_topic.values())
        >= 0.3
    )


def test_topic_assignment_ignores_case_and_treats_null_as_empty(spark, tmp_path):
    titles = ["Linear algebra", "LINEAR ALGEBRA", None, "", "poetry"]
    disciplines = [{"wp_id": n, "wp_title": title} for n, title in enumerate(titles)]
    result_df = learn_discipline_topics(
        spark, write_tables(tmp_path, disciplines=disciplines)
    )
    topics = dict(result_df.select("wp_id", "topic").collect())
    assert topics[0] == topics[1] != topics[4] and topics[2] == topics[3]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_independent_of_input_order_and_partitioning(
    spark, medium_data, tmp_path, job
):
    for name in ("disciplines", "org_units", "wp_markup"):
        rows = read_stored_rows(medium_data, name)[::-1]
        for part in range(3):
            write_rows(
                tmp_path / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
    expected = job(spark, medium_data).collect()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(job(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_handles_edge_case_and_empty_input(spark, odd_data, empty_data, job):
    assert not job(spark, odd_data).isEmpty()
    assert job(spark, empty_data).isEmpty()
