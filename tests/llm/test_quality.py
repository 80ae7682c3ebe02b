"""Tests for the quality classifier, using synthetic high- and low-quality text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coursemill.llm import jobs
from coursemill.llm.quality import (
    sample_fourier_features,
    fit_classifier,
    fit_isotonic,
    score_documents,
)
from coursemill.llm.tables import read_corpus
from coursemill.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import collect_by_id, documents, generate_words
from tests.support import create_df


def labels(spark, rows):
    return create_df(spark, rows, "doc_id bigint, quality int")


def ring_dataset(spark):
    """Generate labelled 2D points that are not linearly separable."""
    points = np.random.default_rng(0).uniform(-1, 1, (400, 2))
    targets = (np.hypot(*points.T) < 0.7).astype(float)
    rows = zip(points.tolist(), targets, strict=True)
    return (
        points,
        targets,
        create_df(spark, rows, "statistics array<double>, label double"),
    )


def test_computes_statistics_for_short_text(spark):
    docs_df = documents(
        spark, [(1, "AB ab 12!\nAB ab 12!"), (2, None), (3, "")]
    ).coalesce(1)
    rows_by_id = collect_by_id(docs_df.select("doc_id", text_statistics("text")))
    ratios = [
        4 / 19,
        4 / 19,
        0,
        2 / 19,
        0,
        1 / 19,
        1,
        2 / 6,
        2 / 6,
        4 / 6,
        1 / 4,
        1 / 2,
    ]
    assert rows_by_id[1][1] == pytest.approx(
        [*np.sqrt(ratios), np.log(7), np.log1p(14 / 6)]
    )
    assert rows_by_id[2][1] == rows_by_id[3][1] == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel(spark):
    points, _, train_df = ring_dataset(spark)
    features = sample_fourier_features(train_df, 2, 20_000, seed=3)(
        pa.array(points[:20].tolist())
    )[:, :-1]
    scaled_points = points[:20] / points.std(axis=0)
    kernel = np.exp(-((scaled_points[:, None] - scaled_points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    points, targets, train_df = ring_dataset(spark)
    model = fit_classifier(train_df.repartition(5), 2, n_features=60, ridge=0.1)
    features = model.features(pa.array(points.tolist()))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(61), features.T @ targets
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    is_correct = (model.probability("statistics") > 0.5) == (F.col("label") == 1)
    assert train_df.filter(is_correct).count() > 380


def test_isotonic_regression_pools_by_weight():
    scores, values = fit_isotonic(
        [(0.0, 0.0, 1), (1.0, 1.0, 1), (2.0, 0.0, 3), (3.0, 1.0, 2)]
    )
    assert (list(scores), list(values)) == ([0, 1.75, 3], [0, 0.25, 1])


def test_edge_case_rows_are_scored_by_text_only(spark):
    texts = [
        (" " if n % 2 else "$$$ ").join(generate_words(n, 30 + n)) for n in range(80)
    ]
    edge_cases = [
        (80, None),
        (81, ""),
        (None, texts[1]),
        (1, texts[1]),
        (82, "$$$ " * 300_000),
    ]
    label_rows = [
        *((n, n % 2) for n in range(60)),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
        (4, 7),
    ]
    scored_df = score_documents(
        documents(spark, [*enumerate(texts), *edge_cases]), labels(spark, label_rows)
    )
    rows_by_id = collect_by_id(scored_df)
    assert scored_df.count() == 85 and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert [rows_by_id[n].accepted for n in range(60, 80)] == [False, True] * 10
    assert (rows_by_id[80].score, rows_by_id[None].score) == (
        rows_by_id[81].score,
        rows_by_id[1].score,
    )


def test_handles_empty_tables(spark):
    assert score_documents(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
    assert (
        score_documents(documents(spark, [(1, "a")]), labels(spark, [])).first().score
        == 0.5
    )


def test_held_out_recall_meets_threshold_for_each_class(spark, medium_data):
    labels_df = read_corpus(spark, medium_data, "labels")
    held_out_df = (
        jobs.quality_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= 0.85
