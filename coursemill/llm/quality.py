"""A quality classifier using calibrated Gaussian kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel. The normal equations are
summed across partitions, so training uses every labelled row but collects only one fixed-size
matrix. Isotonic regression on leave-one-out scores calibrates ridge scores into probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import to_list_array, to_matrix
from coursemill.llm.tables import store
from coursemill.llm.text_statistics import STATISTICS, text_statistics
from coursemill.operators.joins import skew_join

ACCEPT_THRESHOLD = 0.3
# Bin resolution and clipping range used to calibrate ridge scores.
_BINS_PER_UNIT, _SCORE_RANGE = 1000, (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose dot product approximates a Gaussian kernel."""

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Clip statistics to the training range, map them to features and append an intercept."""
        values = np.clip(
            to_matrix(statistics, len(self.lowest)), self.lowest, self.highest
        )
        features = np.cos(values @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the numbers of features and bins."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column | str) -> Column:
        """Return the calibrated probability that a text with these statistics has label 1."""

        def predict_proba(values: pa.Array) -> pa.Array:
            scores = self.features(values) @ self.weights
            return pa.array(
                np.interp(scores, self.ridge_scores, self.probabilities).round(6)
            )

        return F.arrow_udf(predict_proba, "double")(statistics)


def score_documents(
    docs_df: DataFrame, labels_df: DataFrame, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Train on ``labels_df`` (``doc_id, quality``) and score ``docs_df`` (``doc_id, text``).

    Returns ``doc_id``, a ``score`` from 0 to 1 and ``accepted``. The score depends only on the full
    text, so identical texts get the same score. Null text is scored as empty text. Labels other
    than 0 and 1, and labels with no matching document, are ignored; multiple labels for one id are
    averaged. With no labels, every score is 0.5. Rows with a null or duplicate id are also scored.
    """
    stats_df = store(
        docs_df.select("doc_id", text_statistics("text").alias("statistics"))
    )
    mean_labels_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    model = fit_classifier(
        store(skew_join(stats_df, mean_labels_df, ["doc_id"])), len(STATISTICS)
    )
    scored_df = stats_df.select(
        "doc_id", model.probability("statistics").alias("score")
    )
    return scored_df.withColumn("accepted", F.col("score") >= threshold)


def fit_classifier(
    train_df: DataFrame,
    input_dim: int,
    n_features: int = 384,
    ridge: float = 0.1,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on ``statistics`` (arrays of length ``input_dim``) and a ``label`` in [0, 1]."""
    train_df = train_df.select("statistics", F.col("label").cast("double"))
    feature_map = sample_fourier_features(train_df, input_dim, n_features, seed)
    equations = _compute_normal_equations(train_df, feature_map, n_features + 1)
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(n_features + 1))
    weights = inverse @ equations[:, -1]
    bins = _compute_leave_one_out_bins(train_df, feature_map, inverse, weights)
    return QualityModel(feature_map, weights, *fit_isotonic(bins or [(0.0, 0.5, 1)]))


def sample_fourier_features(
    train_df: DataFrame, input_dim: int, n_features: int, seed: int
) -> FourierFeatures:
    """Sample features for the kernel ``exp(-|x - y|^2 / input_dim)`` on standardised statistics."""
    values_df = train_df.selectExpr("posexplode(statistics) AS (place, value)")
    summary_df = values_df.groupBy("place").agg(
        F.min("value"), F.max("value"), F.stddev_pop("value")
    )
    mins, maxs, stddevs = summary = np.zeros((3, input_dim))
    for index, *aggregates in summary_df.collect():
        summary[:, index] = aggregates
    rng = np.random.default_rng(seed)
    scale = np.sqrt(2 / input_dim) / np.where(stddevs > 0, stddevs, 1)
    frequencies = rng.normal(size=(input_dim, n_features)) * scale[:, None]
    return FourierFeatures(
        mins, maxs, frequencies, rng.uniform(0, 2 * np.pi, n_features)
    )


def fit_isotonic(
    bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to ``(score, mean label, count)`` bins by pooling adjacent violators.

    Returns the mean score and mean label of each pool.
    """
    pools = []
    for score, label, count in sorted(bins):
        pool = np.array([score * count, label * count, count])
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures, size: int
) -> np.ndarray:
    """Compute ``[Z'Z | Z'y]`` from per-partition sums, reducing by matrix row on the executors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            features = feature_map(batch["statistics"])
            total += features.T @ np.column_stack([features, batch["label"]])
        if total.any():
            yield pa.record_batch(
                {"row": np.arange(size), "terms": to_list_array(total)}
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            to_matrix(batch["terms"], size + 1).sum(0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "terms": to_list_array(total)})

    schema = "row bigint, terms array<double>"
    sums_df = (
        train_df.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
    )
    equations = np.zeros((size, size + 1))
    for row, terms in sums_df.collect():
        equations[row] = terms
    return equations


def _compute_leave_one_out_bins(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin training rows by leave-one-out score and return ``(score, mean label, count)`` tuples."""

    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = ((features @ inverse) * features).sum(1)
        scores = (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(
            np.rint(np.clip(scores, *_SCORE_RANGE) * _BINS_PER_UNIT) / _BINS_PER_UNIT
        )

    binned_df = train_df.withColumn(
        "score", F.arrow_udf(score_leave_one_out, "double")("statistics", "label")
    )
    return binned_df.groupBy("score").agg(F.avg("label"), F.count("*")).collect()
