"""Tests for the Pitman-Yor language model. All texts are synthetic."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash

from coursemill.llm import jobs, jobs_sql
from coursemill.llm.language_model.grid import END_TOKEN, unpack
from coursemill.llm.language_model.scoring import score_texts
from coursemill.llm.language_model.seating import PitmanYorPrior
from coursemill.llm.language_model.training import TrainingConfig, fit_language_model
from tests.llm.corpus import (
    collect_by_id,
    run_corpus_sql,
    documents,
    generate_words,
    tokenize_words,
)
from tests.support import assert_rows_equal

RESTAURANT = PitmanYorPrior(discount=0.8, strength=2.0)
SMALL_SETTINGS = TrainingConfig(burn_in=1, samples=2, min_side=2, cell_bytes=3000)
TRAINING_TEXTS = [
    *(" ".join(generate_words(n, 60, vocabulary=30)) for n in range(30)),
    "Ke ke " * 400,
    None,
    "",
]


def seating_weights(customers, new_table_weight):
    """Compute the weight of each table count with the Chinese restaurant process recurrence."""
    weights = np.array([0.0, 1.0])
    for seated in range(1, customers):
        existing_table_weights = weights * (
            seated - RESTAURANT.discount * np.arange(seated + 1)
        )
        weights = (
            np.append(existing_table_weights, 0)
            + np.append(0, weights * new_table_weight)
        ) / (seated + new_table_weight)
    return weights


def hashed_bigrams(text):
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) for word in tokenize_words(text)], "u8"
    )
    return list(pairwise([END_TOKEN, *hashes.view("i8").tolist(), END_TOKEN]))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)), SMALL_SETTINGS
    )


@pytest.mark.parametrize(
    "customers, opening", list(product([2, 7, 128, 600], [0.05, 4, 900]))
)
def test_table_counts_follow_chinese_restaurant_process(customers, opening):
    weights = seating_weights(customers, opening)
    mean = np.average(np.arange(len(weights)), weights=weights)
    std = np.average((np.arange(len(weights)) - mean) ** 2, weights=weights) ** 0.5
    samples = RESTAURANT.draw_tables(
        np.full(40_000, customers), opening, np.random.default_rng(1)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.015)
    assert samples.std() == pytest.approx(std, rel=0.08, abs=0.01)


def test_gibbs_sampler_converges_to_exact_posterior():
    customers = np.array([5, 3])
    base_probs = np.array([0.3, 0.1])
    rng = np.random.default_rng(2)
    posterior = {}
    for table_counts in product(range(1, 6), range(1, 4)):
        word_stats = zip(customers, base_probs, table_counts, strict=True)
        word_weight = math.prod(
            seating_weights(c, 1)[t] * prob**t for c, prob, t in word_stats
        )
        posterior[table_counts] = (
            word_weight
            * RESTAURANT.new_table_weight(np.arange(sum(table_counts))).prod()
        )
    chains = np.ones((40_000, 2), int)
    for _ in range(10):
        new_table_weights = np.outer(
            RESTAURANT.draw_weight(chains.sum(1), rng), base_probs
        ).ravel()
        chains = RESTAURANT.draw_tables(
            np.tile(customers, 40_000), new_table_weights, rng
        ).reshape(-1, 2)
    observed = Counter(map(tuple, chains.tolist()))
    for table_counts, weight in posterior.items():
        assert observed[table_counts] / 40_000 == pytest.approx(
            weight / sum(posterior.values()), abs=0.01
        )


def test_scores_match_predictive_probabilities_averaged_over_samples(spark, model):
    blocks = {
        (r.role, r.cell, r.band, r.sample): unpack(r.block)
        for r in model.pairs.collect()
    }
    blocks |= {
        (r.role, r.cell, r.band, r.sample): unpack(r.block)
        for r in model.words.collect()
    }
    bigram_counts = Counter(
        bigram for text in TRAINING_TEXTS for bigram in hashed_bigrams(text)
    )

    def compute_probability(context, word, sample):
        table_counts = Counter()
        root_table_counts = Counter()
        for (role, cell, band, _), block in blocks.items():
            block_data = block.to_pydict()
            sample_data = blocks["tables", cell, band, sample].to_pydict()
            if role == "repeated":
                bigrams = zip(block_data["context"], block_data["word"], strict=True)
                table_counts.update(
                    dict(zip(bigrams, sample_data["tables"], strict=True))
                )
            elif role == "counts":
                root_table_counts.update(
                    dict(
                        zip(block_data["word"], sample_data["root_tables"], strict=True)
                    )
                )
        table_counts.update(
            bigram for bigram, count in bigram_counts.items() if count == 1
        )

        def predict(prior, customers, tables, total_customers, total_tables, base_prob):
            weight = (
                customers
                - prior.discount * tables
                + prior.new_table_weight(total_tables) * base_prob
            )
            return weight / (prior.strength + total_customers)

        root_customers = sum(
            n for (_, token), n in table_counts.items() if token == word
        )
        root_stats = (
            table_counts.total(),
            root_table_counts.total(),
            1 / (len(root_table_counts) + 1),
        )
        parent_prob = predict(
            SMALL_SETTINGS.root, root_customers, root_table_counts[word], *root_stats
        )
        context_totals = [
            sum(n for (ctx, _), n in counts.items() if ctx == context)
            for counts in (bigram_counts, table_counts)
        ]
        return predict(
            SMALL_SETTINGS.contexts,
            bigram_counts[context, word],
            table_counts[context, word],
            *context_totals,
            parent_prob,
        )

    texts = [TRAINING_TEXTS[0], "KE ke unseen lo", None]
    actual = collect_by_id(
        score_texts(model, documents(spark, enumerate(texts)), waves=2)
    )
    for n, text in enumerate(texts):
        mean_probs = [
            np.mean([compute_probability(*bigram, s) for s in range(2)])
            for bigram in hashed_bigrams(text)
        ]
        assert actual[n].score == pytest.approx(np.log10(mean_probs).sum())
        assert actual[n].perplexity == pytest.approx(
            np.prod(mean_probs) ** (-1 / len(mean_probs))
        )


def test_fit_is_independent_of_partitioning(spark, model):
    refitted_model = fit_language_model(
        documents(spark, enumerate(TRAINING_TEXTS)).repartition(7), SMALL_SETTINGS
    )
    assert refitted_model.shape == model.shape


def test_scoring_handles_null_ids_duplicates_and_skewed_bigram(spark, model):
    rows = [
        (1, "ke " * 200_000),
        (2, "ke"),
        (3, "ke"),
        (3, "ke"),
        (None, ""),
        (4, "ke ke"),
    ]
    actual = collect_by_id(score_texts(model, documents(spark, rows), waves=1))
    assert [actual[n].n_tokens for n in (1, 2, 3, None)] == [200_001, 2, 4, 1]
    assert actual[3].score == pytest.approx(2 * actual[2].score)
    assert actual[1].score - actual[2].score == pytest.approx(
        199_999 * (actual[4].score - actual[2].score)
    )


def test_empty_tables(spark, model):
    assert score_texts(model, documents(spark, []), waves=1).isEmpty()
    empty_model = fit_language_model(
        documents(spark, []), TrainingConfig(burn_in=0, samples=1)
    )
    assert_rows_equal(
        score_texts(empty_model, documents(spark, [(1, "a b")]), waves=1),
        [(1, 3, 0, 0, 0, 1)],
    )


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_data
):
    actual = (
        jobs.language_model_scores(spark, small_data).toPandas().sort_values("doc_id")
    )
    expected = (
        run_corpus_sql(jobs_sql.UNIGRAM_SCORES, small_data)
        .sort_by("doc_id")
        .to_pydict()
    )
    for name, values in expected.items():
        assert actual[name].tolist() == pytest.approx(values, rel=1e-9)
    held_out = actual[actual.held_out]
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()
