"""Tests for token counts on synthetic text, against another tokenizer with the same vocabulary."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from coursemill.llm import jobs
from coursemill.llm.tables import read_corpus
from coursemill.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_RANK_FILE)


def count_tokens_per_text(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return np.array([len(tokens) for tokens in encoded])


def expected_histogram(lengths):
    for n in np.unique(lengths):
        tail_lengths = lengths[lengths >= n]
        truncation_stats = float(np.mean(lengths <= n)), np.minimum(lengths, n).sum()
        yield n, np.sum(lengths == n), len(
            tail_lengths
        ), tail_lengths.sum(), *truncation_stats, lengths.sum()


def test_histogram_truncated_totals_and_quantiles_match_reference(spark, small_data):
    lengths = count_tokens_per_text(
        row.text for row in read_corpus(spark, small_data, "documents").collect()
    )
    histogram_df = jobs.token_lengths(spark, small_data)
    limits = [0, 1, int(lengths[0]), 512, 2048, 10**9]
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    assert_rows_equal(histogram_df, expected_histogram(lengths))
    totals = [np.minimum(lengths, limit).sum() for limit in limits]
    assert_rows_equal(
        truncated_totals(histogram_df, limits), zip(limits, totals, strict=True)
    )
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert_rows_equal(
        length_quantiles(histogram_df, probabilities),
        zip(probabilities, quantiles, strict=True),
    )


def test_handles_edge_case_texts(spark, rank_file):
    texts = [
        None,
        "",
        "tie",
        "tie",
        "<|endoftext|>",
        "é😀\x00",
        "it's" + " " * 1_100_000 + "far",
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    assert_rows_equal(
        length_histogram(docs_df, rank_file),
        expected_histogram(count_tokens_per_text(texts)),
    )


def test_handles_empty_corpus(spark, rank_file):
    histogram_df = length_histogram(documents(spark, []), rank_file)
    assert histogram_df.isEmpty()
    assert_rows_equal(truncated_totals(histogram_df, [8]), [(8, 0)])
    assert_rows_equal(length_quantiles(histogram_df, [0.5]), [(0.5, None)])
