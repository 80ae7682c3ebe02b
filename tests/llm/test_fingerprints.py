"""Tests for edit-distance fingerprints. All texts and edits are synthetic."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from coursemill.llm import jobs
from coursemill.llm.fingerprints import (
    FINGERPRINT_BYTES,
    cluster_by_edit_distance,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from coursemill.llm.tables import read_corpus
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_words,
    reference_connected_components,
)
from tests.support import assert_rows_equal, create_df


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "ü" + text[pos]]) + text[pos + 1 :]
    return text


def test_similarity_decreases_with_edit_count_and_tolerates_shifts(spark):
    rng = random.Random(7)
    texts = [" ".join(generate_words(n, 300)) for n in range(30)]
    rows = [
        (k, text, apply_random_edits(text, k, rng))
        for text in texts
        for k in (0, 1, 8, 64, 2000)
    ]
    pairs_df = create_df(spark, rows, "edits int, a string, b string")
    fingerprints_df = pairs_df.select(
        "edits", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    means = dict(
        fingerprints_df.groupBy("edits")
        .agg(F.avg(fingerprint_similarity(F.col("a"), F.col("b"))))
        .collect()
    )
    assert means[0] == 1 > means[1] > 0.93 > means[8] > means[64] > means[2000]
    assert means[2000] < 0.15


def test_fingerprint_covers_full_text_and_is_independent_of_partitioning(spark):
    long_text = " ".join(generate_words(1, 15_000))
    texts = [
        None,
        "",
        "a",
        "b",
        "😀",
        long_text,
        long_text[: len(long_text) * 3 // 4].ljust(len(long_text), "x"),
    ]
    single_partition = collect_by_id(
        documents(spark, enumerate(texts))
        .coalesce(1)
        .select("doc_id", fingerprint("text"))
    )
    multi_partition = collect_by_id(
        documents(spark, enumerate(texts)).select("doc_id", fingerprint("text"))
    )
    fingerprints = [bytes(single_partition[n][1]) for n in range(len(texts))]
    assert single_partition == multi_partition
    assert (
        fingerprints[0] == fingerprints[1] == bytes(FINGERPRINT_BYTES)
        and len(set(fingerprints)) == len(texts) - 1
    )


def test_bounded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("aab😀", k=rng.randrange(12))) for _ in range(120)]
    pairs_df = create_df(spark, combinations([*texts, None], 2), "a string, b string")
    expected = F.expr("if(levenshtein(a, b) <= 4, levenshtein(a, b), NULL)")
    assert pairs_df.filter(
        ~edit_distance(F.col("a"), F.col("b"), 4).eqNullSafe(expected)
    ).isEmpty()


def test_unbounded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(5)
    texts = [" ".join(generate_words(n, 1 + 9 * n)) for n in range(20)]
    rows = [
        (text, apply_random_edits(text, len(text) // k, rng))
        for text in texts
        for k in (3, 20, 200)
    ]
    rows.append((" ".join(generate_words(1, 9000)), "q".join(texts[:5])))
    pairs_df = create_df(spark, rows, "a string, b string")
    actual = edit_distance(F.col("a"), F.col("b"))
    assert pairs_df.filter(~actual.eqNullSafe(F.levenshtein("a", "b"))).isEmpty()


def test_edit_threshold_scales_with_text_length(spark):
    rng, rows, expected = random.Random(6), [], []
    for n, length in enumerate([480, 1000, 2000, 8000]):
        text = " ".join(generate_words(n, length))[:length]
        at_limit, over_limit = "#" * (length // 4) + text, text + "%" * (
            length // 4 + 1
        )
        edited = text[: length // 2] + apply_random_edits(
            text[length // 2 :], length // 25, rng
        )
        rows += enumerate([text, at_limit, edited, over_limit], 4 * n)
        expected += enumerate([4 * n] * 3 + [4 * n + 3], 4 * n)
    assert_rows_equal(cluster_by_edit_distance(documents(spark, rows)), expected)


def test_clusters_match_all_pairs_comparison(spark):
    rng, texts = random.Random(8), []
    for n in range(12):
        original = " ".join(generate_words(n, 120))
        heavily_edited = apply_random_edits(original, 9, rng)
        texts += [
            heavily_edited,
            original,
            original,
            *(
                apply_random_edits(t, 2, rng)
                for t in (original, original, heavily_edited)
            ),
        ]
    pairs = [(a, b, texts[a], texts[b]) for a, b in combinations(range(len(texts)), 2)]
    near_duplicates_df = create_df(
        spark, pairs, "a int, b int, x string, y string"
    ).filter("levenshtein(x, y, 4) >= 0")
    expected = reference_connected_components(
        range(len(texts)), near_duplicates_df.select("a", "b").collect()
    )
    assert_rows_equal(
        cluster_by_edit_distance(documents(spark, enumerate(texts)), max_edits=4),
        expected.items(),
    )


def test_growing_prefixes_cluster_transitively(spark):
    text = " ".join(generate_words(3, 300))
    rows = [(n, text[: 900 + 2 * n]) for n in range(30)]
    assert_rows_equal(
        cluster_by_edit_distance(documents(spark, rows), max_edits=2),
        [(n, 0) for n in range(30)],
    )


def test_clustering_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "some text"),
        (3, "some text"),
        (None, "some text"),
        (None, "x"),
    ]
    expected = [(1, 1), (2, 1), (3, 3), (3, 3), (None, 3), (None, None)]
    assert_rows_equal(cluster_by_edit_distance(documents(spark, rows)), expected)
    assert cluster_by_edit_distance(documents(spark, [])).isEmpty()


def test_identical_sample_documents_share_a_cluster(spark, small_data):
    docs_df = read_corpus(spark, small_data, "documents")
    clustered_df = docs_df.join(jobs.edited_copies(spark, small_data), "doc_id")
    distinct_texts_df = docs_df.select("text").distinct()
    assert (
        clustered_df.select("text", "class_id").distinct().count()
        == distinct_texts_df.count()
    )
