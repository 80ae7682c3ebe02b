"""Tests for near-duplicate detection against all-pairs comparison, using mutated synthetic text."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from coursemill.llm import jobs, jobs_sql
from coursemill.llm.near_duplicates.components import (
    DEFAULT_SIMILARITY,
    drop_near_duplicates,
    find_components,
)
from coursemill.llm.near_duplicates.crowds import find_component_edges
from coursemill.llm.near_duplicates.forest import find_neighbours, sketch
from coursemill.llm.tables import join_on_doc_id
from coursemill.session import session_settings
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    generate_words,
    reference_connected_components,
    tokenize_words,
)
from tests.support import assert_rows_equal, get_executed_plan


def shingles(text):
    words = tokenize_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(texts):
    shingle_sets = [shingles(text) for text in texts]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return reference_connected_components(range(len(shingle_sets)), edges)


def generate_near_duplicates(seed, num_docs, max_edits=5):
    """Generate texts by mutating earlier variants, many close to the similarity threshold."""
    rng = random.Random(seed)
    variants = [generate_words(seed, 90)]
    while len(variants) < num_docs:
        words = list(rng.choice(variants[: 1 + len(variants) // 8]))
        for _ in range(rng.randint(1, max_edits)):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice(
                [[], ["x"], [words[index], str(rng.random())]]
            )
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.fixture(scope="module")
def texts():
    boilerplate = " ".join(generate_words(99, 70))
    doc_texts = [
        *generate_near_duplicates(1, 250),
        *(
            text
            for n in range(2, 30)
            for text in generate_near_duplicates(n, 2 + n % 5)
        ),
    ]
    doc_texts += [
        f"{' '.join(generate_words(100 + n, 4 + n % 30))} {boilerplate}"
        for n in range(90)
    ]
    random.Random(0).shuffle(doc_texts)
    return doc_texts


def test_components_match_brute_force(spark, texts):
    components_df = find_components(
        documents(spark, enumerate(texts)), block_shingles=4000
    )
    assert_rows_equal(
        components_df.select("doc_id", "component_id"),
        brute_force_clusters(texts).items(),
    )


def test_component_edge_search_alone_recovers_all_clusters(spark, texts):
    members_df = documents(spark, enumerate(texts)).withColumn(
        "component", F.col("doc_id")
    )
    edges = find_component_edges(
        members_df, DEFAULT_SIMILARITY, block_shingles=3000
    ).collect()
    assert reference_connected_components(
        range(len(texts)), edges
    ) == brute_force_clusters(texts)


def test_large_cluster_yields_few_candidates_per_document(spark):
    original = " ".join(generate_words(1, 150))
    docs_df = documents(spark, [(n, f"{original} {n}") for n in range(1500)])
    signatures_df = docs_df.select(
        "doc_id", sketch("text", DEFAULT_SIMILARITY)["signature"].alias("signature")
    )
    neighbours = find_neighbours(signatures_df, capacity=6).collect()
    edges = [
        (row.doc_id, neighbour_id)
        for row in neighbours
        for neighbour_id in row.neighbours
    ]
    assert len(edges) <= 3 * 1500
    assert len(set(reference_connected_components(range(1500), edges).values())) == 1


def test_handles_similarity_threshold_and_edge_case_inputs(spark):
    long_text = " ".join(map(str, range(150_000)))
    cases = [
        (1, "a b c d e f g h", 4, 1),
        (2, "A  b\tc d e f g", 3, 1),
        (3, "b c d e f g h i", 4, 3),
        (4, None, 0, 4),
        (5, " \n", 0, 5),
        (6, "", 0, 6),
        (-7, "é b", 1, -7),
        *[(8, " é B", 1, -7)] * 2,
        (9, "É b", 1, 9),
        (None, "é b", 1, None),
        (10, long_text, 149_996, 10),
        (11, f"{long_text} end", 149_997, 10),
    ]
    components_df = find_components(documents(spark, [case[:2] for case in cases]))
    assert_rows_equal(
        components_df,
        [
            (doc_id, n, component_id, doc_id == component_id)
            for doc_id, _, n, component_id in cases
        ],
    )
    assert find_components(documents(spark, [])).isEmpty()


def test_keeps_one_row_per_cluster_when_min_id_is_duplicated(spark):
    unclustered_rows = [(4, ""), (4, ""), (None, "a b"), (None, "a b")]
    docs_df = documents(
        spark, [*[(1, "a b")] * 3, *[(2, "A b")] * 2, (3, "c"), *unclustered_rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a b"), (3, "c"), *unclustered_rows],
    )


@pytest.mark.parametrize("max_broadcast", [1, 2])
def test_broadcasts_ids_only_within_row_limit(spark, max_broadcast):
    docs_df = documents(spark, enumerate("abc"))
    ids_df = spark.range(2).toDF("doc_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = join_on_doc_id(
            docs_df, ids_df, "left_anti", max_broadcast
        ).select("text")
        assert ("Broadcast" in get_executed_plan(unmatched_df)) == (max_broadcast == 2)
        assert_rows_equal(unmatched_df, [("c",)])


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_corpus_sql(jobs_sql.NEAR_DUPLICATES, medium_data)
    assert_rows_equal(jobs.near_duplicates(spark, medium_data), expected)
