"""Tests for decontamination against a brute-force n-gram search. All texts are synthetic."""

import random

import pytest

from coursemill.llm import jobs, jobs_sql
from coursemill.llm.decontamination import decontaminate, find_overlaps
from coursemill.llm.tables import SCHEMAS
from tests.llm.corpus import run_corpus_sql, documents, tokenize_words
from tests.support import assert_rows_equal, get_executed_plan, create_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEM = " ".join(f"w{n}" for n in range(20))


def benchmark(spark, items):
    return create_df(spark, items, SCHEMAS["benchmark"])


def brute_force_overlap(text, items, window):
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item, WORD_PATTERN)
        size = min(window, len(item))
        ngrams = [item[n : n + size] for n in range(len(item) - size + 1) if size]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("window, part_bytes", [(5, 10_000), (13, 10_000), (6, 250)])
def test_overlap_counts_and_item_ids_match_brute_force(spark, window, part_bytes):
    rng = random.Random(window)

    def generate_text(length):
        words = rng.choices(["a", "A", "b", "É", "é"], [6, 6, 12, 1, 1], k=length)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        (n, generate_text(length))
        for n, length in enumerate([3, 4, 4, 7, 9, 13, 20, 30, 40, 40, 60])
    ]
    items += [
        (20, None),
        (21, "..."),
        (None, generate_text(8)),
        items[3],
        (22, items[3][1]),
        (23, "é"),
    ]
    docs = [(n, generate_text(rng.randrange(200))) for n in range(60)]
    docs += [(60, None), (61, ""), (None, items[0][1]), docs[0]]
    overlaps_df = find_overlaps(
        documents(spark, docs), benchmark(spark, items), window, 5, part_bytes
    )
    expected = [
        (doc_id, *brute_force_overlap(text, items, window)) for doc_id, text in docs
    ]
    assert_rows_equal(
        overlaps_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_drops_contaminated_documents_and_strips_minor_overlaps(spark):
    short_prefix = " ".join(BENCHMARK_ITEM.split()[:12])
    texts = [
        f"{'x ' * 380}{BENCHMARK_ITEM}",
        f"{'é ' * 380}({BENCHMARK_ITEM.upper()}) y",
        short_prefix,
        None,
    ]
    docs_df = documents(spark, enumerate([*texts, "x " * 400_000 + BENCHMARK_ITEM]))
    cleaned_df = decontaminate(docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        (1, f"{'é ' * 380}() y"),
        (2, short_prefix),
        (3, None),
        (4, "x " * 400_000),
    ]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), expected)
    assert get_executed_plan(cleaned_df).count("ArrowEvalPython") == 1


def test_ngrams_do_not_cross_document_boundaries(spark):
    halves_df = create_df(
        spark,
        [(1, BENCHMARK_ITEM[:29]), (2, BENCHMARK_ITEM[29:])],
        "doc_id bigint, text string",
    )
    overlaps_df = find_overlaps(
        halves_df.coalesce(1), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert_rows_equal(overlaps_df.select("n_words", "n_hit"), [(10, 0), (10, 0)])


def test_empty_tables(spark):
    assert find_overlaps(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    overlaps_df = find_overlaps(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert_rows_equal(overlaps_df, [(1, 20, 0, False, [], [], BENCHMARK_ITEM)])


def test_job_matches_reference_sql_without_shuffle(spark, medium_data):
    overlaps_df = jobs.benchmark_overlaps(spark, medium_data)
    assert_rows_equal(
        overlaps_df, run_corpus_sql(jobs_sql.BENCHMARK_OVERLAPS, medium_data)
    )
    assert "Exchange" not in get_executed_plan(overlaps_df)
