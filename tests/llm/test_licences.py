"""Tests for licence detection. The text surrounding the notices is synthetic."""

import random
from itertools import combinations, pairwise

import pytest

from coursemill.llm import jobs
from coursemill.llm.licence_templates import TEMPLATES
from coursemill.llm.licences import scan_licences
from coursemill.llm.tables import read_corpus
from tests.llm.corpus import collect_by_id, documents, generate_words
from tests.support import assert_rows_equal

FILLER_TEXT = " ".join(generate_words(1, 50)) + ".\n"


def test_detects_every_template_embedded_in_text(spark):
    docs = [
        (n, f"{FILLER_TEXT}{text}\n{FILLER_TEXT}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = scan_licences(documents(spark, docs)).select(
        "doc_id", "licences", "notices.dice"
    )
    assert_rows_equal(
        result_df, [(n, [name], [1.0]) for n, (name, _) in enumerate(TEMPLATES)]
    )


def test_adjacent_notices_have_correct_offsets_regardless_of_formatting(spark):
    text = f"é{FILLER_TEXT}RELEASED  under the *MIT* licence. All rights reserved!\n{FILLER_TEXT}"
    [row] = scan_licences(documents(spark, [(1, text)])).collect()
    assert [text[notice.start : notice.end] for notice in row.notices] == [
        "RELEASED  under the *MIT* licence.",
        "All rights reserved!",
    ]


def test_detects_notice_within_sentence_only_if_licence_is_named(spark):
    cases = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        (
            "Copyright 2024 Acmé😀, all rights reserved.",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (
            "We offer it under the Apache License, Version 2.0 to all who ask.",
            ["Apache-2.0"],
        ),
        ("The seal was released under the bridge.", []),
        ("This work is licensed under the rules of our club.", []),
    ]
    result_df = scan_licences(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    rows_by_id = collect_by_id(result_df)
    assert [rows_by_id[n].licences for n in range(len(cases))] == [
        names for _, names in cases
    ]
    [notice] = rows_by_id[1].notices
    assert cases[1][0][notice.start : notice.end] == "all rights reserved"


def test_size_bound_pruning_matches_brute_force(spark):
    rng = random.Random(4)

    def generate_line(max_words):
        return " ".join(rng.choices("abcd", k=rng.randint(2, max_words)))

    def dice(a, b):
        a = set(pairwise(a.split()))
        b = set(pairwise(b.split()))
        return 2 * len(a & b) / (len(a) + len(b))

    def has_distinguishing_bigrams(window, text):
        window_bigrams = set(pairwise(window.split()))
        template_bigrams = set(pairwise(text.split()))
        differences = (
            template_bigrams - set(pairwise(other.split())) for _, other in templates
        )
        return all(
            window_bigrams & difference for difference in differences if difference
        )

    templates = [(str(n), generate_line(14)) for n in range(8)]
    docs = [[generate_line(7) for _ in range(5)] for _ in range(200)]
    rows_by_id = collect_by_id(
        scan_licences(documents(spark, enumerate(map("\n".join, docs))), templates)
    )
    for n, lines in enumerate(docs):
        passages = [" ".join(lines[a:b]) for a, b in combinations(range(6), 2)]
        best_score = max(
            dice(passage, text) for passage in passages for _, text in templates
        )
        words = " ".join(lines).split()
        for window in {
            " ".join(words[a:b]) for a, b in combinations(range(len(words) + 1), 2)
        }:
            for _, text in templates:
                if dice(window, text) > best_score and has_distinguishing_bigrams(
                    window, text
                ):
                    best_score = dice(window, text)
        scores = [notice.dice for notice in rows_by_id[n].notices]
        assert max(scores, default=0) == pytest.approx(
            best_score if best_score >= 0.8 else 0
        )


def test_passage_size_is_bounded_by_distinct_bigrams_not_length(spark):
    text = "a b c d e\n" + "x\n" * 20_000 + "f g h i j"
    [row] = scan_licences(
        documents(spark, [(1, text)]), [("T", "a b c d e x f g h i j")]
    ).collect()
    assert row.notices == [("T", 20 / 21, 0, len(text))]


def test_detects_every_occurrence_of_repeated_notice(spark):
    result_df = scan_licences(documents(spark, [(1, "All rights reserved. " * 20_000)]))
    assert_rows_equal(
        result_df.selectExpr("size(notices)", "array_min(notices.dice)"),
        [(20_000, 1.0)],
    )


def test_handles_edge_case_inputs(spark):
    notice = "Licensed under CC BY-SA 4.0"
    docs = [
        (1, None),
        (2, ""),
        (3, "x"),
        (None, notice),
        (None, notice),
        (4, FILLER_TEXT * 5000 + notice),
    ]
    expected = [
        (doc_id, ["CC-BY-SA-4.0"] * (doc_id in (None, 4))) for doc_id, _ in docs
    ]
    assert_rows_equal(
        scan_licences(documents(spark, docs)).select("doc_id", "licences"), expected
    )
    assert scan_licences(documents(spark, [])).isEmpty()
    assert (
        scan_licences(documents(spark, docs), templates=[])
        .filter("size(notices) > 0")
        .isEmpty()
    )


def test_detects_licence_notices_in_sample_data(spark, medium_data):
    has_notice = "text RLIKE '(?m)^(Released under the MIT License|Licensed under CC BY-NC 4.0)[.]$'"
    docs_df = read_corpus(spark, medium_data, "documents")
    result_df = docs_df.join(jobs.licence_notices(spark, medium_data), "doc_id")
    assert (
        result_df.filter(has_notice).count()
        == result_df.filter(f"{has_notice} AND best_dice = 1").count()
        > 0
    )
    assert result_df.filter(
        "n_notices > 0 AND NOT lower(text) RLIKE 'licen|rights'"
    ).isEmpty()
