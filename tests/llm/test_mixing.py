"""Tests for weighted source mixing, using synthetic documents."""

import math
import random
import re
from collections import Counter

import pytest

from coursemill.llm import jobs
from coursemill.llm.mixing import mix_documents, plan_mixture
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, create_df


def corpus(spark, rows):
    doc_rows = [
        (doc_id, source, size and "é\t" * size) for doc_id, source, size in rows
    ]
    return with_conflicting_columns(
        create_df(spark, doc_rows, "doc_id bigint, source string, text string")
    )


def test_sampling_rates_are_exponentially_tilted_and_rounded_to_targets(spark):
    rng = random.Random(6)
    rows = [
        (n, rng.choice("aaabc"), int(rng.lognormvariate(3, 1)) + 1) for n in range(1500)
    ]
    docs_df = corpus(spark, rows)
    weights = {"a": 4, "b": 3, "c": 3.5}
    plan_df = plan_mixture(docs_df, weights, budget=1.0)
    plan_rows = plan_df.collect()
    for source, weight in weights.items():
        source_rows = [row for row in plan_rows if row.source == source]
        target = sum(size for *_, size in rows) * weight / 10.5
        tilts = [math.log(row.rate) / row.size for row in source_rows if row.rate < 2]
        assert source_rows[0].target == pytest.approx(target) and min(
            tilts
        ) == pytest.approx(max(tilts))
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-3
        )
        assert all(abs(row.copies - row.rate) < 1 for row in source_rows)
        rounding_error = abs(sum(row.copies * row.size for row in source_rows) - target)
        assert rounding_error <= max(row.size for row in source_rows) / 2
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(plan_df))

    mixed_df = mix_documents(docs_df.repartition(5), weights, budget=1.0)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter({row.doc_id: row.copies for row in plan_rows})
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # With sources in code point order, nulls last, weights 3, 1, 2, 3 split a 1,500-word budget.
    sizes = {"Z": 100, "a": 500, "é": 200, None: 200}
    rows = [(n, source, size) for n, (source, size) in enumerate(sizes.items())]
    plan_df = plan_mixture(corpus(spark, rows), (3, 1, 2)).select(
        "source", "target", "copies"
    )
    assert_rows_equal(
        plan_df, [("Z", 200.0, 2), ("a", 500.0, 1), ("é", 400.0, 2), (None, 400.0, 2)]
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, "a", None),
        (2, "b", None),
        (None, "a", 5),
        (3, "a", 300_000),
        *[(4, "c", 7)] * 2,
    ]
    plan_df = plan_mixture(corpus(spark, rows), {"a": 1, "b": 1}, budget=3)
    expected = [
        (1, 0, 1),
        (2, 0, 1),
        (None, 5, 2),
        (3, 300_000, 2),
        (4, 7, 0),
        (4, 7, 0),
    ]
    assert_rows_equal(plan_df.select("doc_id", "size", "copies"), expected)
    assert plan_mixture(corpus(spark, []), (1,)).isEmpty()


def test_source_totals_are_close_to_targets_on_sample_data(spark, medium_data):
    mixture_pdf = jobs.source_mixture(spark, medium_data).toPandas()
    source_stats = mixture_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mixture_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (mixture_pdf.taken <= 2 * mixture_pdf["size"]).all()
