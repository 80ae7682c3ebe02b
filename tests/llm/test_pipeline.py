"""Tests for the corpus pipeline, using synthetic low-quality, duplicate and contaminated text."""

import pytest

import corpus_pipeline
from coursemill.llm.tables import SCHEMAS, read_corpus, store
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import create_df

BENCHMARK_ITEM = " ".join(generate_words(500, 20, vocabulary=10**6))
CLEAN, JUNK = range(60), range(60, 90)
COPY, NEAR_COPY, LEAK, STRAY = 100, 101, 102, 103


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = {n: " ".join(generate_words(n, 80 + 10 * n)) for n in CLEAN}
    texts |= {n: "!! ".join(generate_words(n, 10 * n - 500)).upper() for n in JUNK}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: f"{texts[2]} end",
        None: " ".join(generate_words(91, 200)),
    }
    texts |= {
        LEAK: " ".join([*generate_words(92, 100), BENCHMARK_ITEM]),
        STRAY: " ".join([BENCHMARK_ITEM, *generate_words(93, 600)]),
    }
    tables = {
        "documents": [
            (n, t, None, ["a", "b", None][len(t) % 3], len(t)) for n, t in texts.items()
        ],
        "labels": [(n, int(n in CLEAN), None) for n in range(0, 90, 2)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_filter_stage_drops_expected_rows_and_preserves_schema(spark, planted):
    docs_df = with_conflicting_columns(read_corpus(spark, planted, "documents"))
    expected_dtypes = docs_df.dtypes
    expected_ids = {row.doc_id for row in docs_df.collect()}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:3], [JUNK, [COPY, NEAR_COPY], [LEAK]], strict=True
    ):
        docs_df, expected_ids = store(
            stage(spark, docs_df, planted)
        ), expected_ids - set(dropped_ids)
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    assert all(
        BENCHMARK_ITEM not in row.text and row.n_chars == len(row.text)
        for row in docs_df.collect()
    )


def test_full_pipeline_mixes_filtered_documents(spark, planted):
    mixed_df = corpus_pipeline.run(spark, planted)
    counts_by_id = dict(mixed_df.groupBy("doc_id").count().collect())
    assert mixed_df.columns == read_corpus(spark, planted, "documents").columns
    assert set(counts_by_id) <= {*CLEAN, STRAY, None} and set(
        counts_by_id.values()
    ) == {1, 2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_blank_and_duplicate_null_rows_and_handles_empty_input(
    spark, planted, name, stage
):
    rows = [
        (None,) * 5,
        (None,) * 5,
        (201, "", None, None, 0),
        (202, "x " * 200_000, "en", "a", 0),
    ]
    docs_df = create_df(spark, rows, SCHEMAS["documents"])
    assert stage(spark, docs_df, planted).filter("source IS NULL").count() == 3
    assert stage(spark, docs_df.limit(0), planted).isEmpty()
