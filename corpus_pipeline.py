"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix.

Each stage takes the previous stage's output and the directory containing the other corpus tables.
Stages preserve the input columns regardless of their names, never truncate long texts, and return
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.decontamination import decontaminate
from coursemill.llm.jobs import SOURCE_WEIGHTS
from coursemill.llm.mixing import mix_documents
from coursemill.llm.near_duplicates.components import drop_near_duplicates
from coursemill.llm.quality import score_documents
from coursemill.llm.tables import read_corpus, store, exclude_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents.

    Null text is scored as empty. Rows with a null id are kept. If there are no labels, all rows
    are kept.
    """
    scores = score_documents(docs, read_corpus(spark, sf_dir, "labels"))
    return exclude_documents(docs, scores.filter("NOT accepted"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id per near-duplicate cluster.

    Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Recomputes ``n_chars``. Null texts, empty texts and duplicate rows are preserved.
    """
    cleaned = decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to approximate the target source weights.

    Null is treated as its own source. Documents with no words are included once.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
