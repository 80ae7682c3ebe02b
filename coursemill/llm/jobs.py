"""Jobs that run the corpus operators on the tables in a data directory, as in production."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.chat import format_conversations
from coursemill.llm.decontamination import find_overlaps
from coursemill.llm.fingerprints import MAX_EDIT_SHARE, cluster_by_edit_distance
from coursemill.llm.language_model.scoring import score_texts
from coursemill.llm.language_model.training import fit_language_model
from coursemill.llm.licences import MIN_DICE, scan_licences
from coursemill.llm.mixing import plan_mixture
from coursemill.llm.near_duplicates.components import find_components
from coursemill.llm.quality import score_documents
from coursemill.llm.tables import read_corpus, store
from coursemill.llm.token_counts import length_histogram
from coursemill.llm.web_pages.extraction import extract_articles, infer_wrappers

SOURCE_WEIGHTS = (3, 1, 2)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans written by the assistant."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    docs, items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier, holding out one of five folds from training."""
    held_out = _assign_fold(5) == 0
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    return score_documents(read_corpus(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(accepted) AS predicted"),
    )


def licence_notices(
    spark: SparkSession, data_dir: str, min_dice: float = MIN_DICE
) -> DataFrame:
    """Return each document's detected licences and its best Dice score against a template."""
    scan_results = scan_licences(
        read_corpus(spark, data_dir, "documents"), min_dice=min_dice
    )
    return scan_results.selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(licences, ',') AS licences",
        "array_max(notices.dice) AS best_dice",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    articles = extract_articles(pages, store(infer_wrappers(pages)))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mixture 150% the size of the corpus."""
    plan = plan_mixture(read_corpus(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def edited_copies(
    spark: SparkSession,
    data_dir: str,
    max_edits: int | None = None,
    max_share: float = MAX_EDIT_SHARE,
) -> DataFrame:
    """Cluster near-duplicate documents by edit distance."""
    return cluster_by_edit_distance(
        read_corpus(spark, data_dir, "documents"), max_edits, max_share
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, holding out one of seven folds from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _assign_fold(7).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.shape.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_lengths(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with the amount retained at each length limit.

    If ``rank_file`` is omitted, the vocabulary is loaded from the TOKENIZER_DIR directory.
    """
    rank_file = rank_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE
    )
    return length_histogram(read_corpus(spark, data_dir, "documents"), rank_file)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_components(read_corpus(spark, data_dir, "documents"))
