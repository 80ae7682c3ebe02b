"""Exact token counts of a corpus, as a histogram of document lengths.

Each text is tokenized once. Suffix sums over the histogram then give totals, quantiles and the
tokens retained under any context limit. A corpus of n tokens has fewer than sqrt(2n) + 1 distinct
lengths.
"""

import base64
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.batches import make_text_udf
from coursemill.llm.tables import store
from coursemill.operators.numbering import add_running_total

# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's splitter overflows its stack on a million spaces, so split longer texts in Python.
_MAX_SAFE_CHARS = 500_000


def token_count(spark: SparkSession, text_col: Column | str, rank_file: str) -> Column:
    """Count the tokens in the full text, 0 for null. Special tokens are treated as ordinary text.

    ``rank_file`` is a tiktoken vocabulary. It is read once on the driver and broadcast.
    """
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    text_encoder, piece_encoder = (
        spark.sparkContext.broadcast(
            tiktoken.Encoding(
                "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        )
        for pattern in (SPLIT_PATTERN, r"[\s\S]+")
    )
    return make_text_udf(partial(_count_tokens, text_encoder, piece_encoder), "bigint")(
        text_col
    )


def _count_tokens(
    of_texts: Broadcast, of_pieces: Broadcast, texts: pa.Array
) -> pa.Array:
    def count(text: str) -> int:
        if len(text) <= _MAX_SAFE_CHARS:
            return len(of_texts.value.encode_ordinary(text))
        pieces = regex.finditer(SPLIT_PATTERN, text)
        return sum(len(of_pieces.value.encode_ordinary(piece[0])) for piece in pieces)

    return pa.array([count(text or "") for text in texts.to_pylist()], pa.int64())


def length_histogram(docs_df: DataFrame, rank_file: str) -> DataFrame:
    """Build a histogram with one row per distinct token length, ``n_tokens``, of ``text``.

    ``documents`` counts the documents of exactly this length. ``documents_from`` and
    ``tokens_from`` count the documents of at least this length and their tokens. ``share_up_to`` is
    the fraction of documents of at most this length. ``truncated_total`` is how many of
    ``total_tokens`` remain if every document is truncated to this length.

    Duplicate rows are counted, and null or empty text has length 0. Other columns are ignored.
    Empty input produces an empty result.
    """
    lengths_df = docs_df.select(
        token_count(docs_df.sparkSession, "text", rank_file).alias("n_tokens")
    )
    histogram_df = store(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )
    documents = F.col("documents")
    tokens = F.col("documents") * F.col("n_tokens")
    n_documents, n_tokens = (
        n or 0 for n in histogram_df.agg(F.sum(documents), F.sum(tokens)).first()
    )
    for name, weight in {"documents_from": documents, "tokens_from": tokens}.items():
        histogram_df = add_running_total(
            histogram_df, [F.desc("n_tokens")], weight, name
        )
    return histogram_df.selectExpr(
        "*",
        f"try_divide({n_documents} - documents_from + documents, {n_documents}) AS share_up_to",
        f"{n_tokens} - tokens_from + n_tokens * documents_from AS truncated_total",
        f"bigint({n_tokens}) AS total_tokens",
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the total ``tokens`` retained when documents are truncated to each ``limit``."""

    def count_retained(limit: int) -> Column:
        excess = F.col("tokens_from") - limit * F.col("documents_from")
        dropped_tokens = F.max(F.when(F.col("n_tokens") > limit, excess).otherwise(0))
        return F.coalesce(F.max("total_tokens") - dropped_tokens, F.lit(0))

    return _aggregate_to_rows(
        histogram_df, {limit: count_retained(limit) for limit in limits}
    ).toDF("limit", "tokens")


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each ``share`` of documents, or null if none."""
    quantiles = {
        float(probability): F.min(
            F.when(F.col("share_up_to") >= probability, F.col("n_tokens"))
        )
        for probability in probabilities
    }
    return _aggregate_to_rows(histogram_df, quantiles).toDF("share", "n_tokens")


def _aggregate_to_rows(
    histogram_df: DataFrame, aggregates: Mapping[float, Column]
) -> DataFrame:
    result_map = F.map_from_arrays(
        F.lit(list(aggregates)), F.array(*aggregates.values())
    )
    return histogram_df.agg(result_map.alias("answers")).select(F.explode("answers"))
