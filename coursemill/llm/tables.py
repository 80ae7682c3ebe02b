"""Read and join corpus tables, and materialize intermediate tables in shared storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.runtime import materialize
from coursemill.session import session_settings
from coursemill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
MAX_BROADCAST_IDS = 1_000_000


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def store(df: DataFrame, conf: dict[str, str] | None = None) -> DataFrame:
    """Materialize ``df`` in shared storage and clean up its shuffle files immediately."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF | (conf or {})):
        return materialize(df)


def join_on_doc_id(
    docs_df: DataFrame,
    ids_df: DataFrame,
    how: str,
    max_broadcast_rows: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Join documents to a narrow, materialized table on ``doc_id``.

    Triggers a count of ``ids_df``. If it has at most ``max_broadcast_rows`` rows, it is broadcast
    to avoid shuffling the documents; otherwise both sides are shuffled.
    """
    return docs_df.join(
        F.broadcast(ids_df) if ids_df.count() <= max_broadcast_rows else ids_df,
        "doc_id",
        how,
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_df``, preserving the schema and null ids."""
    return join_on_doc_id(docs_df, store(excluded_df.select("doc_id")), "left_anti").to(
        docs_df.schema
    )
