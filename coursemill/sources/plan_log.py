"""Read the crawl log of plan detail requests, and convert saved collections to the log format."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.loose_json import parse_json_column
from coursemill.sources.json_collections import from_json_lines, read_keyed
from coursemill.sources.tables import get_latest_date, read_repartitioned, read_table


def read_all_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log for all crawl dates."""
    return read_repartitioned(spark, data_dir, "plan_documents")


def read_crawl(
    spark: SparkSession, data_dir: str, crawl_date: date | None = None
) -> DataFrame:
    """Read the log for one crawl date, defaulting to the latest."""
    day = crawl_date or get_latest_date(
        read_table(spark, data_dir, "plan_documents"), "crawl_date"
    )
    return read_all_crawls(spark, data_dir).filter(F.col("crawl_date") == day)


def read_saved_crawl(spark: SparkSession, path: str, crawl_date: date) -> DataFrame:
    """Read a saved collection as the log for one crawl date.

    If a plan has multiple documents, the last takes precedence. A path ending in ``.json`` is read
    as a keyed collection or a folder of them. Any other path is read as JSON Lines.
    """
    if path.rstrip("/").endswith(".json"):
        documents = read_keyed(spark, path).withColumn("crawl_date", F.lit(crawl_date))
        return _documents_to_log(documents.withColumn("fetch_id", F.col("position")))
    lines = spark.read.text(path, recursiveFileLookup=True)
    return json_lines_to_log(lines.withColumn("crawl_date", F.lit(crawl_date)))


def json_lines_to_log(lines: DataFrame) -> DataFrame:
    """Convert JSON Lines records with a ``crawl_date`` column to the log format.

    A missing ``fetch_id`` is generated from the line's position.
    """
    numbered_lines = lines.withColumn("line", F.monotonically_increasing_id())
    fetch_id = F.coalesce(parse_json_column("keys")["fetch_id"].read("bigint"), "line")
    return _documents_to_log(
        from_json_lines(numbered_lines).withColumn("fetch_id", fetch_id)
    )


def _documents_to_log(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "bigint(fetch_id) AS fetch_id",
        "bigint(NULL) AS portal_id",
        "crawl_date",
        "200 AS http_status",
        "document AS body",
    )
