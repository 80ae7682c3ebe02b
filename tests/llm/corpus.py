"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.tables import SCHEMAS
from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """document digest hits size origin draw rate copies score label statistics sketch
    crowded component kept cell block entry piece host wrapper n_tokens notices node a.b""".split()
_SYLLABLES = "ba ke lo mi nu ra sé ti vo zu".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(length))
    return [
        "".join(_SYLLABLES[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame with extra columns to test name conflicts."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
