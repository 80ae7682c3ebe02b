"""Summary reports over any number of named tables using a single shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.functions.values import array_literal
from coursemill.operators.joins import union_all


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame (e.g. table names) from literals, with no Python worker."""
    names = StructType.fromDDL(schema).names
    records = (dict(zip(names, row, strict=True)) for row in rows)
    return spark.sql("SELECT 1").select(
        F.inline(array_literal(records, f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.sql("SELECT 1")
        .select(F.inline(F.array(F.lit(None).cast(schema))))
        .limit(0)
    )


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all tables by column name, adding ``table_name`` as the first column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def summarize_tables(tables: Mapping[str, DataFrame], *aggregates: Column) -> DataFrame:
    """Return ``row_count`` and ``aggregates`` for each table, including empty tables.

    The aggregates must ignore nulls.
    """
    combined_df = union_tables(tables).withColumn("_counted", F.lit(True))
    names_df = create_literal_df(
        combined_df.sparkSession, zip(tables), "table_name string"
    )
    return (
        union_all([combined_df, names_df])
        .groupBy("table_name")
        .agg(F.count("_counted").alias("row_count"), *aggregates)
    )
