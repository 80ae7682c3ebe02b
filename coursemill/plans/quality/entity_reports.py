"""Entity table reports: data dictionary, profiles, missing values and conflicting duplicates.

Jobs that take a ``folder`` merge any pending crawls into the histories stored there (e.g. by
``version_all_tables``) before profiling them. Arrays are profiled as delimited strings.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.values import TIMESTAMP_FORMAT, format_timestamp_ntz
from coursemill.operators import profiling
from coursemill.operators.cleaning import replace_sentinels_with_null
from coursemill.operators.rules import ValidationRule
from coursemill.operators.sampling import draw_sample
from coursemill.operators.table_sets import create_literal_df, union_tables
from coursemill.plans.documents import dictionary, layout
from coursemill.plans.documents.entities import (
    create_empty_tables,
    build_entity_tables_with_duplicates,
    join_array_columns,
)
from coursemill.plans.documents.versioning import BOOKKEEPING, crawl_histories
from coursemill.runtime import map_concurrently, resolve_output_folder
from coursemill.sources.plan_log import read_crawl
from coursemill.sources.store import Table

DICTIONARY_COLUMNS = """
    table_name string, table_description string, column_name string, declared_type string,
    description string, is_nullable boolean, allowed_values array<string>"""
_COLUMN_KEYS = ["table_name", "column_name"]


def _read_entity_versions(
    spark: SparkSession, data_dir: str, folder: str | None
) -> dict[str, DataFrame]:
    """Read all entity versions, dropping metadata columns and replacing sentinels with null."""
    histories = crawl_histories(
        spark, data_dir, resolve_output_folder(spark, "entity-histories", folder)
    )
    return {
        name: replace_sentinels_with_null(
            join_array_columns(df.drop(*BOOKKEEPING.names))
        )
        for name, df in histories.items()
    }


def _compute_column_stats(
    df: DataFrame, column_specs: Mapping[str, dictionary.ColumnSpec]
) -> DataFrame:
    """Compute one row of statistics per declared column in a single scan."""
    stat_exprs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("observed_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("not_null"),
            F.count_if(ValidationRule(name).broken() & (not nullable)).alias(
                "null_violations"
            ),
            F.count_if(
                ValidationRule(name, allowed_values).broken() & bool(allowed_values)
            ).alias("value_violations"),
        )
        for name, (_, nullable, allowed_values) in column_specs.items()
    )
    return df.agg(F.array(*stat_exprs).alias("findings")).select(F.inline("findings"))


def entity_dictionary_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    size: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Publish the entity tables' data dictionary and count the versions that violate its rules.

    ``dictionary``, ``dictionary_report`` and ``samples/<table>`` are written next to the histories.
    """
    folder = resolve_output_folder(spark, "entity-histories", folder)
    histories = crawl_histories(spark, data_dir, folder)
    dictionary_rows = [
        (table, dictionary.TABLE_DESCRIPTIONS[table], name, dtype, *column_specs[name])
        for table, df in create_empty_tables(spark).items()
        if (column_specs := dictionary.COLUMNS.get(table))
        for name, dtype in df.dtypes
    ]
    dictionary_df = create_literal_df(spark, dictionary_rows, DICTIONARY_COLUMNS)
    stats_by_table = {
        name: _compute_column_stats(histories[name], specs)
        for name, specs in dictionary.COLUMNS.items()
    }
    report_df = dictionary_df.join(union_tables(stats_by_table), _COLUMN_KEYS)

    outputs = {"dictionary": dictionary_df, "dictionary_report": report_df}
    for name in dictionary.COLUMNS:
        keyed_df = histories[name].withColumn("_key", F.struct("id", "version"))
        outputs[f"samples/{name}"] = draw_sample(keyed_df, size, "_key", seed).drop(
            "_key"
        )
    written_tables = map_concurrently(
        spark,
        lambda name: Table(spark, f"{folder}/{name}").replace(outputs[name]).read(),
        outputs,
    )
    count_columns = "row_count", "not_null", "null_violations", "value_violations"
    return written_tables["dictionary_report"].select(
        *_COLUMN_KEYS, "declared_type", "is_nullable", "description", *count_columns
    )


def entity_field_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Profile every column of the 13 history tables and count how often it changes within an id."""

    def format_timestamps(df: DataFrame) -> DataFrame:
        timestamp_columns = [
            name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        return df.withColumns(
            {
                c: format_timestamp_ntz(F.col(c), f"{TIMESTAMP_FORMAT}.SSSSSS")
                for c in timestamp_columns
            }
        )

    tables = {
        name: format_timestamps(df)
        for name, df in _read_entity_versions(spark, data_dir, folder).items()
    }
    changes_df = profiling.stability(tables, "id").withColumnRenamed(
        "field_name", "column_name"
    )
    profile_df = profiling.profile(tables).drop("data_type")
    return profile_df.join(changes_df, _COLUMN_KEYS, "left").fillna(
        0, ["changes", "changed_ids"]
    )


def entity_missing_patterns(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report which columns are missing together in each of the 13 history tables."""
    patterns = {
        name: df.select(*profiling.missing_pattern(df.drop("id").columns))
        for name, df in _read_entity_versions(spark, data_dir, folder).items()
    }
    return profiling.pattern_shares(union_tables(patterns), "table_name")


def entity_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level conflicts between duplicate entity records in the latest crawl.

    Shredding keeps only each entity's first occurrence, so the entity tables hide these conflicts.
    """
    table_names = set(layout.TABLES) - {layout.PLANS.table, layout.PROGRAMMES.table}
    tables_with_duplicates = build_entity_tables_with_duplicates(
        read_crawl(spark, data_dir), table_names
    )
    flat_tables = {
        name: join_array_columns(df.drop("crawl_date"))
        for name, df in tables_with_duplicates.items()
    }
    return profiling.copy_conflicts(flat_tables, "id", "precedence")
