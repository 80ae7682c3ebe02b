"""Lookups that explode nested arrays and flatten structs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.loose_json import Json, parse_json_column
from coursemill.operators.nested import (
    explode_each,
    flatten_structs,
    replace_with_ids,
    zip_arrays,
)
from coursemill.plans.documents import crawl
from coursemill.plans.documents.entities import build_entity_tables, join_array_columns
from coursemill.plans.documents.layout import EDITORS, PROGRAMMES
from coursemill.sources.answers import read_latest_responses
from coursemill.sources.plan_log import read_crawl
from coursemill.sources.tables import read_table


def _read_latest_programmes(
    spark: SparkSession, data_dir: str, schema: str
) -> DataFrame:
    """Read the programmes of every plan in the latest crawl, parsed with ``schema``."""
    crawl_df = read_crawl(spark, data_dir)
    plans_df = crawl.documents(
        crawl_df, lambda plan: plan[PROGRAMMES.member].records(schema)
    )
    return plans_df.select("plan_id", F.inline("content"))


def required_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per prerequisite of each work program."""
    prerequisites = F.inline(
        parse_json_column("prerequisites").records("id bigint, name string")
    )
    return read_table(spark, data_dir, "wp_markup").select(
        "id", prerequisites.alias("item_id", "name")
    )


def markup_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each work program's prerequisites and outcomes by position and explode them into rows."""
    name_arrays = {
        alias: parse_json_column(source_column).records("name string")["name"]
        for alias, source_column in (
            ("requires", "prerequisites"),
            ("teaches", "outcomes"),
        )
    }
    return read_table(spark, data_dir, "wp_markup").select(
        "id", F.inline(zip_arrays(name_arrays))
    )


def plan_fields_of_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per plan, programme and field of study."""
    schema = "id bigint, field_of_study array<struct<number string, title string>>"
    programmes_df = _read_latest_programmes(spark, data_dir, schema)
    return programmes_df.selectExpr(
        "plan_id", "id AS programme_id", "inline(field_of_study)"
    )


def programme_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per programme and partner university, with a null partner if it has none."""
    programmes_df = _read_latest_programmes(
        spark, data_dir, "id bigint, university_partner array<string>"
    )
    return explode_each(programmes_df, ["university_partner"])


def flat_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return programmes with the unit struct flattened into columns with dot-separated names."""
    schema = "id bigint, title string, structural_unit struct<id bigint, title string>"
    return flatten_structs(_read_latest_programmes(spark, data_dir, schema))


def syllabus_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched syllabus with its nested unit and outcomes replaced by their ids."""
    schema = "id bigint, structural_unit struct<id bigint>, outcomes array<struct<id bigint>>"
    syllabi_df = read_latest_responses(spark, data_dir, "wp_detail", schema)
    return join_array_columns(
        replace_with_ids(syllabi_df, ["structural_unit", "outcomes"])
    )


def module_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each plan's module tree into one row per module with its depth, keeping duplicates."""

    def extract_modules(plan: Json) -> Column:
        return F.transform(
            crawl.modules(plan),
            lambda module: F.struct(
                module["depth"].alias("depth"),
                Json(module["node"]).read("id bigint, name string").alias("module"),
            ),
        )

    plans_df = crawl.documents(read_crawl(spark, data_dir), extract_modules)
    return plans_df.select("plan_id", F.inline("content")).select(
        "plan_id", "depth", "module.*"
    )


def editors_of_all_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the editor table from every programme of each plan, not just the first."""
    tables = build_entity_tables(
        read_crawl(spark, data_dir), [EDITORS.table], all_programmes=True
    )
    return tables[EDITORS.table].drop("crawl_date")
