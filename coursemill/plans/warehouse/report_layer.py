"""Build the curated reporting tables from the crawl rather than from supplied input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coursemill.functions.codes import BACHELOR, MASTER, SPECIALIST
from coursemill.functions.loose_json import parse_json_column
from coursemill.functions.values import decode
from coursemill.operators.joins import union_all
from coursemill.operators.table_sets import create_empty_df
from coursemill.plans.warehouse import detail, endpoints, reports, staging
from coursemill.plans.warehouse.catalog import Warehouse
from coursemill.runtime import map_concurrently
from coursemill.sources.commits import REPLACE, CommitLog
from coursemill.sources.store import validate_unique_keys
from coursemill.sources.tables import SCHEMAS, read_table, table_path
from coursemill.sources.transport import RecordedTransport

# Degree level by programme length in years, which the registry returns as a string.
LEVEL_BY_CODE = {"4": BACHELOR, "2": MASTER, "5": SPECIALIST}
UNIQUE_KEYS = {"org_units": "id", "study_plans": "id", "disciplines": "wp_id"}


def study_plans(descriptions: DataFrame, units: DataFrame) -> DataFrame:
    """Build one plan per registry description, with the lowest unit id for its faculty name."""
    unit_lookup = (
        units.groupBy("unit_title").agg(F.min("id")).toDF("faculty_name", "unit_id")
    )
    return descriptions.join(unit_lookup, "faculty_name", "left").select(
        "id",
        "edu_program_name",
        F.col("selection_year").try_cast("int").alias("selection_year"),
        decode(F.col("training_period"), LEVEL_BY_CODE).alias("level_id"),
        "unit_id",
    )


def disciplines(versions: DataFrame, states: DataFrame) -> DataFrame:
    """Return the current version of each work program with its state id."""
    work_programs = versions.withColumnsRenamed(
        {"id": "wp_id", "wp_status": "state_name"}
    )
    state_lookup = states.selectExpr("state_name", "int(id) AS wp_status")
    return work_programs.filter("status").join(state_lookup, "state_name", "left")


def extract_plan_links(plan_list: DataFrame) -> DataFrame:
    """Return the distinct (work program id, registry id) pairs in the plan list."""

    def extract_distinct_ids(json_col: str, field: str) -> Column:
        ids = parse_json_column(json_col).records(f"{field} bigint")[field]
        return F.array_distinct(F.array_compact(ids))

    id_arrays = plan_list.select(
        extract_distinct_ids(endpoints.LISTED_WORK_PROGRAMS, "id").alias("wp_id"),
        extract_distinct_ids(endpoints.PROGRAMMES, "ap_isu_id").alias("up_id"),
    )
    return id_arrays.select(
        *(F.explode(name).alias(name) for name in id_arrays.columns)
    ).distinct()


def publish_report_layer(warehouse: Warehouse, tables: dict[str, DataFrame]) -> str:
    """Write the curated tables to a new data folder and publish it as input for any report."""
    spark = warehouse.spark
    commit_log = CommitLog(warehouse.spark, f"{warehouse.folder}/report_layer")
    folder = commit_log.new_folder()
    schemas = {name: StructType.fromDDL(SCHEMAS[name]) for name in tables}

    def write_table(name: str) -> None:
        df = union_all([create_empty_df(spark, schemas[name]), tables[name]])
        df.select(*schemas[name].names).write.parquet(table_path(folder, name))
        if name in UNIQUE_KEYS:
            validate_unique_keys(
                read_table(spark, folder, name), [UNIQUE_KEYS[name]], name
            )

    map_concurrently(spark, write_table, tables)
    commit_log.publish(
        folder, StructType([StructField(*table) for table in schemas.items()]), REPLACE
    )
    return folder


def report_layer_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load plans, disciplines, links and units from the crawl and return the plan status mart.

    Reads the persisted staging and detail tables, refreshing them first if they are stale.
    """
    warehouse = Warehouse(spark, folder)
    latest_crawl = RecordedTransport(spark, data_dir).on()
    plan_list = staging.get_or_fetch_plan_list(warehouse, latest_crawl)
    if not warehouse["stg_plan_description"].is_at(latest_crawl.crawl_date):
        staging.stg_plan_description(spark, data_dir, warehouse.folder, latest_crawl)
    detail_tables = "dds_units", "dds_work_programs", "dds_states"
    units, versions, states = detail.catch_up(warehouse, data_dir, *detail_tables)
    tables = {
        "org_units": units,
        "study_plans": study_plans(warehouse["stg_plan_description"].read(), units),
        "disciplines": disciplines(versions, states),
        "wp_up": extract_plan_links(plan_list),
    }
    published_dir = publish_report_layer(warehouse, tables)
    return reports.mart_plan_status(spark, published_dir, warehouse.folder)
