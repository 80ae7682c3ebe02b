"""Marts built from crawled data. They include all versions; filter on ``status`` for current rows.

The marts read the persisted detail layer. The ``mart_*`` jobs load any pending crawls first.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import state_code_to_name
from coursemill.functions.loose_json import parse_json_column
from coursemill.functions.values import concat_with_spaces
from coursemill.operators.joins import one_to_many_join, skew_join, union_all
from coursemill.plans.warehouse import detail, staging
from coursemill.plans.warehouse.catalog import Warehouse
from coursemill.runtime import map_concurrently


def plan_mart(
    programmes: DataFrame, units: DataFrame, plan_editors: DataFrame, editors: DataFrame
) -> DataFrame:
    """Return one row per programme version and editor, enriched with unit details."""
    known_units = units.withColumn("known_unit_id", F.col("id")).withColumnRenamed(
        "id", "unit_id"
    )
    name_columns = ["isu_number", "first_name", "last_name"]
    editor_names = editors.selectExpr("id AS editor_id", *name_columns)
    df = programmes.join(known_units, "unit_id", "left")
    df = one_to_many_join(df, plan_editors.withColumnRenamed("up_id", "id"), ["id"])
    df = skew_join(df, editor_names, ["editor_id"], "left")
    return df.withColumn("editor_fullname", concat_with_spaces(name_columns))


def discipline_mart(
    work_programs: DataFrame, units: DataFrame, bridge: DataFrame, programmes: DataFrame
) -> DataFrame:
    """Join work program versions to units and programmes, keeping unmatched rows on both sides.

    Spark cannot broadcast a full outer join or split its skewed partitions, so this unions a
    left join with the unmatched programmes.
    """
    programmes = programmes.selectExpr(
        "id AS up_id",
        "title AS up_title",
        "qualification",
        "on_check AS up_on_check",
        "year AS up_year",
    )
    bridge = bridge.withColumnRenamed("wp_id", "id")
    unit_titles = units.selectExpr("id AS unit_id", "unit_title")
    df = work_programs.join(unit_titles, "unit_id", "left")
    df = one_to_many_join(df, skew_join(bridge, programmes, ["up_id"], "left"), ["id"])
    matched_bridge = skew_join(
        bridge, work_programs.select("id").distinct(), ["id"], "left_semi"
    )
    unmatched_programmes = skew_join(
        programmes, matched_bridge.select("up_id").distinct(), ["up_id"], "left_anti"
    )
    return union_all([df, unmatched_programmes])


def year_mart(year_programs: DataFrame, syllabi: DataFrame) -> DataFrame:
    """Join each plan's work programs for the current academic year to their syllabi."""
    plan_work_programs = year_programs.select(
        "ap_isu_id",
        F.col("title").alias("op_title"),
        F.inline(parse_json_column("work_programs").records("id bigint")),
    )
    syllabus_details = syllabi.withColumnRenamed("title", "disc_title").withColumns(
        {
            "su_title": parse_json_column("structural_unit")["title"].read("string"),
            "state_name": state_code_to_name(F.col("expertise_status")),
        }
    )
    return skew_join(plan_work_programs, syllabus_details, ["id"])


# Maps each mart to its builder function and source detail tables.
MARTS = {
    "mart_plans": (
        plan_mart,
        ("dds_plans", "dds_units", "dds_plan_editors", "dds_editors"),
    ),
    "mart_disciplines": (
        discipline_mart,
        ("dds_work_programs", "dds_units", "dds_discipline_plans", "dds_plans"),
    ),
}


def reload_mart(
    warehouse: Warehouse, name: str, load_date: date | None = None
) -> DataFrame:
    """Reload a mart from the current contents of its detail tables."""
    build_mart, sources = MARTS[name]
    df = build_mart(*(warehouse[source].read() for source in sources))
    return warehouse[name].reload(df, load_date).read()


def _refresh_mart(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    _, sources = MARTS[name]
    detail.catch_up(warehouse, data_dir, *sources)
    return reload_mart(warehouse, name)


def mart_plans(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reload the mart of programme versions with their units and editors."""
    return _refresh_mart(Warehouse(spark, folder), data_dir, "mart_plans")


def mart_disciplines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reload the mart of work program versions with their units and programmes."""
    return _refresh_mart(Warehouse(spark, folder), data_dir, "mart_disciplines")


def mart_disc_by_year(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stage this academic year's disciplines and their syllabi, then reload their mart."""
    warehouse = Warehouse(spark, folder)
    staging_jobs = [staging.stg_disc_by_year, staging.stg_wp_detail]
    map_concurrently(
        spark, lambda job: job(spark, data_dir, warehouse.folder), staging_jobs
    )
    df = year_mart(
        warehouse["stg_disc_by_year"].read(), warehouse["stg_wp_detail"].read()
    )
    return warehouse["mart_disc_by_year"].reload(df).read()
