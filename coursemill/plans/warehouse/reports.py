"""Marts and reports over the curated tables: study plans, disciplines and their links.

These tables have no enforced keys, and duplicate rows are included in counts. Where a join would
fan out only to be counted, each table is pre-aggregated and the counts are multiplied instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions import codes
from coursemill.operators.joins import (
    fan_out_join,
    one_to_many_join,
    repeat_rows,
    skew_join,
)
from coursemill.plans.curriculum.assessment import get_latest_tool_records
from coursemill.plans.warehouse.catalog import Warehouse
from coursemill.plans.warehouse.work_lists import unmarked_codes
from coursemill.runtime import map_concurrently, materialize
from coursemill.sources.tables import read_table

DEFAULT_INTAKE_YEAR = 2022
DISCIPLINE_COLUMNS = (
    "wp_id",
    "discipline_code",
    "wp_title",
    "unit_title",
    "state_name",
    "description_flag",
)


def _read_with_unit_title(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    units = read_table(spark, data_dir, "org_units").selectExpr(
        "id AS unit_id", "unit_title"
    )
    return read_table(spark, data_dir, table).join(units, "unit_id", "left")


def _read_labelled_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = _read_with_unit_title(spark, data_dir, "study_plans").withColumnRenamed(
        "id", "up_id"
    )
    return plans.withColumn("level_name", codes.level_name(F.col("level_id")))


def _read_labelled_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_unit_title(spark, data_dir, "disciplines").withColumns(
        {
            "state_name": codes.state_id_to_name(F.col("wp_status")),
            "description_flag": F.expr("int(wp_description IS NOT NULL)"),
        }
    )


def _counted(df: DataFrame, *keys: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def _count_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    assignments = read_table(spark, data_dir, "wp_editor").filter(
        "editor_id IS NOT NULL"
    )
    return _counted(assignments, "wp_id", name="editors")


def mart_plan_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count syllabi, and those with a description, per plan and approval state.

    ``state_count`` counts distinct codes while ``annotated`` counts rows, so it can be larger.
    Plans with an unknown level and disciplines with an unknown state are excluded.
    """
    plan_cols = (
        "up_id",
        "edu_program_name",
        "selection_year",
        "unit_title",
        "level_name",
    )
    plans = _read_labelled_plans(spark, data_dir).filter("level_name IS NOT NULL")
    disciplines = (
        read_table(spark, data_dir, "disciplines")
        .filter(F.col("wp_status").isin([state.id for state in codes.STATES]))
        .groupBy("wp_id", "wp_status", "discipline_code")
        .agg(F.count("wp_description").alias("described"))
    )
    state_counts = (
        skew_join(read_table(spark, data_dir, "wp_up"), disciplines, ["wp_id"])
        .groupBy("up_id", "wp_status")
        .agg(
            F.count_distinct("discipline_code").alias("state_count"),
            F.sum("described").alias("described"),
        )
    )
    report = skew_join(
        _counted(plans, *plan_cols, name="copies"), state_counts, ["up_id"]
    ).withColumns(
        {
            "state_name": codes.state_id_to_name(F.col("wp_status")),
            "annotated": F.expr("copies * described"),
        }
    )
    return Warehouse(spark, folder)["mart_plan_status"].reload(report).read()


def mart_unit_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List each work program in a known state with its unit, description flag and editor count."""
    disciplines = _read_labelled_disciplines(spark, data_dir).filter(
        "state_name IS NOT NULL"
    )
    discipline_counts = _counted(disciplines, *DISCIPLINE_COLUMNS, name="copies")
    report = skew_join(
        discipline_counts, _count_editors(spark, data_dir), ["wp_id"], "left"
    ).withColumn("number_od_editors", F.expr("copies * coalesce(editors, 0)"))
    return Warehouse(spark, folder)["mart_unit_status"].reload(report).read()


def mart_office_report(
    spark: SparkSession,
    data_dir: str,
    intake: int = DEFAULT_INTAKE_YEAR,
    link_prefix: str = codes.WORK_PROGRAM_URL_PREFIX,
) -> DataFrame:
    """Build the study office report for one intake: each plan's disciplines and their readiness.

    Plans without disciplines and links to unknown disciplines still produce a row.
    """
    plans = read_table(spark, data_dir, "study_plans").filter(
        F.col("selection_year") == intake
    )
    plans = plans.withColumnRenamed("id", "up_id")
    links = read_table(spark, data_dir, "wp_up")
    markup = read_table(spark, data_dir, "wp_markup")
    markup_cols = ("prerequisites_cnt", "outcomes_cnt")

    disciplines = _counted(
        _read_labelled_disciplines(spark, data_dir), *DISCIPLINE_COLUMNS, name="copies"
    )
    disciplines = skew_join(
        disciplines, _count_editors(spark, data_dir), ["wp_id"], "left"
    )
    markup_counts = _counted(markup, "discipline_code", *markup_cols, name="markups")
    disciplines = skew_join(disciplines, markup_counts, ["discipline_code"], "left")
    report = _counted(plans, "up_id", "edu_program_name", name="plans")
    report = one_to_many_join(
        report, _counted(links, "up_id", "wp_id", name="links"), ["up_id"]
    )
    report = skew_join(report, disciplines, ["wp_id"], "left")
    editor_count_expr = (
        "coalesce(plans * links * copies * editors * coalesce(markups, 1), 0)"
    )
    return report.fillna({"description_flag": 0}).select(
        "up_id",
        "edu_program_name",
        *DISCIPLINE_COLUMNS[1:],
        *markup_cols,
        F.expr(editor_count_expr).alias("number_od_editors"),
        codes.build_work_program_url(F.col("wp_id"), link_prefix).alias("link"),
    )


def mart_online_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the online courses for each plan's disciplines, ordered by plan and discipline code."""

    def read_distinct(table: str, *columns: str) -> DataFrame:
        return read_table(spark, data_dir, table).selectExpr(*columns).distinct()

    join_keys = ["discipline_code"]
    courses = read_distinct(
        "online_courses", *join_keys, "title AS online_course_title", "institution"
    )
    disciplines = read_distinct("disciplines", "wp_id", *join_keys, "wp_title")
    plans = read_distinct("study_plans", "id", "edu_program_name", "selection_year")
    links = read_table(spark, data_dir, "wp_up").withColumnRenamed("up_id", "id")

    online_disciplines = skew_join(
        disciplines, courses.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    plan_disciplines = (
        skew_join(links, online_disciplines, ["wp_id"]).drop("wp_id").distinct()
    )
    report = skew_join(skew_join(plan_disciplines, plans, ["id"]), courses, join_keys)
    return report.select(
        *plans.columns, *join_keys, "wp_title", "online_course_title", "institution"
    ).orderBy("id", *join_keys)


def mart_evaluation_tools(
    spark: SparkSession, data_dir: str, folder: str | None = None, year_offset: int = 0
) -> DataFrame:
    """List the assessment tools per plan and discipline for currently enrolled cohorts.

    Each row is repeated once per combination of its discipline's duplicate, editor and markup
    rows. This expansion runs last, after all shuffles.
    """
    plans = (
        _read_labelled_plans(spark, data_dir)
        .filter(codes.is_cohort_enrolled(year_offset))
        .selectExpr(
            "up_id",
            "edu_program_name",
            "level_name",
            "selection_year",
            "unit_title AS up_unit",
        )
    )
    disciplines = _counted(
        _read_labelled_disciplines(spark, data_dir), *DISCIPLINE_COLUMNS, name="times"
    )
    disciplines = disciplines.withColumnRenamed("unit_title", "disc_unit")
    for table, join_key in (("wp_editor", "wp_id"), ("wp_markup", "discipline_code")):
        match_counts = _counted(
            read_table(spark, data_dir, table), join_key, name="matches"
        )
        joined = skew_join(disciplines, match_counts, [join_key], "left")
        disciplines = joined.withColumn(
            "times", F.expr("times * nvl(matches, 1)")
        ).drop("matches")
    tools = get_latest_tool_records(read_table(spark, data_dir, "tool_records"))
    tools = tools.selectExpr("wp_id AS owner", "tool_type", "id AS tool_id")

    report = one_to_many_join(plans, read_table(spark, data_dir, "wp_up"), ["up_id"])
    report = skew_join(
        report, disciplines.withColumn("owner", F.col("wp_id")), ["wp_id"], "left"
    )
    report, tools = map_concurrently(
        spark, materialize, [report.fillna({"times": 1}), tools]
    ).values()
    report = repeat_rows(
        fan_out_join(report, tools, "owner", "left", weight="times"), "times"
    )
    return Warehouse(spark, folder)["mart_evaluation_tools"].reload(report).read()


def mart_unmarked_count(
    spark: SparkSession, data_dir: str, intake: int = DEFAULT_INTAKE_YEAR
) -> DataFrame:
    """Count an intake's discipline codes that have no prerequisites or no outcomes."""
    unmarked = unmarked_codes(spark, data_dir, F.col("selection_year") == intake)
    return unmarked.agg(F.count("discipline_code").alias("unmarked_codes"))


def mart_unmarked_list(
    spark: SparkSession,
    data_dir: str,
    intake: int = DEFAULT_INTAKE_YEAR,
    excluded_status: int = codes.APPROVED.id,
) -> DataFrame:
    """List an intake's unmarked discipline codes that are still editable (not yet approved)."""
    return unmarked_codes(
        spark, data_dir, F.col("selection_year") == intake, excluded_status
    )
