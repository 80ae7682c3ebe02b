"""Syllabus editor teams, editor workloads and work program readiness metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import APPROVED, OPEN_STATES
from coursemill.operators.graphs import connected_components, count_two_hop_targets
from coursemill.operators.joins import skew_join, union_all
from coursemill.operators.numbering import rank_descending
from coursemill.runtime import materialize
from coursemill.sources.tables import read_table

READINESS_FLAGS = ("approved", "described", "with_editor", "with_tools")


def _read_editor_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wp_editor").dropna().distinct()


def editor_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editors into teams, the connected components formed by shared work programs.

    Linking each editor to the work program's lowest editor id yields the same components as
    linking every pair of its editors.
    """
    assignments = _read_editor_assignments(spark, data_dir)
    leads = assignments.groupBy("wp_id").agg(F.min("editor_id").alias("lead"))
    edges = materialize(
        skew_join(assignments, leads, ["wp_id"]).select("editor_id", "lead")
    )
    components = connected_components(edges).withColumnRenamed("node", "editor_id")
    editors = (
        edges.groupBy("editor_id")
        .agg(F.expr("count_if(editor_id = lead) AS led_programs"))
        .join(components, "editor_id", "left")
        .withColumn("team_id", F.coalesce("component", "editor_id"))
    )
    teams = editors.groupBy("team_id").agg(
        F.count("*").alias("team_editors"), F.sum("led_programs").alias("team_programs")
    )
    return skew_join(editors, teams, ["team_id"]).select("editor_id", *teams.columns)


def editor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each editor's total, sole-editor and open work programs, and the plans using them."""
    assignments = _read_editor_assignments(spark, data_dir)
    is_open = F.col("wp_status").isin([state.id for state in OPEN_STATES])
    open_programs = read_table(spark, data_dir, "disciplines").filter(is_open)
    program_flags = (
        union_all([assignments, open_programs.selectExpr("wp_id", "true AS open")])
        .groupBy("wp_id")
        .agg(F.expr("count(editor_id) = 1 AS sole"), F.max("open").alias("open"))
    )
    program_counts = (
        skew_join(assignments, program_flags, ["wp_id"])
        .groupBy("editor_id")
        .agg(
            F.count("*").alias("work_programs"),
            F.count_if("sole").alias("sole_editor"),
            F.count_if("open").alias("open_programs"),
        )
    )
    plan_links = read_table(spark, data_dir, "wp_up").dropna().distinct()
    plan_counts = count_two_hop_targets(
        assignments.selectExpr("editor_id AS source", "wp_id AS via"),
        plan_links.selectExpr("wp_id AS via", "up_id AS target"),
    ).toDF("editor_id", "plans")
    workloads = materialize(
        program_counts.join(plan_counts, "editor_id", "left").fillna({"plans": 0})
    )
    return rank_descending(workloads, "open_programs", "workload_rank")


def readiness_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work programs by readiness flag: approval, description, editor and assessment tools.

    Returns one row per unit, one per faculty and a grand total, distinguished by ``grain``. A work
    program is counted once in each group it appears in.
    """
    units = read_table(spark, data_dir, "org_units")
    editors = read_table(spark, data_dir, "wp_editor").filter("editor_id IS NOT NULL")
    tools = read_table(spark, data_dir, "tool_records")
    df = read_table(spark, data_dir, "disciplines").selectExpr(
        "wp_id",
        "unit_id AS id",
        f"wp_status = {APPROVED.id} AS approved",
        "wp_description IS NOT NULL AS described",
    )
    df = df.join(units.selectExpr("id", "id AS unit_id", "faculty_id"), "id", "left")
    for flag, source_df in (("with_editor", editors), ("with_tools", tools)):
        flag_df = source_df.select("wp_id").distinct().withColumn(flag, F.lit(True))
        df = skew_join(df, flag_df, ["wp_id"], "left")

    group_cols = ["faculty_id", "unit_id"]
    grain = "if(grouping(unit_id) = 0, 'unit', if(grouping(faculty_id) = 0, 'faculty', 'all'))"
    program_flags = df.groupingSets(
        [["wp_id", *group_cols], ["wp_id", "faculty_id"], ["wp_id"]],
        "wp_id",
        *group_cols,
    ).agg(
        F.expr(grain).alias("grain"),
        *(F.max(flag).alias(flag) for flag in READINESS_FLAGS),
    )
    grand_total_placeholder = spark.range(1).selectExpr("'all' AS grain")
    return (
        union_all([program_flags, grand_total_placeholder])
        .groupBy("grain", *group_cols)
        .agg(
            F.count("wp_id").alias("work_programs"),
            *(F.count_if(flag).alias(flag) for flag in READINESS_FLAGS),
        )
        .withColumn("approved_share", F.try_divide("approved", "work_programs"))
    )
