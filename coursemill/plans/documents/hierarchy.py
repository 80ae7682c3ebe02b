"""Graph queries on the module hierarchy, which can contain cycles and multi-parent modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import parse_semester_credits
from coursemill.operators.graphs import shortest_paths
from coursemill.operators.joins import skew_join, union_all
from coursemill.plans.documents.entities import build_entity_tables
from coursemill.plans.documents.layout import MODULES, SLOTS, WORK_PROGRAMS
from coursemill.sources.plan_log import read_crawl


def _compute_transitive_closure(modules_df: DataFrame) -> DataFrame:
    return shortest_paths(
        modules_df.selectExpr("id AS source", "explode(childs_id) AS target")
    )


def module_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ancestor-descendant module pair with the shortest distance between them."""
    modules_df = build_entity_tables(read_crawl(spark, data_dir), [MODULES.table])[
        MODULES.table
    ]
    return _compute_transitive_closure(modules_df).toDF(
        "ancestor_id", "module_id", "distance"
    )


def module_credit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each module's declared workload with the total credits offered in its subtree.

    A module or work program reachable through multiple paths is counted once.
    """
    table_names = [MODULES.table, SLOTS.table, WORK_PROGRAMS.table]
    tables = build_entity_tables(read_crawl(spark, data_dir), table_names)
    modules_df = tables[MODULES.table].filter("id IS NOT NULL")
    subtrees_df = modules_df.selectExpr("id AS module_id", "id AS part").union(
        _compute_transitive_closure(modules_df).select("source", "target")
    )

    slots_df = modules_df.selectExpr(
        "id AS part", f"explode({SLOTS.member}_id) AS slot"
    )
    slot_programs_df = tables[SLOTS.table].selectExpr(
        "id AS slot", "explode(work_program_id) AS wp_id"
    )
    total_credits = F.aggregate(
        parse_semester_credits(F.col("ze_v_sem")), F.lit(0.0), lambda acc, x: acc + x
    )
    credits_df = tables[WORK_PROGRAMS.table].select(
        F.col("id").alias("wp_id"), total_credits.alias("credits")
    )
    module_programs_df = skew_join(
        skew_join(slots_df, slot_programs_df, ["slot"]), credits_df, ["wp_id"], "left"
    )
    subtree_programs_df = (
        skew_join(subtrees_df, module_programs_df, ["part"])
        .select("module_id", "wp_id", "credits")
        .distinct()
    )

    declared_workload_df = modules_df.selectExpr("id AS module_id", "laboriousness")
    return (
        union_all([declared_workload_df, subtrees_df, subtree_programs_df])
        .groupBy("module_id")
        .agg(
            F.max("laboriousness").alias("declared"),
            F.count("part").alias("modules"),
            F.count("wp_id").alias("work_programs"),
            F.coalesce(F.sum("credits"), F.lit(0.0)).alias("offered_credits"),
        )
    )
