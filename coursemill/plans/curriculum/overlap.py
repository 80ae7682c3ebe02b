"""Curriculum overlap analysis: plan similarity and syllabus topic clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.similarity import find_similar_sets
from coursemill.operators.text_models import cluster, build_word_sets
from coursemill.runtime import materialize
from coursemill.sources.tables import read_table


def approx_similar_plans(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of plans with similar sets of work programs, using Jaccard similarity."""
    plan_links = read_table(spark, data_dir, "wp_up").select("up_id", "wp_id")
    return find_similar_sets(plan_links, threshold).toDF(
        "up_id_a", "up_id_b", "shared", "similarity"
    )


def learn_discipline_topics(
    spark: SparkSession, data_dir: str, topics: int = 20, seed: int = 42
) -> DataFrame:
    """Cluster work programs into topics by text only. ``unit_id`` is included for comparison."""
    disciplines = read_table(spark, data_dir, "disciplines")
    text = F.concat_ws(" ", "wp_title", "wp_description")
    programs = materialize(
        build_word_sets(disciplines, "wp_id", text, F.min("unit_id").alias("unit_id"))
    )
    return cluster(programs, "wp_id", topics, "topic", seed).select(
        "wp_id", "unit_id", "topic"
    )
