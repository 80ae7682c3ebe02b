"""Prerequisite dependencies between disciplines, derived from the subject items in their markup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.loose_json import parse_json_column
from coursemill.operators.graphs import earliest_stages
from coursemill.operators.joins import skew_join
from coursemill.runtime import materialize
from coursemill.sources.tables import read_repartitioned, read_table


def item_ids(json_col: str) -> Column:
    """Extract the distinct ids from a JSON array column. Invalid input yields an empty array."""
    ids = parse_json_column(json_col).records("id bigint")["id"]
    return F.coalesce(F.array_distinct(F.array_compact(ids)), F.array())


def _parse_prerequisites_and_outcomes(markup: DataFrame) -> DataFrame:
    return markup.select(
        "id",
        item_ids("prerequisites").alias("needs"),
        item_ids("outcomes").alias("gives"),
    )


def prerequisite_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest stage at which each discipline can be studied.

    The stage is null for disciplines in or blocked by a prerequisite cycle. Prerequisites that no
    discipline teaches do not affect the stage.
    """
    markup = _parse_prerequisites_and_outcomes(read_table(spark, data_dir, "wp_markup"))
    return earliest_stages(markup).toDF("wp_id", "stage", "untaught")


def prerequisite_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that a plan's disciplines require but no discipline in that plan teaches."""
    markup = _parse_prerequisites_and_outcomes(
        read_repartitioned(spark, data_dir, "wp_markup")
    )
    unpivoted = markup.selectExpr(
        "id", "stack(2, false, needs, true, gives) AS (taught, items)"
    )
    items = materialize(
        unpivoted.selectExpr("id AS wp_id", "taught", "explode(items) AS item_id")
    )
    plan_links = read_table(spark, data_dir, "wp_up").dropna().distinct()
    gaps = (
        skew_join(plan_links, items, ["wp_id"])
        .groupBy("up_id", "item_id")
        .agg(
            F.count("*").alias("required_by"),
            F.min("wp_id").alias("first_wp_id"),
            F.bool_or("taught").alias("taught"),
        )
        .filter("NOT taught")
    )
    taught_counts = items.filter("taught").groupBy("item_id").count()
    return skew_join(gaps, taught_counts, ["item_id"], "left").selectExpr(
        "up_id",
        "item_id",
        "required_by",
        "first_wp_id",
        "coalesce(count, 0) AS taught_elsewhere",
    )
