"""Assessment metrics for work programs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.dedupe import first_per_key, most_frequent
from coursemill.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def get_latest_tool_records(records_df: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each assessment tool."""
    return first_per_key(records_df, ["id"], "record_id DESC")


def assessment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tools, checkpoints, scores and the main tool type per work program and semester."""
    type_totals_df = (
        get_latest_tool_records(read_table(spark, data_dir, "tool_records"))
        .groupBy("wp_id", "semester", "tool_type")
        .agg(
            F.count("*").alias("tools"),
            F.count_if("check_point").alias("check_points"),
            F.count_if(F.expr("min_score > max_score")).alias("reversed"),
            F.sum("min_score").alias("min_total"),
            F.sum("max_score").alias("max_total"),
            F.max("deadline").alias("last_deadline"),
        )
    )
    return type_totals_df.groupBy("wp_id", "semester").agg(
        *(F.sum(name).alias(name) for name in ("tools", "check_points", "reversed")),
        *(
            F.sum(name).cast("decimal(28,4)").alias(name)
            for name in ("min_total", "max_total")
        ),
        F.max("last_deadline").alias("last_deadline"),
        most_frequent("tool_type", "tools").alias("main_type"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ``max_score`` quantiles per tool type using mergeable sketches."""
    estimates = F.percentile_approx(
        "max_score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_latest_tool_records(read_table(spark, data_dir, "tool_records"))
        .filter("max_score IS NOT NULL")
        .groupBy("tool_type")
        .agg(
            F.count("*").alias("tools"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
