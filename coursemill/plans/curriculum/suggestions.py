"""Predict missing syllabus units and outcomes using models trained on labelled syllabi.

Labelled work programs whose id is divisible by five form the holdout set. Each job also predicts
on that set and writes its metric to the ``evaluation`` table in its output folder.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.loose_json import parse_json_column
from coursemill.functions.values import bind, word_bigrams, words
from coursemill.operators.joins import skew_join, union_all
from coursemill.operators.recommending import mine_association_rules, recommend_items
from coursemill.operators.text_models import classify, build_word_sets
from coursemill.plans.curriculum.prerequisites import item_ids
from coursemill.runtime import materialize, resolve_output_folder
from coursemill.sources.store import Table
from coursemill.sources.tables import read_table

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
MAX_SUGGESTIONS = 5
# Weights by feature type: the discipline's text mentions the item's name, or the discipline
# shares a prerequisite or a title word with the disciplines that teach the item.
NAME_WEIGHT = 4
PREREQUISITE_WEIGHT = 4
TITLE_WEIGHT = 1


def _assign_train_test_split(
    id_col: str, is_labelled: Column, unlabelled_split: str
) -> Column:
    is_holdout = F.col(id_col) % HOLDOUT_MODULUS == 0
    return (
        F.when(~is_labelled, unlabelled_split)
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _report_holdout_metric(
    test_results: DataFrame, metric_name: str, folder: str
) -> None:
    """Write and log the fraction of holdout rows predicted correctly (``right`` is true)."""
    metrics = test_results.selectExpr(
        "count(*) AS test_rows", f"avg(int(right)) AS {metric_name}"
    )
    metrics_table = Table(test_results.sparkSession, f"{folder}/evaluation").replace(
        metrics
    )
    logger.info("Held-out result: %s", metrics_table.read().first().asDict())


def learn_missing_units(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the unit of every work program from its title and description."""
    units = read_table(spark, data_dir, "org_units").selectExpr(
        "id AS unit_id", "id AS known_unit"
    )
    disciplines = skew_join(
        read_table(spark, data_dir, "disciplines"), units, ["unit_id"], "left"
    )
    text = F.concat_ws(" ", "wp_title", "wp_description")
    programs = build_word_sets(
        disciplines, "wp_id", text, F.min("known_unit").alias("unit_id")
    )
    programs = programs.withColumn(
        "split", _assign_train_test_split("wp_id", F.isnotnull("unit_id"), "unlabelled")
    )
    predictions = classify(
        materialize(programs), F.expr("split = 'train'"), "unit_id", "predicted_unit_id"
    ).select("wp_id", "split", "unit_id", "predicted_unit_id")
    test_results = predictions.filter("split = 'test'").selectExpr(
        "unit_id <=> predicted_unit_id AS right"
    )
    _report_holdout_metric(
        test_results, "accuracy", resolve_output_folder(spark, "unit-model", folder)
    )
    return predictions


def _prefix_with_tag(tag: str, values: Column) -> Column:
    return F.transform(
        values, lambda value: F.concat(F.lit(f"{tag}:"), value.cast("string"))
    )


def _extract_ngrams(text_col: str) -> Column:
    """Return the distinct unigrams and bigrams of a text column."""
    return bind(
        words(F.col(text_col)),
        lambda tokens: F.array_union(tokens, word_bigrams(tokens)),
    )


def _build_outcome_features(train_df: DataFrame) -> DataFrame:
    """Build weighted features from each item's name and its disciplines' prerequisites and titles."""
    item_names = train_df.select(
        F.inline(parse_json_column("outcomes").records("id bigint, name string"))
    )
    name_ngrams = bind(
        words(F.col("name")),
        lambda tokens: F.when(F.size(tokens) > 1, word_bigrams(tokens)).otherwise(
            tokens
        ),
    )
    taught_items = train_df.withColumn("item", F.explode("taught"))
    feature_sources = (
        (
            item_names.filter("id IS NOT NULL").toDF("item", "name").distinct(),
            name_ngrams,
            NAME_WEIGHT,
        ),
        (taught_items, F.col("needs"), PREREQUISITE_WEIGHT),
        (taught_items, F.col("title_words"), TITLE_WEIGHT),
    )
    return union_all(
        df.select(
            F.explode(features).alias("cue"), "item", F.lit(weight).alias("weight")
        )
        for df, features, weight in feature_sources
    )


def _build_query_features(query_df: DataFrame, disciplines: DataFrame) -> DataFrame:
    """Build features from the prerequisites, title and descriptions of each discipline to score."""
    descriptions = disciplines.withColumnRenamed("wp_id", "id")
    descriptions = skew_join(descriptions, query_df.select("id"), ["id"], "left_semi")
    markup_features = F.flatten(
        F.array_compact(F.array("needs", "title_words", _extract_ngrams("title")))
    )
    return (
        query_df.select("id", F.explode(markup_features).alias("cue"))
        .union(descriptions.select("id", F.explode(_extract_ngrams("wp_description"))))
        .distinct()
    )


def learn_outcome_suggestions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recommend the top five outcomes, ranked best first, for each discipline without outcomes."""
    markup = read_table(spark, data_dir, "wp_markup").select(
        "id",
        "title",
        "outcomes",
        item_ids("outcomes").alias("taught"),
        _prefix_with_tag("needs", item_ids("prerequisites")).alias("needs"),
        _prefix_with_tag("title", F.array_distinct(words(F.col("title")))).alias(
            "title_words"
        ),
    )
    markup = materialize(
        markup.withColumn(
            "split", _assign_train_test_split("id", F.size("taught") > 0, "unmarked")
        )
    )
    train_df = markup.filter("split = 'train'")
    query_df = markup.filter("split <> 'train'")

    features = _build_query_features(
        query_df, read_table(spark, data_dir, "disciplines")
    )
    item_counts = train_df.selectExpr("explode(taught) AS item").groupBy("item").count()
    popular_items = [
        row.item
        for row in item_counts.orderBy(F.desc("count"), "item").take(MAX_SUGGESTIONS)
    ]
    rules = mine_association_rules(_build_outcome_features(train_df))
    suggestions = recommend_items(
        query_df.select("id"), features, rules, popular_items, MAX_SUGGESTIONS
    )
    suggestions = materialize(
        suggestions.join(query_df.select("id", "split", "taught"), "id")
    )

    has_hit = F.expr("bool_or(array_contains(taught, item)) AS right")
    test_results = suggestions.filter("split = 'test'").groupBy("id").agg(has_hit)
    _report_holdout_metric(
        test_results, "hit_rate", resolve_output_folder(spark, "outcome-model", folder)
    )
    return suggestions.selectExpr(
        "id AS wp_id", "rank AS suggestion_rank", "split", "item AS item_id"
    )
