"""Item recommendations based on association rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.values import array_literal
from coursemill.operators.dedupe import with_group_aggregates
from coursemill.operators.joins import skew_join

MIN_CONFIDENCE = 0.02
# Votes are scaled to integers so their sums do not depend on row order.
VOTE_SCALE = 1_000_000


def mine_association_rules(observations_df: DataFrame) -> DataFrame:
    """Mine ``cue`` -> ``item`` rules, scored by ``vote``, from ``cue, item, weight`` rows.

    Confidence is the item's share of the observations for the antecedent (``cue``). An antecedent
    spread thinly over many items is uninformative and yields no rules. The confidence threshold
    limits each antecedent to at most 1 / MIN_CONFIDENCE rules.
    """
    counts_df = observations_df.groupBy("cue", "item", "weight").count()
    with_totals_df = with_group_aggregates(
        counts_df, ["cue"], F.sum("count").alias("total")
    )
    return with_totals_df.filter(f"count / total >= {MIN_CONFIDENCE}").selectExpr(
        "cue", "item", f"bigint({VOTE_SCALE} * weight * count / total) AS vote"
    )


def recommend_items(
    subjects_df: DataFrame,
    cues_df: DataFrame,
    rules_df: DataFrame,
    fallback: list[int],
    top_k: int,
) -> DataFrame:
    """Return the ``top_k`` items and their ``rank`` for each subject ``id``, based on its cues.

    Items from ``fallback``, ordered best first, pad the result when the rules yield too few.
    """
    votes_df = skew_join(cues_df, rules_df, ["cue"]).drop("cue")
    defaults = F.posexplode(array_literal(fallback, "array<bigint>")).alias(
        "place", "item"
    )
    fallback_df = subjects_df.select("id", defaults).selectExpr(
        "id", "item", "bigint(-place) AS vote"
    )
    scores_df = (
        votes_df.unionByName(fallback_df)
        .groupBy("id", "item")
        .agg(F.sum("vote").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "item")
    )
    return scores_df.select("id", "item", rank.alias("rank")).filter(
        F.col("rank") <= top_k
    )
