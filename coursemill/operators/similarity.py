"""Set similarity join that avoids comparing all pairs."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import set_fingerprint
from coursemill.operators.dedupe import with_group_aggregates
from coursemill.operators.joins import fan_out_join, skew_join
from coursemill.operators.numbering import add_group_row_numbers
from coursemill.runtime import materialize


def find_similar_sets(memberships_df: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of sets with Jaccard similarity >= ``threshold``, with no false negatives.

    ``memberships_df`` has two columns: a set id and one of its elements. The result has ``id_a``
    and ``id_b`` (``id_a < id_b``), the number of ``shared`` elements and the ``similarity``.

    Identical sets are deduplicated first. Candidates come from prefix filtering (Chaudhuri et
    al. 2006, Xiao et al. 2008): with elements sorted by ascending frequency, similar sets must
    have overlapping prefixes. The most frequent elements sort last, so they generate no
    candidates. No set is ever collected into a single row.
    """
    members_df = materialize(memberships_df.toDF("id", "element").dropna().distinct())
    sets_df = members_df.groupBy("id").agg(
        F.count("*").alias("size"), set_fingerprint("element").alias("print")
    )
    sets_df = materialize(
        with_group_aggregates(sets_df, ["size", "print"], F.min("id").alias("leader"))
    )
    unique_sets_df = sets_df.filter("id = leader").select("id", "size")
    ranked_df = materialize(
        _rank_elements_by_frequency(skew_join(members_df, unique_sets_df, ["id"]))
    )

    exact_threshold = Fraction(str(threshold))
    similar_df = _count_shared_elements(
        _generate_candidate_pairs(ranked_df, exact_threshold), ranked_df
    ).filter(
        f"shared * {exact_threshold.denominator} >= (sizes - shared) * {exact_threshold.numerator}"
    )
    pairs_df = similar_df.selectExpr(
        "a", "b", "shared", "shared / (sizes - shared) AS similarity"
    ).union(unique_sets_df.selectExpr("id", "id", "size", "1D"))
    for side in ("a", "b"):
        pairs_df = skew_join(
            pairs_df,
            sets_df.selectExpr(f"leader AS {side}", f"id AS id_{side}"),
            [side],
        )
    return pairs_df.filter("a <> b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "shared",
        "similarity",
    )


def _rank_elements_by_frequency(members_df: DataFrame) -> DataFrame:
    """Add ``remaining``: the set's suffix length from this element, in ascending frequency order."""
    frequency_df = with_group_aggregates(
        members_df, ["element"], F.count("*").alias("frequency")
    )
    numbered_df = add_group_row_numbers(
        frequency_df, "id", "element", block="frequency, pmod(hash(element), 64)"
    )
    return numbered_df.selectExpr(
        "id", "size", "element", "size - _position + 1 AS remaining"
    )


def _generate_candidate_pairs(ranked_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that pass the prefix and positional filters, with ``a`` as the smaller set."""
    num = threshold.numerator
    denom = threshold.denominator
    larger_df = ranked_df.filter(f"remaining * {denom} >= size * {num}")
    smaller_df = ranked_df.filter(f"remaining * {denom + num} >= size * {2 * num}")
    joined_df = fan_out_join(
        smaller_df.toDF("a", "size_a", "element", "remaining_a"),
        larger_df.toDF("b", "size_b", "element", "remaining_b"),
        "element",
    )
    return (
        joined_df.filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            f"least(remaining_a, remaining_b) * {denom + num} >= (size_a + size_b) * {num}"
        )
        .selectExpr("a", "b", "size_a + size_b AS sizes")
        .distinct()
    )


def _count_shared_elements(
    candidates_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    a_elements_df = skew_join(
        candidates_df, members_df.selectExpr("id AS a", "element"), ["a"]
    )
    b_elements_df = members_df.selectExpr("id AS b", "element")
    intersection_df = skew_join(
        a_elements_df, b_elements_df, ["b", "element"], "left_semi"
    )
    return intersection_df.groupBy("a", "b", "sizes").agg(F.count("*").alias("shared"))
