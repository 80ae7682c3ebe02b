"""Mix sources to target weights by entropy balancing, using only native Spark expressions.

Among all per-document sampling rates ``r`` up to ``max_copies`` that meet each source's target word
count, the mixture uses those closest to 1 by minimizing ``sum(r log r - r)`` (Hainmueller, 2012).
The solution is ``min(max_copies, exp(tilt * size))``, with one dual variable, the tilt, per source.
Newton's method solves for the tilts, with one aggregation over the size histogram per step. Rates
are then rounded up or down to copy counts, so each source is within half a document of its target.

Per-source tables stay distributed, and skewed sources are pre-aggregated or split into blocks
before any shuffle. Sampling is deterministic because the draws are hashes of ``doc_id``.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import array_literal
from coursemill.llm.tables import store
from coursemill.operators.joins import skew_join
from coursemill.operators.numbering import add_row_numbers, add_exclusive_prefix_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
Weights = Sequence[float] | Mapping[str | None, float]

_TOLERANCE, _MAX_NEWTON_STEPS = 1e-6, 200
# At this granularity, each priority block is expected to hold at most 0.1% of a source.
_BLOCKS_PER_UNIT = 256


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Compute the number of copies of each ``doc_id, source, text`` row in the mixture.

    ``budget`` times the total word count is allocated to sources by weight. Each source is capped
    at ``max_copies`` times its own word count, and the excess is redistributed. ``weights`` is
    either a mapping from source to weight (default 0) or a sequence assigned round-robin to the
    sources in code point order, nulls last.

    Returns ``doc_id, source, size, source_size, target, rate, copies``, where ``size`` is the word
    count of the full text. A null or empty text has size 0 and gets one copy. A null source is its
    own group. Rows with null or duplicate ids are counted normally. Empty input produces empty
    output.
    """
    sized_docs = store(docs.select("doc_id", *_build_sampling_columns(seed)))
    return _with_copy_counts(
        sized_docs,
        _compute_sampling_params(sized_docs, weights, budget, max_copies),
        max_copies,
    ).select(
        "doc_id", "origin.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Resample rows to the copy counts from :func:`plan_mixture`, preserving all columns."""
    sampling_params = _compute_sampling_params(
        store(docs.select(*_build_sampling_columns(seed))), weights, budget, max_copies
    )
    sized_docs = docs.select(
        F.struct("*").alias("document"), *_build_sampling_columns(seed)
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return (
        _with_copy_counts(sized_docs, sampling_params, max_copies)
        .select("document", copies)
        .select("document.*")
    )


def _build_sampling_columns(seed: int) -> list[Column]:
    """Build ``origin`` (a null-safe join key for the source), ``size`` and a ``draw`` in (0, 1)."""
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    return [
        F.struct("source").alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        ((F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52).alias("draw"),
    ]


def _compute_sampling_params(
    sized_docs: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count and the ``tilt`` and ``cutoff`` that meet it."""
    histogram = store(
        sized_docs.groupBy("origin", "size").agg(F.sum("size").alias("words"))
    )
    sources = histogram.groupBy("origin").agg(F.sum("words").alias("source_size"))
    targets = _allocate_targets(
        store(_with_weights(sources, weights)), budget, max_copies
    )
    tilts = _solve_tilts(histogram, targets, max_copies)
    return store(
        tilts.join(_compute_cutoffs(sized_docs, tilts, max_copies), "origin", "left")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked_sources = add_row_numbers(sources, [source.asc_nulls_last()], "rank")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_sources.withColumn(
        "weight", F.get(array_literal(weights, "array<double>"), weight_index)
    )


def _allocate_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by water-filling, iterating until no more sources hit their cap."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < weight * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        words_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        n_capped, next_level = sources.agg(
            F.count_if(is_capped), words_per_weight
        ).first()
        if n_capped == prev_n_capped or next_level is None:
            target = F.least(cap, weight * level)
            return sources.select("origin", "source_size", target.alias("target"))
        level = max(level, next_level)
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(1.0)


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual with Newton's method, using bisection when a step leaves the bracket."""
    at_cap_sql = f"target >= {max_copies} * source_size"
    state = store(
        targets.selectExpr(
            "*",
            f"CASE WHEN {at_cap_sql} THEN double('inf') WHEN target = 0 THEN double('-inf')"
            " ELSE 0 END AS tilt",
            f"ln(try_divide(target, source_size * {max_copies})) AS low",
            f"double({math.log(max_copies)}) AS high",
            f"{at_cap_sql} OR target = 0 AS solved",
        )
    )
    for _ in range(_MAX_NEWTON_STEPS):
        if (unsolved := state.filter("NOT solved")).isEmpty():
            return state.drop("low", "high", "solved")
        updated_state = _newton_step(histogram, unsolved, max_copies)
        state = store(state.filter("solved").unionByName(updated_state))
    raise RuntimeError("The tilts of the mixture did not converge.")


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    expected_words = F.col("words") * _sampling_rate(max_copies)
    is_uncapped = F.col("tilt") * F.col("size") <= math.log(max_copies)
    derivatives = (
        skew_join(histogram, state, ["origin"])
        .groupBy(*state.columns)
        .agg(
            (F.sum(expected_words) - F.col("target")).alias("gradient"),
            F.sum(F.when(is_uncapped, expected_words * F.col("size"))).alias(
                "curvature"
            ),
        )
    )
    bracketed = derivatives.withColumns(
        {
            "low": F.expr("if(gradient < 0, tilt, low)"),
            "high": F.expr("if(gradient > 0, tilt, high)"),
            "solved": F.expr(f"abs(gradient) <= {_TOLERANCE} * target"),
            "newton": F.expr("tilt - try_divide(gradient, curvature)"),
        }
    )
    next_tilt_sql = (
        "if(solved, tilt, if(newton > low AND newton < high, newton, (low + high) / 2))"
    )
    return bracketed.withColumn("tilt", F.expr(next_tilt_sql)).select(*state.columns)


def _with_rates(sized_docs: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling ``rate``, its ``fraction`` and a round-up ``priority`` (lowest first).

    Uses Pareto sampling (Rosén, 1997): the priority is negative with probability equal to the
    fractional part, so a cutoff near zero keeps each document's expected copy count at its rate.
    """
    priority_sql = "ln(draw / (1 - draw)) - ln(fraction / (1 - fraction))"
    return (
        skew_join(sized_docs, tilts, ["origin"])
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn("fraction", F.expr("rate - floor(rate)"))
        .withColumn("priority", F.expr(priority_sql))
    )


def _compute_cutoffs(
    sized_docs: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Find each source's priority cutoff so that rounding up best matches its fractional words."""
    fractional_docs = _with_rates(sized_docs, tilts, max_copies).filter("fraction > 0")
    priority_totals = fractional_docs.groupBy("origin", "priority").agg(
        F.expr("sum(size) AS words"), F.expr("sum(size * fraction) AS owed")
    )
    priority_totals = store(
        priority_totals.withColumn(
            "block", F.floor(F.col("priority") * _BLOCKS_PER_UNIT)
        )
    )
    residuals = priority_totals.groupBy("origin").agg(F.sum("owed").alias("owed"))
    running_totals = add_exclusive_prefix_sum(
        priority_totals.drop("owed"), "origin", "block", "priority", "words", "ahead"
    )
    rounded_up = skew_join(running_totals, residuals, ["origin"]).filter(
        "ahead + words / 2 <= round(owed, 3)"
    )
    return rounded_up.groupBy("origin").agg(F.max("priority").alias("cutoff"))


def _with_copy_counts(
    sized_docs: DataFrame, sampling_params: DataFrame, max_copies: int
) -> DataFrame:
    copies = F.expr("floor(rate) + if(fraction > 0 AND priority <= cutoff, 1, 0)")
    return _with_rates(sized_docs, sampling_params, max_copies).withColumn(
        "copies", copies
    )
