"""Row numbering and ranking without sorting an entire table or hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.values import array_literal
from coursemill.operators.joins import skew_join
from coursemill.runtime import materialize


def add_group_row_numbers(
    df: DataFrame,
    key: str,
    order_by: str,
    block: str | None = None,
    mark: str = "false",
) -> DataFrame:
    """Number rows within each non-null key. ``order_by``, ``block`` and ``mark`` are SQL strings.

    Adds ``_position`` (1-based), the key's ``_group_size``, and ``_marked``, which indicates
    whether any row in the group satisfies the ``mark`` predicate.

    ``block`` is a coarser sort key consistent with ``order_by``. Each block is numbered
    independently and offset by the sizes of the preceding blocks, which spreads a hot key across
    many tasks. Omit it only when the number of rows per key is bounded.
    """
    if block is None:
        return df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS _position",
            f"count(*) OVER (PARTITION BY {key}) AS _group_size",
            f"bool_or({mark}) OVER (PARTITION BY {key}) AS _marked",
        )

    with_block_df = df.selectExpr(
        "*", f"struct({block}) AS _block", f"{mark} AS _own_mark"
    )
    block_sizes_df = with_block_df.groupBy(key, "_block").agg(
        F.expr("count(*) AS size"), F.expr("bool_or(_own_mark) AS marked")
    )
    offsets_df = block_sizes_df.selectExpr(
        key,
        "_block",
        f"sum(size) OVER (PARTITION BY {key} ORDER BY _block) - size AS _before",
        f"sum(size) OVER (PARTITION BY {key}) AS _group_size",
        f"bool_or(marked) OVER (PARTITION BY {key}) AS _any_mark",
    )
    rank_in_block = F.expr(
        f"row_number() OVER (PARTITION BY {key}, _block ORDER BY {order_by})"
    )
    # Both join sides read ``_own_mark`` so Spark can reuse an upstream shuffle that produced it.
    return (
        with_block_df.withColumn("_rank", rank_in_block)
        .join(offsets_df, [key, "_block"])
        .selectExpr(
            "*", "_before + _rank AS _position", "_own_mark OR _any_mark AS _marked"
        )
        .drop("_block", "_own_mark", "_any_mark", "_before", "_rank")
    )


def add_exclusive_prefix_sum(
    df: DataFrame, key: str, block: str, order_by: str, weight: str, output_col: str
) -> DataFrame:
    """Add the sum of the SQL expression ``weight`` over each key's preceding rows.

    Rows are ordered by ``block``, then ``order_by``. Each block is summed independently and offset
    by the totals of the preceding blocks.
    """
    block_totals_df = df.groupBy(key, block).agg(F.expr(f"sum({weight}) AS total"))
    offsets_df = block_totals_df.selectExpr(
        key,
        block,
        f"sum(total) OVER (PARTITION BY {key} ORDER BY {block}) - total AS _offset",
    )
    sum_sql = f"sum({weight}) OVER (PARTITION BY {key}, {block} ORDER BY {order_by}) - ({weight})"
    summed_df = df.withColumn(output_col, F.expr(sum_sql)).join(
        offsets_df, [key, block]
    )
    return summed_df.withColumn(output_col, F.expr(f"_offset + {output_col}")).drop(
        "_offset"
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[str | Column], weight: Column, output_col: str
) -> DataFrame:
    """Add a global running total of ``weight``. ``order_by`` must have no ties.

    The data is range-partitioned and materialized so that recomputation after an executor loss
    cannot change the partition boundaries. Only one subtotal per partition reaches the driver.
    """
    ranged_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = materialize(ranged_df)
    subtotals = dict(ranged_df.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_subtotals = (
        subtotals.get(index, 0) for index in range(max(subtotals, default=0))
    )
    offsets = array_literal(accumulate(ordered_subtotals, initial=0), "array<bigint>")
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_total = F.get(offsets, "_range") + F.sum(weight).over(partition_window)
    return ranged_df.withColumn(output_col, running_total).drop("_range")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order_by`` must have no ties."""
    return add_running_total(df, order_by, F.lit(1), output_col)


def add_group_row_numbers_by_range(
    df: DataFrame, key: str, order_by: Sequence[Column], mark: str
) -> DataFrame:
    """Like :func:`add_group_row_numbers`, for an ordering with no ties and no natural blocks."""
    numbered_df = add_row_numbers(df, [key, *order_by], "_position")
    totals_df = numbered_df.groupBy(key).agg(
        F.expr("min(_position) - 1 AS _before"),
        F.expr("count(*) AS _group_size"),
        F.expr(f"bool_or({mark}) AS _marked"),
    )
    # Force a sort-merge join: Spark estimates the size of the totals from the compressed range
    # partitions and would otherwise broadcast millions of keys.
    joined_df = skew_join(numbered_df, totals_df.hint("merge"), [key])
    return joined_df.withColumn("_position", F.expr("_position - _before")).drop(
        "_before"
    )


def rank_descending(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a higher non-null score. Ties share a rank."""
    counts_df = df.groupBy(score_col).agg(F.count("*").alias("_tied"))
    cumulative_df = add_running_total(
        counts_df, [F.desc(score_col)], F.col("_tied"), "_reached"
    )
    ranks_df = cumulative_df.select(
        score_col, F.expr("_reached - _tied + 1").alias(output_col)
    )
    return skew_join(df, ranks_df, [score_col]).select(*df.columns, output_col)
