"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor
only recomputes part of one iteration. High-degree nodes (hubs) are handled with aggregates and skew
joins; their neighbours are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import set_fingerprint
from coursemill.operators.joins import null_safe_join, skew_join, union_all
from coursemill.runtime import materialize, union_materialized


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum hop count from each ``source`` to every other reachable ``target``.

    ``edges`` has the columns ``source`` and ``target``, and may contain cycles. A shortest path
    longer than n starts with a shortest path of exactly n, so each iteration doubles the distance
    covered.
    """
    one_hop = edges.filter("source <> target").selectExpr(
        "source", "target", "1 AS distance"
    )
    paths = materialize(one_hop.distinct())
    max_hops = 1
    while not (frontier := paths.filter(f"distance = {max_hops}")).isEmpty():
        prefixes = frontier.selectExpr("source", "target AS via")
        suffixes = paths.selectExpr(
            "source AS via", "target", f"distance + {max_hops} AS distance"
        )
        extended = (
            skew_join(prefixes, suffixes, ["via"])
            .filter("source <> target")
            .drop("via")
        )
        paths = materialize(
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        max_hops *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``, omitting that node's own row.

    ``edges`` has two columns of node ids. Uses the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and a chain of n nodes converges in about log n iterations.
    """
    graph = edges.toDF("a", "b").filter("a <> b")
    graph = materialize(
        graph.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either a single, smaller neighbour or only larger ones."""
    nodes = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
    flags = nodes.groupBy("node").agg(
        F.expr("max(points_down) = 1 AND count(*) > 1 AS unsettled")
    )
    return flags.filter("unsettled").isEmpty()


def earliest_stages(tasks: DataFrame) -> DataFrame:
    """Compute the earliest 1-based ``stage`` at which each task can start; null if it never can.

    ``tasks`` has the columns ``id``, ``needs`` and ``gives``; the last two are arrays of distinct
    input and output items. A task starts one stage after all of its inputs have been produced.
    Inputs that no task produces are ignored, and counted in ``unmet``.

    Tasks are joined only through items, never pairwise, and their inputs are materialized once.
    Each iteration checks the tasks that depend on the previous iteration's outputs, and writes only
    their ids and the newly produced items.
    """
    tasks = materialize(tasks)
    outputs = tasks.selectExpr("id", "explode(gives) AS item", "false AS awaited")
    producible_items = outputs.selectExpr("item", "true AS awaited").distinct()
    inputs = tasks.selectExpr("id", "explode_outer(needs) AS item")
    inputs = materialize(skew_join(inputs, producible_items, ["item"], "left"))
    deps = inputs.filter("awaited")
    edges = deps.unionByName(outputs)

    stages = [materialize(_get_ready_task_outputs(edges, stage=1))]
    while not stages[-1].isEmpty():
        candidate_ids = materialize(
            skew_join(deps, stages[-1], ["item"], "left_semi").select("id")
        )
        candidate_edges = null_safe_join(edges, candidate_ids, ["id"], "left_semi")
        pending = skew_join(
            candidate_edges, union_materialized(stages), ["item"], "left_anti"
        )
        stages.append(
            materialize(_get_ready_task_outputs(pending, stage=len(stages) + 1))
        )

    return (
        skew_join(inputs, union_materialized(stages), ["item"], "left")
        .groupBy("id")
        .agg(
            F.expr(
                "if(count(stage) = count(awaited), nvl(max(stage), 0) + 1, NULL) AS stage"
            ),
            F.expr("count(item) - count(awaited) AS unmet"),
        )
    )


def _get_ready_task_outputs(pending_edges: DataFrame, stage: int) -> DataFrame:
    """Return the outputs of unblocked tasks, given the edges to items not yet produced."""
    ready_tasks = (
        pending_edges.groupBy("id")
        .agg(F.expr("bool_or(awaited) AS waits"), F.expr("collect_list(item) AS items"))
        .filter("NOT waits")
    )
    return ready_tasks.selectExpr(
        "explode(items) AS item", f"{stage} AS stage"
    ).distinct()


def count_two_hop_targets(
    hop1: DataFrame, hop2: DataFrame, hub_threshold: int = 100
) -> DataFrame:
    """Count the distinct ``targets`` two hops from each ``source``, omitting sources with none.

    ``hop1`` holds distinct ``(source, via)`` pairs and ``hop2`` distinct ``(via, target)`` pairs,
    without nulls. A direct join pairs all sources of a ``via`` node with all its targets, which is
    quadratic for hubs (nodes with more than ``hub_threshold`` sources). To avoid this, hub targets
    are counted once per distinct set of hubs, and each source adds only its remaining targets.
    """
    hubs = (
        hop1.groupBy("via").count().filter(F.col("count") > hub_threshold).select("via")
    )
    if hubs.isEmpty():
        paths = skew_join(hop1, hop2, ["via"])
        return paths.groupBy("source").agg(F.count_distinct("target").alias("targets"))

    hubs = materialize(hubs)
    to_hubs = skew_join(hop1, hubs, ["via"], "left_semi")
    hub_sets = materialize(
        to_hubs.groupBy("source").agg(set_fingerprint("via").alias("hub_set"))
    )
    members = (
        skew_join(to_hubs, hub_sets, ["source"]).select("hub_set", "via").distinct()
    )
    via_hub = materialize(
        skew_join(members, hop2, ["via"]).select("hub_set", "target").distinct()
    )
    non_hub = skew_join(skew_join(hop1, hubs, ["via"], "left_anti"), hop2, ["via"])
    non_hub = skew_join(
        non_hub.select("source", "target").distinct(), hub_sets, ["source"], "left"
    )
    counts = [
        skew_join(non_hub, via_hub, ["hub_set", "target"], "left_anti").withColumn(
            "count", F.lit(1)
        ),
        skew_join(hub_sets, via_hub.groupBy("hub_set").count(), ["hub_set"]),
    ]
    return union_all(counts).groupBy("source").agg(F.sum("count").alias("targets"))
