"""Traverse recursive JSON structures.

Each tree is contained in one document, so it is flattened within its row, avoiding shuffles and a
separate job per level.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.deep_json import refolded
from coursemill.functions.loose_json import Json

# Traversal uses three nested loops of this many iterations each, so once it is complete a single
# check skips an entire inner loop. Nodes are reparsed after each innermost loop, well before the
# traversal reaches a hex-encoded subtree (see deep_json).
LEVELS_PER_PASS = 32
NODES_TYPE = "array<struct<depth: int, node: variant>>"

Step = Callable[[Column], Column]


def flatten_tree(roots: Column, children_key: str) -> Column:
    """Flatten a forest into an array of ``struct<depth, node>``, breadth-first in document order.

    ``roots`` is an array of VARIANTs at depth 0. ``children_key`` names each node's child array.
    """

    def visit_level(state: Column) -> Column:
        nodes, depth = state["level"], state["depth"]
        visited = F.transform(
            nodes, lambda node: F.struct(depth.alias("depth"), node.alias("node"))
        )
        children = F.transform(nodes, lambda node: Json(node)[children_key].elements())
        return F.struct(
            F.concat(state["seen"], visited).alias("seen"),
            F.flatten(F.array_compact(children)).alias("level"),
            (depth + 1).alias("depth"),
        )

    def reparse(state: Column) -> Column:
        return state.withField("level", F.transform(state["level"], refolded))

    def run_pass(state: Column) -> Column:
        return _iterate_levels(state, visit_level, reparse)

    def finish(state: Column) -> Column:
        depth_error = F.raise_error(
            f"A tree is more than {LEVELS_PER_PASS**3} levels deep."
        )
        return F.when(F.size(state["level"]) > 0, depth_error).otherwise(state["seen"])

    initial = F.struct(F.array(), roots, F.lit(0))
    initial = initial.cast(
        f"struct<seen: {NODES_TYPE}, level: array<variant>, depth: int>"
    )
    return _iterate_levels(
        initial, lambda state: _iterate_levels(state, run_pass), finish
    )


def _iterate_levels(initial: Column, step: Step, finish: Step | None = None) -> Column:
    return F.aggregate(
        F.expr(f"sequence(1, {LEVELS_PER_PASS})"),
        initial,
        lambda state, _: F.when(F.size(state["level"]) > 0, step(state)).otherwise(
            state
        ),
        finish,
    )
