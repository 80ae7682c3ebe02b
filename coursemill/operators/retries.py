"""Match failed requests to their successful retries."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import skew_join

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
SLOT_WIDTHS = (HOUR, MINUTE, SECOND, SECOND // 100, SECOND // 10_000)
# Maximum successes per time slot before the search switches to narrower slots.
CROWDED = 200


def _floor_to_slot(time_col: str, width: int) -> str:
    return f"{time_col} - pmod({time_col}, {width})"


def find_first_successful_retries(
    failures_df: DataFrame, successes_df: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Match each failure to the earliest success with a higher id in the following hour.

    Both inputs contain ``request_keys``, ``fetch_id`` and the timestamp ``micros``. The result has
    the failure's ``fetch_id``, ``repaired_by`` and ``wait_seconds``, and omits unmatched failures.

    Ids may not increase with time, so a plain as-of join is not enough. Each failure is joined to
    the successes in two time slots: its own hour and the next. Slots are first narrowed while any
    has more than ``CROWDED`` successes, which avoids a quadratic join on hot request keys.
    """
    hour_slots = f"explode(array({_floor_to_slot('micros', HOUR)}, {_floor_to_slot('micros', HOUR)} + {HOUR})) AS slot"
    probe_df = failures_df.selectExpr(*request_keys, "fetch_id", "micros", hour_slots)
    width = HOUR
    for coarse_width, fine_width in pairwise(SLOT_WIDTHS):
        slot_counts_df = successes_df.groupBy(
            *request_keys, F.expr(_floor_to_slot("micros", coarse_width))
        ).count()
        if slot_counts_df.filter(f"count > {CROWDED}").isEmpty():
            break
        probe_df = _narrow_slots(
            probe_df, successes_df, request_keys, coarse_width, fine_width
        )
        width = fine_width
    retries_df = successes_df.selectExpr(
        *request_keys,
        f"{_floor_to_slot('micros', width)} AS slot",
        "struct(micros, fetch_id) AS repair",
    )
    return (
        skew_join(probe_df, retries_df, [*request_keys, "slot"])
        .filter(
            f"repair.fetch_id > fetch_id AND repair.micros - micros BETWEEN 0 AND {HOUR}"
        )
        .groupBy("fetch_id")
        .agg(
            F.expr("min(repair).fetch_id AS repaired_by"),
            F.expr(f"min(repair.micros - micros) div {SECOND} AS wait_seconds"),
        )
    )


def _narrow_slots(
    probe_df: DataFrame,
    successes_df: DataFrame,
    request_keys: Sequence[str],
    coarse_width: int,
    fine_width: int,
) -> DataFrame:
    """Replace each failure's coarse slots with at most two fine slots containing a higher id.

    These are its own slot, whose successes may all precede it, and the first later qualifying slot.
    """
    fine_slots_df = successes_df.groupBy(
        *request_keys,
        F.expr(f"{_floor_to_slot('micros', coarse_width)} AS slot"),
        F.expr(f"{_floor_to_slot('micros', fine_width)} AS part"),
    ).agg(F.max("fetch_id").alias("highest_id"))
    return (
        skew_join(probe_df, fine_slots_df, [*request_keys, "slot"])
        .filter(
            f"highest_id > fetch_id AND part > micros - {fine_width} AND part <= micros + {HOUR}"
        )
        .groupBy(
            *request_keys, "fetch_id", "micros", F.expr("part > micros AS is_later")
        )
        .agg(F.min("part").alias("slot"))
    )
