"""Extract and deduplicate plan documents from the crawler log.

A valid document is a response body with HTTP status 200, valid JSON and an id. For each crawl and
plan, the document with the highest ``fetch_id`` is kept.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.loose_json import Json
from coursemill.functions.trees import flatten_tree
from coursemill.operators.dedupe import first_per_key
from coursemill.operators.rejects import (
    REJECT_REASON_COLUMN,
    accepted,
    reject_missing_key,
)
from coursemill.plans.documents.layout import BLOCKS, MODULES, SLOTS, WORK_PROGRAMS
from coursemill.runtime import materialize
from coursemill.sources.answers import parse_attempts

DocumentParser = Callable[[Json], Column]


def parse_documents_with_rejects(log: DataFrame, parser: DocumentParser) -> DataFrame:
    """Return the :func:`documents` rows plus each HTTP 200 ``body`` with invalid JSON or no id."""
    parsed = parse_attempts(log.filter("http_status = 200"))
    plan = Json.parsed(F.col("json"))
    with_plan_id = parsed.withColumn("plan_id", plan["id"].read("bigint"))
    candidates = reject_missing_key(with_plan_id, "plan_id").select(
        "crawl_date",
        "plan_id",
        "portal_id",
        "fetch_id",
        REJECT_REASON_COLUMN,
        F.expr("nvl2(plan_id, NULL, body) AS body"),
        parser(plan).alias("content"),
    )
    reject_key = "nvl2(plan_id, NULL, fetch_id)"
    return first_per_key(
        candidates, ["plan_id", "crawl_date", reject_key], "fetch_id DESC"
    )


def documents(log: DataFrame, parser: DocumentParser) -> DataFrame:
    """Return one row per ``crawl_date`` and ``plan_id``, with ``content`` extracted by ``parser``.

    ``parser`` is applied to the parsed document before the shuffle to avoid shuffling full bodies.
    """
    return accepted(parse_documents_with_rejects(log, parser)).drop("body")


def get_raw_documents(log: DataFrame) -> DataFrame:
    """Return the :func:`documents` rows with the raw response body as ``content``."""
    return documents(log, lambda _: F.col("body"))


def select_document_bodies(log: DataFrame) -> DataFrame:
    """Return ``crawl_date`` and ``body`` for each :func:`documents` row of a file-backed log.

    Deduplication runs on keys only. The few discarded rows are then removed with an anti join.
    """
    responses = log.filter("http_status = 200")
    responses = responses.withColumn(
        "origin", F.expr("struct(_metadata.file_path, _metadata.row_index)")
    )
    latest_keys = documents(responses, lambda _: F.col("origin")).selectExpr(
        "content AS origin"
    )
    discarded_keys = materialize(
        responses.select("origin").join(latest_keys, "origin", "left_anti")
    )
    return responses.join(discarded_keys, "origin", "left_anti").select(
        "crawl_date", "body"
    )


def modules(plan: Json) -> Column:
    """Flatten a plan's modules to ``struct<depth, node>``. Top-level modules have depth 0."""
    by_block = plan[BLOCKS.member].records(f"{MODULES.member} array<variant>")[
        MODULES.member
    ]
    return flatten_tree(F.flatten(F.array_compact(by_block)), MODULES.nested_in)


def extract_slots_by_module(plan: Json, slot_schema: str) -> Column:
    """Return modules at all depths as ``struct<depth, slots>``, parsed with ``slot_schema``."""

    def extract_slots(module: Column) -> Column:
        slots = Json(module["node"])[SLOTS.member].records(slot_schema)
        return F.struct(module["depth"].alias("depth"), slots.alias("slots"))

    return F.transform(modules(plan), extract_slots)


def placements(plan: Json) -> Column:
    """Return the work programs in a plan's slots as ``struct<wp_id, depth>``, skipping null ids."""

    def extract_placements(module: Column) -> Column:
        programs = F.flatten(F.array_compact(module["slots"][WORK_PROGRAMS.member]))
        return F.transform(
            F.array_compact(programs["id"]),
            lambda wp_id: F.struct(
                wp_id.alias("wp_id"), module["depth"].alias("depth")
            ),
        )

    module_slots = extract_slots_by_module(
        plan, f"{WORK_PROGRAMS.member} array<struct<id bigint>>"
    )
    return F.flatten(F.array_compact(F.transform(module_slots, extract_placements)))


def work_program_ids(plan: Json) -> Column:
    """Return a plan's distinct work program ids as a non-null array."""
    return F.coalesce(F.array_distinct(placements(plan)["wp_id"]), F.array())
