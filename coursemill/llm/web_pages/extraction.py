"""Infer a wrapper for each host from all its pages, and use the wrappers to extract articles.

Pages are pre-aggregated map-side into one expression per distinct shape. Each host's shapes are
aligned within salted buckets (the ``lane`` column) and then across buckets, so no single task
processes all of a skewed host. If a wrapper is too large to join onto every page, its host is
stored as one row per slot instead.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import make_text_udf
from coursemill.llm.tables import store
from coursemill.llm.web_pages.content import find_article_blocks
from coursemill.llm.web_pages.markup import Page
from coursemill.llm.web_pages.wrappers import (
    GROUP,
    Node,
    Slot,
    align,
    build_expression,
    from_json,
)
from coursemill.operators.joins import skew_join, union_all

_WRAPPER_SCHEMA = "host string, shape bigint, n_pages bigint, wrapper string"
_CACHE_SIZE = 1024
# Slot statistics and the functions that aggregate them across pages.
_SLOT_AGGREGATES = {
    "sightings": F.sum,
    "chars": F.sum,
    "link_chars": F.sum,
    "lowest_hash": F.min,
    "highest_hash": F.max,
}
_SLOT_FIELDS = dict.fromkeys(["path", *_SLOT_AGGREGATES], pa.int64())
_SLOTS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SLOT_FIELDS)}>>"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def infer_wrappers(
    pages_df: DataFrame, salt_buckets: int = 32, max_nodes: int = 1000
) -> DataFrame:
    """Infer a JSON ``wrapper`` and count ``n_pages`` for each ``host`` from ``url, html`` rows.

    Shapes are aligned in a fixed order, so the result does not depend on partitioning. A wrapper
    that would exceed ``max_nodes`` is null. Its host then gets an extra row per slot ``path``, with
    aggregated statistics in ``evidence``, so every page contributes in either case.
    """
    host_pages_df = pages_df.select(extract_host("url").alias("host"), "html").dropna()
    shapes_df = host_pages_df.mapInArrow(_reduce_pages, _WRAPPER_SCHEMA)
    for n_buckets in (salt_buckets, 1):
        salted_df = shapes_df.withColumn(
            "lane", F.col("shape") % n_buckets
        ).repartition("host", "lane")
        sorted_df = salted_df.sortWithinPartitions("host", "lane", "shape")
        shapes_df = sorted_df.mapInArrow(
            partial(_align_lanes, max_nodes), _WRAPPER_SCHEMA
        )
    wrappers_df = store(shapes_df.drop("shape"))
    oversized_df = wrappers_df.filter("wrapper IS NULL").select("host")
    fallback_df = (
        host_pages_df.limit(0)
        if oversized_df.isEmpty()
        else skew_join(host_pages_df, oversized_df, ["host"])
    )
    slots_df = fallback_df.select(
        "host", F.inline(make_text_udf(_extract_slots, _SLOTS_TYPE)("html"))
    )
    slot_stats = F.array(
        *(agg_fn(name) for name, agg_fn in _SLOT_AGGREGATES.items())
    ).alias("evidence")
    return union_all([wrappers_df, slots_df.groupBy("host", "path").agg(slot_stats)])


def extract_articles(pages_df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract the main text of each ``page_id, url, html`` row, returning ``page_id, url, text``.

    The text is the article's blocks in page order, joined by two newlines. Character references are
    decoded, and whitespace within a block is collapsed to one space. Long or malformed pages are
    never truncated. Null or empty HTML produces empty text. A page with no URL, or whose host has
    no wrapper, uses its own structure as the wrapper. Rows with a null or duplicate id are
    processed normally. Other columns are ignored. Empty input produces an empty result.
    """
    host_pages_df = pages_df.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    hosts_df = wrappers.filter("path IS NULL").select("host", "wrapper", "n_pages")
    joined_df = skew_join(host_pages_df, hosts_df, ["host"], "left")
    text = make_text_udf(_extract_by_wrappers, "string")(
        "html", "wrapper", "n_pages"
    ).alias("text")
    is_oversized = F.expr("wrapper IS NULL AND n_pages IS NOT NULL")
    articles_df = joined_df.filter(~is_oversized).select("page_id", "url", text)
    if hosts_df.filter(is_oversized).isEmpty():
        return articles_df
    fallback_df = _with_slot_stats(
        joined_df.filter(is_oversized), wrappers.select("host", "path", "evidence")
    )
    text = make_text_udf(_extract_by_paths, "string")("html", "known", "n_pages")
    return articles_df.union(fallback_df.select("page_id", "url", text))


def _with_slot_stats(pages_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Add a ``known`` column with host-level statistics for only the slots each page populates."""
    pages_df = pages_df.withColumn(
        "paths", make_text_udf(_extract_slots, _SLOTS_TYPE)("html")["path"]
    )
    pages_df = pages_df.withColumn("layout", F.xxhash64("paths"))
    layouts_df = pages_df.select("host", "layout", "paths").distinct()
    paths_df = layouts_df.select("host", "layout", F.explode("paths").alias("path"))
    by_layout = skew_join(paths_df, slots_df, ["host", "path"]).groupBy(
        "host", "layout"
    )
    stats_df = by_layout.agg(
        F.collect_list(F.array_prepend("evidence", F.col("path"))).alias("known")
    )
    return skew_join(pages_df.drop("paths"), stats_df, ["host", "layout"], "left")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _make_page_parser() -> Callable[[Page], tuple[Node, int, list[Slot]]]:
    """Create a parser that returns a page's expression, shape hash and populated slots."""

    @lru_cache(_CACHE_SIZE)
    def parse_shape(tokens: tuple[str, ...]) -> tuple[Node, int, list[tuple[int, ...]]]:
        expression = build_expression(tokens)
        slot_blocks = [node.slot.blocks for node in expression.walk() if node.slot]
        return expression, _hash(str(expression)), slot_blocks

    def parse_page(page: Page) -> tuple[Node, int, list[Slot]]:
        expression, shape_hash, slot_blocks = parse_shape(tuple(page.tokens))
        slots = []
        for blocks in slot_blocks:
            texts, link_chars = zip(
                *(page.blocks[block] for block in blocks), strict=True
            )
            hashes = list(map(_hash, texts))
            chars = sum(map(len, texts))
            slots.append(
                Slot(1, chars, sum(link_chars), min(hashes), max(hashes), blocks)
            )
        return expression, shape_hash, slots

    return parse_page


def _reduce_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse_page = _make_page_parser()
    for batch in batches:
        aggregates = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            expression, shape_hash, slots = parse_page(Page(html.as_py()))
            slots, n_pages = [slot._replace(blocks=()) for slot in slots], 1
            if existing := aggregates.get((host, shape_hash)):
                slots, n_pages = (
                    list(map(Slot.merged, existing[1], slots)),
                    existing[2] + 1,
                )
            aggregates[host, shape_hash] = expression, slots, n_pages
        yield pa.RecordBatch.from_pylist(
            [
                _row(host, shape_hash, n_pages, expression.with_slots(iter(slots)))
                for (host, shape_hash), (
                    expression,
                    slots,
                    n_pages,
                ) in aggregates.items()
            ]
        )


def _row(host: str, shape: int, n_pages: int, wrapper: Node | None) -> dict:
    wrapper_json = pa.scalar(wrapper and json.dumps(wrapper), pa.string())
    return {"host": host, "shape": shape, "n_pages": n_pages, "wrapper": wrapper_json}


def _align_lanes(
    max_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one wrapper per host and bucket, null if it or any input exceeds ``max_nodes``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, bucket), bucket_rows in groupby(rows, itemgetter("host", "lane")):
        wrapper, n_pages, within_limit = None, 0, True
        for (_, has_wrapper), shape_rows in groupby(
            bucket_rows, lambda row: (row["shape"], bool(row["wrapper"]))
        ):
            if within_limit := within_limit and has_wrapper:
                parsed_rows = (
                    (from_json(row["wrapper"]), row["n_pages"]) for row in shape_rows
                )
                shape_wrapper, count = reduce(
                    lambda acc, x: (align(acc[0], x[0]), acc[1] + x[1]), parsed_rows
                )
                wrapper = align(wrapper, shape_wrapper) if wrapper else shape_wrapper
                within_limit = sum(1 for _ in wrapper.walk()) <= max_nodes
            else:
                count = sum(row["n_pages"] for row in shape_rows)
            n_pages += count
        yield pa.RecordBatch.from_pylist(
            [_row(host, bucket, n_pages, wrapper if within_limit else None)]
        )


def _hash_slot_paths(expression: Node) -> list[int]:
    """Hash each slot's label path together with its rank among slots that share the path."""
    ranks = Counter()

    def iter_hashes(node: Node, path: str) -> Iterator[int]:
        if node.slot:
            ranks[path] += 1
            yield _hash(f"{path} {ranks[path]}")
        for child in node.children:
            yield from iter_hashes(
                child, path if child.label == GROUP else f"{path} {child.label}"
            )

    return list(iter_hashes(expression, ""))


def _extract_slots(htmls: pa.Array) -> pa.Array:
    parse_page, page_slots = _make_page_parser(), []
    for html in htmls.to_pylist():
        expression, _, slots = parse_page(Page(html or ""))
        keyed_slots = zip(_hash_slot_paths(expression), slots, strict=True)
        page_slots.append(
            [(path, *slot[: len(_SLOT_AGGREGATES)]) for path, slot in keyed_slots]
        )
    return pa.array(page_slots, pa.list_(pa.struct(_SLOT_FIELDS)))


def _extract_by_paths(
    htmls: pa.Array, evidence: pa.Array, page_counts: pa.Array
) -> pa.Array:
    parse_page, texts = _make_page_parser(), []
    for html, slot_stats, n_pages in zip(
        htmls, evidence, page_counts.to_pylist(), strict=True
    ):
        page = Page(html.as_py() or "")
        expression, _, slots = parse_page(page)
        host_slots = {path: Slot(*stats) for path, *stats in slot_stats.as_py() or ()}
        keyed_slots = zip(_hash_slot_paths(expression), slots, strict=True)
        slots = (
            host_slots[path].merged(slot) if path in host_slots else slot
            for path, slot in keyed_slots
        )
        blocks = find_article_blocks(expression.with_slots(slots), n_pages)
        texts.append("\n\n".join(page.blocks[block].text for block in blocks))
    return pa.array(texts, pa.string())


def _extract_by_wrappers(
    htmls: pa.Array, wrappers: pa.Array, page_counts: pa.Array
) -> pa.Array:
    parse_page = _make_page_parser()
    parse_wrapper = lru_cache(_CACHE_SIZE)(from_json)
    texts = []
    columns = (column.to_pylist() for column in (htmls, wrappers, page_counts))
    for html, wrapper, n_pages in zip(*columns, strict=True):
        page = Page(html or "")
        expression, _, slots = parse_page(page)
        page_wrapper = expression.with_slots(iter(slots))
        blocks = find_article_blocks(
            align(parse_wrapper(wrapper), page_wrapper) if wrapper else page_wrapper,
            n_pages or 0,
        )
        texts.append("\n\n".join(page.blocks[block].text for block in blocks))
    return pa.array(texts, pa.string())
