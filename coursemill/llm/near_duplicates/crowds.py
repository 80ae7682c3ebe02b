"""Exact similarity join that recovers edges missed in oversized LSH buckets.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with shingles globally ordered by
ascending frequency, two similar sets must share a shingle in their *prefixes*, the part before the
last ``percent`` of each set. Boilerplate is frequent and so falls outside the prefixes, and
documents in the same component need no edge, so only prefix shingles shared by multiple components
matter. Their documents are grouped into candidate pools, and only documents outside a shingle's
largest component probe the pools that contain it.

Candidate pairs are never materialized. Each pool's build side (``host``) and probe side (``guest``)
are split into blocks of bounded size. A task compares two blocks on their full shingle sets and
returns only the edges that merge components.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import make_group_function
from coursemill.llm.near_duplicates.shingles import Similarity
from coursemill.llm.tables import store
from coursemill.operators.joins import skew_join


def find_component_edges(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return enough component edges to connect all similar ``doc_id, component, text`` rows."""
    shingle_sets = store(
        docs.select("doc_id", "component", similarity.set_of("text").alias("shingles"))
    )
    assignments = store(
        _assign_candidate_pools(
            store(
                _filter_shared_shingles(
                    store(_build_prefix_index(shingle_sets, similarity.percent))
                )
            )
        )
    )
    block_counts = assignments.groupBy("pool").agg(
        F.expr(f"ceil(sum(if(hosts, size, 0)) / {block_shingles}) AS host_blocks"),
        F.expr(f"ceil(sum(if(hosts, 0, size)) / {block_shingles}) AS guest_blocks"),
    )
    active_assignments = skew_join(
        assignments, block_counts.where("guest_blocks > 0"), ["pool"]
    )
    replicated_docs = skew_join(
        active_assignments, shingle_sets, ["doc_id"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), if(hosts, host_blocks, guest_blocks)) AS own",
        "explode(sequence(0, if(hosts, guest_blocks, host_blocks) - 1)) AS met",
    )
    block_pairs = replicated_docs.selectExpr(
        "pool",
        "if(hosts, own, met) AS host_block",
        "if(hosts, met, own) AS guest_block",
        "hosts",
        "component",
        "shingles",
    )
    return block_pairs.groupBy("pool", "host_block", "guest_block").applyInArrow(
        make_group_function(_compare_blocks, similarity), "guest bigint, host bigint"
    )


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each document's prefix shingles that also occur in another document.

    ``reach`` is the maximum size of a matching set if this is the first shingle in common.
    """
    postings = shingle_sets.selectExpr(
        "doc_id", "component", "size(shingles) AS size", "shingles"
    )
    postings = postings.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared_postings = skew_join(
        postings, postings.groupBy("shingle").count().where("count > 1"), ["shingle"]
    )
    suffix_length = F.expr(
        "bigint(row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, shingle))"
    )
    return (
        shared_postings.withColumn("to_end", suffix_length)
        .where(f"100 * to_end >= {percent} * bigint(size)")
        .withColumn("reach", F.expr(f"(to_end * {100 + percent}) div {percent} - size"))
        .drop("count", "to_end")
    )


def _filter_shared_shingles(prefix_index: DataFrame) -> DataFrame:
    """Keep shingles shared across components. A document's most frequent one is its ``pool``."""
    shingle_stats = (
        prefix_index.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("sum(count) AS holders"),
            F.expr("max(struct(count, component)) AS largest"),
        )
        .where("largest.count < holders")
    )
    return skew_join(prefix_index, shingle_stats, ["shingle"]).selectExpr(
        "doc_id",
        "shingle",
        "size",
        "reach",
        "component <> largest.component AS outsider",
        "(max(struct(holders, shingle)) OVER (PARTITION BY doc_id)).shingle AS pool",
    )


def _assign_candidate_pools(shared_shingles: DataFrame) -> DataFrame:
    """Assign each document to its build-side pool (``hosts`` is true) and the pools it probes."""
    pool_bounds = shared_shingles.groupBy("shingle", "pool").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    candidates = skew_join(
        shared_shingles.where("outsider").drop("pool"), pool_bounds, ["shingle"]
    )
    probe_side = candidates.where("smallest <= reach AND size <= furthest")
    build_side = shared_shingles.selectExpr("pool", "doc_id", "size", "true AS hosts")
    return build_side.union(
        probe_side.selectExpr("pool", "doc_id", "size", "false")
    ).distinct()


def _compare_blocks(similarity: Similarity, cell: pa.Table) -> pa.Table:
    build_side = cell.filter(cell["hosts"])
    probe_side = cell.filter(pc.invert(cell["hosts"]))
    codes, shingles = pd.Index(
        pc.list_flatten(build_side["shingles"]).to_numpy()
    ).factorize()
    sizes = pc.list_value_length(build_side["shingles"]).to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    components = build_side["component"].to_numpy().copy()
    edges = []
    for component, probe_shingles in zip(
        probe_side["component"].to_pylist(), probe_side["shingles"], strict=True
    ):
        probe_mask = np.zeros(len(shingles) + 1, np.int32)
        probe_mask[shingles.get_indexer(probe_shingles.values.to_numpy())] = 1
        overlap_counts = np.add.reduceat(
            probe_mask[codes], offsets, dtype=np.int32
        ).astype(np.int64)
        is_new_match = similarity.holds(overlap_counts, sizes + len(probe_shingles)) & (
            components != component
        )
        if len(matched_components := np.unique(components[is_new_match])):
            edges += [(component, other) for other in matched_components]
            components[np.isin(components, matched_components)] = component
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["guest", "host"])
