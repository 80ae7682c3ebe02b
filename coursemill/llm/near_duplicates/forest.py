"""Generate candidate pairs with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a sequence of MinHash values and is stored as its sorted labels, so
a subtree, or *bucket*, is a contiguous run of rows with a common prefix. The labels are evenly
range-partitioned, so large buckets do not cause task skew.

All documents in a small bucket at the root depth are candidate neighbours. In an oversized bucket
the depth is adaptive: each document uses the longest prefix it shares with the previous row in sort
order. Two sets with similarity 0.75 share no bucket with probability 5e-6.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import coalesce_batches, make_text_udf, to_list_array
from coursemill.llm.near_duplicates.shingles import Similarity

NUM_TREES = 32
# A label is two longs, each packing four 16-bit hashes: this tree's, then the next tree's.
ROOT_DEPTH, MAX_DEPTH = 4, 8
SCAN_ROWS = 500_000

_PERMUTATIONS = (
    np.random.default_rng(1).integers(2**32, size=NUM_TREES * ROOT_DEPTH, dtype="u4")
    | 1
)


def sketch(text_col: str, similarity: Similarity) -> Column:
    """Return a struct of ``n_shingles``, shingle set ``digest`` and MinHash ``signature``.

    The digest is null if the text has no shingles.
    """
    result_type = "n_shingles bigint, digest binary, signature array<bigint>"
    return make_text_udf(partial(_sketch_texts, similarity), result_type)(text_col)


def _sketch_texts(similarity: Similarity, texts: pa.Array) -> pa.Array:
    shingle_sets = similarity.sets(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    nonempty_rows = np.flatnonzero(sizes)
    offsets = (np.cumsum(sizes) - sizes)[nonempty_rows]
    minhashes = np.zeros((len(shingle_sets), len(_PERMUTATIONS)), np.uint16)
    for i, multiplier in enumerate(_PERMUTATIONS):
        minhashes[nonempty_rows, i] = np.minimum.reduceat(hashes * multiplier, offsets)
    digests = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    columns = (
        sizes,
        pa.array(digests, pa.binary()),
        to_list_array(minhashes.view(np.int64)),
    )
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "signature"])


def find_neighbours(signatures: DataFrame, capacity: int) -> DataFrame:
    """Return candidate ``neighbours`` and a ``crowded`` flag for each ``doc_id`` with candidates.

    If all of a document's buckets have at most ``capacity`` members, every member is a candidate.
    A document in an oversized bucket is flagged ``crowded`` and gets only the two candidates with
    the longest common prefixes across all trees, plus the one with the smallest id. This connects
    most of the bucket; remaining edges need a separate search among the flagged documents.
    """
    labels = signatures.selectExpr(
        "doc_id",
        f"inline(transform(signature, (root, tree) -> (root, signature[(tree + 1) % {NUM_TREES}])))"
        " AS (root, branch)",
    )
    sort_cols = ["root", "branch", "doc_id"]
    candidates = (
        labels.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_scan, capacity),
            "doc_id bigint, other bigint, depth bigint, crowded boolean",
        )
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(crowded) AS crowded"),
            F.expr(
                "sort_array(collect_set(struct(depth, other)), false).other AS others"
            ),
        )
        .withColumn("others", F.expr("array_except(others, array(doc_id))"))
    )
    top_candidates_sql = (
        "array_union(slice(others, 1, 2), slice(sort_array(others), 1, 1))"
    )
    return candidates.selectExpr(
        "doc_id", "crowded", f"if(crowded, {top_candidates_sql}, others) AS neighbours"
    )


def _scan(capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for labels in coalesce_batches(batches, SCAN_ROWS):
        ids, root, branch = (
            labels[name].to_numpy() for name in ("doc_id", "root", "branch")
        )
        depth = _common_prefix_lengths(root)
        depth += np.where(depth == ROOT_DEPTH, _common_prefix_lengths(branch), 0)
        bucket_ids = np.cumsum(depth < ROOT_DEPTH)
        # The first and last buckets may extend beyond this batch, so treat them as oversized.
        is_oversized = (np.bincount(bucket_ids)[bucket_ids] > capacity) | np.isin(
            bucket_ids, bucket_ids[[0, -1]]
        )

        rows = np.flatnonzero(is_oversized)
        pairs = [(rows, _find_region_starts(depth)[rows], depth[rows])]
        for offset in range(1, capacity):
            rows = np.flatnonzero(
                (bucket_ids[offset:] == bucket_ids[:-offset]) & ~is_oversized[offset:]
            )
            root_depths = np.full(len(rows), ROOT_DEPTH)
            pairs += [
                (rows, rows + offset, root_depths),
                (rows + offset, rows, root_depths),
            ]
        src, dst, depths = map(np.concatenate, zip(*pairs, strict=True))
        yield pa.record_batch(
            {
                "doc_id": ids[src],
                "other": ids[dst],
                "depth": depths,
                "crowded": is_oversized[src],
            }
        )


def _common_prefix_lengths(packed: np.ndarray) -> np.ndarray:
    """Count the leading 16-bit values that each long shares with the previous one."""
    differences = (packed[1:] ^ packed[:-1]).view(np.uint64)
    return np.append(
        0, sum(differences >> np.uint64(bits) == 0 for bits in (48, 32, 16, 0))
    )


def _find_region_starts(depth: np.ndarray) -> np.ndarray:
    """Return the start index of the deepest bucket that each row shares with the previous row.

    A row that shares no bucket with the previous row gets its own index.
    """
    rows = np.arange(len(depth))
    start_indices = rows.copy()
    for level in range(ROOT_DEPTH, MAX_DEPTH + 1):
        bucket_starts = np.maximum.accumulate(np.where(depth < level, rows, 0))
        start_indices[depth == level] = bucket_starts[depth == level]
    return start_indices
