"""Document fingerprints that are robust to insertions and deletions.

The CGK embedding maps edit distance to Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).
At each step a random walk reads a character, then advances or stays based on a random bit that
depends only on the step and the character. All texts share these bits, so walks misaligned by an
edit soon realign. A fingerprint samples several walks. LSH bands of the samples generate candidate
pairs, which are verified by edit distance (Zhang and Zhang, 2017). Walks rarely realign after a
long insertion, so shift-invariant MinHash bands generate additional candidates.
"""

from collections import defaultdict
from functools import reduce
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import make_text_udf, to_list_array
from coursemill.llm.tables import store
from coursemill.llm.words import combine, hash_ngrams
from coursemill.operators.graphs import connected_components
from coursemill.operators.joins import fan_out_join, skew_join

WALKS, SAMPLES_PER_WALK, BAND_BYTES = 8, 16, 8
FINGERPRINT_BYTES = WALKS * SAMPLES_PER_WALK
# Near-duplicate threshold: a fraction of the longer text's length, with a floor for short texts.
MAX_EDIT_SHARE, FEW_EDITS = 0.2, 8
GRAM_CHARS, GRAM_BANDS, HASHES_PER_BAND = 8, 24, 5

# Walks are vectorized across a slice, so a large slice amortizes the steps of its longest text.
_SLICE_BYTES = 48 * 1024 * 1024
_STEPS_PER_CHECK, _SEED = 64, 1
_GRAMS_AT_ONCE, _STRIP_CHARS = 2048, 16_384
# Code points are mapped to symbols from 1 to this prime. Symbol 0 marks the end of a text.
_ALPHABET_SIZE = 251


def fingerprint(text: Column | str) -> Column:
    """Compute a fingerprint of ``FINGERPRINT_BYTES`` bytes, sampled uniformly over the whole text.

    Identical texts have identical fingerprints. A null or empty text yields all zeros.
    """
    return make_text_udf(_fingerprint_texts, "binary", _SLICE_BYTES)(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of samples that match between two fingerprints."""
    return _count_equal_bands(left, right, 1) / FINGERPRINT_BYTES


def count_shared_bands(left: Column, right: Column) -> Column:
    """Count the matching bands of two fingerprints. One match makes the texts a candidate pair."""
    return _count_equal_bands(left, right, BAND_BYTES)


def edit_distance(
    left: Column, right: Column, max_edits: Column | int | None = None
) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``.

    Spark's ``levenshtein`` is quadratic in the text length, even with a threshold. This is linear
    for small distances and falls back to a bit-parallel algorithm for larger ones.
    """

    def compute_distances(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            [None if None in row[:2] else _levenshtein(*row) for row in rows],
            pa.int32(),
        )

    return make_text_udf(compute_distances, "int")(
        left, right, F.lit(max_edits).cast("int")
    )


def cluster_by_edit_distance(
    docs: DataFrame, max_edits: int | None = None, max_share: float = MAX_EDIT_SHARE
) -> DataFrame:
    """Assign each ``doc_id, text`` row a ``class_id``: the minimum id in its connected component.

    Texts are connected if they share an LSH band and their edit distance is at most ``max_share``
    of the longer text's length, or ``FEW_EDITS``. ``max_edits`` overrides this with a fixed limit.
    Identical texts are deduplicated first. Each bucket's members are compared with its minimum id;
    then only members outside its largest cluster are compared with the rest, in a fan-out join.

    Null texts are treated as empty. Duplicate rows are preserved. A row with a null id gets the
    ``class_id`` of an identical text that has an id, or null if none does. Other columns are ignored.
    """
    if not 0 <= max_share < 1:
        raise ValueError("max_share must be at least 0 and less than 1.")
    thresholds = (FEW_EDITS, max_share) if max_edits is None else (max_edits, 0.0)
    text = F.coalesce("text", F.lit(""))
    hashed_docs = docs.select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    texts = (
        hashed_docs.dropna()
        .groupBy("digest", "text")
        .agg(F.min("doc_id").alias("node"))
    )
    minhash_bands = make_text_udf(_compute_minhash_bands, "array<int>")("text")
    texts = store(
        texts.withColumns(
            {"fingerprint": fingerprint("text"), "gram_bands": minhash_bands}
        )
    )
    buckets = store(_assign_lsh_buckets(texts, *thresholds))

    representatives = buckets.groupBy("bucket").agg(F.min("node").alias("other"))
    initial_edges = _verify_candidates(
        skew_join(buckets, representatives, ["bucket"]), texts, *thresholds
    )
    clustered = store(_with_class_id(buckets, connected_components(initial_edges)))
    cluster_sizes = clustered.groupBy("bucket", "class_id").count().groupBy("bucket")
    largest_clusters = cluster_sizes.agg(
        F.expr("max(struct(count, class_id)).class_id AS largest")
    )
    remaining = skew_join(clustered, largest_clusters, ["bucket"]).filter(
        "class_id <> largest"
    )
    remaining = store(
        remaining.selectExpr("bucket", "node AS other", "class_id AS other_class")
    )
    candidates = fan_out_join(remaining, clustered, "bucket").filter(
        "class_id <> other_class"
    )

    components = connected_components(
        initial_edges.union(_verify_candidates(candidates, texts, *thresholds))
    )
    clusters = _with_class_id(texts.select("digest", "node"), components)
    return skew_join(hashed_docs, clusters, ["digest"], "left").select(
        "doc_id", "class_id"
    )


def _assign_lsh_buckets(
    texts: DataFrame, allowed_edits: int, max_share: float
) -> DataFrame:
    """Assign each ``node`` a ``bucket`` for every band it shares with a text of similar length.

    Length ranges double in width. An edit changes the length by at most one, so each text is added
    to every range up to that of its longest possible near-duplicate. Bucketing by length therefore
    never separates a matching pair.
    """
    length = F.length("text").cast("bigint")
    max_length = F.greatest(length + allowed_edits, F.ceil(length / (1 - max_share)))
    length_ranges = F.sequence(
        *(F.length(F.bin(n_chars)) for n_chars in (length, max_length))
    )
    texts_by_range = texts.withColumn("lengths", F.explode(length_ranges))
    bucket_keys = (
        F.transform(bands, lambda band, i: F.xxhash64("lengths", i, band))
        for bands in (_split_bands(F.col("fingerprint"), BAND_BYTES), "gram_bands")
    )
    members = texts_by_range.select(
        "node", F.explode(F.concat(*bucket_keys)).alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return skew_join(members, store(shared_buckets), ["bucket"], "left_semi")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, allowed_edits: int, max_share: float
) -> DataFrame:
    pairs = candidates.selectExpr(
        "least(node, other) AS low", "greatest(node, other) AS high"
    )
    pairs = pairs.filter("low < high").distinct()
    for side in ("low", "high"):
        pairs = skew_join(
            pairs, texts.select("node", "text").toDF(side, f"{side}_text"), [side]
        )
    left = F.col("low_text")
    right = F.col("high_text")
    max_edits = F.greatest(
        F.lit(allowed_edits),
        F.floor(F.greatest(F.length(left), F.length(right)) * max_share),
    )
    return store(
        pairs.filter(edit_distance(left, right, max_edits).isNotNull()).select(
            "low", "high"
        )
    )


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components, ["node"], "left")
    return joined.withColumn("class_id", F.coalesce("component", "node")).drop(
        "component"
    )


def _split_bands(samples: Column, band_bytes: int) -> Column:
    starts = F.sequence(F.lit(1), F.lit(FINGERPRINT_BYTES), F.lit(band_bytes))
    return F.transform(starts, lambda start: F.substring(samples, start, band_bytes))


def _count_equal_bands(left: Column, right: Column, band_bytes: int) -> Column:
    matches = F.zip_with(
        _split_bands(left, band_bytes),
        _split_bands(right, band_bytes),
        lambda a, b: a == b,
    )
    return F.size(F.array_remove(matches, False))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.append(a[: len(b)] != b[: len(a)], True).argmax())


def _levenshtein(a: str, b: str, max_edits: int | None) -> int | None:
    """Strip the common prefix and suffix, then try Landau-Vishkin before falling back to Myers."""
    max_edits = max(len(a), len(b)) if max_edits is None else max_edits
    if abs(len(a) - len(b)) > max_edits:
        return None
    left, right = _code_points(a), _code_points(b)
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    shorter, longer = sorted(
        (a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]),
        key=len,
    )
    fast_path_limit = min(max_edits, isqrt(len(shorter)) // 8)
    distance = _levenshtein_landau_vishkin(shorter, longer, fast_path_limit)
    if distance is None and fast_path_limit < max_edits:
        distance = _levenshtein_myers(shorter, longer)
    return distance if distance is not None and distance <= max_edits else None


def _levenshtein_myers(a: str, b: str) -> int:
    """Compute the edit distance with the bit-parallel algorithm of Myers (1999).

    ``vp``/``vn`` and ``hp``/``hn`` are bit vectors of the DP matrix's +1/-1 vertical and horizontal
    deltas. ``b`` is processed in chunks, and ``deltas`` carries the differences between chunks.
    """
    deltas = [1] * len(a)
    for start in range(0, len(b), _STRIP_CHARS):
        chunk = b[start : start + _STRIP_CHARS]
        alphabet = "".join(set(chunk))
        is_match = _code_points(alphabet)[:, None] == _code_points(chunk)
        bitmasks = (
            int.from_bytes(row, "little")
            for row in np.packbits(is_match, 1, bitorder="little")
        )
        char_masks = defaultdict(int, zip(alphabet, bitmasks, strict=True))
        full_mask = (1 << len(chunk)) - 1
        high_bit = 1 << len(chunk) - 1
        vp = full_mask
        vn = 0
        prev_deltas = deltas
        deltas = []
        for char, delta in zip(a, prev_deltas, strict=True):
            match_mask = char_masks[char] | 1 if delta < 0 else char_masks[char]
            diag_zero = (((match_mask & vp) + vp) ^ vp | match_mask | vn) & full_mask
            hp = vn | (diag_zero | vp) ^ full_mask
            hn = vp & diag_zero
            deltas.append(1 if hp >= high_bit else -1 if hn >= high_bit else 0)
            hp = hp << 1 | 1 if delta > 0 else hp << 1
            hn = hn << 1 | 1 if delta < 0 else hn << 1
            vp = (hn | (diag_zero | hp) ^ full_mask) & full_mask
            vn = hp & diag_zero
    return len(b) + sum(deltas)


def _levenshtein_landau_vishkin(a: str, b: str, max_edits: int) -> int | None:
    """Compute the bounded edit distance by diagonal transition (Landau and Vishkin, 1989)."""
    target_diag, frontier = len(b) - len(a), {0: -1}
    for edits in range(max_edits + 1 if abs(target_diag) <= max_edits else 0):
        prev_frontier, frontier = frontier, {}
        for diag in range(max(-edits, -len(a)), min(edits, len(b)) + 1):
            transitions = (diag, 1), (diag + 1, 1), (diag - 1, 0)
            furthest = max(
                prev_frontier[source] + step
                for source, step in transitions
                if source in prev_frontier
            )
            pos = furthest
            end = min(len(a), len(b) - diag)
            stride = 1
            while stride and pos < end:
                if a[pos : pos + stride] == b[pos + diag : pos + diag + stride]:
                    pos, stride = pos + stride, 2 * stride
                else:
                    stride //= 2
            frontier[diag] = min(pos, end)
        if frontier.get(target_diag) == len(a):
            return edits
    return None


def _compute_minhash_bands(texts: pa.Array) -> pa.Array:
    """Compute a key for each MinHash band over a text's shingles of ``GRAM_CHARS`` characters."""
    rng = np.random.default_rng(_SEED + 2)
    n_hashes = GRAM_BANDS * HASHES_PER_BAND
    multipliers = rng.integers(2**32, size=(n_hashes, 1), dtype=np.uint32) | 1
    signatures = np.full((len(texts), n_hashes), 2**32, np.uint64)
    for signature, text in zip(signatures, texts, strict=True):
        code_points = _code_points(text.as_py().ljust(GRAM_CHARS)).astype(np.uint64)
        shingles = _hash_to_32_bits(hash_ngrams(code_points, GRAM_CHARS))
        for start in range(0, len(shingles), _GRAMS_AT_ONCE):
            np.minimum(
                signature,
                (multipliers * shingles[start : start + _GRAMS_AT_ONCE]).min(axis=1),
                out=signature,
            )
    return to_list_array(
        _hash_to_32_bits(reduce(combine, np.hsplit(signatures, HASHES_PER_BAND))).view(
            np.int32
        )
    )


def _hash_to_32_bits(hashes: np.ndarray) -> np.ndarray:
    """Reduce each hash to 32 bits, mixing in all 64 input bits."""
    return (combine(hashes ^ hashes >> 32, hashes) >> 32).astype(np.uint32)


def _build_reservoir_schedule() -> dict[int, list[tuple[int, int]]]:
    """Map each step to the reservoir slots it overwrites, each with probability 1/n at step n.

    Each slot then holds a uniformly sampled step wherever the walk ends, and walks of similar
    length sample mostly the same steps.
    """
    rng = np.random.default_rng(_SEED)
    schedule = defaultdict(list)
    for slot in np.ndindex(WALKS, SAMPLES_PER_WALK):
        step = 0
        while step < 2**34:
            schedule[step].append(slot)
            step = int((step + 1) / (1 - rng.random()))
    return schedule


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts into one symbol array and return it with each text's start offset."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
    symbols = np.zeros(lengths.sum(), np.uint8)
    offsets = np.cumsum(lengths) - lengths
    for start, text in zip(offsets.tolist(), texts, strict=True):
        code_points = _code_points(text.as_py())
        symbols[start : start + len(code_points)] = (
            code_points - code_points // _ALPHABET_SIZE * _ALPHABET_SIZE + 1
        )
    return symbols, offsets


def _fingerprint_texts(texts: pa.Array) -> pa.Array:
    symbols, offsets = _encode_symbols(texts.fill_null(""))
    longest_first = np.argsort(-np.diff(offsets, append=len(symbols)))
    samples = np.empty((len(texts), FINGERPRINT_BYTES), np.uint8)
    samples[longest_first] = _run_walks(symbols, offsets[longest_first]).reshape(
        samples.shape
    )
    return pa.array(map(bytes, samples), pa.binary())


def _run_walks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run and sample all walks. Order texts longest first so finished ones can be dropped early."""
    rng = np.random.default_rng(_SEED + 1)
    schedule = _build_reservoir_schedule()
    cursors = np.repeat(offsets, WALKS).reshape(-1, WALKS)
    samples = np.zeros((len(offsets), WALKS, SAMPLES_PER_WALK), np.uint8)
    for first_step in count(0, _STEPS_PER_CHECK):
        active_walks = np.flatnonzero(symbols[cursors])
        if not len(active_walks):
            return samples
        cursors = cursors[: active_walks[-1] // WALKS + 1]
        masks = rng.integers(256, size=(_STEPS_PER_CHECK, 1, WALKS), dtype=np.uint8)
        for step, mask in enumerate(np.repeat(masks, len(cursors), axis=1), first_step):
            current_symbols = symbols.take(cursors)
            for walk, slot in schedule.get(step, ()):
                # Add the mask so that samples from different steps rarely collide.
                walk_symbols = current_symbols[:, walk]
                target = samples[: len(cursors), walk, slot]
                np.copyto(target, walk_symbols + mask[:, walk], where=walk_symbols > 0)
            cursors += np.bitwise_count(current_symbols & mask) & 1
