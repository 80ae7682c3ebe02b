"""Detect and remove benchmark passages in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Documents are
matched map-side against a suffix automaton of the benchmark items. A match must be at least
``window`` words long or cover an entire shorter item; each matched word is a *hit*. A document is
*contaminated* if it has at least one hit and at least ``min_percent`` of its words are hits.

Null and empty texts have no words, in both documents and items. Texts are never truncated. Each
document is evaluated on its text alone, so null and duplicate ids pass through. Benchmark items are
deduplicated; items with a null id still match but are omitted from ``item_ids``. An empty benchmark
produces no matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import make_text_udf
from coursemill.llm.suffix_automaton import Automaton, build_automaton
from coursemill.llm.tables import store
from coursemill.llm.words import PUNCTUATION, split_words, find_word_bounds
from coursemill.operators.joins import skew_join
from coursemill.operators.numbering import add_running_total

WINDOW = 13
MIN_PERCENT = 5
PART_BYTES = 4 * 1024 * 1024

_HITS_TYPE = (
    "struct<spans: array<struct<start: bigint, end: bigint>>, item_ids: array<string>>"
)
_ARROW_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ARROW_HITS_TYPE = pa.struct(
    {"spans": pa.list_(_ARROW_SPAN_TYPE), "item_ids": pa.list_(pa.string())}
)


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find overlaps between documents (``doc_id, text``) and benchmark items (``item_id, text``).

    Returns ``doc_id, n_words, n_hit, contaminated``, the sorted ``item_ids`` as strings, the
    matched word ``spans`` (zero-based, end-exclusive) and ``clean_text`` with those spans removed.

    Each automaton covers a benchmark shard of at most ``part_bytes`` plus one item, which bounds
    the data collected and broadcast. Each additional shard costs another pass over the documents.
    """
    overlaps = _scan(
        docs.select("doc_id", "text"), items, window, min_percent, part_bytes
    )
    return overlaps.select("document.doc_id", *overlaps.drop("document").columns)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, keeping all columns."""
    uncontaminated = _scan(docs, items, window, min_percent, part_bytes).filter(
        "NOT contaminated"
    )
    cleaned_doc = F.col("document").withField("text", F.col("clean_text"))
    return uncontaminated.select(cleaned_doc.alias("document")).select("document.*")


def _scan(
    docs: DataFrame, items: DataFrame, window: int, min_percent: int, part_bytes: int
) -> DataFrame:
    """Return each ``document`` struct with its matches, accumulated across benchmark shards."""
    hashed_docs = docs.select(
        F.struct("*").alias("document"), F.sha2("text", 256).alias("digest")
    )
    scanned = None
    for automaton in _broadcast_automata(items, window, part_bytes):
        if scanned is None:
            with_hits = hashed_docs.withColumn("hits", F.lit(None).cast(_HITS_TYPE))
        else:
            prior_hits = (
                scanned.select("digest", "hits").filter("hits IS NOT NULL").distinct()
            )
            with_hits = skew_join(hashed_docs, store(prior_hits), ["digest"], "left")
        # Use a generator so the match is evaluated only once, even when a filter references it.
        scanned = with_hits.select(
            "document", "digest", F.inline(F.array(_build_match_column(automaton)))
        )

    n_hit = F.expr(
        "coalesce(aggregate(hits.spans, 0L, (n, span) -> n + span.end - span.start), 0)"
    )
    return scanned.withColumn("n_hit", n_hit).selectExpr(
        "document",
        "n_words",
        "n_hit",
        f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated",
        "coalesce(hits.item_ids, array()) AS item_ids",
        "coalesce(hits.spans, array()) AS spans",
        "coalesce(cut_text, document.text) AS clean_text",
    )


def _broadcast_automata(
    items: DataFrame, window: int, part_bytes: int
) -> Iterator[Broadcast]:
    """Yield one broadcast automaton per benchmark shard, or an empty one for an empty benchmark."""
    items = (
        items.selectExpr("string(item_id) AS item_id", "text")
        .filter("text <> ''")
        .distinct()
    )
    sharded = add_running_total(
        items, ["text", "item_id"], F.octet_length("text"), "reached"
    )
    sharded = sharded.withColumn("part", F.expr(f"(reached - 1) div {part_bytes}"))
    for shard_id in sorted(sharded.agg(F.collect_set("part")).first()[0]) or [0]:
        shard_items = (
            sharded.filter(F.col("part") == shard_id)
            .select("item_id", "text")
            .collect()
        )
        words = split_words(
            pa.array([item.text for item in shard_items], pa.string()), PUNCTUATION
        )
        automaton = build_automaton(
            words, [item.item_id for item in shard_items], window
        )
        yield items.sparkSession.sparkContext.broadcast(tuple(automaton))


def _build_match_column(automaton: Broadcast) -> Column:
    result_type = f"n_words bigint, hits {_HITS_TYPE}, cut_text string"
    return make_text_udf(partial(_match_texts, automaton), result_type)(
        "document.text", "hits"
    )


def _match_texts(shared: Broadcast, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    automaton = Automaton(*shared.value)
    words = split_words(texts, PUNCTUATION)
    windows = automaton.windows(words)
    has_hits = earlier.is_valid().to_numpy(zero_copy_only=False)
    has_hits[np.searchsorted(words.offsets, np.flatnonzero(windows), "right") - 1] = (
        True
    )

    hits = [None] * len(texts)
    clean_texts = [None] * len(texts)
    for row in np.flatnonzero(has_hits):
        row_windows = windows[words.offsets[row] : words.offsets[row + 1]]
        prior_hits = earlier[row].as_py() or {"spans": [], "item_ids": []}
        spans = _merge_match_spans(
            automaton.window_words[row_windows], prior_hits["spans"]
        )
        hits[row] = spans, sorted(
            automaton.items_of(row_windows).union(prior_hits["item_ids"])
        )
        clean_texts[row] = _cut(texts[row].as_py(), spans)
    columns = (
        words.counts,
        pa.array(hits, _ARROW_HITS_TYPE),
        pa.array(clean_texts, pa.string()),
    )
    return pa.StructArray.from_arrays(columns, ["n_words", "hits", "cut_text"])


def _merge_match_spans(
    match_lengths: np.ndarray, earlier: list[dict]
) -> list[tuple[int, int]]:
    """Merge new matches and ``earlier`` spans into maximal contiguous spans.

    ``match_lengths`` holds the length of the match ending at each word.
    """
    positions = np.arange(len(match_lengths))
    min_starts = np.minimum.accumulate((positions + 1 - match_lengths)[::-1])[::-1]
    hit_mask = min_starts <= positions
    for span in earlier:
        hit_mask[span["start"] : span["end"]] = True
    boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove the given word spans from the text, keeping the separators around each span."""
    data = text.encode()
    word_starts, word_ends = find_word_bounds(data, PUNCTUATION)
    segment_starts = [0, *(word_ends[end - 1] for _, end in spans)]
    segment_ends = [*(word_starts[start] for start, _ in spans), len(data)]
    return b"".join(
        data[a:b] for a, b in zip(segment_starts, segment_ends, strict=True)
    ).decode()
