"""Train a hierarchical Pitman-Yor bigram model with blocked Gibbs sampling.

Customers and tables refer to the Chinese restaurant process. A bigram that occurs once always has
one table, so Gibbs sweeps read only the repeated bigrams. In a sweep, each cell (bigram partition)
resamples its table counts and aggregates them by context and by word. Each band (vocabulary
partition) sums these partial aggregates, resamples its words' root table counts and emits the
weights for the next sweep. Every step is materialized and seeds its RNG by sweep and partition, so
reruns and recomputed tasks produce the same samples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.language_model.grid import (
    SMALL_BATCH_CONF,
    PartitionGrid,
    partition_by_cell,
    merged,
    pack,
    records,
    release_memory,
    sum_by_key,
    count_text_bytes,
    extract_token_pairs,
    unpack,
)
from coursemill.llm.language_model.seating import PitmanYorPrior
from coursemill.llm.tables import store
from coursemill.operators.joins import union_all

_PAIR_KEYS = ["context", "word"]
_BLOCK_SCHEMA = "cell bigint, band bigint, role string, block binary, customers bigint, tables bigint"


@dataclass(frozen=True)
class TrainingConfig:
    """Priors, Gibbs sampler settings and partition sizing for training."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=10.0)
    root: PitmanYorPrior = PitmanYorPrior(discount=0.8, strength=1.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 1
    cell_bytes: int = 16 * 1024 * 1024
    min_side: int = 8


class RootTotals(NamedTuple):
    """Customer and table counts of the root restaurant in one sample."""

    customers: int
    tables: int


@dataclass(frozen=True)
class ModelMetadata:
    """Model metadata needed by every task. ``roots`` has one entry per retained sample."""

    settings: TrainingConfig
    grid: PartitionGrid
    n_tokens: int
    n_words: int
    roots: tuple[RootTotals, ...] = ()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: materialized ``pairs`` blocks keyed by cell and ``words`` blocks by band."""

    shape: ModelMetadata
    pairs: DataFrame
    words: DataFrame


def fit_language_model(
    docs: DataFrame, settings: TrainingConfig | None = None
) -> LanguageModel:
    """Fit a bigram model on every ``text``, tokenized into lowercase words plus an end token.

    A null or empty text contributes only the end token, and duplicate rows are all counted. Other
    columns are ignored. For empty input the vocabulary contains only the unknown token, so every
    text has probability 1.
    """
    settings = settings or TrainingConfig()
    grid = PartitionGrid(
        max(
            settings.min_side,
            math.ceil((count_text_bytes(docs) / settings.cell_bytes) ** 0.5),
        )
    )
    pair_counts = docs.select("text").mapInArrow(
        partial(_count_pairs, grid), "cell bigint, block binary"
    )
    cells = store(
        pair_counts.groupBy("cell").applyInArrow(_merge_cell, _BLOCK_SCHEMA),
        SMALL_BATCH_CONF,
    )
    marginals = cells.mapInArrow(
        partial(_compute_marginals, grid), "band bigint, block binary"
    )
    bands = store(marginals.groupBy("band").applyInArrow(_merge_band, _BLOCK_SCHEMA))
    n_tokens, n_words = _compute_root_totals(bands)
    metadata = ModelMetadata(settings, grid, n_tokens, n_words)

    repeated_pairs = cells.filter("role = 'repeated'")
    band_updates = bands.limit(0)
    root = RootTotals(n_tokens, n_words)
    samples = []
    for sweep in range(settings.burn_in + settings.samples):
        cell_updates = _run_sampling_step(
            repeated_pairs,
            band_updates,
            "cell",
            partial(_resample_cell, metadata, sweep, root),
        )
        band_updates = _run_sampling_step(
            bands, cell_updates, "band", partial(_resample_band, metadata, sweep, root)
        )
        root = _compute_root_totals(band_updates)
        samples.append(
            (
                root,
                cell_updates.filter("role = 'tables'"),
                band_updates.filter("role = 'tables'"),
            )
        )

    roots, pair_tables, word_tables = zip(*samples[settings.burn_in :], strict=True)
    metadata = ModelMetadata(settings, grid, n_tokens, n_words, roots)
    return LanguageModel(
        metadata, _with_samples(cells, pair_tables), _with_samples(bands, word_tables)
    )


def _run_sampling_step(
    counts: DataFrame, updates: DataFrame, key: str, resample_fn: partial
) -> DataFrame:
    messages = updates.filter("role IN ('context', 'word')").toDF(*updates.columns)
    return store(
        counts.groupBy(key)
        .cogroup(messages.groupBy(key))
        .applyInArrow(resample_fn, _BLOCK_SCHEMA)
    )


def _compute_root_totals(blocks: DataFrame) -> RootTotals:
    return RootTotals(
        *(n or 0 for n in blocks.agg(F.sum("customers"), F.sum("tables")).first())
    )


def _with_samples(counts: DataFrame, tables: tuple[DataFrame, ...]) -> DataFrame:
    return union_all(
        [counts, *(df.withColumn("sample", F.lit(i)) for i, df in enumerate(tables))]
    )


def _block(role: str, table: pa.Table, cell=-1, band=-1, customers=0, tables=0) -> dict:
    """Build a ``_BLOCK_SCHEMA`` row.

    The ``customers`` and ``tables`` counts let Spark aggregate blocks without deserializing them.
    """
    block_key = {"cell": cell, "band": band, "role": role}
    return block_key | {
        "block": pack(table),
        "customers": int(customers),
        "tables": int(tables),
    }


def _count_pairs(
    grid: PartitionGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, _ = extract_token_pairs(batch["text"])
        counts = sum_by_key(
            pairs.append_column("count", pa.repeat(1, len(pairs))), _PAIR_KEYS
        )
        yield pa.RecordBatch.from_pylist(partition_by_cell(counts, grid))
    release_memory()


def _merge_cell(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a cell's counts into two sorted blocks: singleton bigrams and repeated bigrams."""
    pairs = merged(batches, _PAIR_KEYS)
    is_singleton = pc.equal(pairs["count"], 1)
    pairs_by_role = {
        "lone": pairs.filter(is_singleton),
        "repeated": pairs.filter(pc.invert(is_singleton)),
    }
    yield pa.RecordBatch.from_pylist(
        [
            _block(role, subset, cell=key[0].as_py(), customers=np.sum(subset["count"]))
            for role, subset in pairs_by_role.items()
        ]
    )


def _compute_marginals(
    grid: PartitionGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's count per cell and its fixed (singleton) table counts in each role."""
    for row in records(batches):
        release_memory()
        pairs, marginals = unpack(row["block"]), []
        for role, band in grid.bands_of(row["cell"]).items():
            sums = sum_by_key(pairs.select([role, "count"]), [role])
            count = np.asarray(sums["count"])
            is_singleton = row["role"] == "lone"
            columns = {
                "word": sums[role],
                "count": count * (role == "word"),
                "context_tables": count * (is_singleton and role == "context"),
                "word_tables": count * (is_singleton and role == "word"),
            }
            marginals.append({"band": band, "block": pack(pa.table(columns))})
        yield pa.RecordBatch.from_pylist(marginals)


def _merge_band(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    words = merged(batches, ["word"])
    totals = {"customers": np.sum(words["count"]), "tables": len(words)}
    yield pa.RecordBatch.from_pylist(
        [_block("counts", words, band=key[0].as_py(), **totals)]
    )


def _resample_cell(
    shape: ModelMetadata, sweep: int, root: RootTotals, own: pa.Table, answers: pa.Table
) -> pa.Table:
    """Sample table counts for a cell's repeated bigrams, using the band weights in ``answers``.

    The first sweep initializes them to ``ceil(count ** discount)``.
    """
    settings, [row] = shape.settings, own.to_pylist()
    cell, pairs = row["cell"], unpack(row["block"])
    customers = np.asarray(pairs["count"])
    vocab_by_role = {
        role: np.unique(pairs[role], return_inverse=True) for role in _PAIR_KEYS
    }
    if sweep == 0:
        tables = np.ceil(customers**settings.contexts.discount).astype(np.int64)
    else:
        new_table_weight = 1 / (settings.root.strength + root.customers)
        for message in answers.sort_by("role").to_pylist():
            weights = np.asarray(unpack(message["block"])["weight"], np.float64)
            new_table_weight = (
                new_table_weight * weights[vocab_by_role[message["role"]][1]]
            )
        rng = np.random.default_rng([settings.seed, sweep, 0, cell])
        tables = settings.contexts.draw_tables(customers, new_table_weight, rng)

    blocks = [_block("tables", pa.table({"tables": tables}), cell)]
    for role, band in shape.grid.bands_of(cell).items():
        words, indices = vocab_by_role[role]
        partial_counts = pa.table(
            {"word": words, "tables": np.bincount(indices, tables).astype(np.int64)}
        )
        blocks.append(_block(role, partial_counts, cell, band))
    return pa.Table.from_pylist(blocks)


def _resample_band(
    shape: ModelMetadata, sweep: int, root: RootTotals, own: pa.Table, tallies: pa.Table
) -> pa.Table:
    """Aggregate a band's table counts, then sample each word's root table count and weights.

    The weight for the ``word`` role is the word's Dirichlet share of the root distribution. The
    mass that the root reserves for new tables is spread uniformly, which is its expected value.
    """
    settings, [row] = shape.settings, own.to_pylist()
    band, words = row["band"], unpack(row["block"])
    tables = {role: words[f"{role}_tables"].to_numpy().copy() for role in _PAIR_KEYS}
    weight_requests = []
    for message in tallies.to_pylist():
        partial_counts = unpack(message["block"])
        indices = np.searchsorted(words["word"], partial_counts["word"])
        tables[message["role"]][indices] += np.asarray(partial_counts["tables"])
        weight_requests.append((message["role"], message["cell"], indices))

    shared_rng = np.random.default_rng([settings.seed, sweep, 1])
    band_rng = np.random.default_rng([settings.seed, sweep, 2, band])
    new_table_weight = settings.root.draw_weight(root.tables, shared_rng) / (
        shape.n_words + 1
    )
    root_tables = settings.root.draw_tables(tables["word"], new_table_weight, band_rng)
    weights = {
        "context": settings.contexts.draw_weight(tables["context"], band_rng),
        "word": band_rng.gamma(tables["word"] - settings.root.discount * root_tables)
        + new_table_weight,
    }

    tables["root"] = root_tables
    table_counts = pa.table(
        {f"{role}_tables": counts for role, counts in tables.items()}
    )
    totals = {"customers": tables["word"].sum(), "tables": root_tables.sum()}
    weight_blocks = (
        _block(
            role,
            pa.table({"weight": weights[role][indices].astype(np.float32)}),
            cell,
            band,
        )
        for role, cell, indices in weight_requests
    )
    return pa.Table.from_pylist(
        [_block("tables", table_counts, band=band, **totals), *weight_blocks]
    )
