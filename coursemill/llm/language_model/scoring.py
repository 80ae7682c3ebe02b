"""Score texts with a fitted language model.

Bigrams are partitioned by cell. Each cell looks up word counts from its two bands, averages each
token's predictive probability over the retained Gibbs samples, and sums the scores by document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import distinct, make_group_function
from coursemill.llm.language_model.grid import (
    SMALL_BATCH_CONF,
    PartitionGrid,
    partition_by_cell,
    pack,
    release_memory,
    sum_by_key,
    count_text_bytes,
    extract_token_pairs,
    unpack,
)
from coursemill.llm.language_model.training import LanguageModel, ModelMetadata
from coursemill.llm.tables import store
from coursemill.llm.words import combine
from coursemill.operators.joins import union_all

_SCORE_COLUMN_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_TASK_KEYS = ["cell", "replica"]


def score_texts(model: LanguageModel, docs: DataFrame, waves: int = 3) -> DataFrame:
    """Score the tokens of each ``doc_id, text`` row and aggregate by document.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (log10
    probability), ``perplexity`` and ``base_score`` (an add-one smoothed unigram baseline).
    Documents are processed in ``waves`` passes to limit the token data on disk at any one time.

    A null or empty text has only the end token. Rows with the same id, including null, are
    aggregated as one document. Other columns are ignored. Empty input produces empty output.
    """
    docs, shape = docs.select(F.col("doc_id").cast("bigint"), "text"), model.shape
    # Replicate cells in proportion to their training tokens, so even a hot key is split across tasks.
    n_tasks = count_text_bytes(docs) / waves / shape.settings.cell_bytes
    cell_loads = model.pairs.groupBy("cell").agg(F.sum("customers").alias("load"))
    cell_loads = cell_loads.where(F.col("load") * n_tasks > shape.n_tokens).collect()
    replicas = {
        cell: math.ceil(load * n_tasks / shape.n_tokens) for cell, load in cell_loads
    }

    wave_id = F.pmod(F.xxhash64("doc_id"), F.lit(waves))
    wave_scores = (
        _score_wave(model, docs.where(wave_id == i), replicas) for i in range(waves)
    )
    scored = union_all(store(df, SMALL_BATCH_CONF) for df in wave_scores)
    return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _score_wave(
    model: LanguageModel, docs: DataFrame, replicas: dict[int, int]
) -> DataFrame:
    grid = model.shape.grid
    key_schema = "cell bigint, replica bigint"
    tokens = docs.mapInArrow(
        partial(_partition_tokens, grid, replicas), f"{key_schema}, block binary"
    )
    tokens = tokens.repartition(*_TASK_KEYS).groupBy(*_TASK_KEYS)
    requests = tokens.applyInArrow(
        make_group_function(_build_lookup_requests, grid),
        f"{key_schema}, band bigint, role string, block binary",
    )
    responses = requests.groupBy("band").cogroup(model.words.groupBy("band"))
    responses = responses.applyInArrow(
        _lookup_word_counts, f"{key_schema}, role string, block binary"
    )

    replica_counts = F.map_from_arrays(
        F.lit([-1, *replicas]), F.lit([1, *replicas.values()])
    )
    n_replicas = F.coalesce(
        F.try_element_at(replica_counts, F.col("cell").cast("int")), F.lit(1)
    )
    pairs = model.pairs.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    model_blocks = responses.unionByName(pairs.select(responses.columns)).groupBy(
        *_TASK_KEYS
    )

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"doc_id": "bigint", **_SCORE_COLUMN_TYPES}.items()
    )
    partial_sums = tokens.cogroup(model_blocks).applyInArrow(
        partial(_score_cell, model.shape), schema
    )
    return partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in _SCORE_COLUMN_TYPES)
    )


def _partition_tokens(
    grid: PartitionGrid, replicas: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition tokens by cell, choosing replicas by partition id so task retries are deterministic."""
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        pairs, token_counts = extract_token_pairs(batch["text"])
        doc_ids = batch["doc_id"].take(
            np.repeat(np.arange(len(token_counts)), token_counts)
        )
        blocks = partition_by_cell(pairs.append_column("doc_id", doc_ids), grid)
        for row in blocks:
            row["replica"] = partition_id % replicas.get(row["cell"], 1)
        yield pa.RecordBatch.from_pylist(blocks).select([*_TASK_KEYS, "block"])
    release_memory()


def _build_lookup_requests(grid: PartitionGrid, tokens: pa.Table) -> pa.Table:
    """Build lookup requests, keyed by band, for a cell's distinct contexts and distinct words."""
    [task_key] = tokens.select(_TASK_KEYS)[:1].to_pylist()
    bands = grid.bands_of(task_key["cell"])
    chunks_by_role = {role: [] for role in bands}
    for pairs in map(unpack, tokens["block"].to_pylist()):
        for role, chunks in chunks_by_role.items():
            chunks.append(distinct(np.asarray(pairs[role])))
    words = {
        role: pa.table({"word": distinct(np.concatenate(chunks_by_role[role]))})
        for role in bands
    }
    return pa.Table.from_pylist(
        [
            task_key | {"band": bands[role], "role": role, "block": pack(words[role])}
            for role in bands
        ]
    )


def _lookup_word_counts(questions: pa.Table, band: pa.Table) -> pa.Table:
    """Look up each requested word's frequency and per-sample table counts, or zeros if unknown."""
    release_memory()
    columns = {}
    for row in band.to_pylist():
        table = unpack(row["block"])
        if row["role"] == "counts":
            columns |= {name: np.asarray(table[name]) for name in ("word", "count")}
        else:
            columns |= {
                f"{name}_{row['sample']}": np.asarray(table[name])
                for name in table.column_names
            }
    vocabulary = pd.Index(columns.pop("word", []))

    def build_response(role: str, block: bytes) -> bytes:
        words = unpack(block)["word"]
        indices = vocabulary.get_indexer(np.asarray(words))
        prefixes = (
            ("count", "context") if role == "context" else ("count", "word", "root")
        )
        counts = {
            name: np.where(indices < 0, 0, values[indices]).astype(
                np.min_scalar_type(values.max())
            )
            for name, values in columns.items()
            if name.startswith(prefixes)
        }
        return pack(pa.table({"word": words} | counts))

    blocks = map(
        build_response, questions["role"].to_pylist(), questions["block"].to_pylist()
    )
    return questions.select([*_TASK_KEYS, "role"]).append_column(
        "block", pa.array(blocks, pa.binary())
    )


def _hash_pairs(pairs: pa.Table) -> np.ndarray:
    return combine(np.asarray(pairs["context"]), np.asarray(pairs["word"]))


class _CellModel:
    """The model shard needed to score one cell's tokens."""

    def __init__(self, shape: ModelMetadata, known: pa.Table):
        context_prior = shape.settings.contexts
        root_prior = shape.settings.root
        blocks = [(row["role"], unpack(row["block"])) for row in known.to_pylist()]
        tables = dict(blocks)

        def get_column(role: str, name: str) -> np.ndarray:
            """Return a column as floats, or zeros if it is missing because the band has no words."""
            table = tables[role]
            return np.asarray(
                table[name] if name in table.column_names else [0] * len(table), float
            )

        self.contexts = pd.Index(np.asarray(tables["context"]["word"]))
        self.words = pd.Index(np.asarray(tables["word"]["word"]))
        self.counts = get_column("word", "count")
        self.base = np.log10((self.counts + 1) / (shape.n_tokens + shape.n_words + 1))
        self.seats = context_prior.strength + get_column("context", "count")
        self.backoffs = []
        for sample, totals in enumerate(shape.roots):
            root_counts = get_column("word", f"word_tables_{sample}")
            root_counts = root_counts - root_prior.discount * get_column(
                "word", f"root_tables_{sample}"
            )
            base_mass = root_prior.new_table_weight(totals.tables) / (shape.n_words + 1)
            weights = context_prior.new_table_weight(
                get_column("context", f"context_tables_{sample}")
            )
            self.backoffs.append(
                (
                    weights,
                    (root_counts + base_mass)
                    / (root_prior.strength + totals.customers),
                )
            )

        self.pairs = pd.Index([], np.uint64)
        self.discounted = np.zeros(1)
        if "lone" in tables:
            singletons = tables["lone"]
            repeated = tables["repeated"]
            table_counts = [
                np.asarray(table["tables"])
                for role, table in blocks
                if role == "tables"
            ]
            discounted = np.asarray(
                repeated["count"]
            ) - context_prior.discount * np.mean(table_counts, axis=0)
            self.pairs = pd.Index(
                np.append(_hash_pairs(singletons), _hash_pairs(repeated))
            )
            self.discounted = np.r_[
                np.full(len(singletons), 1 - context_prior.discount), discounted, 0
            ]

    def score(self, tokens: pa.Table) -> pa.Table:
        """Sum token scores by document. Unseen pairs index the trailing 0 in ``discounted``."""
        context_idx = self.contexts.get_indexer(np.asarray(tokens["context"]))
        word_idx = self.words.get_indexer(np.asarray(tokens["word"]))
        backoff = np.mean(
            [
                weights[context_idx] * root_probs[word_idx]
                for weights, root_probs in self.backoffs
            ],
            axis=0,
        )
        discounted = self.discounted[self.pairs.get_indexer(_hash_pairs(tokens))]
        token_scores = {
            "doc_id": tokens["doc_id"],
            "n_tokens": np.ones(len(tokens), np.int64),
            "n_known": (self.counts[word_idx] > 0).astype(np.int64),
            "base_score": self.base[word_idx],
            "score": np.log10((discounted + backoff) / self.seats[context_idx]),
        }
        return sum_by_key(pa.table(token_scores), ["doc_id"])


def _score_cell(shape: ModelMetadata, tokens: pa.Table, known: pa.Table) -> pa.Table:
    if not len(tokens):
        return pa.table({})
    model = _CellModel(shape, known)
    release_memory()
    return pa.concat_tables(
        model.score(unpack(block)) for block in tokens["block"].to_pylist()
    )
