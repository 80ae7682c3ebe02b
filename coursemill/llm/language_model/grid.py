"""Two-dimensional hash partitioning of bigrams across tasks.

Words are hashed into *bands*. A bigram is assigned to the *cell* given by its context band and its
word band, so even the most frequent context is spread over a whole row of cells. Shuffling one row
per token would cost many times the text size, so rows with the same destination are serialized as
one *block*: a compressed Arrow table.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.words import split_words

# The end-of-text token also serves as the context for a text's first word.
END_TOKEN = 0
# Converting a text batch to blocks takes about 30 times the batch size in task memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
MAX_BUFFERED_ROWS = 2_000_000


@dataclass(frozen=True)
class PartitionGrid:
    """A partitioning scheme with ``side`` hash bands and ``side`` by ``side`` cells."""

    side: int

    def band(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the band index of each word hash."""
        return np.asarray(word_hashes) % self.side

    def cell(self, pairs: pa.Table) -> np.ndarray:
        """Return the cell index of each ``context, word`` pair."""
        return self.band(pairs["context"]) * self.side + self.band(pairs["word"])

    def bands_of(self, cell: int) -> dict[str, int]:
        """Return the ``context`` and ``word`` band indices of a cell."""
        return {"context": cell // self.side, "word": cell % self.side}


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including one terminator byte per text."""
    return docs.agg(F.expr("sum(coalesce(octet_length(text), 0) + 1)")).first()[0] or 0


def extract_token_pairs(texts: pa.Array) -> tuple[pa.Table, np.ndarray]:
    """Return the hashed ``context, word`` pair of each token and the token count of each text."""
    words = split_words(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], END_TOKEN)
    return pa.table({"context": np.roll(tokens, 1), "word": tokens}), words.counts + 1


def release_memory() -> None:
    """Release unused Arrow pool memory. Workers are reused, and NumPy cannot use the pool."""
    pa.default_memory_pool().release_unused()


def pack(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC block."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(block: bytes) -> pa.Table:
    """Deserialize a block into an Arrow table."""
    return pa.ipc.open_stream(
        block, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def partition_by_cell(pairs: pa.Table, grid: PartitionGrid) -> list[dict]:
    """Return one ``cell, block`` record per non-empty cell, preserving row order within each."""
    cells = grid.cell(pairs).astype(np.min_scalar_type(grid.side**2))
    order = np.argsort(cells, kind="stable")
    cells, pairs = cells[order].astype(np.int64), pairs.take(order)
    bounds = np.flatnonzero(np.diff(cells, prepend=-1, append=-1)).tolist()
    return [
        {"cell": cells[start], "block": pack(pairs[start:end])}
        for start, end in pairwise(bounds)
    ]


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the record batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def sum_by_key(table: pa.Table, keys: list[str]) -> pa.Table:
    """Group by ``keys`` and sum all other columns."""
    value_columns = [name for name in table.column_names if name not in keys]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return sums.rename_columns(keys + value_columns)


def merged(batches: Iterable[pa.RecordBatch], keys: list[str]) -> pa.Table:
    """Sum blocks by key into a sorted table, compacting when new rows exceed ``MAX_BUFFERED_ROWS``."""
    release_memory()
    chunks, n_buffered = defaultdict(list), 0
    for row in records(batches):
        table = unpack(row["block"])
        for name in table.column_names:
            chunks[name].append(table[name].to_numpy().copy())
        if (n_buffered := n_buffered + len(table)) > MAX_BUFFERED_ROWS:
            chunks, n_buffered = {
                name: [sums] for name, sums in _sort_and_sum(chunks, keys).items()
            }, 0
    return pa.table(_sort_and_sum(chunks, keys))


def _sort_and_sum(
    chunks: dict[str, list[np.ndarray]], keys: list[str]
) -> dict[str, np.ndarray]:
    """Sort and sum by key, popping columns from ``chunks`` one at a time to limit peak memory."""
    columns = {name: np.concatenate(chunks.pop(name)) for name in list(chunks)}
    order = np.lexsort([columns[key] for key in reversed(keys)])
    is_group_start = np.arange(len(order)) == 0
    for name in columns:
        columns[name] = columns[name][order]
        if name in keys:
            is_group_start[1:] |= columns[name][1:] != columns[name][:-1]
    group_starts = np.flatnonzero(is_group_start)
    for name, values in columns.items():
        columns[name] = (
            values[group_starts]
            if name in keys
            else np.add.reduceat(values, group_starts)
        )
    return columns
