"""A keyed table whose streaming update cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coursemill.sources.store import Table


@dataclass(frozen=True)
class RunningTable:
    """A merge-on-read table: batches append partial results that ``fold`` merges by key.

    ``fold`` must be associative and commutative, like sum, min, max or latest-record selection.
    It is applied on read to produce one row per key. The table is compacted after
    ``compact_after`` batches to keep reads cheap.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, so a replayed batch is not written twice."""
        if self.table.holds(batch_id):
            # The batch is already stored, but it must be consumed for streaming state to advance.
            batch_df.write.save(format="noop", mode="append")
        self.table.append(batch_df, load=batch_id)
        if len(self.table.live_commits()) > self.compact_after:
            self.table.reload(self.read())

    def read(self) -> DataFrame:
        """Return the table as of the last merged batch."""
        return self.fold(self.table.read())
