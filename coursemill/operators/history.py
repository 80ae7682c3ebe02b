"""Slowly changing dimension (SCD) Type 2 history built from full snapshots, with soft deletes.

A history holds one row, or version, per key and distinct combination of tracked values:

* its effective date is that of the first snapshot containing the combination;
* its version number ranks the key's combinations in order of appearance;
* its status is true only for the latest version of a key present in the latest snapshot.

A key missing from the latest snapshot becomes inactive, and is reactivated with its original date
if it reappears unchanged. Comparisons are type-aware and null-safe. Snapshots are identified by
date or, if there are several per day, by a UTC ``datetime``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import quoted
from coursemill.operators.dedupe import flag_latest
from coursemill.operators.joins import union_all
from coursemill.operators.numbering import (
    add_group_row_numbers_by_range,
    add_group_row_numbers,
)
from coursemill.operators.rejects import accepted, reject_missing_key, union_rejected
from coursemill.sources.store import Table

ROWS_PER_BLOCK = 100_000


def _to_sql_literal(as_of: date) -> str:
    return f"{'TIMESTAMP_NTZ' if isinstance(as_of, datetime) else 'DATE'} '{as_of}'"


@dataclass(frozen=True)
class History:
    """Configuration and merge logic for an SCD Type 2 table.

    Attributes:
        key: The column that identifies a record.
        carried: Columns taken from a version's first row and excluded from change detection.
        arrival: An integer column that orders the rows within a snapshot, and is not stored.
            Without it, versions with the same date are numbered by their values, nulls last.
        one_row_per_key: Assume that keys are unique within each snapshot. A key then has at most
            one version per snapshot, which makes numbering cheaper.
        record_reverts: Compare with a key's latest version only, so that A, B, A produces three
            versions instead of leaving B current. Snapshots must then be merged one at a time.
        date_column, version_column, status_column: The names of the SCD metadata columns.
    """

    key: str = "id"
    carried: Sequence[str] = ()
    arrival: str | None = None
    one_row_per_key: bool = False
    record_reverts: bool = False
    date_column: str = "effective_date"
    version_column: str = "version"
    status_column: str = "status"

    def stamp(self, df: DataFrame, as_of: date) -> DataFrame:
        """Set the effective date to ``as_of`` where it is missing."""
        existing = self.date_column if self.date_column in df.columns else "NULL"
        return df.withColumn(
            self.date_column, F.expr(f"coalesce({existing}, {_to_sql_literal(as_of)})")
        )

    def start(self, snapshots: DataFrame, as_of: date) -> DataFrame:
        """Build the initial history. See :meth:`merge`."""
        return self.merge(None, snapshots, as_of)

    def merge(
        self, history: DataFrame | None, snapshots: DataFrame, as_of: date
    ) -> DataFrame:
        """Merge the full snapshot for ``as_of`` into the history, dropping rows with a null key.

        ``snapshots`` may also contain earlier unmerged snapshots, with their dates in the date
        column. The result is equivalent to merging them sequentially, at the cost of one merge.
        Columns that are new to the history are treated as ``carried``.
        """
        date_col = self.date_column
        version = self.version_column
        status = self.status_column
        if conflicts := {version, status} & set(snapshots.columns):
            raise ValueError(
                f"The snapshot has its own {min(conflicts)!r}; choose another name."
            )
        incoming = self.stamp(
            snapshots.filter(f"{self.key} IS NOT NULL"), as_of
        ).selectExpr(
            "*",
            f"int(NULL) AS {version}",
            f"{date_col} = {_to_sql_literal(as_of)} AS _live",
        )
        df = incoming if history is None else union_all([history, incoming])
        if self.one_row_per_key:
            # Keys cannot be skewed, so the aggregation and the numbering can share one shuffle.
            df = df.repartition(self.key)

        metadata_cols = (self.key, self.arrival, date_col, version, status, "_live")
        value_cols = [name for name in df.columns if name not in metadata_cols]
        compare_cols = set(value_cols if history is None else history.columns) - set(
            self.carried
        )
        tracked = [quoted(name) for name in value_cols if name in compare_cols]
        carried = [quoted(name) for name in value_cols if name not in compare_cols]
        return self._numbered(
            self._distinct_versions(df, tracked, carried), tracked
        ).selectExpr(
            self.key,
            *map(quoted, value_cols),
            date_col,
            f"int(_position) AS {version}",
            f"_marked AND _position = _group_size AS {status}",
        )

    def merge_into(
        self, table: Table, snapshots: DataFrame, as_of: date | list[date]
    ) -> Table:
        """Merge snapshots for one date or an ascending list of dates into ``table`` in one rewrite.

        Rows with a null key are rejected. Re-merging dates is a no-op. A late-arriving date is only
        accepted together with all later dates, whose versions are then rebuilt.
        """
        dates = as_of if isinstance(as_of, list) else [as_of]
        table.require_in_order(dates)
        if table.holds(dates):
            return table
        snapshots = reject_missing_key(snapshots, self.key)
        before_batch = f"{self.date_column} < {_to_sql_literal(dates[0])}"
        history = table.read().filter(before_batch) if table.commits() else None
        merged = self.merge(history, accepted(snapshots), dates[-1])
        return table.replace(union_rejected(merged, snapshots), as_of)

    def _distinct_versions(
        self, df: DataFrame, tracked: list[str], carried: list[str]
    ) -> DataFrame:
        """Deduplicate versions. Existing ones keep their number; new ones have a null number."""
        date_col = self.date_column
        version = self.version_column
        group_cols = [self.key, *tracked]
        if self.record_reverts:
            df = flag_latest(df, [self.key], version, "_is_last")
            group_cols.append(F.expr(f"if(_is_last, NULL, {version}) AS _closed"))
        aggs = [
            f"min({date_col}) AS {date_col}",
            f"min({version}) AS {version}",
            "max(_live) AS _live",
        ]
        first_row_cols = [self.arrival, *carried] if self.arrival else carried
        first_row = (
            f"min(struct({version} IS NULL, {date_col}, {', '.join(first_row_cols)}))"
        )
        aggs += [f"{first_row}.{name} AS {name}" for name in first_row_cols]
        return df.groupBy(*group_cols).agg(*map(F.expr, aggs))

    def _numbered(self, df: DataFrame, tracked: list[str]) -> DataFrame:
        """Number versions per key: existing first, then new ones by date and arrival (or value)."""
        date_col = self.date_column
        version = self.version_column
        is_active = "_live IS TRUE"
        if self.one_row_per_key:
            return add_group_row_numbers(
                df, self.key, f"{version} NULLS LAST, {date_col}", mark=is_active
            )
        if not self.arrival:
            order_by = [
                F.asc_nulls_last(name) for name in (version, date_col, *tracked)
            ]
            return add_group_row_numbers_by_range(df, self.key, order_by, is_active)
        block_expr = f"""
            {version} IS NULL, {version} div {ROWS_PER_BLOCK},
            nvl2({version}, NULL, struct(
                {date_col}, {self.arrival} IS NULL, {self.arrival} div {ROWS_PER_BLOCK}))"""
        order_by = f"{version} NULLS LAST, {date_col}, {self.arrival} NULLS LAST"
        return add_group_row_numbers(df, self.key, order_by, block_expr, is_active)
