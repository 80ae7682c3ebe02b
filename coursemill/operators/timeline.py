"""Change tracking across a series of full snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursemill.functions.values import array_literal, concat_matching_names
from coursemill.operators.dedupe import first_per_key
from coursemill.operators.joins import skew_join
from coursemill.sources.tables import get_distinct_dates


@dataclass(frozen=True)
class SnapshotTimeline:
    """A series of full snapshots in one DataFrame, with the snapshot date in the ``day`` column.

    Rows with a null key are ignored, and each snapshot is deduplicated to the latest row per key
    by ``arrival``. Every window partition is therefore bounded by the number of snapshots.
    """

    rows: DataFrame
    key: str
    day: str
    arrival: str

    @cached_property
    def dates(self) -> list[date]:
        """The snapshot dates in ascending order."""
        return get_distinct_dates(self.rows, self.day)

    def sightings(self, columns: Sequence[str]) -> DataFrame:
        """Return the latest row for each key in each snapshot."""
        keyed_df = self.rows.filter(F.isnotnull(self.key))
        latest_df = first_per_key(
            keyed_df, [self.key, self.day], f"{self.arrival} DESC"
        )
        return latest_df.select(self.key, self.day, *columns)

    def validity_intervals(self, tracked_cols: Sequence[str]) -> DataFrame:
        """Build SCD Type 2 history: one row per key and run of consecutive unchanged snapshots.

        ``valid_to`` is the first snapshot date after the run, and ``end_reason`` indicates whether
        the key was changed or deleted on that date. Both are null for an open interval.
        """
        is_new_version = F.expr("NOT (_in_previous AND _values <=> _before)").cast(
            "int"
        )
        versioned_df = self._steps(tracked_cols).withColumn(
            "version", F.sum(is_new_version).over(self._in_order)
        )
        intervals_df = versioned_df.groupBy(self.key, "version", *tracked_cols).agg(
            F.min(self.day).alias("valid_from"),
            F.max_by("_next_day", self.day).alias("valid_to"),
            F.max_by("_in_next", self.day).alias("_goes_on"),
        )
        reason = "CASE WHEN _goes_on THEN 'changed' WHEN valid_to IS NOT NULL THEN 'deleted' END"
        return intervals_df.withColumns(
            {"version": F.expr("int(version)"), "end_reason": F.expr(reason)}
        ).drop("_goes_on")

    def changes(self, tracked_cols: Sequence[str]) -> DataFrame:
        """Return a change log of keys inserted, reinserted, updated or deleted in each snapshot."""
        changed_cols = concat_matching_names(
            {
                name: F.expr(f"NOT (_values.`{name}` <=> _before.`{name}`)")
                for name in tracked_cols
            }
        )
        change_kind = F.expr("""
            CASE WHEN _previous_day IS NULL THEN NULL
                 WHEN _before IS NULL THEN 'inserted'
                 WHEN NOT _in_previous THEN 'returned'
                 WHEN NOT (_values <=> _before) THEN 'updated' END""")
        deletion = F.expr(
            "CASE WHEN _next_day IS NOT NULL AND NOT _in_next THEN 'deleted' END"
        )
        events = F.stack(
            F.lit(2),
            *(self.day, change_kind, F.when(change_kind == "updated", changed_cols)),
            *("_next_day", deletion, F.lit(None)),
        ).alias(self.day, "change_kind", "changed_columns")
        changes_df = (
            self._steps(tracked_cols)
            .select(self.key, events)
            .filter("change_kind IS NOT NULL")
        )
        return changes_df.select(self.day, self.key, "change_kind", "changed_columns")

    def transitions(self, column: str) -> DataFrame:
        """Return ``from_value``, ``to_value`` and elapsed ``days`` for each change in a column.

        Snapshots missing the key are skipped, and null is treated as a distinct value.
        """
        changes_df = self._steps([column]).filter("NOT (_values <=> _before)")
        return changes_df.select(
            self.key,
            F.col("_before")[column].alias("from_value"),
            F.col(column).alias("to_value"),
            F.datediff(self.day, F.lag(self.day).over(self._in_order)).alias("days"),
        ).filter("days IS NOT NULL")

    def as_of(
        self, events_df: DataFrame, key: str, time_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Join each event to its key's values in the latest snapshot on or before the event date.

        Adds the snapshot date, ``registered`` (whether the key is in it) and ``columns``. Deleted
        keys never fall back to an older snapshot, so a single equi-join is enough.
        """
        eligible_dates = F.filter(
            self._calendar, lambda day: day <= F.to_date(time_col)
        )
        snapshots_df = self.sightings(columns).select(
            F.col(self.key).alias(key),
            self.day,
            F.lit(True).alias("registered"),
            *columns,
        )
        dated_events_df = events_df.withColumn(self.day, F.array_max(eligible_dates))
        return skew_join(dated_events_df, snapshots_df, [key, self.day], "left").fillna(
            {"registered": False}
        )

    @property
    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(self.day)

    @property
    def _calendar(self) -> Column:
        return array_literal(self.dates, "array<date>")

    def _neighbour_date(self, offset: int) -> Column:
        index = F.array_position(self._calendar, F.col(self.day)).cast("int") - 1
        return F.get(self._calendar, index + offset)

    def _steps(self, tracked_cols: Sequence[str]) -> DataFrame:
        """Return deduplicated rows with lagged values and presence flags for adjacent snapshots."""
        previous_day = self._neighbour_date(-1)
        next_day = self._neighbour_date(1)
        values = F.struct(*tracked_cols)
        lagged_df = self.sightings(tracked_cols).withColumns(
            {
                "_values": values,
                "_before": F.lag(values).over(self._in_order),
                "_previous_day": previous_day,
                "_next_day": next_day,
                "_in_previous": F.lag(self.day).over(self._in_order) == previous_day,
                "_in_next": F.lead(self.day).over(self._in_order) == next_day,
            }
        )
        return lagged_df.fillna({"_in_previous": False, "_in_next": False})
