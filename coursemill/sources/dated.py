"""Daily table snapshots, partitioned by date."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import quoted
from coursemill.operators.cleaning import drop_empty_columns
from coursemill.operators.joins import union_all
from coursemill.operators.table_sets import create_empty_df
from coursemill.sources import files
from coursemill.sources.commits import APPEND, Commit, CommitLog
from coursemill.sources.csv_files import CSV_OPTIONS


@dataclass(frozen=True)
class DailySnapshotStore(CommitLog):
    """Daily snapshots stored in a folder as Parquet or CSV.

    Each commit has one partition per day, and a day's snapshot comes from the latest commit that
    contains it. A rerun therefore atomically replaces only that day, even if it writes no rows.
    """

    date_column: str
    file_format: str = "parquet"

    def write(
        self, df: DataFrame, days: Sequence[date], drop_empty: bool = False
    ) -> Self:
        """Write snapshots for the given days in a single pass.

        With ``drop_empty``, each day is written separately, omitting its empty columns.
        """
        if drop_empty:
            required_columns = [self.date_column, df.drop(self.date_column).columns[0]]
            for day in days:
                snapshot_df = df.filter(F.col(self.date_column) == day)
                self.write(
                    drop_empty_columns(snapshot_df, keep=required_columns), [day]
                )
            return self
        folder = self.new_folder()
        filtered_df = df.filter(F.col(self.date_column).isin(list(days)))
        writer = filtered_df.write.format(self.file_format).options(**self._options)
        writer.partitionBy(self.date_column).save(folder)
        for day in days:
            files.make_folder(self.spark, f"{folder}/{self.date_column}={day}")
        self.publish(folder, df.schema, APPEND)
        return self

    def days(self) -> list[date]:
        """Return the snapshot dates in ascending order."""
        return sorted(self._latest_writes())

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read snapshots for ``days`` (default: all) without listing files in other partitions."""
        commits = self.commits()
        commit_by_day = self._latest_writes()
        if not commits or not set(days or ()) <= commit_by_day.keys():
            raise FileNotFoundError(f"{self.path} has no copy of {days or 'any day'}.")
        days_by_commit = defaultdict(list)
        for day in commit_by_day if days is None else days:
            days_by_commit[commit_by_day[day]].append(day)
        scans = [
            self._scan(commit, commit_days)
            for commit, commit_days in days_by_commit.items()
        ]
        return (
            union_all(scans)
            if scans
            else create_empty_df(self.spark, self.schema(commits[-1]))
        )

    @property
    def _options(self) -> dict[str, str]:
        return CSV_OPTIONS if self.file_format == "csv" else {}

    def _latest_writes(self) -> dict[date, Commit]:
        prefix = f"{self.date_column}="
        return {
            date.fromisoformat(name.removeprefix(prefix)): commit
            for commit in self.commits()
            for name in files.list_names(self.spark, commit.folder)
            if name.startswith(prefix)
        }

    def _scan(self, commit: Commit, days: Sequence[date]) -> DataFrame:
        schema = self.schema(commit)
        folders = [f"{commit.folder}/{self.date_column}={day}" for day in days]
        reader = self.spark.read.options(basePath=commit.folder, **self._options)
        return reader.load(folders, self.file_format, schema).select(
            *map(quoted, schema.names)
        )
