"""File-backed tables with atomic commits, so an interrupted job cannot corrupt them.

Writes are committed as described in :mod:`coursemill.sources.commits`. In each commit's folder,
``disposition=kept`` holds the accepted rows and ``disposition=set_aside`` the rejected rows.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain, takewhile
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from coursemill.functions.values import quoted
from coursemill.operators.dedupe import first_per_key, find_duplicate_keys
from coursemill.operators.joins import union_all
from coursemill.operators.nested import variants_to_json
from coursemill.operators.rejects import REJECT_REASON_COLUMN, accepted, union_rejected
from coursemill.operators.table_sets import create_empty_df
from coursemill.operators.upsert import upsert
from coursemill.sources import files
from coursemill.sources.commits import (
    APPEND,
    REPLACE,
    UPSERT,
    Commit,
    CommitLog,
    normalize_load_names,
)

logger = logging.getLogger(__name__)

KEPT = "disposition=kept"
SET_ASIDE = "disposition=set_aside"
KEY_FILE = "_key.json"
MAX_PATCHES = 8


class DuplicateKeyError(ValueError):
    """Raised when a write would violate the table's unique key. The write is not committed."""


@dataclass(frozen=True)
class Table(CommitLog):
    """A table stored in a folder, with an optional declared schema and unique key.

    Each write takes an optional ``load`` name, such as a date or batch number, or a list of names
    for a backfill. An already committed load is skipped unless ``again`` is set, which makes
    restarts idempotent. Rows with a reject reason are quarantined in the same commit. VARIANT
    columns are stored as JSON strings.
    """

    declared: str | None = None
    unique: Sequence[str] = ()
    file_format: str = "parquet"

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current version: the last replace and all later commits."""
        commits = self.commits()
        start = max(
            (commit.number for commit in commits if commit.mode == REPLACE), default=0
        )
        return [commit for commit in commits if commit.number >= start]

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded versions, which a retention policy can remove."""
        live_commits = set(self.live_commits())
        return [
            commit.folder for commit in self.commits() if commit not in live_commits
        ]

    def loads(self) -> list[str]:
        """Return the distinct load names in the order they were first committed."""
        return list(
            dict.fromkeys(chain.from_iterable(map(self.loads_of, self.commits())))
        )

    def holds(self, load: object) -> bool:
        """Return whether the given load, or every load in a list, has been committed."""
        load_names = normalize_load_names(load)
        return bool(load_names) and set(load_names) <= set(self.loads())

    def is_at(self, load: object) -> bool:
        """Return whether ``load`` is the most recently committed load."""
        return any(commit.load == str(load) for commit in self.commits()[-1:])

    def dates_lacking(self, dates: Sequence[date]) -> list[date]:
        """Return the given dates that are not yet loaded, for a table that is loaded by date."""
        loaded_dates = set(self.loads())
        return [day for day in dates if str(day) not in loaded_dates]

    def dates_to_replay(self, dates: Sequence[date]) -> list[date]:
        """Return all dates from the first missing one onward, for tables where load order matters.

        ``dates`` must be in ascending order.
        """
        missing_dates = self.dates_lacking(dates)
        if replay_dates := [
            day for day in dates if missing_dates and day >= missing_dates[0]
        ]:
            self.require_in_order(replay_dates)
        return replay_dates

    def require_in_order(self, days: date | list[date]) -> None:
        """Raise if ``days`` backfills a skipped date without also including all later loads."""
        load_names = normalize_load_names(days)
        later_loads = {load for load in self.loads() if load > load_names[0]} - set(
            load_names
        )
        if later_loads and not self.holds(days):
            raise ValueError(
                f"{self.path} is at {max(later_loads)} and cannot take {load_names[0]}."
            )

    def read(self, load: object = None) -> DataFrame:
        """Read the current table or one load's rows. Later writes do not affect the result."""
        commits = self.live_commits() if load is None else self._commits_of(load)[-1:]
        schema = self._schema_after(commits)
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        base_commits = list(
            takewhile(lambda c: c.mode != UPSERT or c is commits[0], commits)
        )
        base_df = self._scan([commit.folder for commit in base_commits], schema)
        if not (patches := commits[len(base_commits) :]):
            return base_df
        patch_dfs = (
            self._scan([patch.folder], schema).withColumn("_write", F.lit(patch.number))
            for patch in patches
        )
        keys = json.loads(
            files.read_text(self.spark, f"{patches[0].folder}/{KEY_FILE}")
        )
        return upsert(
            base_df, union_all(patch_dfs), keys, "_write DESC" if patches[1:] else None
        )

    def set_aside(self, load: object = None) -> DataFrame:
        """Read the quarantined rows and their reject reasons, for all loads or a single load."""
        commits = self.commits() if load is None else self._commits_of(load)
        folders = [f"{commit.folder}/{SET_ASIDE}" for commit in commits]
        folders = [folder for folder in folders if files.exists(self.spark, folder)]
        if not folders:
            return self.read().withColumn(REJECT_REASON_COLUMN, F.lit("")).limit(0)
        return self.spark.read.option("mergeSchema", True).load(
            folders, self.file_format
        )

    def replace(self, df: DataFrame, load: object = None, again: bool = False) -> Self:
        """Overwrite the data and schema, using the declared schema or else that of ``df``."""
        return self._commit(df, REPLACE, load, self._schema_after([]), again)

    def reload(self, df: DataFrame, load: object = None, again: bool = False) -> Self:
        """Overwrite the data and keep the schema. Columns match by name; missing ones are null."""
        return self._commit(
            df, REPLACE, load, self._schema_after(self.commits()), again
        )

    def append(self, df: DataFrame, load: object = None) -> Self:
        """Append rows. Columns match by name; missing ones are null."""
        return self._commit(df, APPEND, load, self._schema_after(self.commits()))

    def upsert(
        self,
        df: DataFrame,
        load: object = None,
        prefer: str | None = None,
        again: bool = False,
    ) -> Self:
        """Insert or update rows by the unique key.

        The batch is deduplicated by keeping the first row per key in the SQL ordering ``prefer``.
        Without ``prefer``, duplicate keys raise an error. Only the batch is written, as a patch
        that is merged on read. After ``MAX_PATCHES`` patches, a full rewrite compacts the table.
        """
        df = variants_to_json(df)
        batch_df = (
            first_per_key(accepted(df), self.unique, prefer) if prefer else accepted(df)
        )
        live_commits, mode = self.live_commits(), UPSERT
        if len(live_commits) > MAX_PATCHES:
            batch_df = upsert(self.read(), batch_df, self.unique)
            mode = REPLACE
        output_df = union_rejected(batch_df, df)
        return self._commit(
            output_df, mode, load, self._schema_after(live_commits), again
        )

    def _commits_of(self, load: object) -> list[Commit]:
        return [
            commit for commit in self.commits() if str(load) in self.loads_of(commit)
        ]

    def _schema_after(self, commits: Sequence[Commit]) -> StructType | None:
        if commits:
            return self.schema(commits[-1])
        return StructType.fromDDL(self.declared) if self.declared else None

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            [f"{f}/{KEPT}" for f in folders], self.file_format, schema
        )

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        load: object,
        schema: StructType | None,
        again=False,
    ) -> Self:
        if not again and self.holds(load):
            return self
        df = variants_to_json(df)
        schema = schema or df.drop(REJECT_REASON_COLUMN).schema.toNullable()
        folder = self.new_folder()
        self._write(_conform_to_schema(df, schema), folder)
        if self.unique:
            files.create_text(
                self.spark, f"{folder}/{KEY_FILE}", json.dumps(self.unique)
            )
            existing_dfs = [self.read()] if mode == APPEND and self.commits() else []
            combined_df = union_all([*existing_dfs, self._scan([folder], schema)])
            validate_unique_keys(combined_df, self.unique, self.path)
        self.publish(folder, schema, mode, load)
        logger.info("Published %s", folder)
        if files.exists(self.spark, f"{folder}/{SET_ASIDE}"):
            logger.warning("Some rows were set aside in %s/%s", folder, SET_ASIDE)
        return self

    def _write(self, df: DataFrame, folder: str) -> None:
        if REJECT_REASON_COLUMN not in df.columns:
            df.write.save(f"{folder}/{KEPT}", self.file_format)
            return
        labeled_df = df.selectExpr(
            "*", f"nvl2({REJECT_REASON_COLUMN}, 'set_aside', 'kept') AS disposition"
        )
        labeled_df.write.save(folder, self.file_format, partitionBy="disposition")
        files.make_folder(self.spark, f"{folder}/{KEPT}")


def validate_unique_keys(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise :class:`DuplicateKeyError` if ``df`` contains duplicate keys."""
    if duplicate := find_duplicate_keys(df, keys).first():
        raise DuplicateKeyError(f"{name} would hold a key twice: {duplicate.asDict()}")


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to the table schema. Rejected rows keep their extra columns for debugging."""
    source_types = dict(df.dtypes)

    def build_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        target_type = field.dataType.simpleString()
        if source_types.get(field.name) == target_type:
            return name
        return f"CAST({name if field.name in source_types else 'NULL'} AS {target_type}) AS {name}"

    extra_columns = (
        [quoted(name) for name in source_types if name not in schema.names]
        if REJECT_REASON_COLUMN in source_types
        else []
    )
    extra_exprs = (
        f"nvl2({REJECT_REASON_COLUMN}, {name}, NULL) AS {name}"
        for name in extra_columns
    )
    return df.selectExpr(*map(build_cast_expr, schema), *extra_exprs)
