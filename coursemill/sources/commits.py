"""A commit log for publishing data folders atomically.

Every write goes to a new folder under ``data/``. Once the data is fully written and validated,
an empty marker file under ``commits/`` makes it visible to readers::

    <path>/commits/00000002.replace.<folder>.<load>
    <path>/data/<folder>/...

A job can therefore read one version while writing the next, and an interrupted write leaves the
previous version readable. Nothing is overwritten or deleted. Concurrent writers to the same path
are not supported.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from coursemill.sources import files

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
SCHEMA_FILE = "_schema.json"
# A multi-load commit lists its loads in a file. Its marker ends with this prefix and the last load.
LOADS_FILE, SEVERAL = "_loads.json", "+"


def normalize_load_names(load: object) -> list[str]:
    """Normalize ``load`` (None, a single name or a list of names) to a list of strings."""
    return (
        []
        if load is None
        else list(map(str, load if isinstance(load, list) else [load]))
    )


class Commit(NamedTuple):
    """A committed write. ``load`` is the caller's load name, or the last one if ``several``."""

    number: int
    mode: str
    folder: str
    load: str
    several: bool


@dataclass(frozen=True)
class CommitLog:
    """The log of committed writes under a path."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        commits = []
        for marker in files.list_names(self.spark, f"{self.path}/commits"):
            version, mode, name, label = marker.split(".", 3)
            folder = f"{self.path}/data/{name}"
            load = unquote(label.removeprefix(SEVERAL))
            commits.append(
                Commit(int(version), mode, folder, load, label.startswith(SEVERAL))
            )
        return commits

    def loads_of(self, commit: Commit) -> list[str]:
        """Return the names of all loads in a commit."""
        if commit.several:
            return json.loads(
                files.read_text(self.spark, f"{commit.folder}/{LOADS_FILE}")
            )
        return [commit.load] if commit.load else []

    def new_folder(self) -> str:
        """Return a unique path to write to. Readers ignore it until it is committed."""
        return f"{self.path}/data/{uuid4().hex}"

    def publish(
        self, folder: str, schema: StructType, mode: str, load: object = None
    ) -> None:
        """Commit a folder from :meth:`new_folder`, making it visible to readers."""
        files.create_text(self.spark, f"{folder}/{SCHEMA_FILE}", schema.json())
        version = max((commit.number for commit in self.commits()), default=0) + 1
        load_names = normalize_load_names(load)
        label = quote(load_names[-1], safe="") if load_names else ""
        if len(load_names) > 1:
            files.create_text(
                self.spark, f"{folder}/{LOADS_FILE}", json.dumps(load_names)
            )
            label = SEVERAL + label
        marker = f"{version:08d}.{mode}.{folder.rpartition('/')[2]}.{label}"
        files.create_text(self.spark, f"{self.path}/commits/{marker}")

    def schema(self, commit: Commit) -> StructType:
        """Return the schema of a commit, which is available even if it has no rows."""
        schema_json = files.read_text(self.spark, f"{commit.folder}/{SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))
