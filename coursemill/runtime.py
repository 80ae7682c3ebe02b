"""Utilities for materializing intermediate results and running Spark actions concurrently."""

import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from coursemill.sources import files

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder. A cluster gets an
    error instead, because its executors would not see one another's files.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coursemill-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, name: str, path: str | None = None
) -> str:
    """Return ``path`` if given, otherwise a unique output path under the shared folder."""
    return (
        path.rstrip("/") if path else f"{get_shared_folder(spark)}/{name}-{uuid4().hex}"
    )


@cache
def _get_scratch_folder(spark: SparkSession, parent: str) -> str:
    return files.make_scratch_folder(spark, parent)


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Parquet enables column pruning and
    gives the planner accurate size statistics. The files are kept until the application ends.
    ``split_by`` partitions the output by that column to enable partition pruning.
    """
    spark = rows.sparkSession
    path = f"{_get_scratch_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"
    rows.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(rows.schema).parquet(path)


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union :func:`materialize` results that share a schema, using a single scan."""
    folders = {path.rpartition("/")[0] for df in dfs for path in df.inputFiles()}
    return (
        dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*map(unquote, folders))
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Like :func:`materialize`, but uses Spark's internal row format.

    This is much cheaper than Parquet for deeply nested rows when readers need most fields.
    """
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> dict:
    """Run one Spark action per item in a thread pool, so small jobs do not leave the cluster idle.

    Returns a dict mapping each item to its result. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
