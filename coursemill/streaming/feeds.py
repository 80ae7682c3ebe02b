"""Read input tables as streams and run queries until all available data is processed."""

from collections.abc import Callable
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from coursemill.session import session_settings
from coursemill.sources import files
from coursemill.sources.commits import REPLACE, CommitLog
from coursemill.sources.tables import SCHEMAS, read_table, table_path

DEFAULT_NUM_BATCHES = 3
MIN_PART_BYTES = 256 * 1024
# Late rows are never dropped, so there is no watermark. RocksDB keeps state on disk, off the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


class ChangedSourceError(RuntimeError):
    """A single-file source changed after its stream started, so new rows cannot be identified."""


class StreamSource:
    """Exposes an input table as the streaming DataFrame ``rows``, checkpointed under ``folder``.

    Existing rows arrive in about ``batches`` micro-batches. A directory is monitored in place, so
    files added later are also processed. A single-file table is split into part files once and
    must not change afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        folder: str,
        batches: int = DEFAULT_NUM_BATCHES,
    ):
        self.spark, self.folder = spark, folder
        self.settings = {
            key: spark.conf.get(key, value) for key, value in STATE_STORE_CONFIG.items()
        }
        source_path = table_path(data_dir, name)
        if not files.is_folder(spark, source_path):
            max_tasks = (
                files.get_size_bytes(spark, source_path) // (batches * MIN_PART_BYTES)
                + 1
            )
            parts_per_batch = min(max_tasks, spark.sparkContext.defaultParallelism)
            source_path = self._cut(
                source_path,
                read_table(spark, data_dir, name),
                batches * parts_per_batch,
            )
        files_per_batch = max(
            ceil(files.count_data_files(spark, source_path) / batches), 1
        )
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        self.rows = reader.schema(SCHEMAS[name]).parquet(source_path)

    def catch_up(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` on each new micro-batch of ``stream_df``, then stop.

        ``stream_df`` is derived from ``rows``. After a crash, the last batch is replayed with the
        same batch ID, which ``process_batch`` must use as the load ID for its writes.
        """
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        # A query copies the session config at startup, so override it only while starting.
        with _QUERY_START_LOCK, session_settings(self.spark, self.settings):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        query.awaitTermination()

    def _cut(self, source_path: str, df: DataFrame, num_parts: int) -> str:
        commit_log = CommitLog(self.spark, f"{self.folder}/parts")
        signature = files.get_file_signature(self.spark, source_path)
        if not commit_log.commits():
            output_path = commit_log.new_folder()
            df.write.option("maxRecordsPerFile", ceil(df.count() / num_parts)).parquet(
                output_path
            )
            commit_log.publish(output_path, df.schema, REPLACE, signature)
        [commit] = commit_log.commits()
        if commit.load != signature:
            raise ChangedSourceError(
                f"{source_path} has changed. Stream a folder, or start afresh."
            )
        return commit.folder
