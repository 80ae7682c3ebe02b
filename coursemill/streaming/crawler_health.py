"""Streaming jobs that monitor crawler health from its request attempts.

Each attempt is counted once, even if it arrives late or is duplicated. Rerun a job with the same
``folder`` to resume from its checkpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.dedupe import first_per_key
from coursemill.operators.joins import skew_join
from coursemill.operators.rejects import REJECT_REASON_COLUMN
from coursemill.operators.retries import HOUR, find_first_successful_retries
from coursemill.runtime import resolve_output_folder
from coursemill.sources.answers import HTTP_ERROR, INVALID_JSON, TIMEOUT, parse_attempts
from coursemill.sources.store import Table
from coursemill.streaming.feeds import DEFAULT_NUM_BATCHES, StreamSource
from coursemill.streaming.running_table import RunningTable

# SQL expressions for a single attempt's contribution to each hourly metric.
HOURLY_METRICS = {
    "attempts": "1",
    "timeouts": f"int({REJECT_REASON_COLUMN} <=> '{TIMEOUT}')",
    "http_errors": f"int({REJECT_REASON_COLUMN} <=> '{HTTP_ERROR}')",
    "bad_bodies": f"int({REJECT_REASON_COLUMN} <=> '{INVALID_JSON}')",
    "usable": f"int({REJECT_REASON_COLUMN} IS NULL)",
    "usable_bytes": f"nvl2({REJECT_REASON_COLUMN}, 0, octet_length(body))",
}
HOURLY_METRICS_SCHEMA = "endpoint string, hour_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in HOURLY_METRICS
)

REQUEST_KEY_COLUMNS = ("portal_id", "endpoint", "request_key")
ATTEMPT_SCHEMA = """
    fetch_id bigint, portal_id bigint, endpoint string, request_key string, micros bigint,
    hour bigint, usable boolean"""
MATCH_SCHEMA = """
    fetch_id bigint, endpoint string, request_key string, repaired_by bigint, wait_seconds bigint,
    batch_id bigint"""


def _sum_hourly_metrics(figures: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in HOURLY_METRICS)
    return figures.groupBy("endpoint", "hour_start").agg(*sum_exprs)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Count successes, timeouts, HTTP errors and invalid JSON bodies per endpoint and hour."""
    folder = resolve_output_folder(spark, "health-stream", folder)
    hourly_table = RunningTable(
        Table(spark, f"{folder}/hours", HOURLY_METRICS_SCHEMA), _sum_hourly_metrics
    )
    source = StreamSource(spark, data_dir, "api_responses", folder, batches)
    # Validate bodies before deduplicating so the shuffle carries small metrics instead of bodies.
    metrics_df = (
        parse_attempts(source.rows)
        .selectExpr(
            "fetch_id",
            "endpoint",
            "timestampadd(HOUR, hour(fetched_at), date(fetched_at)::timestamp_ntz) AS hour_start",
            *(f"{expr} AS {name}" for name, expr in HOURLY_METRICS.items()),
        )
        .dropDuplicates(["fetch_id"])
    )
    source.catch_up(
        metrics_df,
        lambda batch_df, batch_id: hourly_table.merge(
            _sum_hourly_metrics(batch_df), batch_id
        ),
    )
    return hourly_table.read()


def _sort_by_event_time(attempts: DataFrame) -> DataFrame:
    return attempts.orderBy("micros")


def _get_latest_matches(matches: DataFrame) -> DataFrame:
    return first_per_key(matches, ["fetch_id"], "batch_id DESC")


def _rematch_failures(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Recompute the retry match for each failure that the new attempts can affect.

    These are failures of the same requests in the hour of a new attempt or the hour before.
    Attempts are stored in time order, and the hour filter, whose size is bounded by the time span,
    is pushed down to the scan. A very late row therefore reads only its adjacent hours rather than
    every hour since.
    """
    batch_hours = new_df.agg(F.collect_set("hour")).first()[0]

    def in_batch_hours(*offsets: int) -> Column:
        return F.col("hour").isin(
            sorted({hour + offset for hour in batch_hours for offset in offsets})
        )

    request_keys_df = new_df.select(*REQUEST_KEY_COLUMNS).distinct()
    candidates_df = skew_join(
        stored_df.filter(in_batch_hours(-1, 0, 1)),
        request_keys_df,
        REQUEST_KEY_COLUMNS,
        "left_semi",
    )
    failures_df = candidates_df.filter(
        ~F.col("usable") & in_batch_hours(-1, 0)
    ).distinct()
    retries_df = find_first_successful_retries(
        failures_df, candidates_df.filter("usable"), REQUEST_KEY_COLUMNS
    )
    return failures_df.join(retries_df, "fetch_id", "left")


def stream_retry_recovery(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return each failed attempt with its first successful retry within an hour, or nulls if none.

    A stream-stream join would need a watermark and drop late rows. Instead, attempts are stored
    without their bodies, and a failure's row is updated whenever a later batch may affect it.
    """
    folder = resolve_output_folder(spark, "retry-stream", folder)
    attempts_table = RunningTable(
        Table(spark, f"{folder}/attempts", ATTEMPT_SCHEMA), _sort_by_event_time
    )
    matches_table = RunningTable(
        Table(spark, f"{folder}/matches", MATCH_SCHEMA), _get_latest_matches
    )

    def match_retries(batch_df: DataFrame, batch_id: int) -> None:
        with_hour_df = batch_df.withColumn(
            "hour", F.expr(f"(micros - pmod(micros, {HOUR})) div {HOUR}")
        )
        attempts_table.merge(with_hour_df.sortWithinPartitions("micros"), batch_id)
        updates_df = _rematch_failures(
            attempts_table.table.read(), attempts_table.table.read(batch_id)
        )
        matches_table.merge(
            updates_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    source = StreamSource(spark, data_dir, "api_responses", folder, batches)
    attempts_df = parse_attempts(source.rows).selectExpr(
        "fetch_id",
        *REQUEST_KEY_COLUMNS,
        "unix_micros(to_timestamp(concat(string(fetched_at), 'Z'))) AS micros",
        f"{REJECT_REASON_COLUMN} IS NULL AS usable",
    )
    source.catch_up(attempts_df, match_retries)
    return matches_table.read().drop("batch_id")
