"""Parse logged request attempts into typed responses.

An attempt is successful if it has status 200 and its entire body is valid JSON. For each request,
the successful attempt with the highest ``fetch_id`` is selected, so a later failure never
overrides a success. Requests with no successful attempt are retained with a reject reason.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.loose_json import Json, parse
from coursemill.operators.dedupe import first_per_key
from coursemill.operators.joins import skew_join
from coursemill.operators.rejects import REJECT_REASON_COLUMN, accepted, reject
from coursemill.runtime import materialize
from coursemill.session import allow_duplicate_json_keys
from coursemill.sources.transport import (
    AS_OF_TIMES_COLUMN,
    PAGED_ENDPOINTS,
    RecordedTransport,
    Transport,
)

TIMEOUT = "timeout"
HTTP_ERROR = "HTTP error"
INVALID_JSON = "invalid JSON"
NO_RESPONSE = "no response"
BEST_ATTEMPT_ORDER = f"{REJECT_REASON_COLUMN} IS NOT NULL, fetch_id DESC"
PAGE_KEY_COLUMNS = ("crawl_date", "portal_id", "request_key")


def parse_attempts(attempts: DataFrame) -> DataFrame:
    """Parse successful attempts into a ``json`` column and add a reject reason to the rest."""
    allow_duplicate_json_keys(attempts.sparkSession)
    parsed_body = F.when(F.expr("http_status = 200"), parse("body"))
    reason_expr = f"""
        CASE WHEN fetch_id IS NULL THEN '{NO_RESPONSE}'
             WHEN http_status IS NULL THEN '{TIMEOUT}'
             WHEN http_status <> 200 THEN '{HTTP_ERROR}'
             WHEN json IS NULL THEN '{INVALID_JSON}' END"""
    # The explode blocks predicate pushdown, so each body is parsed exactly once.
    parsed_df = attempts.withColumn("json", F.explode(F.array(parsed_body)))
    return parsed_df.withColumn(REJECT_REASON_COLUMN, F.expr(reason_expr))


def select_best_responses(
    attempts: DataFrame, key_columns: Sequence[str], schema: str
) -> DataFrame:
    """Deduplicate attempts to one row per request, with the parsed response in ``answer``.

    Only the response fields in ``schema`` are shuffled. A backfill returns one row per version
    of the response, with the as-of times at which that version was the best in ``moments``.
    """
    response = Json.parsed(F.col("json")).read(schema).alias("answer")
    columns = (
        *key_columns,
        *_get_as_of_columns(attempts),
        "fetch_id",
        "http_status",
        REJECT_REASON_COLUMN,
    )
    parsed_df = parse_attempts(attempts).select(*columns, response)
    if AS_OF_TIMES_COLUMN in parsed_df.columns:
        return _select_best_attempts_as_of(parsed_df, key_columns)
    return first_per_key(parsed_df, key_columns, BEST_ATTEMPT_ORDER)


def _get_as_of_columns(df: DataFrame) -> list[str]:
    return [AS_OF_TIMES_COLUMN] if AS_OF_TIMES_COLUMN in df.columns else []


def _select_best_attempts_as_of(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Select the best attempt for each request at each as-of time.

    An attempt applies from its first as-of time until a better one supersedes it. Deduplicating
    first limits the window to one row per request and as-of time, regardless of the retry count.
    """
    deduped_df = first_per_key(
        df, [*key_columns, f"{AS_OF_TIMES_COLUMN}[0]"], BEST_ATTEMPT_ORDER
    )
    superseded_at_expr = f"""
        min({AS_OF_TIMES_COLUMN}[0]) OVER (PARTITION BY {", ".join(key_columns)} ORDER BY {BEST_ATTEMPT_ORDER}
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    valid_times_expr = f"filter({AS_OF_TIMES_COLUMN}, moment -> _displaced IS NULL OR moment < _displaced)"
    return (
        deduped_df.withColumn("_displaced", F.expr(superseded_at_expr))
        .withColumn(AS_OF_TIMES_COLUMN, F.expr(valid_times_expr))
        .filter(F.size(AS_OF_TIMES_COLUMN) > 0)
        .drop("_displaced")
    )


def fetch_list(transport: Transport, endpoint: str, members: str) -> DataFrame:
    """Return one row per element of a list endpoint, with the fields in ``members`` as columns.

    All successful pages are included. A page with no successful attempt yields one rejected row.
    """
    array_type = f"array<struct<{members}>>"
    is_paged = endpoint in PAGED_ENDPOINTS
    schema = f"results {array_type}" if is_paged else array_type
    pages = select_best_responses(transport.listing(endpoint), PAGE_KEY_COLUMNS, schema)
    results_column = "answer.results" if is_paged else "answer"
    inline_expr = f"inline(nvl2({REJECT_REASON_COLUMN}, array(NULL), {results_column}))"
    return pages.selectExpr(
        *PAGE_KEY_COLUMNS,
        *_get_as_of_columns(pages),
        "http_status",
        REJECT_REASON_COLUMN,
        inline_expr,
    )


def fetch_by_key(
    transport: Transport, endpoint: str, requests: DataFrame, schema: str
) -> DataFrame:
    """Join each row to the response (``answer``) for its ``request_key``, or add a reject reason.

    Duplicate keys are requested once. A ``crawl_date`` column restricts each key to that crawl.
    For a backfill, each row holds its single as-of time in ``moments``.
    """
    requests = materialize(requests)
    key_columns = [
        name for name in ("crawl_date", "request_key") if name in requests.columns
    ]
    attempts = transport.lookup(endpoint, requests.select(*key_columns))
    responses = select_best_responses(attempts, key_columns, schema)
    if AS_OF_TIMES_COLUMN in responses.columns:
        singleton_arrays = F.transform(AS_OF_TIMES_COLUMN, lambda as_of: F.array(as_of))
        # Force a sort-merge join: Spark underestimates the explode output and would broadcast it.
        responses = responses.withColumn(
            AS_OF_TIMES_COLUMN, F.explode(singleton_arrays)
        ).hint("merge")
    joined_df = skew_join(
        requests, responses, [*key_columns, *_get_as_of_columns(responses)], "left"
    )
    return reject(joined_df, F.isnull("fetch_id"), NO_RESPONSE)


def read_latest_responses(
    spark: SparkSession, data_dir: str, endpoint: str, members: str
) -> DataFrame:
    """Read the given fields of an endpoint's latest successful response per key, across crawls."""
    attempts = RecordedTransport(spark, data_dir).listing(endpoint)
    return accepted(select_best_responses(attempts, ["request_key"], members)).select(
        "answer.*"
    )
