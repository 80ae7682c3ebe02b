"""HTTP transport for crawling a live portal from the executors."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.runtime import materialize
from coursemill.sources import http_client
from coursemill.sources.answers import PAGE_KEY_COLUMNS, select_best_responses
from coursemill.sources.transport import PAGE_SIZE, PAGED_ENDPOINTS

# Serialize the client module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http_client)


class PortalError(RuntimeError):
    """Raised when a list cannot be paginated because the portal returned no total row count."""


@dataclass(frozen=True)
class HttpTransport:
    """A transport that sends live HTTP requests.

    Keys are partitioned across at most ``max_in_flight`` tasks and each task sends requests
    sequentially, which limits the load each call puts on the portal. Attempts are materialized to
    the shared folder first, so neither a later action nor executor loss resends the requests.

    Attributes:
        urls: URL template per endpoint, with a ``{key}`` placeholder for the key or page number.
        authorize: Returns the request headers. Each task calls it again every ``renew_every``
            keys, and after a 401.
        send: Performs one request; see :func:`coursemill.sources.http_client.send`.
    """

    spark: SparkSession
    urls: Mapping[str, str]
    crawl_date: date
    authorize: Callable[[], Mapping[str, str]] = dict
    portal_id: int = 1
    max_in_flight: int = 50
    renew_every: int = 100
    max_attempts: int = 3
    backoff_seconds: float = 1.0
    send: http_client.SendFn = http_client.send

    def listing(self, endpoint: str) -> DataFrame:
        """Fetch the first page, then use its ``count`` to fetch the remaining pages."""
        if endpoint not in PAGED_ENDPOINTS:
            return self.lookup(
                endpoint, self.spark.range(1).selectExpr("'all' AS request_key")
            )
        first_page_df = self.lookup(endpoint, self._pages(1, 1))
        (count,) = (
            select_best_responses(first_page_df, PAGE_KEY_COLUMNS, "count bigint")
            .select("answer.count")
            .first()
        )
        if count is None:
            raise PortalError(f"The first page of {endpoint} gave no row count.")
        last_page = ceil(count / PAGE_SIZE)
        return first_page_df.unionByName(
            self.lookup(endpoint, self._pages(2, last_page))
        )

    def lookup(self, endpoint: str, keys: DataFrame) -> DataFrame:
        """Fetch each distinct key, retrying on timeouts, server errors and truncated bodies."""
        client = http_client.HttpClient(
            self.urls[endpoint],
            self.authorize,
            self.send,
            self.renew_every,
            self.max_attempts,
            self.backoff_seconds,
        )
        partitioned_keys = (
            keys.select("request_key")
            .repartition(self.max_in_flight, "request_key")
            .distinct()
        )
        attempts = materialize(
            partitioned_keys.mapInArrow(client.fetch, http_client.ATTEMPT_SCHEMA)
        )
        return attempts.withColumns(
            {
                "portal_id": F.lit(self.portal_id).cast("bigint"),
                "endpoint": F.lit(endpoint),
                "crawl_date": F.lit(self.crawl_date),
            }
        )

    def _pages(self, first_page: int, last_page: int) -> DataFrame:
        return self.spark.range(first_page, last_page + 1).selectExpr(
            "string(id) AS request_key"
        )
