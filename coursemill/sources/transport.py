"""Transports for fetching data from the curriculum portal.

A transport turns requests into a log of attempts with the ``api_responses`` schema. Jobs depend
only on that log, so the same job can run against a live portal (:mod:`coursemill.sources.http`) or
replay the crawls recorded in the input tables.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.joins import skew_join, union_all
from coursemill.runtime import materialize
from coursemill.sources.plan_log import read_all_crawls
from coursemill.sources.tables import (
    get_distinct_dates,
    get_latest_date,
    read_repartitioned,
    read_table,
)

PLAN_DETAIL = "plan_detail"
# The portal paginates these endpoints with PAGE_SIZE rows per page.
PAGED_ENDPOINTS = ("plan_list", "practice", "evaluation_tools")
PAGE_SIZE = 10
# Backlog column listing the as-of timestamps at which a row is valid, in ascending order.
AS_OF_TIMES_COLUMN = "moments"


class Transport(Protocol):
    """A source of logged request attempts. Reading a result twice must return the same rows."""

    crawl_date: date

    def listing(self, endpoint: str) -> DataFrame:
        """Return the attempts for every page of a list endpoint."""

    def lookup(self, endpoint: str, keys: DataFrame) -> DataFrame:
        """Return the attempts for the given keys, requesting each key once.

        ``keys`` may be read twice. It has ``request_key`` and, to pin a crawl, ``crawl_date``.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the crawl logs in ``data_dir`` as of ``crawl_date``.

    Listings cover the crawls from ``first_crawl`` onward, or all crawls by default.
    """

    spark: SparkSession
    data_dir: str
    crawl_date: date = date.max
    first_crawl: date | None = None

    def crawl_dates(self) -> list[date]:
        """Return the distinct crawl dates in ascending order."""
        return get_distinct_dates(
            read_table(self.spark, self.data_dir, "api_responses"), "crawl_date"
        )

    def on(self, crawl_date: date | None = None) -> Self:
        """Return a transport for a single crawl, defaulting to the latest."""
        if crawl_date is None:
            responses_df = read_table(self.spark, self.data_dir, "api_responses")
            crawl_date = get_latest_date(responses_df, "crawl_date")
        return replace(self, crawl_date=crawl_date, first_crawl=crawl_date)

    def since(self, first_crawl: date | None) -> Self:
        """Return a transport for the crawls on or after ``first_crawl``."""
        return replace(self, first_crawl=first_crawl)

    def listing(self, endpoint: str) -> DataFrame:
        """Return the endpoint's recorded attempts within the crawl date range."""
        if endpoint == PLAN_DETAIL:
            log_df = read_all_crawls(self.spark, self.data_dir).withColumn(
                "endpoint", F.lit(endpoint)
            )
        else:
            log_df = read_repartitioned(self.spark, self.data_dir, "api_responses")
            log_df = log_df.filter(F.col("endpoint") == endpoint)
        date_col = F.col("crawl_date")
        log_df = log_df.filter(date_col <= self.crawl_date)
        return (
            log_df.filter(date_col >= self.first_crawl) if self.first_crawl else log_df
        )

    def lookup(self, endpoint: str, keys: DataFrame) -> DataFrame:
        """Return the attempts for the keys, including earlier crawls unless the keys pin one."""
        attempts_df = (
            self if "crawl_date" in keys.columns else self.since(None)
        ).listing(endpoint)
        return skew_join(attempts_df, keys.distinct(), keys.columns, "left_semi")


@dataclass(frozen=True)
class PointInTimeTransport:
    """Replays attempts from any crawl in ``data_dir`` fetched at or before ``moment``."""

    spark: SparkSession
    data_dir: str
    moment: datetime

    @property
    def crawl_date(self) -> date:
        """The date of the as-of timestamp."""
        return self.moment.date()

    def listing(self, endpoint: str) -> DataFrame:
        """Return the attempts and a placeholder row for each page requested on ``crawl_date``."""
        transport = RecordedTransport(self.spark, self.data_dir).on(self.crawl_date)
        pages_df = (
            transport.listing(endpoint)
            .select("crawl_date", "portal_id", "request_key")
            .distinct()
        )
        return union_all([self.lookup(endpoint, pages_df), pages_df])

    def lookup(self, endpoint: str, keys: DataFrame) -> DataFrame:
        """Return the attempts for the given keys as of ``moment``."""
        log_df = RecordedTransport(self.spark, self.data_dir).listing(endpoint)
        attempts_df = log_df.filter(f"fetched_at <= TIMESTAMP_NTZ '{self.moment}'")
        attempts_df = attempts_df.withColumn("crawl_date", F.lit(self.crawl_date))
        return skew_join(attempts_df, keys.distinct(), keys.columns, "left_semi")


@dataclass(frozen=True)
class BacklogTransport:
    """Combines :class:`PointInTimeTransport` results for ascending as-of timestamps in one log.

    Each attempt appears once, with the timestamps at which it is visible in ``moments``, so its
    body is parsed only once.
    """

    spark: SparkSession
    data_dir: str
    moments: tuple[datetime, ...]

    @property
    def crawl_date(self) -> date:
        """The date of the latest as-of timestamp."""
        return self.moments[-1].date()

    def listing(self, endpoint: str) -> DataFrame:
        """Return each page's attempts and a placeholder row for the dates it was requested."""
        log_df = self._recorded(endpoint)
        page_keys = ["portal_id", "request_key"]
        as_of_times = F.filter(
            self._all_moments(), lambda ts: F.array_contains("days", ts.cast("date"))
        )
        pages_df = log_df.groupBy(*page_keys).agg(
            F.collect_set("crawl_date").alias("days")
        )
        pages_df = pages_df.select(
            *page_keys, as_of_times.alias(AS_OF_TIMES_COLUMN)
        ).filter(F.size(AS_OF_TIMES_COLUMN) > 0)
        attempts_df = self._once_made(skew_join(log_df, pages_df, page_keys))
        return union_all(
            [attempts_df, pages_df.withColumn("crawl_date", F.lit(self.crawl_date))]
        )

    def lookup(self, endpoint: str, keys: DataFrame) -> DataFrame:
        """Return the attempts for the given keys, with their as-of timestamps."""
        log_df = self._recorded(endpoint).withColumn(
            AS_OF_TIMES_COLUMN, self._all_moments()
        )
        # Most keys repeat across timestamps. Deduplicate and materialize for an accurate size estimate.
        distinct_keys_df = materialize(keys.distinct())
        return skew_join(
            self._once_made(log_df), distinct_keys_df, keys.columns, "left_semi"
        )

    def _recorded(self, endpoint: str) -> DataFrame:
        return RecordedTransport(self.spark, self.data_dir).listing(endpoint)

    def _all_moments(self) -> Column:
        return F.array(*map(stamp, self.moments))

    def _once_made(self, attempts_df: DataFrame) -> DataFrame:
        """Keep the as-of timestamps at or after ``fetched_at``, dropping attempts with none."""
        visible_times = F.filter(
            AS_OF_TIMES_COLUMN, lambda moment: F.col("fetched_at") <= moment
        )
        attempts_df = attempts_df.withColumns(
            {AS_OF_TIMES_COLUMN: visible_times, "crawl_date": F.lit(self.crawl_date)}
        )
        return attempts_df.filter(F.size(AS_OF_TIMES_COLUMN) > 0)


def stamp(moment: datetime) -> Column:
    """Return ``moment`` as a time-zone-independent ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment}'")
