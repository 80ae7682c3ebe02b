"""Scheduled entry points: the daily refresh of all layers and the lighter intraday refresh.

Each layer reads the persisted output of the previous layer. Each table tracks its completed loads,
so an interrupted refresh can be rerun and only processes the remaining work.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.deep_json import parse_any_depth
from coursemill.functions.values import decode
from coursemill.operators.joins import union_all
from coursemill.operators.nested import variants_to_json
from coursemill.operators.table_sets import union_tables, summarize_tables
from coursemill.plans.warehouse import detail, endpoints, marts, work_lists
from coursemill.plans.warehouse.catalog import Warehouse, get_table_layer
from coursemill.plans.warehouse.detail import DETAILS, LISTED, UNITS
from coursemill.plans.warehouse.detail_rows import HISTORIES
from coursemill.runtime import map_concurrently, materialize
from coursemill.sources.transport import (
    AS_OF_TIMES_COLUMN,
    BacklogTransport,
    PointInTimeTransport,
    RecordedTransport,
    Transport,
    stamp,
)

STAGING_LIST_COLUMNS = {
    LISTED: tuple(endpoints.PLAN_LISTS),
    UNITS: ("work_programs",),
    DETAILS: (endpoints.PROGRAMMES,),
}
REFRESHED_TABLES = (*STAGING_LIST_COLUMNS, *detail.TABLES, *marts.MARTS)
INTRADAY_TIMES = (time(1), time(4), time(23, 59, 59))


def refresh(warehouse: Warehouse, transport: Transport) -> None:
    """Load one day's crawl into all twelve tables. Dates must be loaded in chronological order."""
    crawl_date = transport.crawl_date
    for name in HISTORIES:
        warehouse[name].require_in_order(crawl_date)
    _refresh_staging(warehouse, transport, crawl_date)
    pending = {
        name: [crawl_date]
        for name in detail.TABLES
        if not warehouse[name].holds(crawl_date)
    }
    detail.load_tables(
        warehouse,
        pending,
        lambda name: _read_staging_table(warehouse, name, crawl_date),
    )
    pending_marts = [
        name for name in marts.MARTS if not warehouse[name].holds(crawl_date)
    ]
    map_concurrently(
        warehouse.spark,
        lambda n: marts.reload_mart(warehouse, n, crawl_date),
        pending_marts,
    )


def refresh_at_timestamps(
    warehouse: Warehouse, transports: Mapping[datetime, Transport]
) -> None:
    """Stage the responses for each timestamp and merge them into the two intraday history tables.

    Timestamps are UTC and must be loaded in order. Multiple timestamps are merged in one rewrite.
    Unchanged responses create no new version. Timestamps that share a :class:`BacklogTransport`
    are fetched together.
    """
    timestamps = sorted(transports)
    pending = {
        name: warehouse[f"{name}_intraday"].dates_to_replay(timestamps)
        for name in HISTORIES
    }
    for as_of in timestamps:
        if isinstance(transport := transports[as_of], BacklogTransport):
            _stage_backlog(warehouse, transport)
        else:
            _refresh_staging(warehouse, transport, as_of)

    def read_snapshot(table_name: str, as_of: datetime) -> DataFrame:
        return _read_staging_table(warehouse, table_name, as_of).withColumn(
            "crawl_date", stamp(as_of)
        )

    def merge_history(name: str) -> None:
        source = detail.TABLES[name]
        history = replace(HISTORIES[name], date_column="effective_at")
        staged_dfs = (
            union_all(read_snapshot(table, ts) for ts in pending[name])
            for table in source.staging
        )
        snapshots = source.rows(*staged_dfs).withColumnRenamed(
            "effective_date", history.date_column
        )
        history.merge_into(
            warehouse[f"{name}_intraday"], materialize(snapshots), pending[name]
        )

    map_concurrently(warehouse.spark, merge_history, filter(pending.get, pending))


def _read_staging_table(warehouse: Warehouse, name: str, load_key: date) -> DataFrame:
    """Read a staging table for a load date or timestamp and parse its JSON columns."""
    crawl_date = load_key.date() if isinstance(load_key, datetime) else load_key
    parsed_cols = {
        column: parse_any_depth(F.col(column)) for column in STAGING_LIST_COLUMNS[name]
    }
    return (
        warehouse[name]
        .read(load_key)
        .withColumns({"crawl_date": F.lit(crawl_date), **parsed_cols})
    )


def _refresh_staging(
    warehouse: Warehouse, transport: Transport, load_key: date
) -> None:
    def stage_tables(sources: Mapping[str, Callable[[Transport], DataFrame]]) -> None:
        pending_tables = [
            name for name in sources if not warehouse[name].holds(load_key)
        ]
        map_concurrently(
            warehouse.spark,
            lambda n: warehouse[n].reload(sources[n](transport), load_key),
            pending_tables,
        )

    def fetch_plan_details(transport: Transport) -> DataFrame:
        requests = work_lists.build_plan_requests(
            _read_staging_table(warehouse, LISTED, load_key)
        )
        return endpoints.plan_details(transport, requests)

    stage_tables({LISTED: endpoints.listed_plans, UNITS: endpoints.listed_units})
    stage_tables({DETAILS: fetch_plan_details})


def _stage_backlog(warehouse: Warehouse, transport: BacklogTransport) -> None:
    """Backfill each staging table's missing timestamps in a single pass over its responses."""

    def build_requests_at(as_of: datetime) -> DataFrame:
        request_cols = {
            "crawl_date": F.lit(transport.crawl_date),
            AS_OF_TIMES_COLUMN: F.array(stamp(as_of)),
        }
        plan_list = _read_staging_table(warehouse, LISTED, as_of)
        return work_lists.build_plan_requests(plan_list).withColumns(request_cols)

    def fetch(name: str, timestamps: list[datetime]) -> DataFrame:
        if name == DETAILS:
            return endpoints.plan_details(
                transport, union_all(map(build_requests_at, timestamps))
            )
        return {LISTED: endpoints.listed_plans, UNITS: endpoints.listed_units}[name](
            transport
        )

    def stage_tables(table_names: tuple[str, ...]) -> None:
        for name in table_names:
            if missing_timestamps := warehouse[name].dates_lacking(transport.moments):
                backlog = materialize(variants_to_json(fetch(name, missing_timestamps)))
                for as_of in missing_timestamps:
                    warehouse[name].reload(_filter_backlog_as_of(backlog, as_of), as_of)

    map_concurrently(warehouse.spark, stage_tables, [(LISTED, DETAILS), (UNITS,)])


def _filter_backlog_as_of(backlog: DataFrame, as_of: datetime) -> DataFrame:
    snapshot = backlog.filter(F.array_contains(AS_OF_TIMES_COLUMN, stamp(as_of))).drop(
        AS_OF_TIMES_COLUMN
    )
    return snapshot.withColumn("crawl_date", F.lit(as_of.date()))


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Refresh the warehouse from one recorded crawl, or all in order, and return row counts."""
    warehouse = Warehouse(spark, folder)
    transport = RecordedTransport(spark, data_dir)
    for crawl_date in [load_date] if load_date else transport.crawl_dates():
        refresh(warehouse, transport.on(crawl_date))

    tables = {
        name: warehouse[name].read().select(*(["status"] if name in HISTORIES else []))
        for name in REFRESHED_TABLES
    }
    name = F.col("table_name")
    return summarize_tables(tables, F.count_if("status").alias("current")).select(
        name,
        decode(
            name, {table: get_table_layer(table) for table in REFRESHED_TABLES}
        ).alias("layer"),
        "row_count",
        F.when(name.isin(*HISTORIES), F.col("current")).alias("current_rows"),
    )


def intraday_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Refresh at one timestamp, or three times per recorded day, and return all versions.

    This job's programme and work program history tables use second-precision timestamps.
    """
    warehouse = Warehouse(spark, folder)
    if as_of:
        refresh_time = as_of.replace(microsecond=0)
        transports = {refresh_time: PointInTimeTransport(spark, data_dir, refresh_time)}
    else:
        crawl_dates = RecordedTransport(spark, data_dir).crawl_dates()
        schedule = tuple(
            datetime.combine(d, t) for d in crawl_dates for t in INTRADAY_TIMES
        )
        transports = dict.fromkeys(
            schedule, BacklogTransport(spark, data_dir, schedule)
        )
    refresh_at_timestamps(warehouse, transports)

    def read_versions(name: str, title: str, state: str) -> DataFrame:
        select_exprs = (
            "id",
            "version",
            f"{title} AS title",
            f"{state} AS state",
            "unit_id",
        )
        return (
            warehouse[f"{name}_intraday"]
            .read()
            .selectExpr(*select_exprs, "effective_at", "status")
        )

    cols_by_table = {
        "dds_plans": ("title", "on_check"),
        "dds_work_programs": ("wp_title", "wp_status"),
    }
    return union_tables(
        {name: read_versions(name, *columns) for name, columns in cols_by_table.items()}
    )
