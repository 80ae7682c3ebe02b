"""The detail layer: dimensions, SCD Type 2 histories and bridge tables.

``TABLES`` defines each table's staging sources, transformation and load strategy. The daily
refresh supplies one day's staging tables. Each ``dds_*`` job instead updates a single table
directly from the recorded crawls: it stages all pending crawls and loads them in one write.
"""

from collections import Counter
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.dedupe import find_conflicting_keys
from coursemill.operators.rejects import accepted, reject_missing_key
from coursemill.plans.warehouse import detail_rows, endpoints, work_lists
from coursemill.plans.warehouse.catalog import Warehouse
from coursemill.runtime import checkpoint, map_concurrently, materialize
from coursemill.sources.transport import RecordedTransport, Transport

LISTED = "stg_work_programs"
UNITS = "stg_units"
DETAILS = "stg_plan_detail"


def _load_editors(
    warehouse: Warehouse, name: str, copies: DataFrame, days: list[date]
) -> None:
    """Upsert each editor's latest record and log ids with conflicting records within a crawl."""
    copies = reject_missing_key(materialize(copies))
    conflict_table = warehouse["dds_editor_conflicts"]
    if new_dates := conflict_table.dates_lacking(days):
        new_df = (
            accepted(copies)
            .filter(F.col("crawl_date").isin(new_dates))
            .drop("plan_id", "position")
        )
        conflicts = find_conflicting_keys(new_df, ["crawl_date", "id"])
        conflict_table.append(
            conflicts.withColumnRenamed("crawl_date", "load_date"), new_dates
        )
    warehouse[name].upsert(copies, days, detail_rows.LATEST_EDITOR_ORDER)


def _load_states(
    warehouse: Warehouse, name: str, states: DataFrame, days: list[date]
) -> None:
    warehouse[name].upsert(states, days, "crawl_date DESC")


def _load_units(
    warehouse: Warehouse, name: str, units: DataFrame, days: list[date]
) -> None:
    """Reload the unit dimension and the table of units whose titles conflict across portals."""
    units = materialize(units)
    conflicts = units.filter("titles > 1").withColumn("load_date", F.lit(days[-1]))
    _reload_table(warehouse, "dds_unit_conflicts", conflicts, days)
    _reload_table(warehouse, name, units, days)


def _merge_history(
    warehouse: Warehouse, name: str, snapshots: DataFrame, days: list[date]
) -> None:
    detail_rows.HISTORIES[name].merge_into(
        warehouse[name], materialize(snapshots), days
    )


def _reload_table(
    warehouse: Warehouse, name: str, rows: DataFrame, days: list[date]
) -> None:
    warehouse[name].reload(rows, days, again=True)


class DetailTable(NamedTuple):
    """Load specification for a detail table.

    ``rows`` transforms the ``staging`` tables and ``load`` writes the result. A ``cumulative``
    table requires every crawl, not just the latest.
    """

    staging: tuple[str, ...]
    rows: Callable[..., DataFrame]
    load: Callable[[Warehouse, str, DataFrame, list[date]], None]
    cumulative: bool


TABLES = {
    "dds_editors": DetailTable(
        (DETAILS,), detail_rows.editor_copies, _load_editors, True
    ),
    "dds_states": DetailTable((LISTED,), detail_rows.states, _load_states, True),
    "dds_units": DetailTable((UNITS,), detail_rows.units, _load_units, False),
    "dds_plans": DetailTable(
        (DETAILS,), detail_rows.programme_snapshots, _merge_history, True
    ),
    "dds_work_programs": DetailTable(
        (LISTED, UNITS), detail_rows.work_program_snapshots, _merge_history, True
    ),
    "dds_plan_editors": DetailTable(
        (DETAILS,), detail_rows.plan_editors, _reload_table, False
    ),
    "dds_discipline_plans": DetailTable(
        (LISTED,), detail_rows.discipline_plans, _reload_table, False
    ),
}


def load_tables(
    warehouse: Warehouse,
    pending: dict[str, list[date]],
    read_staging: Callable[[str], DataFrame],
) -> None:
    """Load each table's pending dates, checkpointing shared sources so they are parsed once."""
    ref_counts = Counter(source for name in pending for source in TABLES[name].staging)
    sources = map_concurrently(
        warehouse.spark,
        lambda n: checkpoint(read_staging(n)) if ref_counts[n] > 1 else read_staging(n),
        ref_counts,
    )

    def load_table(name: str) -> None:
        spec, days = TABLES[name], pending[name]
        inputs = (
            sources[n].filter(F.col("crawl_date").isin(days)) for n in spec.staging
        )
        spec.load(warehouse, name, spec.rows(*inputs), days)

    map_concurrently(warehouse.spark, load_table, pending)


def catch_up(warehouse: Warehouse, data_dir: str, *names: str) -> list[DataFrame]:
    """Load pending recorded crawls into the named tables and return their contents.

    No response bodies are read if the tables are already up to date.
    """
    crawls = RecordedTransport(warehouse.spark, data_dir)
    crawl_dates = crawls.crawl_dates()

    def get_pending_dates(name: str) -> list[date]:
        if TABLES[name].cumulative:
            return warehouse[name].dates_to_replay(crawl_dates)
        return [day for day in crawl_dates[-1:] if not warehouse[name].is_at(day)]

    if pending := {name: days for name in names if (days := get_pending_dates(name))}:
        transport = crawls.since(min(days[0] for days in pending.values()))
        load_tables(
            warehouse, pending, lambda source: _fetch_staging_rows(transport, source)
        )
    return [warehouse[name].read() for name in names]


def _fetch_staging_rows(transport: Transport, table_name: str) -> DataFrame:
    """Fetch a staging table's valid rows for all of the transport's crawls."""
    if table_name == DETAILS:
        plans = accepted(endpoints.listed_plans(transport, lists=()))
        return accepted(
            endpoints.plan_details(transport, work_lists.build_plan_requests(plans))
        )
    fetch = {LISTED: endpoints.listed_plans, UNITS: endpoints.listed_units}[table_name]
    return accepted(fetch(transport))


def _reload_and_read(
    warehouse: Warehouse, data_dir: str, name: str, load_date: date | None
) -> DataFrame:
    transport = RecordedTransport(warehouse.spark, data_dir).on(load_date)
    load_tables(
        warehouse,
        {name: [transport.crawl_date]},
        lambda n: _fetch_staging_rows(transport, n),
    )
    return warehouse[name].read()


def dds_editors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the editor dimension, retaining editors that are missing from later crawls."""
    return catch_up(Warehouse(spark, folder), data_dir, "dds_editors")[0]


def dds_states(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the dimension of observed approval states, using fixed ids."""
    return catch_up(Warehouse(spark, folder), data_dir, "dds_states")[0]


def dds_plans(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 history of programmes, with their plan's review status and workload."""
    return catch_up(Warehouse(spark, folder), data_dir, "dds_plans")[0]


def dds_work_programs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 history of work programs, with their unit and status label."""
    return catch_up(Warehouse(spark, folder), data_dir, "dds_work_programs")[0]


def dds_units(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Reload the unit dimension from a single crawl."""
    return _reload_and_read(Warehouse(spark, folder), data_dir, "dds_units", load_date)


def dds_plan_editors(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Reload the bridge table between plans and editors from a single crawl."""
    return _reload_and_read(
        Warehouse(spark, folder), data_dir, "dds_plan_editors", load_date
    )


def dds_discipline_plans(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Reload the bridge table between work programs and programmes from a single crawl."""
    return _reload_and_read(
        Warehouse(spark, folder), data_dir, "dds_discipline_plans", load_date
    )
