"""Staging jobs: fetch an endpoint's request keys, persist the result and return the stored table.

Each job takes the warehouse ``folder`` and creates an empty warehouse if it is omitted.
``transport`` defaults to the latest recorded crawl. Failed requests and invalid records are
quarantined with a rejection reason; see :meth:`Table.set_aside`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.loose_json import parse_json_column
from coursemill.functions.values import join_non_null
from coursemill.operators.nested import variants_to_json
from coursemill.operators.rejects import accepted
from coursemill.operators.upsert import add_upsert_action
from coursemill.plans.warehouse import endpoints, work_lists
from coursemill.plans.warehouse.catalog import Warehouse
from coursemill.runtime import materialize
from coursemill.sources.tables import read_table
from coursemill.sources.transport import RecordedTransport, Transport

SECOND_TOOL_BATCH_DATE = date(2023, 11, 1)


def _concat_ids(json_col: str) -> Column:
    return join_non_null(parse_json_column(json_col).records("id bigint")["id"])


def get_or_fetch_plan_list(
    warehouse: Warehouse, transport: Transport, again: bool = False
) -> DataFrame:
    """Return the stored plan list, reloading it if its crawl date differs or ``again`` is set."""
    table = warehouse["stg_work_programs"]
    crawl_date = transport.crawl_date
    if again or not table.is_at(crawl_date):
        table.reload(endpoints.listed_plans(transport), crawl_date, again=True)
    return table.read()


def stg_work_programs(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Reload the plan list, with each plan's programmes and work programs as JSON strings."""
    transport = transport or RecordedTransport(spark, data_dir).on(load_date)
    return get_or_fetch_plan_list(Warehouse(spark, folder), transport, again=True)


def stg_practice(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Reload the internship list."""
    transport = transport or RecordedTransport(spark, data_dir).on(load_date)
    internships = endpoints.fetch_internships(transport)
    return Warehouse(spark, folder)["stg_practice"].reload(internships).read()


def stg_units(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Replace the units of every portal, with each unit's work programs as a JSON string."""
    units = endpoints.listed_units(
        transport or RecordedTransport(spark, data_dir).on(load_date)
    )
    return Warehouse(spark, folder)["stg_units"].replace(units).read()


def stg_plan_detail(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
    transport: Transport | None = None,
    above: int | None = None,
) -> DataFrame:
    """Replace the details of the staged plans, optionally only for ids greater than ``above``."""
    transport = transport or RecordedTransport(spark, data_dir).on(load_date)
    warehouse = Warehouse(spark, folder)
    plan_list = get_or_fetch_plan_list(warehouse, transport)
    plan_list = plan_list.withColumn("crawl_date", F.lit(transport.crawl_date))
    details = endpoints.plan_details(
        transport, work_lists.build_plan_requests(plan_list, above)
    )
    return warehouse["stg_plan_detail"].replace(details).read()


def stg_wp_detail(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Reload the syllabus details of every work program the crawler has ever requested."""
    recorded_transport = RecordedTransport(spark, data_dir)
    requests = work_lists.get_recorded_requests(recorded_transport, "wp_detail")
    syllabi = endpoints.fetch_syllabi(transport or recorded_transport, requests)
    return Warehouse(spark, folder)["stg_wp_detail"].reload(syllabi).read()


def stg_disc_by_year(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Reload each active plan's work programs for this academic year and return their ids."""
    transport = transport or RecordedTransport(spark, data_dir).on()
    requests = work_lists.build_requests(work_lists.active_plans(transport), "id")
    year_programs = endpoints.year_programs(transport, requests.select("request_key"))
    staged_df = (
        Warehouse(spark, folder)["stg_disc_by_year"].reload(year_programs).read()
    )
    return staged_df.select(
        "id",
        "ap_isu_id",
        "title",
        _concat_ids("work_programs").alias("work_program_ids"),
    )


def stg_evaluation_tools(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff_date: date = SECOND_TOOL_BATCH_DATE,
    transport: Transport | None = None,
) -> DataFrame:
    """Upsert assessment tools in two batches: fetched before ``cutoff_date``, then on or after it.

    Within a batch, the latest record per tool is kept. ``action`` is the second batch's upsert
    action. A rerun reapplies only the second batch, so stale records are never restored. If
    ``transport`` is given, the portal's paginated tool list is the only batch.
    """
    table = Warehouse(spark, folder)["stg_evaluation_tools"]
    if transport:
        before_df = table.read()
        updates_df = materialize(endpoints.fetch_assessment_tools(transport))
        after_df = table.upsert(updates_df, prefer=endpoints.LATEST_TOOL_ORDER).read()
        return add_upsert_action(after_df, before_df, accepted(updates_df), ["id"])
    records = read_table(spark, data_dir, "tool_records")
    is_first_batch = F.col("fetched_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    load_key = f"before {cutoff_date}"
    before_df = table.upsert(
        records.filter(is_first_batch), load_key, prefer="record_id DESC"
    ).read(load_key)
    after_df = table.upsert(
        records.filter(~is_first_batch), prefer="record_id DESC"
    ).read()
    return add_upsert_action(
        after_df, before_df, records.filter(~is_first_batch), ["id"]
    )


def stg_markup(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Refetch and upsert the markup of unmarked disciplines, and return the table with item ids.

    The table is seeded from ``wp_markup``. If several codes return the same id, the row for the
    smallest code is kept. ``action`` is the upsert action applied to each row.
    """
    transport = transport or RecordedTransport(spark, data_dir)
    table = Warehouse(spark, folder)["stg_markup"]
    before_df = table.reload(
        read_table(spark, data_dir, "wp_markup"), load="initial copy"
    ).read()
    codes = work_lists.codes_to_refresh(spark, data_dir, work_lists.LAST_CLOSED_INTAKE)
    requests = work_lists.build_requests(codes, "discipline_code").select("request_key")
    updates_df = materialize(variants_to_json(endpoints.markup(transport, requests)))
    after_df = table.upsert(updates_df, prefer="request_key").read()
    return add_upsert_action(after_df, before_df, accepted(updates_df), ["id"]).select(
        "id",
        "title",
        "discipline_code",
        _concat_ids("prerequisites").alias("prerequisite_ids"),
        _concat_ids("outcomes").alias("outcome_ids"),
        "action",
    )


def stg_plan_description(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Upsert the registry description of every programme in the plan list, excluding blocks."""
    transport = transport or RecordedTransport(spark, data_dir).on()
    descriptions = work_lists.fetch_programme_descriptions(
        transport, work_lists.registry_ids(transport)
    )
    table = Warehouse(spark, folder)["stg_plan_description"]
    crawl_date = transport.crawl_date
    dedupe_order = work_lists.LATEST_DESCRIPTION_ORDER
    return table.upsert(
        materialize(descriptions), crawl_date, dedupe_order, again=True
    ).read()


def stg_plan_blocks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append each recorded crawl's registry descriptions and blocks, and return the main columns.

    Crawls that are already loaded are neither read nor appended again.
    """
    table = Warehouse(spark, folder)["stg_plan_blocks"]
    recorded_transport = RecordedTransport(spark, data_dir)
    if pending_dates := table.dates_lacking(recorded_transport.crawl_dates()):
        transport = recorded_transport.since(pending_dates[0])
        requests = work_lists.get_recorded_requests(
            transport, "plan_description", "crawl_date"
        )
        requests = requests.filter(F.col("crawl_date").isin(pending_dates))
        descriptions = variants_to_json(
            endpoints.fetch_registry_descriptions(transport, requests)
        )
        descriptions = materialize(descriptions, split_by="crawl_date")
        for crawl_date in pending_dates:
            table.append(
                descriptions.filter(F.col("crawl_date") == crawl_date), load=crawl_date
            )
    return table.read().select(
        "crawl_date",
        "id",
        "edu_program_name",
        "lang",
        "total_intensity",
        "selection_year",
        "disciplines_blocks",
        "blocks",
    )
