"""Build the lists of keys that the staging jobs request from the portal."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.codes import APPROVED
from coursemill.functions.loose_json import Json, is_empty_list
from coursemill.functions.values import decode
from coursemill.operators.dedupe import first_per_key
from coursemill.operators.joins import skew_join
from coursemill.operators.numbering import add_row_numbers
from coursemill.operators.rejects import accepted, reject_missing_key
from coursemill.plans.warehouse import endpoints
from coursemill.runtime import materialize
from coursemill.sources.tables import read_table
from coursemill.sources.transport import RecordedTransport, Transport

# Last graduated intake by programme length in years. The registry returns both as strings.
LAST_GRADUATED_INTAKE = {"2": "2020", "4": "2018"}
# Markup is refreshed for intakes after this year.
LAST_CLOSED_INTAKE = 2018
# When deduplicating descriptions by id, keep the one requested last.
LATEST_DESCRIPTION_ORDER = "ap_isu_id DESC, position DESC"


def build_requests(df: DataFrame, key_col: str) -> DataFrame:
    """Add a string ``request_key`` column from ``key_col``, dropping rows with a null key."""
    return df.filter(F.isnotnull(key_col)).withColumn(
        "request_key", F.col(key_col).cast("string")
    )


def get_recorded_requests(
    transport: RecordedTransport, endpoint: str, *group_cols: str
) -> DataFrame:
    """Return the distinct keys the crawler requested from an endpoint, per ``group_cols``."""
    return transport.listing(endpoint).select(*group_cols, "request_key").distinct()


def build_plan_requests(plan_list: DataFrame, above: int | None = None) -> DataFrame:
    """Build one request per staged plan row, optionally only for ids greater than ``above``."""
    keys = plan_list.select("crawl_date", "id")
    return build_requests(
        keys if above is None else keys.filter(F.col("id") > above), "id"
    )


def registry_ids(transport: Transport) -> DataFrame:
    """Return the plan ``id`` and registry id of each programme in the plan list."""
    plan_list = accepted(
        endpoints.listed_plans(transport, lists=[endpoints.PROGRAMMES])
    )
    programmes = Json(F.col(endpoints.PROGRAMMES)).records("ap_isu_id bigint")
    return plan_list.select("id", F.inline(programmes))


def fetch_programme_descriptions(
    transport: Transport, programmes: DataFrame
) -> DataFrame:
    """Fetch registry descriptions for the given programmes, rejecting those without an id."""
    requests = build_requests(programmes.select("ap_isu_id").distinct(), "ap_isu_id")
    descriptions = endpoints.fetch_registry_descriptions(transport, requests)
    return reject_missing_key(descriptions.drop("disciplines_blocks", "blocks"))


def active_plans(
    transport: Transport, last_graduated: Mapping[str, str] = LAST_GRADUATED_INTAKE
) -> DataFrame:
    """Filter :func:`registry_ids` to programmes that still have students, per the registry."""
    programmes = materialize(registry_ids(transport))
    descriptions = accepted(fetch_programme_descriptions(transport, programmes))
    is_enrolled = F.col("selection_year") > decode(
        F.col("training_period"), last_graduated
    )
    active_df = first_per_key(descriptions, ["id"], LATEST_DESCRIPTION_ORDER).filter(
        is_enrolled
    )
    matched_df = skew_join(
        programmes, active_df.selectExpr("id AS ap_isu_id"), ["ap_isu_id"], "left_semi"
    )
    return matched_df.select("id", "ap_isu_id")


def unmarked_codes(
    spark: SparkSession,
    data_dir: str,
    intake_filter: Column,
    excluded_status: int | None = None,
) -> DataFrame:
    """Return the distinct codes of disciplines with an empty prerequisites or outcomes list.

    Only includes disciplines that belong to a plan matching ``intake_filter`` and have no row
    with ``excluded_status``.
    """
    plans = (
        read_table(spark, data_dir, "study_plans")
        .filter(intake_filter)
        .selectExpr("id AS up_id")
    )
    links = read_table(spark, data_dir, "wp_up")
    intake_links = skew_join(links, plans.distinct(), ["up_id"], "left_semi")
    unmarked = (
        read_table(spark, data_dir, "wp_markup")
        .filter(is_empty_list("prerequisites") | is_empty_list("outcomes"))
        .selectExpr("id AS wp_id", "discipline_code")
        .join(intake_links.select("wp_id").distinct(), "wp_id", "left_semi")
    )
    if excluded_status is not None:
        disciplines = read_table(spark, data_dir, "disciplines")
        excluded = disciplines.filter(F.col("wp_status") == excluded_status)
        unmarked = unmarked.join(
            excluded.select("wp_id").distinct(), "wp_id", "left_anti"
        )
    return unmarked.select("discipline_code").distinct()


def codes_to_refresh(
    spark: SparkSession, data_dir: str, after_intake: int
) -> DataFrame:
    """Return unmarked codes from recent intakes whose syllabus is unapproved and may change."""
    return unmarked_codes(
        spark, data_dir, F.col("selection_year") > after_intake, APPROVED.id
    )


def keys_active_plans(
    spark: SparkSession,
    data_dir: str,
    last_graduated: Mapping[str, str] = LAST_GRADUATED_INTAKE,
) -> DataFrame:
    """Return the plans that still have enrolled students, with one row per active programme."""
    return active_plans(RecordedTransport(spark, data_dir).on(), last_graduated)


def keys_markup_refresh(
    spark: SparkSession, data_dir: str, after_intake: int = LAST_CLOSED_INTAKE
) -> DataFrame:
    """Return the discipline codes whose markup must be refetched, numbered in fetch order."""
    codes = codes_to_refresh(spark, data_dir, after_intake)
    return add_row_numbers(
        codes, [F.desc_nulls_first("discipline_code")], "fetch_order"
    )


def keys_above(
    spark: SparkSession, data_dir: str, above: int | None = None
) -> DataFrame:
    """Return the plan ids in ascending order, optionally only those greater than ``above``."""
    plan_list = accepted(
        endpoints.listed_plans(RecordedTransport(spark, data_dir).on(), lists=())
    )
    return build_plan_requests(plan_list, above).select("id").orderBy("id")


def keys_external_ids(
    spark: SparkSession, data_dir: str, only: int | None = None
) -> DataFrame:
    """Return the registry ids of each plan's programmes, optionally filtered to the id ``only``."""
    external_ids = registry_ids(RecordedTransport(spark, data_dir).on())
    return (
        external_ids
        if only is None
        else external_ids.filter(F.col("ap_isu_id") == only)
    )
