"""Build the 13 entity tables from the plan documents.

Entities are deduplicated by keeping the first occurrence, ordered by module depth, then plan id,
then position in the document. Nested children are replaced by arrays of their ids. The
``extract_*`` jobs read the latest crawl; single-table jobs return arrays as delimited strings.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coursemill.functions.loose_json import Json
from coursemill.functions.values import extract_ids, join_non_null, parse_utc_timestamp
from coursemill.operators.cleaning import drop_blank_rows, drop_empty_columns
from coursemill.operators.rejects import REJECT_REASON_COLUMN, accepted, filter_rejected
from coursemill.operators.shredding import Entity, pack, shred
from coursemill.operators.table_sets import create_empty_df, summarize_tables
from coursemill.plans.documents import crawl, layout
from coursemill.runtime import checkpoint, map_concurrently, resolve_output_folder
from coursemill.sources.plan_log import read_crawl, read_saved_crawl
from coursemill.sources.store import Table

# Partner names may contain commas, so they are joined with a different separator.
LIST_SEPARATORS = {"university_partner": "; "}
# Deduplication is scoped to a single crawl.
CRAWL_KEYS = ("crawl_date",)
QUARANTINE_TABLE = "quarantine"


def build_entity_tables(
    log_df: DataFrame,
    table_names: Collection[str] = layout.TABLES,
    all_programmes: bool = False,
) -> dict[str, DataFrame]:
    """Build the requested tables for every crawl in a log, with ``crawl_date`` as the first column."""
    root = layout.root(all_programmes)
    plans = crawl.documents(log_df, lambda plan: pack(plan, root, table_names))
    return _finalize_tables(
        shred(prepare_shred_input(plans), root, table_names, CRAWL_KEYS)
    )


def build_entity_tables_with_duplicates(
    log_df: DataFrame, table_names: Collection[str]
) -> dict[str, DataFrame]:
    """Like :func:`build_entity_tables`, but keep all duplicates and their ``precedence``."""
    plans = crawl.documents(log_df, lambda plan: pack(plan, layout.PLANS, table_names))
    return _finalize_tables(
        shred(
            prepare_shred_input(plans),
            layout.PLANS,
            table_names,
            CRAWL_KEYS,
            every_copy=True,
        )
    )


def build_all_tables(
    log_df: DataFrame, root: Entity = layout.PLANS
) -> dict[str, DataFrame]:
    """Build all 13 tables and ``quarantine`` for every crawl in a log, parsing each body once."""
    parsed_df = crawl.parse_documents_with_rejects(
        log_df, lambda plan: pack(plan, root, layout.TABLES)
    )
    parsed_df = checkpoint(parsed_df)
    tables = shred(
        prepare_shred_input(accepted(parsed_df)),
        root,
        layout.TABLES,
        CRAWL_KEYS,
        stored=True,
    )
    quarantine_columns = (
        "crawl_date",
        "portal_id",
        "fetch_id",
        f"{REJECT_REASON_COLUMN} AS reason",
        "body",
    )
    return _finalize_tables(tables) | {
        QUARANTINE_TABLE: filter_rejected(parsed_df).selectExpr(*quarantine_columns)
    }


def create_empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Create all 13 tables with no rows. Schemas are declared, never inferred from the data."""
    return _finalize_tables(
        {e.table: create_empty_df(spark, e.table_schema()) for e in layout.PLANS.walk()}
    )


def prepare_shred_input(plans: DataFrame) -> DataFrame:
    """Prepare packed documents for ``shred``. Lower plan ids take precedence in deduplication."""
    return plans.selectExpr(*CRAWL_KEYS, "array(plan_id) AS place", "content.*")


def _finalize_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    transforms = {
        layout.PLANS.table: _reshape_plans,
        layout.PROGRAMMES.table: _reshape_programmes,
    }
    return {
        name: _normalize_columns(transforms[name](df) if name in transforms else df)
        for name, df in tables.items()
    }


def _reshape_plans(plans: DataFrame) -> DataFrame:
    """Keep only the first educational profile and the first programme id for each plan."""
    profile = F.col("educational_profile")
    first_profile = F.get(F.coalesce(Json(profile).elements(), F.array(profile)), 0)
    programmes_column = layout.PROGRAMMES.member
    return plans.withColumns(
        {
            "educational_profile": Json(first_profile).read("string"),
            f"{programmes_column}_id": F.get(programmes_column, 0)["id"],
        }
    ).drop(programmes_column)


def _reshape_programmes(programmes: DataFrame) -> DataFrame:
    """Explode each programme into one row per field of study, or one with a null field if it has none."""
    exploded_df = programmes.select(
        "*",
        F.explode_outer("field_of_study.id").alias("field_of_study_id"),
        extract_ids(F.col("editors")).alias("editors_id"),
        F.col("structural_unit.id").alias("structural_unit_id"),
    ).drop("field_of_study", "editors", "structural_unit")
    return drop_blank_rows(exploded_df, exploded_df.drop("crawl_date").columns)


def _get_array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def _normalize_columns(df: DataFrame) -> DataFrame:
    """Remove null elements from arrays and parse approval dates as UTC timestamps."""
    column_exprs = {name: F.array_compact(name) for name in _get_array_columns(df)}
    if "approval_date" in df.columns:
        column_exprs["approval_date"] = parse_utc_timestamp(F.col("approval_date"))
    return df.withColumns(column_exprs)


def join_array_columns(df: DataFrame) -> DataFrame:
    """Convert an entity table's array columns to delimited strings for reports and CSV output."""
    return df.withColumns(
        {
            name: join_non_null(F.col(name), LIST_SEPARATORS.get(name, ","))
            for name in _get_array_columns(df)
        }
    )


def _extract_entity_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    tables = build_entity_tables(read_crawl(spark, data_dir), [entity.table])
    return join_array_columns(tables[entity.table].drop("crawl_date"))


def extract_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each plan's top-level fields, block ids and first programme id."""
    return _extract_entity_table(spark, data_dir, layout.PLANS)


def extract_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each plan's first programme, one row per field of study, without deduplication."""
    return _extract_entity_table(spark, data_dir, layout.PROGRAMMES)


def extract_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the structural units referenced by programmes."""
    return _extract_entity_table(spark, data_dir, layout.UNITS)


def extract_fields_of_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract programmes' fields of study. A single all-null row represents plans that have none."""
    return _extract_entity_table(spark, data_dir, layout.FIELDS_OF_STUDY)


def extract_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract programme editors."""
    return _extract_entity_table(spark, data_dir, layout.EDITORS)


def extract_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract discipline blocks with the ids of their top-level modules."""
    return _extract_entity_table(spark, data_dir, layout.BLOCKS)


def extract_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract modules at every nesting depth with the ids of their children and slots."""
    return _extract_entity_table(spark, data_dir, layout.MODULES)


def extract_change_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the course slots of deduplicated modules with the ids of their child entities."""
    return _extract_entity_table(spark, data_dir, layout.SLOTS)


def extract_work_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the work programs in course slots with the ids of their skill sets."""
    return _extract_entity_table(spark, data_dir, layout.WORK_PROGRAMS)


def extract_final_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the final examinations in course slots."""
    return _extract_entity_table(spark, data_dir, layout.FINAL_EXAMS)


def extract_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the internships in course slots."""
    return _extract_entity_table(spark, data_dir, layout.INTERNSHIPS)


def extract_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract work program skill sets with the ids of their skills."""
    return _extract_entity_table(spark, data_dir, layout.SKILL_SETS)


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract individual skills, the most deeply nested entities in the documents."""
    return _extract_entity_table(spark, data_dir, layout.SKILLS)


def extract_all_tables(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    load_date: date | None = None,
    all_programmes: bool = False,
    drop_empty: bool = False,
    keep_children: bool = False,
    saved: str | None = None,
) -> DataFrame:
    """Write all 13 tables for one crawl and return each table's row count and id statistics.

    ``saved`` names a collection to shred instead of the log. Bodies that are invalid or lack an id
    go to ``quarantine``. With ``drop_empty``, all-null columns are dropped before writing.
    With ``keep_children``, the original child arrays are kept as JSON strings alongside the id arrays.
    """
    folder = resolve_output_folder(spark, "entities", folder)
    if saved:
        log_df = read_saved_crawl(spark, saved, load_date or date.today())
    else:
        log_df = read_crawl(spark, data_dir, load_date)
    outputs = build_all_tables(log_df, layout.root(all_programmes, keep_children))
    outputs |= {name: outputs[name].drop(*CRAWL_KEYS) for name in layout.TABLES}

    def write_table(name: str) -> DataFrame:
        df = outputs[name]
        if drop_empty and name in layout.TABLES:
            df = drop_empty_columns(df, keep=["id"])
        return Table(spark, f"{folder}/{name}").replace(df).read()

    written_tables = map_concurrently(spark, write_table, outputs)
    return summarize_tables(
        {name: written_tables[name].select("id") for name in layout.TABLES},
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
