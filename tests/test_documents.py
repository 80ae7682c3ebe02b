"""Tests for JSON shredding and versioning, using synthetic documents."""

import json

import pytest
from coursemill.plans.documents import (
    entities,
    entities_sql,
    layout,
)
from coursemill.plans.lookups.selections import plan_headings
from coursemill.sources.plan_log import read_crawl
from coursemill.sources.store import Table
from tests.support import (
    CrawlLogBuilder,
    assert_matches_sql,
    assert_rows_equal,
    write_tables,
)


def module(module_id, *children, programs=()):
    slots = [
        {"id": program_id, "work_program": [{"id": program_id}]}
        for program_id in programs
    ]
    return {"id": module_id, "childs": children, layout.SLOTS.member: slots}


def plan(plan_id, *modules, **fields):
    blocks = [{"id": plan_id, layout.MODULES.member: modules}]
    return {"id": plan_id, layout.BLOCKS.member: blocks, **fields}


def write_crawl_tables(tmp_path, *plans) -> str:
    log = CrawlLogBuilder()
    for document in plans:
        log.plan(document)
    return write_tables(tmp_path, **log.tables)


def test_deduplication_keeps_shallowest_module_and_descendants_of_duplicates(
    spark, tmp_path
):
    nested_duplicate = module(4, module(9, programs=[90]), programs=[41])
    roots = module(1, module(2, module(3)), nested_duplicate), module(4, programs=[40])
    data_dir = write_crawl_tables(tmp_path, plan(1, *roots))
    modules_df = entities.extract_modules(spark, data_dir).select("id", "childs_id")
    assert_rows_equal(
        modules_df, [(1, "2,4"), (4, None), (2, "3"), (3, None), (9, None)]
    )
    assert_rows_equal(
        entities.extract_work_programs(spark, data_dir).select("id"), [(40,), (90,)]
    )


@pytest.fixture
def stock(spark):
    """Return a fresh Spark session that no job has configured."""
    return spark.newSession()


def test_duplicate_json_keys_are_accepted_in_fresh_session(stock, tmp_path):
    log = CrawlLogBuilder()
    log.plan(plan(1, on_check="older"))
    log.add("plan_detail", 1, '{"id": 1, "on_check": "first", "on_check": "last"}')
    plans_df = entities.extract_plans(stock, write_tables(tmp_path, **log.tables))
    assert_rows_equal(plans_df.select("id", "on_check"), [(1, "last")])


def test_drop_empty_omits_empty_columns_from_output(spark, tmp_path, folder):
    data_dir = write_crawl_tables(tmp_path, plan(1, module(2, module(3))))
    entities.extract_all_tables(spark, data_dir, folder, drop_empty=True)
    assert Table(spark, f"{folder}/modules").read().columns == ["id", "childs_id"]


def test_extracts_only_first_programme_unless_all_are_requested(spark, tmp_path):
    programmes = [{"id": 7, "field_of_study": [{"id": 1}, {"id": 2}]}, {"id": 8}]
    data_dir = write_crawl_tables(
        tmp_path, plan(1, academic_plan_in_field_of_study=programmes), plan(2)
    )
    first_programme_df = entities.extract_programmes(spark, data_dir)
    assert_rows_equal(
        first_programme_df.select("id", "field_of_study_id"), [(7, 1), (7, 2)]
    )

    name = layout.PROGRAMMES.table
    tables = entities.build_entity_tables(
        read_crawl(spark, data_dir), [name], all_programmes=True
    )
    assert_rows_equal(
        tables[name].select("id", "field_of_study_id"), [(7, 1), (7, 2), (8, None)]
    )


def test_failed_refetch_is_quarantined_and_keeps_last_valid_document(
    spark, tmp_path, folder
):
    log = CrawlLogBuilder()
    log.plan(plan(1, on_check="in_work"))
    log.plan(plan(1, on_check="verified"))
    log.add("plan_detail", 1, plan(1, on_check="from an error page"), status=500)
    log.add("plan_detail", 1, '{"id": 1, "on_ch')
    log.add("plan_detail", 2, {"detail": "none"})
    summary_df = entities.extract_all_tables(
        spark, write_tables(tmp_path, **log.tables), folder
    )

    assert_rows_equal(
        summary_df.filter("table_name = 'gia'"), [("gia", 0, 0, None, None)]
    )
    plans_df = Table(spark, f"{folder}/academic_plans").read()
    assert_rows_equal(
        plans_df.select("on_check", f"{layout.BLOCKS.member}_id"), [("verified", [1])]
    )
    quarantine_df = Table(spark, f"{folder}/quarantine").read().select("reason", "body")
    expected = [
        ("invalid JSON", '{"id": 1, "on_ch'),
        ("no plan_id", '{"detail": "none"}'),
    ]
    assert_rows_equal(quarantine_df, expected)


def test_extract_all_tables_matches_per_table_sql(spark, odd_data, folder):
    entities.extract_all_tables(spark, odd_data, folder)
    for name in layout.TABLES:
        output_df = entities.join_array_columns(Table(spark, f"{folder}/{name}").read())
        assert_matches_sql(output_df, entities_sql.latest_crawl_sql(name), odd_data)


@pytest.mark.parametrize("name", ["plans.json", "plans.jsonl"])
def test_json_export_is_shredded_like_crawl_log(spark, tmp_path, folder, name):
    plans = [plan(1, module(9)), plan(2, module(3, module(4))), plan(1, module(5))]
    file_contents = json.dumps(dict(enumerate(plans))), "\n".join(
        map(json.dumps, plans)
    )
    (tmp_path / name).write_text(file_contents[name.endswith("l")])
    entities.extract_all_tables(
        spark, "", folder, keep_children=True, saved=str(tmp_path / name)
    )
    modules_df = Table(spark, f"{folder}/modules").read()
    result_df = modules_df.selectExpr(
        "id", "childs_id", "get_json_object(childs, '$[0].id')"
    )
    assert_rows_equal(result_df, [(3, [4], "4"), (4, None, None), (5, None, None)])


def test_plan_headings_drops_all_null_columns(spark, tmp_path):
    headings_df = plan_headings(
        spark, write_crawl_tables(tmp_path, plan(1, year=2022), plan(2, author=None))
    )
    assert headings_df.columns == ["crawl_date", "plan_id", "year"]
    assert_rows_equal(headings_df.drop("crawl_date"), [(1, 2022), (2, None)])
