"""DuckDB SQL equivalents of the unnesting lookups."""

from coursemill.plans.documents.contents_sql import WITH_PLACEMENTS
from coursemill.plans.documents.entities_sql import (
    DOCUMENTS,
    IN_LATEST_CRAWL,
    id_list_sql,
)
from coursemill.plans.sql_snippets import items, value, values
from coursemill.plans.warehouse.staging_sql import PROGRAMMES, STAGING_CTES

_WITH_PROGRAMMES = f"""
    WITH {DOCUMENTS},
    programmes AS (
        SELECT plan_id, n, {values("p", "id BIGINT")}, p
        FROM plan_copies, unnest({items("e", PROGRAMMES)}) WITH ORDINALITY AS _(p, n)
        WHERE {IN_LATEST_CRAWL})"""


def _unnest_markup_items_sql(column: str) -> str:
    return f"unnest(json_extract(try(json({column})), '$[*]'))"


REQUIRED_ITEMS = f"""
    SELECT id, {value("item", "id", "BIGINT")} AS item_id, {values("item", "name")}
    FROM (SELECT id, {_unnest_markup_items_sql("prerequisites")} AS item FROM wp_markup)"""
MARKUP_SIDE_BY_SIDE = f"""
    SELECT id, {value("a", "name")} AS requires, {value("b", "name")} AS teaches
    FROM (SELECT id, {_unnest_markup_items_sql("prerequisites")} AS a, {_unnest_markup_items_sql("outcomes")} AS b
          FROM wp_markup)"""
PLAN_FIELDS_OF_STUDY = f"""{_WITH_PROGRAMMES}
    SELECT plan_id, id AS programme_id, {values("field", "number, title")}
    FROM programmes, unnest({items("p", "field_of_study")}) AS _(field)"""
PROGRAMME_PARTNERS = f"""{_WITH_PROGRAMMES}
    SELECT plan_id, id,
           unnest(coalesce(nullif(json_extract_string(p, '$.university_partner[*]'), []), [NULL]))
               AS university_partner
    FROM programmes"""
FLAT_PROGRAMMES = f"""{_WITH_PROGRAMMES}
    SELECT plan_id, id, {values("p", "title, structural_unit.id BIGINT, structural_unit.title")}
    FROM programmes"""
SYLLABUS_ITEM_IDS = f"""
    WITH {STAGING_CTES}
    SELECT {values("e", "id BIGINT")},
           {value("e", "structural_unit.id", "BIGINT")} AS structural_unit_id, {id_list_sql("outcomes")}
    FROM (SELECT body AS e FROM last_answers WHERE endpoint = 'wp_detail')"""
MODULE_OUTLINES = f"""{WITH_PLACEMENTS}
    SELECT plan_id, depth, {values("module", "id BIGINT, name")}
    FROM all_modules WHERE {IN_LATEST_CRAWL}"""
EDITORS_OF_ALL_PROGRAMMES = f"""{_WITH_PROGRAMMES}
    SELECT {values("e", "id BIGINT, username, first_name, last_name, email, isu_number")}
    FROM programmes, unnest({items("p", "editors")}) WITH ORDINALITY AS _(e, m)
    WHERE list_count(json_extract_string(e, '$.*')) > 0
    QUALIFY row_number() OVER (
        PARTITION BY {value("e", "id", "BIGINT")} ORDER BY plan_id, n, m) = 1"""
