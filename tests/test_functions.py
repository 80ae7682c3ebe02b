"""Tests for column expressions. The malformed JSON samples are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coursemill.functions.codes import parse_semester_credits, state_code_to_name
from coursemill.functions.loose_json import (
    Json,
    is_empty_list,
    parse_json_column,
    json_text,
    parse,
)
from coursemill.functions.trees import flatten_tree
from coursemill.functions.values import (
    extract_ids,
    concat_with_spaces,
    parse_utc_timestamp,
    parse_integer,
    word_bigrams,
    words,
)
from tests.support import create_df


def evaluate(spark, expression, inputs) -> list:
    """Evaluate an expression over the ``text`` column and return the results in input order."""
    rows = (
        create_df(spark, enumerate(inputs), "n int, text string")
        .select("n", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.n)]


def assert_evaluates_to(spark, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, expected), strict=True))
        == expected
    )


def test_parse_rejects_malformed_json_and_trailing_content(spark):
    valid = ['{"a": 1}', " [ ]\n", "null", "5", '"\\u0444"']
    malformed = [None, "", " ", '{"a": 1', "{'a': 1}", '{"a": NaN}', "[1,]", "None"]
    trailing_content = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[1]]",
        "{},4",
        "1,2]",
        '{"id":1},12]',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        malformed + trailing_content, False
    )
    assert_evaluates_to(spark, parse("text").isNotNull(), expected)


def test_read_casts_to_requested_type_or_returns_null(spark):
    expected = {"7": 7, '"7"': 7, "7.0": 7, str(2**62): 2**62}
    expected |= dict.fromkeys(["1.5", "true", '"x"', "[7]", "null", str(2**63)])
    assert_evaluates_to(spark, parse_json_column("text").read("bigint"), expected)
    assert_evaluates_to(
        spark,
        parse_json_column("text").read("string"),
        {"7": "7", '"007"': "007", '"null"': "null"},
    )


def test_read_as_string_normalizes_numbers_and_serializes_objects(spark):
    expected = {
        "10.10": "10.1",
        '"10.10"': "10.10",
        "1e3": "1000.0",
        '{"a": [1]}': '{"a":[1]}',
    }
    assert_evaluates_to(spark, parse_json_column("text").read("string"), expected)


def test_json_exceeding_parser_depth_limit_round_trips(spark):
    nested_json = '{"é]\\"":[' * 1500 + "7" + "]}" * 1500
    assert_evaluates_to(
        spark,
        json_text(parse_json_column("text").read("variant")),
        {nested_json: nested_json, nested_json[:-1]: None},
    )


def test_parse_integer_accepts_only_whole_numbers(spark):
    assert_evaluates_to(
        spark, parse_integer(F.col("text")), {"5": 5, "5.0": 5, " -07 ": -7, None: None}
    )
    for invalid_value in ("5.5", "five", ""):
        with pytest.raises(PySparkException, match="Not a whole number"):
            evaluate(spark, parse_integer(F.col("text")), [invalid_value])


def test_invalid_array_element_does_not_affect_other_elements(spark):
    ids = parse_json_column("text")["items"].records("id bigint")["id"]
    mixed_type_json = '{"items": [{"id": 1}, 5, null, [], {"id": "x"}, {"id": "2"}]}'
    assert_evaluates_to(
        spark,
        ids,
        {mixed_type_json: [1, None, None, None, None, 2], '{"items": {"id": 1}}': None},
    )


def test_json_text_keeps_null_fields_but_maps_top_level_null_to_sql_null(spark):
    encoded = json_text(parse_json_column("text")["a"].read("variant"))
    assert_evaluates_to(
        spark,
        encoded,
        {'{"a": [{"b": null}]}': '[{"b":null}]', '{"a": null}': None, "{}": None},
    )


def test_json_keys_can_contain_dots_and_quotes(spark):
    text = json.dumps({"a.b": {'c"d': 1}, "a": {"b": 2}})
    assert_evaluates_to(
        spark, parse_json_column("text")["a.b"]['c"d'].read("int"), {text: 1}
    )


def test_is_empty_list(spark):
    expected = {
        "[]": True,
        " [\n\t] ": True,
        "[0]": False,
        "[": False,
        "[]]": False,
        None: None,
    }
    assert_evaluates_to(spark, is_empty_list("text"), expected)


def test_flatten_tree_returns_nodes_breadth_first(spark):
    forest = [
        {"id": 1, "in": [{"id": 3, "in": [{"id": 5}]}]},
        {"id": 2, "in": [{"id": 4, "in": 0}]},
    ]
    nodes = flatten_tree(parse_json_column("text").elements(), "in")
    id_depth_pairs = F.transform(
        nodes, lambda n: F.array(Json(n["node"])["id"].read("int"), n["depth"])
    )
    expected = {
        json.dumps(forest): [[1, 0], [2, 0], [3, 1], [4, 1], [5, 2]],
        "[]": [],
        None: [],
    }
    assert_evaluates_to(spark, id_depth_pairs, expected)


def test_flatten_tree_handles_maximum_parsable_depth(spark):
    depth = 498
    nested_json = "[" + '{"in": [' * depth + "]}" * depth + "]"
    assert_evaluates_to(
        spark,
        flatten_tree(parse_json_column("text").elements(), "in")["depth"],
        {nested_json: list(range(depth))},
    )


def test_extract_ids_returns_null_if_any_id_is_missing(spark):
    expected = {
        '[{"id": 2}, {"id": 1}]': [2, 1],
        "[]": None,
        None: None,
        '[{"id": 1}, {}]': None,
    }
    assert_evaluates_to(
        spark, extract_ids(parse_json_column("text").records("id bigint")), expected
    )


def test_parse_utc_timestamp_ignores_session_time_zone(spark):
    expected = {
        "2023-03-12T02:30:00Z": datetime(2023, 3, 12, 2, 30),
        "2023-03-12T05:30:00.25+03:00": datetime(2023, 3, 12, 2, 30, 0, 250_000),
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-03-12": datetime(2023, 3, 12),
        "soon": None,
    }
    assert_evaluates_to(spark, parse_utc_timestamp(F.col("text")), expected)


def test_invalid_credits_default_to_zero_and_preserve_positions(spark):
    expected = {" 3 ,x,1.5,,-1,2.,4\n": [3.0, 0.0, 1.5, 0.0, 0.0, 0.0, 0.0], None: None}
    assert_evaluates_to(spark, parse_semester_credits(F.col("text")), expected)


def test_unknown_status_codes_default_to_in_progress(spark):
    expected = {"AC": "одобрено", "ac": "в работе", None: "в работе"}
    assert_evaluates_to(spark, state_code_to_name(F.col("text")), expected)


def test_concat_with_spaces_keeps_separators_for_nulls(spark):
    assert_evaluates_to(
        spark, concat_with_spaces(["text"] * 3), {None: "  ", "a": "a a a"}
    )


def test_word_bigrams(spark):
    expected = {
        "Раз, два THREE": ["раз два", "два three"],
        "one": [],
        "": [],
        None: None,
    }
    assert_evaluates_to(spark, word_bigrams(words(F.col("text"))), expected)
