"""Tests for SQL expression helpers: JSON validation, paths, numbers, timestamps, links and text decoding."""

from __future__ import annotations

from datetime import date, datetime

from carestrata.functions import documents, links, numbers, text, times
from carestrata.functions.sql import literal
from carestrata.operators.records import with_parsed_json
from carestrata.operators.relational import project, create_local_df
from tests.comparison import collect_sorted_rows


def assert_expression_results(
    spark, expression: str, cases: dict[str | None, object]
) -> None:
    """Assert that `expression` maps each input in `cases` to its expected value.

    The expression can reference the raw string as `given` and its parsed JSON as `resource`.
    """
    input_df = create_local_df(
        spark, [{"given": value} for value in cases], "given string"
    )
    assert (
        dict(
            collect_sorted_rows(
                project(
                    with_parsed_json(input_df, "given", "resource"),
                    "given",
                    result=expression,
                )
            )
        )
        == cases
    )


def test_parsing_requires_exactly_one_strict_json_value(spark):
    valid = ['{"a": 1}', " [1]\r\n", "null", '"text"', '{"a": {"a": 1}, "A": 2}']
    invalid = [
        None,
        "",
        " \n",
        '{"a":',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        "NaN",
        "[1,]",
    ]
    invalid += ['{"a":1,"a":2}', '{"deep":[{"a":1,"a":1}]}']
    assert_expression_results(
        spark,
        "resource IS NOT NULL",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_json_path_returns_null_on_missing_field_or_type_mismatch(spark):
    found = {
        '{"a":[{"b":"x"}]}': "x",
        '{"a":[{"b":7}]}': "7",
        '{"a":[{"b":{"c":true}}]}': '{"c":true}',
    }
    missing = [
        '{"a":[{"b":null}]}',
        '{"a":[]}',
        '{"a":{"b":"x"}}',
        '{"A":[{"b":"x"}]}',
        '{"a":"x"}',
        "[]",
    ]
    assert_expression_results(
        spark, documents.text("a[0].b"), found | dict.fromkeys(missing)
    )


def test_number_accepts_only_json_numbers_and_decimal_strings(spark):
    valid = {
        "1.5": 1.5,
        "-3": -3.0,
        "1e2": 100.0,
        '"2.50"': 2.5,
        '"-7"': -7.0,
        "0.000000012": 1.2e-8,
    }
    invalid = [
        "true",
        '"NaN"',
        '"Infinity"',
        '"1d"',
        '"<5"',
        '" 5"',
        '"5\\n"',
        '""',
        "[1]",
        "null",
    ]
    assert_expression_results(
        spark, documents.number(""), valid | dict.fromkeys(invalid)
    )


def test_stable_sum_is_exact_for_currency_and_preserves_sub_cent_precision(spark):
    def compute_sum(*values: float | None) -> float | None:
        df = create_local_df(
            spark, [{"x": value} for value in values], "x double"
        ).repartition(3)
        return project(df, total=numbers.stable_sum("x")).first().total

    assert compute_sum(*[0.1] * 1000, 0.07, -100, None) == 0.07
    assert compute_sum(0.001, 0.00390625) == 0.001 + 0.00390625
    assert compute_sum(1e307, 1e307) == 2e307
    assert compute_sum(None) is None


def test_json_null_is_not_present(spark):
    cases = {
        '{"a":""}': True,
        '{"a":{}}': True,
        '{"a":false}': True,
        '{"a":null}': False,
        "{}": False,
        None: False,
    }
    assert_expression_results(spark, documents.is_present("a"), cases)


def test_detects_json_types_and_empty_values(spark):
    json_types = {
        "{}": "object",
        "[]": "list",
        '"[]"': "text",
        "1.5": "number",
        "false": "boolean",
        "null": "null",
    }
    assert_expression_results(spark, documents.shape("resource"), json_types)
    non_empty = ["0", "false", '" "', "[null]", '{"a":null}']
    empty = ["null", '""', "[]", "{}"]
    assert_expression_results(
        spark,
        documents.is_non_empty("resource"),
        dict.fromkeys(non_empty, True) | dict.fromkeys(empty, False),
    )


def test_parses_iso_8601_timestamps_to_utc(spark):
    valid = {
        "2021": datetime(2021, 1, 1),
        "2021-06": datetime(2021, 6, 1),
        "2021-06-24": datetime(2021, 6, 24),
        "2021-06-24T23:34": datetime(2021, 6, 24, 23, 34),
        "2021-06-24T23:34+02:00": datetime(2021, 6, 24, 21, 34),
        "2021-06-24T23:34:31": datetime(2021, 6, 24, 23, 34, 31),
        "2021-06-24T23:34:31-05:00": datetime(2021, 6, 25, 4, 34, 31),
        "2021-06-24T23:34:31.25+0530": datetime(2021, 6, 24, 18, 4, 31, 250000),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1),
    }
    invalid = [
        "2021-02-30",
        "2021-02-30T10:00:00Z",
        "2021-13",
        "2021-6-4",
        "03/04/2018",
        "10:15:00",
        "now",
        "",
        None,
    ]
    assert_expression_results(
        spark, times.parse_iso_timestamp("given"), valid | dict.fromkeys(invalid)
    )


def test_extracts_dates_in_utc(spark):
    cases = {
        "2021-06-24T23:34:31-05:00": date(2021, 6, 25),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_expression_results(
        spark, times.utc_date(times.parse_iso_timestamp("given")), cases
    )


def test_minutes_between_truncates_to_seconds_and_rounds_half_away_from_zero(spark):
    minutes_expr = times.minutes_between(
        times.parse_iso_timestamp("'1960-01-01T10:00:00.9'"),
        times.parse_iso_timestamp("'1960-01-01T' || given"),
    )
    assert_expression_results(
        spark,
        minutes_expr,
        {
            "10:00:02.9": 0.0,
            "10:00:03": 0.1,
            "09:59:57": -0.1,
            "10:20:27": 20.5,
            "x": None,
        },
    )


def test_age_increments_on_last_day_of_february_for_leap_day_birth(spark):
    cases = {
        "2022-02-27": 41,
        "2022-02-28": 42,
        "2020-02-28": 39,
        "2020-02-29": 40,
        "1980-02-28": -1,
    }
    assert_expression_results(
        spark, times.age_in_years("DATE '1980-02-29'", "date(given)"), cases
    )


def test_extracts_link_targets_and_search_keys(spark):
    assert_expression_results(
        spark,
        links.target("given"),
        {"urn:uuid:a": "a", "Patient/1": "Patient/1", None: None},
    )
    assert_expression_results(
        spark,
        links.search_key("given"),
        {"T?identifier=s|v": "v", "a|b|c": "b", "Location/1": "", None: None},
    )


def test_percent_decoding_keeps_plus_and_malformed_escapes(spark):
    cases = {
        "a+b%20c": "a+b c",
        "%c3%A9%F0%A0%AE%B7": "é𠮷",
        "%2525": "%25",
        "%zz%4%": "%zz%4%",
        "%C3%41": "%C3A",
    }
    assert_expression_results(spark, text.percent_decode("given"), cases)


def test_only_standard_padded_base64_is_decoded(spark):
    valid = {"": "", "w6k=": "é", "YSAK": "a \n", "YWFh" * 50_000: "aaa" * 50_000}
    invalid = ["w6k", "w6k=\n", "w6 k", "w-_=", "A===", "/w==", None]
    assert_expression_results(
        spark,
        text.decode_utf8(text.decode_base64("given")),
        valid | dict.fromkeys(invalid),
    )


def test_strip_trailing_tag_removes_only_one_exact_match(spark):
    unchanged = ["X (A)", "X (a) ", "X(a)", "X (a)\n", None]
    assert_expression_results(
        spark,
        text.strip_trailing_tag("given", ["a", "b/c"]),
        {"X (a) (b/c)": "X (a)"} | {name: name for name in unchanged},
    )


def test_literal_escapes_special_characters(spark):
    special_chars = "it's \\ ${spark.master} \n é"
    assert_expression_results(spark, literal(special_chars), {None: special_chars})
