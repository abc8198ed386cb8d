"""Edge-case tests for column expressions."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from guildhall.functions import json_text, times
from guildhall.functions.codes import address_hash, map_codes
from guildhall.functions.numbers import is_invalid_amount, parse_amount, parse_id
from guildhall.operators.frames import create_literal_df
from tests.support.raw_tables import make_address_key, parse_ts
from tests.support.results import collect_by_key

VALUE_COLUMN = "value"


def assert_expression_results(spark, data_type, expression, expected):
    df = create_literal_df(
        spark, [(value,) for value in expected], f"{VALUE_COLUMN} {data_type}"
    )
    if data_type == "string":
        df = json_text.with_parsed_json(df, VALUE_COLUMN, "document")
    assert (
        collect_by_key(df.withColumn("result", expression), VALUE_COLUMN, "result")
        == expected
    )


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        " +7 ": Decimal("7"),
        "0.00" + "4" + "9" * 50: Decimal("0"),
        "9" * 30: Decimal("9" * 30),
    }
    assert_expression_results(
        spark, "string", parse_amount(F.col(VALUE_COLUMN)), expected
    )


def test_is_invalid_amount_flags_only_non_blank_unparseable_text(spark):
    invalid_amounts = [
        "1e3",
        "12.",
        ".5",
        "1,000",
        "12\n",
        "\t12",
        "١٢",
        "NaN",
        "9" * 31,
    ]
    expected = dict.fromkeys(invalid_amounts, True) | dict.fromkeys(
        [None, "", "  ", "5"], False
    )
    assert_expression_results(
        spark, "string", is_invalid_amount(F.col(VALUE_COLUMN)), expected
    )


def test_parse_id_preserves_full_precision(spark):
    expected = {
        "12.7": 13,
        "007": 7,
        "-0.5": -1,
        " 400000000000000001.49 ": 400000000000000001,
        "0" * 50 + "5": 5,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775807.5", "9" * 50, "1e2", "abc", "", None]),
    }
    assert_expression_results(spark, "string", parse_id(F.col(VALUE_COLUMN)), expected)


def test_map_codes_requires_exact_match(spark):
    expected = {"A": 1, "B": 2, "a": 0, "A ": 0, None: 0}
    assert_expression_results(
        spark,
        "string",
        map_codes(VALUE_COLUMN, {"A": 1, "B": 2}, otherwise=0),
        expected,
    )


def test_address_hash_preserves_position_of_null_fields(spark):
    addresses = [(1, "X", None, "É"), (2, None, "X", "É"), (3, None, None, None)]
    df = create_literal_df(
        spark, addresses, "id int, country string, state string, city string"
    )
    assert collect_by_key(df.withColumn("code", address_hash()), "id", "code") == {
        1: make_address_key("X", "", "É"),
        2: make_address_key("", "X", "É"),
        3: make_address_key("", "", ""),
    }


def test_truncation_ignores_session_time_zone_and_rounds_down(spark):
    expected = {
        parse_ts("2024-03-10 02:30:00.999999"): parse_ts("2024-03-10 02:30:00"),
        parse_ts("1969-12-31 23:59:59.5"): parse_ts("1969-12-31 23:59:59"),
        parse_ts("9999-12-31 23:59:59.9"): parse_ts("9999-12-31 23:59:59"),
        None: None,
    }
    assert_expression_results(
        spark, "timestamp_ntz", times.truncate_to_second(F.col(VALUE_COLUMN)), expected
    )


def test_seconds_between_rounds_down_and_ignores_dst(spark):
    start = parse_ts("2024-03-10 01:00")
    expected = {
        start + timedelta(hours=3): 10800,
        start + timedelta(microseconds=999_999): 0,
        start - timedelta(microseconds=1): -1,
    }
    elapsed_seconds = times.seconds_between(times.timestamp(start), F.col(VALUE_COLUMN))
    assert_expression_results(spark, "timestamp_ntz", elapsed_seconds, expected)


def test_out_of_range_epoch_millis_are_null(spark):
    expected = {
        1_700_000_000_123: parse_ts("2023-11-14 22:13:20.123"),
        -1: parse_ts("1969-12-31 23:59:59.999"),
        253_402_300_799_999: parse_ts("9999-12-31 23:59:59.999"),
        **dict.fromkeys(
            [253_402_300_800_000, -62_135_596_800_001, 2**63 - 1, -(2**63)]
        ),
    }
    assert_expression_results(
        spark, "bigint", times.from_epoch_millis(F.col(VALUE_COLUMN)), expected
    )


def test_json_parsing_requires_single_strictly_valid_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        "",
        " ",
        "{",
        "{} x",
        "{},{}",
        "1],[2",
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        '"a\nb"',
    ]
    duplicate_keys = ['{"a":1,"a":2}', '[{"b":{"a":1,"a":1}}]']
    valid = ["{}", " [1] \n", "null", '"a"', "-1.5e3", '{"a":"%s"}' % ("x" * 2_000_000)]
    expected = dict.fromkeys(malformed + duplicate_keys, False) | dict.fromkeys(
        valid, True
    )
    assert_expression_results(spark, "string", F.isnotnull("document"), expected)


def test_json_has_finds_key_with_null_value(spark):
    expected = {'{"a":null}': True, '{"A":1}': False, '[{"a":1}]': False, None: False}
    assert_expression_results(
        spark, "string", json_text.json_has("document", "$.a"), expected
    )


def test_json_amounts_are_numbers_or_numeric_strings(spark):
    expected = {
        "[2.675]": Decimal("2.68"),
        '["-2.675"]': Decimal("-2.68"),
        "[1.5e2]": Decimal("150"),
        "[123456789012345678.905]": Decimal("123456789012345678.91"),
        **dict.fromkeys(
            ["[true]", "[null]", '["NaN"]', '[""]', "[[1]]", "[{}]", "[1e300]", "[]"]
        ),
    }
    assert_expression_results(
        spark, "string", json_text.json_amount("document", "$[0]"), expected
    )


def test_json_ids_are_integers_or_strings_of_digits(spark):
    expected = {
        "[-5]": -5,
        '["007"]': 7,
        "[9223372036854775807]": 2**63 - 1,
        **dict.fromkeys(["[9223372036854775808]", '["9223372036854775808"]']),
        **dict.fromkeys(["[1.5]", '["-5"]', '[" 5"]', "[true]", "[null]"]),
    }
    assert_expression_results(
        spark, "string", json_text.json_id("document", "$[0]"), expected
    )


def test_detects_json_matrices_and_objects(spark):
    matrix_cases = dict.fromkeys(["[]", "[[1,null,{}]]", '[["a",1,"b"],[1,2,3]]'], True)
    non_matrices = [
        "{}",
        "null",
        "[null]",
        "[[1,2]]",
        "[1,2,3]",
        '["abc"]',
        "[[1,2,3],[]]",
        '"[]"',
    ]
    is_matrix = json_text.is_json_matrix("document", 3)
    assert_expression_results(
        spark, "string", is_matrix, matrix_cases | dict.fromkeys(non_matrices, False)
    )
    object_cases = {
        "{}": True,
        '{"a":null}': True,
        "[]": False,
        "null": False,
        '"{}"': False,
    }
    assert_expression_results(
        spark, "string", json_text.is_json_object("document"), object_cases
    )
