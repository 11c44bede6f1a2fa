"""Tests for column expressions on synthetic, mostly malformed input, with ANSI mode on and off."""

import csv
import io
import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, concat_ws

from tests.samples import DST_GAP_EPOCH, make_df
from wiretally.functions import addresses, epochs, numbers
from wiretally.functions.csv_fields import split_fields
from wiretally.functions.json_fields import parse_string_fields
from wiretally.session import temporary_conf


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts a column function maps each key of `cases` to its value."""

    def check_cases(column_func, cases: dict, input_type: str = "string") -> None:
        input_df = make_df(spark, [(value,) for value in cases], f"value {input_type}")
        assert (
            dict(input_df.select("value", column_func(col("value"))).collect()) == cases
        )

    with temporary_conf(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def test_ipv4_requires_strict_dotted_decimal(check):
    valid = ["0.0.0.0", "10.0.3.54", "255.255.255.255"]
    invalid = [
        "10.0.7",
        "10.0.0.256",
        "10.0.0.025",
        " 10.0.0.1",
        "10.0.0.1\n",
        "١.0.0.1",
        "",
        None,
    ]
    check(addresses.is_ipv4, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))
    check(
        addresses.subnet_24,
        {"10.0.3.54": "10.0.3.0/24"} | dict.fromkeys(invalid, "other"),
    )


def test_port_must_be_in_range_and_at_most_five_digits(check):
    invalid = ["65536", "000080", "-1", "80 ", ""]
    check(
        addresses.is_port,
        {"0": True, "0443": True, "65535": True} | dict.fromkeys(invalid, False),
    )


def test_fourth_octet_does_not_validate_the_address(check):
    parseable = {
        "10.0.0.300": 300,
        "::ffff:10.0.0.25": 25,
        "10.0.0.25.7": 25,
        "a.b.c. +019 ": 19,
    }
    unparseable = [
        "10.0.7",
        "10.0.0.25:8080",
        "10.0.0.2147483648",
        "10.0.0.",
        "10.0.0.20\t",
        None,
    ]
    check(addresses.fourth_octet, parseable | dict.fromkeys(unparseable))


def test_parse_integer_returns_null_for_malformed_or_overflowing_input(check):
    invalid = ["2147483648", "6.0", "1e2", "15x0", "-", "", None]
    check(
        numbers.parse_integer,
        {" +7 ": 7, "-2147483648": -(2**31)} | dict.fromkeys(invalid),
    )
    check(
        lambda text: numbers.parse_integer(text, "bigint"),
        {str(2**31): 2**31, str(2**63): None},
    )


def test_parse_decimal_returns_null_for_malformed_or_non_finite_input(check):
    valid = {" 74": 74.0, "74.": 74.0, "-.5": -0.5, "1E2": 100.0, "1.7e308": 1.7e308}
    invalid = [
        "1e999",
        "-1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "74 bytes",
        ".",
        "",
        None,
    ]
    check(numbers.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_epoch_truncates_fractional_seconds(check):
    cases = {
        "1743465599.9999999999": 1_743_465_599,
        "-1.5": -1,
        " 12 ": 12,
        "1.5e3": 1_500,
    }
    check(numbers.parse_epoch, cases | dict.fromkeys(["1e30", "n/a", ""]))


def test_floor_div_is_exact_at_bigint_bounds(check):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    check(
        lambda value: numbers.floor_div(value, 7), {n: n // 7 for n in values}, "bigint"
    )


def test_date_and_time_parts_use_utc(check):
    def format_time_parts(epoch):
        parts = epochs.day_parts(epochs.utc_date(epoch)).values()
        return concat_ws(
            "|", epochs.format_epoch(epoch), *parts, epochs.hour_of_day(epoch)
        )

    def format_expected(epoch):
        time = datetime.fromtimestamp(epoch, UTC)
        return f"{time:%Y-%m-%d %H:%M:%S|%Y|%m}|{time.day}|{time.hour}"

    valid_epochs = [0, -1, DST_GAP_EPOCH, 1_709_251_199, 253_402_300_799]
    invalid_cases = dict.fromkeys([None, 2**63 - 1, -(2**63), 253_402_300_800], "")
    check(
        format_time_parts,
        {epoch: format_expected(epoch) for epoch in valid_epochs} | invalid_cases,
        "bigint",
    )


def test_csv_fields_round_trip(check):
    rng = random.Random(0)
    cases = {}
    for _ in range(300):
        fields = ["".join(rng.choices('a ,"é\\', k=rng.randrange(5))) for _ in range(4)]
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        cases[line.getvalue()] = fields
    check(split_fields, cases)


def test_split_fields_handles_malformed_and_very_long_lines(check):
    long_line = '"' + 'a""' * 100_000 + '"'
    cases = {'a,"cut, off': ["a", "cut, off"], 'in""side,': ['in""side', ""]}
    check(split_fields, cases | {long_line: ['a"' * 100_000]})


def test_json_fields_match_strict_parser(check):
    def parse_strict(text):
        try:
            value = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
        except ValueError:
            return None
        return (value.get("a"), value.get("b")) if isinstance(value, dict) else None

    valid_json = (
        ' {"b": -1.50e1, "note": "\\"a\\": 5", "more": {"a": [1]}, "a": "\\u00e9 "} '
    )
    payloads = [valid_json[:end] for end in range(len(valid_json) + 1)]
    payloads += [
        "{}",
        "[]",
        "null",
        "5",
        '[{"a": "x"}]',
        '{"a": "x"} y',
        '{"a": "x"},{"a": "y"}',
    ]
    payloads += [
        "{'a': 'x'}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": null, "b": 0}',
        '{"A": "x"}',
    ]
    check(
        lambda text: parse_string_fields(text, ["a", "b"]),
        {text: parse_strict(text) for text in payloads},
    )
