"""Test column expressions against Python's handling of the same text."""

import csv
import html
import sys
from datetime import date, datetime
from math import inf, nan

from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from homestand.frames import create_small_dataframe
from homestand.functions.dates import (
    compact_day,
    to_date_key,
    iso_day,
    tomorrow,
    utc_clock_time,
    yesterday,
)
from homestand.functions.numbers import finite, plain_number
from homestand.functions.text import WHITE_SPACE, header_name, match_key, team_code


def assert_function_outputs(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    input_df = create_small_dataframe(
        spark, [{"value": value} for value in cases], f"value {data_type}"
    )
    results = [
        result for (result,) in input_df.select(function(col("value"))).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_whitespace_matches_unicode_definition():
    information_separators = set(map(chr, range(0x1C, 0x20)))
    assert (
        set(WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
        - information_separators
    )


def test_team_code_trims_and_uppercases(spark):
    assert_function_outputs(
        spark,
        team_code,
        {
            "\t nya ": "NYA",
            f"{WHITE_SPACE}a b{WHITE_SPACE}": "A B",
            " ": "",
            None: None,
        },
    )


def test_match_key_is_case_insensitive(spark):
    assert_function_outputs(
        spark, match_key, {" Straße ": "strasse", "STRASSE": "strasse", "CAFÉ": "café"}
    )


def test_header_name_replaces_each_inner_space_with_underscore(spark):
    assert_function_outputs(
        spark, header_name, {" Park Factor ": "park_factor", "Home  Runs": "home__runs"}
    )


def test_plain_number_parses_only_decimal_literals(spark):
    valid_cases = {" 1.5 ": 1.5, "-1": -1.0, "+.5": 0.5, "2.": 2.0, "1E-2": 0.01}
    invalid_inputs = [
        "NaN",
        "Infinity",
        "72F",
        "1d",
        "1,250",
        "0x1",
        "1 2",
        ".",
        "e1",
        "",
        "\N{ARABIC-INDIC DIGIT TWO}",
        None,
    ]
    assert_function_outputs(
        spark, plain_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_plain_number_skips_strip_for_unpadded_input(spark, monkeypatch):
    monkeypatch.setattr("homestand.functions.numbers.strip", lambda _: lit("0"))
    assert_function_outputs(
        spark, plain_number, {"72": 72.0, "-1.5e1": -15.0, " 72": 0.0}
    )


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert_function_outputs(
        spark,
        finite,
        {-1.5: -1.5, nan: None, inf: None, -inf: None, None: None},
        "double",
    )


def test_iso_day_requires_valid_date_in_strict_format(spark):
    invalid_inputs = [
        "2019-02-29",
        "2019-4-1",
        "2019-04-01 ",
        "2019-04-01T00",
        "2019-04-01\n",
        "0000-01-01",
        "2019",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        iso_day,
        {"2016-02-29": date(2016, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_compact_day_requires_valid_eight_digit_date(spark):
    invalid_inputs = [20190231, 190401, 0, -2019040, 201904011, None]
    assert_function_outputs(
        spark,
        compact_day,
        {20160229: date(2016, 2, 29)} | dict.fromkeys(invalid_inputs),
        "bigint",
    )


def test_utc_clock_time_ignores_session_timezone_dst_gap(spark):
    invalid_inputs = [
        "2019-03-10T02:30:00",
        "2019-03-10T24:00:00Z",
        "2019-03-10T02:30Z",
        "TBD",
        None,
    ]
    assert_function_outputs(
        spark,
        utc_clock_time,
        {"2019-03-10T02:30:00Z": datetime(2019, 3, 10, 2, 30)}
        | dict.fromkeys(invalid_inputs),
    )


def test_yesterday_and_tomorrow_cross_month_and_year_boundaries():
    assert to_date_key(yesterday(date(2020, 3, 1))) == 20200229
    assert tomorrow(date(2019, 12, 31)) == date(2020, 1, 1)


def quoted(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


CSV_FIELDS = st.one_of(st.text('a ,"\\$é').map(quoted), st.text("a \\$é"))
