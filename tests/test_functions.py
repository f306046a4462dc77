from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.functions.aggregates import any_at_least, sum_exceeds, sum_in_units
from pitchledger.functions.dates import (
    age_range_flag,
    age_years,
    format_timestamp,
    season_start_year,
)
from pitchledger.functions.fields import (
    NULL_TOKENS,
    is_unreadable,
    parse_date,
    cast_field,
)
from pitchledger.functions.literals import literal
from pitchledger.functions.numbers import format_playing_time, rounded_ratio
from pitchledger.schema import MONEY
from pitchledger.sources.views import register_age_function
from tests.support import model
from tests.support.frames import make_df, collect_rows


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression: str, data_type: str, values) -> list:
        df = make_df(spark, f"x {data_type}", [(value,) for value in values])
        return [value for (value,) in collect_rows(df.selectExpr(expression))]

    return evaluate_expression


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "3.0": 3,
                " -007 ": -7,
                "1.5": None,
                "2147483648": None,
                "+1": None,
                "3\n": None,
            },
        ),
        ("bigint", {"9223372036854775807.0": 2**63 - 1, "9223372036854775808": None}),
        (
            MONEY,
            {
                "1.5" + "0" * 60: Decimal("1.5"),
                "0" * 60 + "2": 2,
                "10.005": None,
                "1.": None,
            },
        ),
        (
            "date",
            {
                "03/04/2001": date(2001, 3, 4),
                " 0001/01/01": date.min,
                "2023-02-30": None,
            },
        ),
        ("string", {" NA": " NA", "na": "na", "NA": None, "": None}),
    ],
)
def test_cast_field_requires_lossless_conversion(evaluate, kind, cases):
    assert evaluate(cast_field("x", kind), "string", cases) == list(cases.values())


_NEAR_VALID_STRINGS = st.one_of(
    st.text("0123456789.- +e\t", max_size=6),
    st.from_regex(r" ?-?[0-9]{1,20}(\.[0-9]{0,2}0{0,45})? ?", fullmatch=True),
    st.from_regex(r" ?[0-2][09][09][04][-/][01][0-9][-/][0-3][0-9] ?", fullmatch=True),
    st.from_regex(r" ?[01][0-9]/[0-3][0-9]/[0-2][09][09][04] ?", fullmatch=True),
)


@pytest.mark.parametrize("kind", ["int", "bigint", MONEY, "date"])
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_NEAR_VALID_STRINGS, min_size=40, max_size=40))
def test_cast_field_matches_reference_parser(evaluate, kind, texts):
    expected = [model.parse_value(text, kind) for text in texts]
    assert evaluate(cast_field("x", kind), "string", texts) == expected


def test_missing_values_are_not_parse_errors(evaluate):
    texts = ["two", None, *NULL_TOKENS]
    assert evaluate(is_unreadable("x", "int"), "string", texts) == [
        t == "two" for t in texts
    ]


def test_parse_date_supports_custom_formats(evaluate):
    texts = ["31.12.2001", "31/12/2001"]
    assert evaluate(parse_date("x", ["dd.MM.yyyy"]), "string", texts) == [
        date(2001, 12, 31),
        None,
    ]
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parse_date("x", ["yyyy-MM"])


def test_leap_day_birthday_increments_age_on_march_first(evaluate):
    birth_dates = [date(2000, 2, 29)]
    assert evaluate(age_years("x", date(2025, 2, 28)), "date", birth_dates) == [24]
    assert evaluate(age_years("x", date(2025, 3, 1)), "date", birth_dates) == [25]


def test_age_counts_completed_years_for_past_and_future_dates(spark, evaluate):
    as_of = date(2025, 10, 8)
    ages = {
        date(2000, 10, 8): 25,
        date(2000, 10, 9): 24,
        date(2027, 10, 7): -1,
        None: None,
    }
    register_age_function(spark, as_of)
    assert evaluate(age_years("x", as_of), "date", ages) == list(ages.values())
    assert evaluate("extract(YEAR FROM age(x))", "date", ages) == list(ages.values())


def test_age_range_flag_uses_365_day_years(evaluate):
    birth_dates = [
        date(2000, 1, 8),
        date(2000, 1, 9),
        date(1995, 1, 9),
        date(1995, 1, 8),
        None,
    ]
    assert evaluate(age_range_flag("x", date(2025, 1, 1)), "date", birth_dates) == [
        1,
        0,
        1,
        0,
        0,
    ]


def test_season_starts_in_july(evaluate):
    assert evaluate(
        season_start_year("x"), "date", [date(2024, 6, 30), date(2024, 7, 1)]
    ) == [2023, 2024]


def test_format_timestamp_preserves_time_in_session_dst_gap(evaluate):
    dst_gap_time = datetime(2018, 11, 4, 0, 30, 59, 999999)
    assert evaluate(format_timestamp("x"), "timestamp_ntz", [dst_gap_time]) == [
        "2018-11-04 00:30:59"
    ]


def test_playing_time_is_floored(evaluate):
    labels = evaluate(format_playing_time("x"), "bigint", [300, -10, 0])
    assert labels == ["3 match 30 mins", "-1 match 80 mins", "0 match 0 mins"]


def test_ratio_rounds_half_away_from_zero(evaluate):
    ratios = evaluate(rounded_ratio("201", "x", scale=2), "bigint", [200, -200, 0])
    assert ratios == [1.01, -1.01, None]


def test_aggregate_flags_at_threshold_boundaries(evaluate):
    assert evaluate(sum_exceeds("x", 300), "int", [299, 1, None]) == [0]
    assert evaluate(any_at_least("x", 3), "int", [2, 2]) == [0]
    assert evaluate(any_at_least("x", 3), "int", [3, None]) == [1]
    assert evaluate(sum_in_units("x"), "int", [None]) == [0]


def test_literal_escapes_special_characters(evaluate):
    text = "Côte d'Ivoire \\ \\n \" \n"
    assert evaluate(literal(text), "int", [0]) == [text]
