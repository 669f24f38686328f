"""Edge case tests for column functions. The malformed strings are synthetic."""

import math
import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from fundlens.functions import dates, finance, numbers, text, vocabulary
from tests.support import evaluate, timestamp_at

APRIL_3 = date(2024, 4, 3)

TEXT_CASES = {
    text.strip: {
        " \ta b\r\n": "a b",
        "\N{NO-BREAK SPACE}a": "\N{NO-BREAK SPACE}a",
        None: None,
    },
    text.strip_to_null: {" \t": None, " a ": "a"},
    dates.parse_date: {
        "03-04-2024": APRIL_3,
        "3-4-2024": APRIL_3,
        "2024-04-03": APRIL_3,
        "\t03-4-2024 \r\n": APRIL_3,
        "29-02-2024": date(2024, 2, 29),
        "1-1-1500": date(1500, 1, 1),
        "29-02-2023": None,
        "04-13-2024": None,
        "2024-4-3": None,
        "03-04-24": None,
        "03/04/2024": None,
        "2024-04-03 10:00": None,
        "x\n2024-04-03": None,
        "2024": None,
        "01-01-0000": None,
        "": None,
        None: None,
    },
    numbers.parse_integer: {
        " 42 ": 42,
        "-7": -7,
        "4.0": None,
        "9" * 20: None,
        "tbc": None,
    },
    numbers.parse_plain_decimal: {
        " 12.50\t": 12.5,
        "-3": -3.0,
        ".5": 0.5,
        "12,500.00": None,
        "1e3": None,
        "5d": None,
        "NaN": None,
        "Infinity": None,
        "9" * 400: None,
        "": None,
    },
    numbers.parse_number: {"1.2e1": 12.0, "12.40%": None, "1e999": None, "0x10": None},
    vocabulary.standard_type: {
        "Systematic\t": "SIP",
        " sip": "SIP",
        "sell": "Redemption",
        "Redemption": "Redemption",
        "One-Time": "Lumpsum",
        "ＳＩＰ": "Lumpsum",
        None: "Lumpsum",
    },
    vocabulary.respelled_type: {
        " SIP ": "SIP",
        "LUMPSUM": "Lumpsum",
        " Sell": "Sell",
        None: None,
    },
    vocabulary.standard_kyc: {
        " VERIFIED": "Yes",
        "\tno": "No",
        "Y": "Pending",
        None: "Pending",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_is_parsed_without_raising(spark, setting, function, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(spark, function, "string", cases))) == cases


def test_parse_date_matches_strptime_on_mutated_dates(spark):
    def parse_with_strptime(candidate: str) -> date | None:
        formats = {r"\d{4}-\d\d-\d\d": "%Y-%m-%d", r"\d\d?-\d\d?-\d{4}": "%d-%m-%Y"}
        for pattern, date_format in formats.items():
            if re.fullmatch(pattern, candidate.strip()):
                with suppress(ValueError):
                    return datetime.strptime(candidate.strip(), date_format).date()
        return None

    candidates = {"13-04-2024", "2024-04-13"}
    for _ in range(2):
        candidates |= {
            candidate[:index] + typo + candidate[index + 1 :]
            for candidate in candidates
            for index in range(11)
            for typo in ["", *"03- \tT+é"]
        }
    actual = dict(
        zip(candidates, evaluate(spark, dates.parse_date, "string", candidates))
    )
    assert actual == {
        candidate: parse_with_strptime(candidate) for candidate in candidates
    }


def test_nan_and_infinity_count_as_missing(spark):
    values = [2.0, 0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert (
        evaluate(spark, numbers.finite_or_null, "double", values)
        == [2, 0, -1] + [None] * 4
    )
    assert evaluate(spark, numbers.is_positive, "double", values) == [True] + [
        False
    ] * 5 + [None]


def test_utc_date_ignores_the_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    actual = evaluate(
        spark, dates.utc_date, "timestamp", [timestamp_at(-0.0001), timestamp_at(23.9)]
    )
    assert actual == [date(2023, 12, 31), date(2024, 1, 1)]


def test_month_numbers_are_consecutive_across_years(spark):
    days = [date(2023, 12, 31), date(2024, 1, 1)]
    december, january = evaluate(spark, dates.month_number, "date", days)
    assert january == december + 1
    assert evaluate(spark, dates.month_label, "int", [december, january]) == [
        "2023-12",
        "2024-01",
    ]


def test_market_phase_bounds_are_inclusive(spark):
    days = [date(2023, 1, 1), date(2024, 2, 29), date(2024, 6, 30), date(2024, 7, 1)]
    actual = evaluate(spark, dates.market_phase, "date", days)
    assert actual == ["2023 Bull Run", None, "2024 Correction", None]


def test_cagr_is_zero_when_start_value_or_duration_is_zero(spark):
    def make_cagr_fn(years):
        return lambda start: finance.compound_annual_growth_rate(
            start, lit(121.0), lit(years)
        )

    assert evaluate(spark, make_cagr_fn(2.0), "double", [100, 0]) == pytest.approx(
        [0.1, 0.0]
    )
    assert evaluate(spark, make_cagr_fn(0.0), "double", [100]) == [0.0]
