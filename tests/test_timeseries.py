"""Tests for daily time series operators against hand-calculated and brute-force results."""

import random

import numpy as np
import pytest

from fundlens.operators import timeseries
from fundlens.operators.joins import join_as_of
from fundlens.operators.rolling import with_rolling_moments
from tests.support import approx_rows, day, make_df, make_prices_df, collect_tuples

NAV_SERIES_SCHEMA = "amfi_code bigint, date date, nav double"


def test_returns_are_computed_per_fund_across_date_gaps(spark):
    prices_df = make_prices_df(spark, {1: [100, None, None, 110], 2: [50]})
    returns_df = timeseries.with_returns(prices_df, "amfi_code", "nav")
    expected = [(1, None), (1, 0.1), (2, None)]
    assert collect_tuples(returns_df, "amfi_code", "daily_return") == approx_rows(
        expected
    )


def test_fill_calendar_copies_rows_and_is_idempotent(spark):
    nav_df = make_df(
        spark,
        NAV_SERIES_SCHEMA,
        [(1, day(0), 100), (1, day(1), None), (1, day(3), 110)],
    )
    filled_df = timeseries.fill_calendar(nav_df, "amfi_code")
    assert [nav for _, _, nav in collect_tuples(filled_df)] == [100, None, None, 110]
    assert collect_tuples(
        timeseries.fill_calendar(filled_df, "amfi_code")
    ) == collect_tuples(filled_df)


def test_forward_fill_replaces_source_nulls(spark):
    nav_df = make_df(
        spark,
        NAV_SERIES_SCHEMA,
        [(1, day(0), 100), (1, day(1), None), (1, day(3), 110)],
    )
    forward_filled_df = timeseries.forward_fill(nav_df, "amfi_code", ["nav"])
    filled_df = timeseries.fill_calendar(forward_filled_df, "amfi_code")
    assert [nav for _, _, nav in collect_tuples(filled_df)] == [100, 100, 100, 110]


def test_rebase_uses_first_value_on_or_after_start_date(spark):
    prices_df = make_prices_df(spark, {1: [7, None, 20, 25]})
    rebased_df = timeseries.rebase(prices_df, "amfi_code", "nav", day(1))
    assert collect_tuples(rebased_df, "date", "rebased_value") == [
        (day(2), 100.0),
        (day(3), 125.0),
    ]


@pytest.mark.parametrize("length", [2, 5, 7, 29, 90])
def test_rolling_moments_are_numerically_stable_after_outlier(spark, length):
    values = 2e-4 + np.random.default_rng(length).normal(0, 1e-7, 300)
    values[10], values[120] = 1e6, np.nan
    rows = [
        (1, day(n), None if np.isnan(value) else value)
        for n, value in enumerate(values)
    ]
    moments_df = with_rolling_moments(
        make_df(spark, NAV_SERIES_SCHEMA, rows), "amfi_code", "nav", length
    )
    actual = np.array([row[-2:] for row in collect_tuples(moments_df)], dtype=float)

    windows = np.lib.stride_tricks.sliding_window_view(values, length)
    assert np.isnan(actual[: length - 1]).all()
    np.testing.assert_allclose(
        actual[length - 1 :, 0], windows.mean(axis=1), rtol=1e-10
    )
    np.testing.assert_allclose(
        actual[length - 1 :, 1], windows.std(axis=1, ddof=1), rtol=1e-10
    )


def test_rolling_stddev_is_exactly_zero_for_constant_window(spark):
    prices_df = make_prices_df(spark, {1: [5.0] + [0.1] * 90})
    moments_df = with_rolling_moments(prices_df, "amfi_code", "nav", 90)
    assert collect_tuples(moments_df)[-1][-2:] == (0.1, 0.0)


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    prices = {(rng.randint(1, 3), day(rng.randint(5, 40))): float(n) for n in range(25)}
    event_dates = [None, day(-9000), day(9000), *map(day, range(50))]
    events = [
        (n, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(event_dates))
        for n in range(300)
    ]

    def get_price_as_of(amfi_code, as_of_date):
        candidate_keys = [
            key
            for key in prices
            if key[0] == amfi_code and as_of_date and key[1] <= as_of_date
        ]
        return (
            (max(candidate_keys)[1], prices[max(candidate_keys)])
            if candidate_keys
            else (None, None)
        )

    joined_df = join_as_of(
        make_df(spark, "id int, amfi_code bigint, asked date", events),
        make_df(spark, NAV_SERIES_SCHEMA, [(*key, nav) for key, nav in prices.items()]),
        "amfi_code",
        "asked",
    )
    expected = [
        (n, *get_price_as_of(amfi_code, as_of_date))
        for n, amfi_code, as_of_date in events
    ]
    assert collect_tuples(joined_df, "id", "date", "nav") == expected
