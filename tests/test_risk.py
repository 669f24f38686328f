"""Tests for fund tail risk, rolling Sharpe ratios and portfolio concentration."""

import pytest

from fundlens.analytics import holdings, risk
from fundlens.cleaning.prices import calendar_returns
from fundlens.sources.schemas import FUND_MASTER
from tests.support import approx_rows, day, make_df, make_prices_df, collect_tuples

RETURNS_SCHEMA = "amfi_code bigint, date date, daily_return double"
HOLDINGS_SCHEMA = (
    "amfi_code bigint, portfolio_date date, sector string, weight_pct double"
)


def test_tail_risk_interpolates_and_includes_ties_at_var_threshold(spark):
    returns_by_fund = {
        1: [None, -0.10, -0.02, 0, 0.01, 0.03],
        2: [0, 0, 0, 0.01],
        3: [-0.4] + [-0.1] * 3 + [0.2] * 17,
        4: [0.1] * 3,
        5: [None],
    }
    rows = [
        (fund, day(n), value)
        for fund in returns_by_fund
        for n, value in enumerate(returns_by_fund[fund])
    ]
    actual = collect_tuples(
        risk.compute_tail_risk(
            make_df(spark, RETURNS_SCHEMA, rows), "amfi_code", "daily_return"
        )
    )
    assert actual == approx_rows(
        [(1, -0.084, -0.1), (2, 0, 0), (3, -0.1, -0.175), (4, 0.1, 0.1)]
    )
    assert all(
        expected_shortfall <= value_at_risk
        for _, value_at_risk, expected_shortfall in actual
    )


def test_backtest_counts_only_losses_exceeding_previous_year_var_as_breaches(spark):
    previous_year_rows = [
        (fund, day(-n), -0.01) for fund in (1, 2) for n in range(fund, 91)
    ]
    older_rows = [(3, day(-400 - n), -0.01) for n in range(90)]
    current_year_rows = [
        (fund, day(n), -0.01 * n) for fund in (1, 2, 3) for n in (1, 2)
    ]
    backtest_df = risk.var_backtest(
        make_df(
            spark, RETURNS_SCHEMA, previous_year_rows + older_rows + current_year_rows
        )
    )
    assert collect_tuples(backtest_df) == [(1, 2024, -0.01, 2, 1, 0.5)]


def test_rolling_sharpe_starts_on_day_91_and_is_null_for_zero_volatility(spark):
    prices_df = make_prices_df(spark, {1: [100, 101] + [None] * 89 + [101]})
    rows = collect_tuples(risk.rolling_sharpe(calendar_returns(prices_df)))
    assert [row[2:] for row in rows[:90]] == [(None, None, None)] * 90

    mean, stddev = 0.01 / 90, 0.01 / 90**0.5
    sharpe_ratio = (mean - 0.065 / 252) / stddev * 252**0.5
    assert rows[90][2:] == pytest.approx((mean, stddev, sharpe_ratio))
    assert rows[91][2:] == (0.0, 0.0, None)


def test_concentration_by_stock_and_by_sector(spark):
    rows = [
        (1, day(0), "Banks", 50),
        (1, day(0), "Banks", 30),
        (1, day(0), "Autos", 20),
    ]
    rows += [
        (1, day(9), "Banks", None),
        (2, day(0), "b", 0.1 + 0.2),
        (2, day(0), "Z", 0.3),
    ]
    holdings_df = make_df(spark, HOLDINGS_SCHEMA, rows)
    stock_hhi_df = holdings.portfolio_hhi(
        holdings_df, make_df(spark, FUND_MASTER, [(1, "House", "One")] * 2)
    )
    assert collect_tuples(stock_hhi_df) == approx_rows(
        [(1, day(0), 0.38, "One"), (1, day(9), None, "One")]
    )
    assert collect_tuples(holdings.compute_sector_hhi(holdings_df)) == approx_rows(
        [(1, day(0), 2, 0.68, "Banks"), (2, day(0), 2, 1.8e-5, "Z")]
    )


def test_sector_shares_are_null_if_weights_sum_to_zero(spark):
    holdings_df = make_df(
        spark,
        HOLDINGS_SCHEMA,
        [(1, day(0), "A", 5), (1, day(0), "B", -5), (1, day(0), None, 9)],
    )
    assert collect_tuples(
        holdings.sector_allocation(holdings_df), "sector", "share"
    ) == [("A", None), ("B", None)]


def test_turnover_compares_consecutive_snapshots_regardless_of_gap(spark):
    rows = [(1, day(0), "A", 60), (1, day(0), "B", 40), (2, day(0), "A", 100)]
    rows += [(1, day(180), "A", 50), (1, day(180), "C", 50), (1, day(180), "D", None)]
    rows += [(1, day(270), "A", None), (1, day(270), "C", 40), (1, day(270), "D", 5)]
    schema = (
        "amfi_code bigint, portfolio_date date, stock_symbol string, weight_pct double"
    )
    turnover_df = holdings.compute_portfolio_turnover(make_df(spark, schema, rows))
    assert collect_tuples(turnover_df) == [
        (1, day(180), day(0), 2, 1, 50.0),
        (1, day(270), day(180), 0, 0, 5.0),
    ]
